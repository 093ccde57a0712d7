"""Quality rules for documents and for the hosts they come from.

Each document is measured and held against fixed rules. Failures are then
counted per host, and each host's failure rate is shrunk towards the rate of all
hosts with a beta prior fitted to the hosts themselves, so that a host with few
documents isn't condemned by two bad ones. Hosts whose shrunk rate passes the
limit lose their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclayers.staging import stage
from doclayers.functions.bind import let
from doclayers.llm.words import WORD, unused_name, words

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURES = 0.5


def _repeat_words(text: Column) -> Column:
    """How many words lie in a 3-word window that the text holds twice or more."""

    def windows(w: Column) -> Column:
        hashed = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        return F.when(F.size(w) >= 3, hashed).otherwise(F.array().cast("array<bigint>"))

    def covered(order: Column) -> Column:
        # Equal windows stand side by side once sorted.
        twice = F.filter(order, lambda e, k: (e["hash"] == F.get(order, k - 1)["hash"]) | (e["hash"] == F.get(order, k + 1)["hash"]))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda e: F.array(e["at"], e["at"] + 1, e["at"] + 2)))))

    def count(h: Column) -> Column:
        order = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(h)) < F.size(h), let(order, covered)).otherwise(0)

    return let(let(words(text), windows), count)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Words are runs without ASCII white space. A NULL text measures as an empty one.
    """
    own = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(own, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    measures = {
        "n_words": F.regexp_count(own, F.lit(WORD)),
        "word_chars": F.length(F.translate(own, SPACES, "")),
        "n_symbols": F.length(own) - F.length(F.translate(own, SYMBOLS, "")),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeat_words(own),
    }
    return docs.withColumns({name: value.cast("long") for name, value in measures.items()})


def failed_rules() -> Column:
    """True for a measured document that is too short or mostly repeats itself."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def host_failure_rates(judged: DataFrame, host: str) -> DataFrame:
    """``(host, n_docs, n_failed, rate)`` from documents with a ``base_failed`` column.

    ``rate`` is the mean of the host's beta posterior. The prior's mean and
    spread are those of the raw rates over hosts; with one host, or none that
    differs, it weighs as much as one document.
    """
    hosts = stage(
        judged.groupBy(F.col(host).alias("host")).agg(
            F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")
        ),
        "hosts",
    )
    raw = F.col("n_failed") / F.col("n_docs")
    mean, spread = hosts.agg(F.avg(raw), F.var_samp(raw)).first()
    weight = max(1.0, mean * (1 - mean) / spread - 1) if spread else 1.0
    return hosts.withColumn("rate", (F.col("n_failed") + F.lit((mean or 0.0) * weight)) / (F.col("n_docs") + F.lit(weight)))


def judge(docs: DataFrame, text: str = "text", host: str = "source", max_host_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Adds the measures, ``base_failed``, ``host_rate`` and ``kept`` to every document.

    A document is kept if it passes the rules and its host's shrunk failure rate
    is at most ``max_host_failures``. Documents without a host form one host.
    Columns of ``docs`` with the same names as added ones are replaced.
    """
    measured = measure(docs, text).withColumn("base_failed", failed_rules())
    key = unused_name(measured, "_host")
    rates = host_failure_rates(measured.select(host, "base_failed"), host).select(F.col("host").alias(key), F.col("rate").alias("host_rate"))
    return (
        measured.drop("host_rate")
        .join(rates, F.col(host).eqNullSafe(F.col(key)), "left")
        .drop(key)
        .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= max_host_failures))
    )


def drop_failing(docs: DataFrame, text: str = "text", host: str = "source", **options) -> DataFrame:
    """The documents that :func:`judge` keeps, with their own columns, whatever these are called."""
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(text).alias("text"), F.col(host).alias("host"))
    return judge(own, "text", "host", **options).where("kept").select("doc.*")
