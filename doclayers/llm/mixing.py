"""Mixes sources to target weights by repeating or thinning out their documents.

The tokens of each source are summed, each source gets a target by its weight,
and target over size is the source's repetition rate. A document is emitted
floor(rate) times, plus once more with a probability equal to the fraction,
decided by a hash of its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclayers.llm.words import WORD
from doclayers.operators.ids import dense_number
from doclayers.staging import stage

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEEDS = 16


def document_size(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(doc_id: str, seed: Column) -> Column:
    """A number in [0, 1) that only the document's id and the seed decide."""
    return F.shiftrightunsigned(F.xxhash64(F.col(doc_id), seed), 11) / F.lit(float(2**53))


def source_targets(sources: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` to ``(source_size, weight)`` rows: shares of the total by weight.

    No target exceeds ``max_repeats`` times its source's size; what a source
    can't take is shared out again by weight until no target is above. So every
    target is the smaller of its limit and weight times one common level.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = limit <= F.col("weight") * F.lit(level)
        taken, weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (total - (taken or 0.0)) / weight if weight else level
        if higher <= level:
            return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))
        level = higher


def source_rates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    size: str = "size",
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """``(source, source_size, target, rate, seed)`` per source of documents with a ``size``.

    Sources in code-point order, NULL last, take ``weights`` in turn. The seed of
    a source is the one of ``SEEDS`` whose draws bring it nearest to its target,
    which matters for sources with few or very uneven documents.
    """
    own = docs.select(F.col(doc_id).alias("id"), F.col(source).alias("source"), F.col(size).alias("size"))
    sums = own.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = [F.col("source").isNull(), F.col("source")]
    ranked = dense_number(sums, [], order, "_rank")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("_rank") - 1) % len(weights)).cast("int"))
    targets = source_targets(stage(ranked.withColumn("weight", weight), "sources"), max_repeats)
    rates = stage(
        targets.select(
            F.col("source").alias("_source"),
            "source_size",
            "target",
            F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(float(max_repeats))).alias("rate"),
        ),
        "rates",
    )
    part = F.col("rate") - F.floor("rate")
    drawn = [F.sum(F.when(_draw("id", F.lit(k)) < part, F.col("size")).otherwise(0)) for k in range(SEEDS)]
    wanted = F.first("source_size") * F.first(part)
    seeds = (
        own.join(rates, F.col("source").eqNullSafe(F.col("_source")))
        .groupBy("_source")
        .agg(F.least(*[F.struct(F.abs(s - wanted).alias("off"), F.lit(k).alias("seed")) for k, s in enumerate(drawn)]).alias("best"))
        .select(F.col("_source").alias("source"), "best.seed")
    )
    return stage(
        rates.join(seeds, F.col("_source").eqNullSafe(F.col("source"))).select(
            "source", "source_size", "target", "rate", "seed"
        ),
        "rates",
    )


def repetitions(docs: DataFrame, rates: DataFrame, doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies``, how often the mix takes each document."""
    by = rates.select(F.col("source").alias("_source"), "source_size", "target", "rate", "seed")
    extra = (_draw(doc_id, F.col("seed")) < F.col("rate") - F.floor("rate")).cast("int")
    return (
        docs.drop(*{"source_size", "target", "copies", "rate", "seed"} - {doc_id, source})
        .join(by, F.col(source).eqNullSafe(F.col("_source")))
        .withColumn("copies", F.floor("rate").cast("int") + extra)
        .drop("_source", "rate", "seed")
    )


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """The mix: every document as many times as it is taken, with its own columns.

    Rows with equal ids are drawn alike. A NULL source is a source, a NULL text
    has size 0 and follows its source's rate.
    """
    sizes = stage(docs.select(doc_id, source, document_size(F.col(text)).alias("size")), "sizes")
    rates = source_rates(sizes, doc_id, source, "size", **options)
    copies = repetitions(docs.select(F.struct("*").alias("_row"), F.col(doc_id).alias("_id"), F.col(source).alias("_from")), rates, "_id", "_from")
    return copies.where(F.col("copies") > 0).select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")
