"""Finds licence notices in documents by diagonal voting.

Every run of three words is looked up among the runs of the known templates. A hit
votes for the diagonal "document position minus template position": a verbatim
template puts all its votes on one diagonal, an edited one on a few neighbouring
diagonals, which are merged. A merged span counts if it covers enough of the
template's runs.

Licences of one family differ by a word or two in their names, so names must stand
word for word, and the longest name at a place is the one that counts: a text under
"Creative Commons Attribution NonCommercial" isn't labelled as under the freer
"Creative Commons Attribution".
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doclayers.llm.words import fold, shingle_rows, words
from doclayers.staging import stage

NOTICE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RUN = 3
MIN_COVERAGE = 0.75

#: Short phrases that count only where all their words stand in a row.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

#: Openings of common licence notices, which may be quoted with small changes.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
)

#: Ways to write the conditions that follow "Creative Commons Attribution".
CONDITIONS = {
    "nc": ("noncommercial", "non commercial"),
    "sa": ("sharealike", "share alike"),
    "nd": ("noderivatives", "noderivs", "no derivatives", "no derivs"),
}


def creative_commons_names() -> list[tuple[str, str]]:
    """``(label, name)`` of the Attribution licences, in words and as codes like CC BY-SA."""
    names = [("cc-by", "creative commons attribution"), ("cc-by", "cc by 3 0"), ("cc-by", "cc by 4 0")]
    for codes in (["nc"], ["sa"], ["nd"], ["nc", "sa"], ["nc", "nd"]):
        label = "-".join(["cc-by", *codes])
        names.append((label, label.replace("-", " ")))
        names += [(label, " ".join(["creative commons attribution", *ways])) for ways in product(*(CONDITIONS[c] for c in codes))]
    return names


#: Names that must stand word for word. The longest at a place counts.
NAMES = (
    ("gpl", "gnu general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("lgpl", "gnu library general public license"),
    ("agpl", "gnu affero general public license"),
    *creative_commons_names(),
)


def template_runs(spark: SparkSession, phrases=PHRASES, names=NAMES, notices=NOTICES, texts: DataFrame | None = None) -> DataFrame:
    """``(template, label, kind, n_runs, position, shingle)`` of all word runs of the templates.

    ``texts (label, text)`` adds templates that are matched like notices, such as
    the full texts of licences. Templates of fewer than three words match nothing.
    """
    own = [("phrase", *x) for x in phrases] + [("name", *x) for x in names] + [("notice", *x) for x in notices]
    templates = spark.createDataFrame(own, "kind string, label string, text string")
    if texts is not None:
        templates = templates.unionByName(texts.select(F.lit("notice").alias("kind"), "label", "text")).distinct()
    n_runs = F.size(words(fold(F.col("text")), NOTICE_WORD)) - (RUN - 1)
    keyed = templates.withColumn("n_runs", n_runs).withColumn("template", F.xxhash64("kind", "label", "text"))
    return shingle_rows(keyed, ["template", "label", "kind", "n_runs"], "text", RUN, NOTICE_WORD).withColumnRenamed("at", "position")


def license_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_coverage: float = MIN_COVERAGE, **templates) -> DataFrame:
    """``(doc_id, label, kind, first_word, last_word, coverage)`` per template found, words counted from 0.

    ``templates`` are options of :func:`template_runs`.
    """
    runs = stage(template_runs(docs.sparkSession, **templates), "templates")
    own = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    votes = stage(
        shingle_rows(own, ["doc"], "text", RUN, NOTICE_WORD).join(runs, "shingle").withColumn("diagonal", F.col("at") - F.col("position")),
        "votes",
    )
    template = ["doc", "template", "label", "kind", "n_runs"]
    # Diagonals of an edited notice lie within its length of each other, in the text and in offset.
    along = Window.partitionBy("doc", "template").orderBy("diagonal")
    step = F.col("diagonal") - F.lag("diagonal").over(along)
    slack = F.when(F.col("kind") == "notice", F.floor(F.col("n_runs") / 4)).otherwise(0)
    lines = votes.groupBy(*template, "diagonal").agg(F.count("*").alias("n"))
    group = F.sum(F.when(step <= slack, 0).otherwise(1)).over(along.rowsBetween(Window.unboundedPreceding, 0))
    merged = lines.withColumn("span", group).select(F.col("doc").alias("_doc"), F.col("template").alias("_template"), F.col("diagonal").alias("_diagonal"), "span")
    same = F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("template") == F.col("_template")) & (F.col("diagonal") == F.col("_diagonal"))
    spans = (
        votes.join(merged, same)
        .groupBy(*template, "span")
        .agg(
            F.min("at").alias("first_word"),
            (F.max("at") + RUN - 1).alias("last_word"),
            # Runs that the template repeats hit several of its positions each.
            (F.least(F.count_distinct("position"), F.count_distinct("at")) / F.col("n_runs")).alias("coverage"),
        )
        .where(F.col("coverage") >= F.when(F.col("kind") == "notice", min_coverage).otherwise(1.0))
    )
    longest = F.max("last_word").over(Window.partitionBy("doc", "kind", "first_word"))
    return (
        spans.withColumn("_longest", longest)
        .where((F.col("kind") != "name") | (F.col("last_word") == F.col("_longest")))
        .select(F.col("doc").alias(doc_id), "label", "kind", "first_word", "last_word", "coverage")
    )


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(labels)), ",")


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document: its words, the places of exact phrases, and labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` speak of exact
    phrases, ``labels`` of these, the names and the notices, ``score`` is the best
    coverage. ``options`` are those of :func:`license_spans`.
    A NULL or empty text has no words and no labels. Rows that share an id, NULL
    included, count as one document: their words are summed up.
    """
    spans = license_spans(docs, doc_id, text, **options).withColumn("exact", F.col("kind") == "phrase")
    found = spans.groupBy(F.col(doc_id).alias("_doc")).agg(
        F.sum(F.col("exact").cast("long")).alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("first_word"))).cast("long").alias("last_word"),
        _joined(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        _joined(F.col("label")).alias("labels"),
        F.max("coverage").alias("score"),
    )
    n_words = F.coalesce(F.regexp_count(fold(F.col(text)), F.lit(NOTICE_WORD)), F.lit(0))
    sizes = docs.select(doc_id, n_words.alias("n_words")).groupBy(doc_id).agg(F.sum("n_words").alias("n_words"))
    return sizes.join(found, F.col(doc_id).eqNullSafe(F.col("_doc")), "left").drop("_doc").na.fill(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )
