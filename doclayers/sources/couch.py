"""Exported document revisions: winning revisions and document headers.

An export delivers every revision of every document, possibly twice and in any
order. The winner of a document is the revision with the highest generation,
then the greatest revision string; a winning tombstone deletes the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doclayers.functions.bind import let
from doclayers.functions.json import is_object, opens_with
from doclayers.functions.text import revision_generation

KEY = ("database", "doc_id")


def revision_rank(df: DataFrame):
    """A struct that orders revisions: generation, revision string, then the rest
    so that copies and ties resolve the same way every time."""
    return F.struct(
        revision_generation(F.col("rev")).alias("gen"),
        F.col("rev"),
        F.col("seq"),
        F.col("deleted"),
        F.col("raw"),
    )


def winning_revisions(couch_docs: DataFrame) -> DataFrame:
    """One row per (database, doc_id) with its winning revision, tombstones kept.

    One shuffle on the document key and one sort by revision rank within it;
    a document has few revisions, so there is no hot key, and no map-side
    sort of whole documents is needed (partial aggregation would hardly
    combine anything).
    """
    # Separate columns: a struct of them would hold, and sort, a second copy of every text.
    rank = (revision_generation(F.col("rev")), "rev", "seq", "deleted", "raw")
    w = Window.partitionBy(*KEY).orderBy(*[F.desc(c) if isinstance(c, str) else c.desc() for c in rank])
    return (
        couch_docs.select(*KEY, "rev", "seq", "deleted", "raw", F.row_number().over(w).alias("_rn"))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def current_documents(couch_docs: DataFrame) -> DataFrame:
    """Latest live revision of each document: (database, doc_id, rev, seq, raw)."""
    return winning_revisions(couch_docs).filter(~F.col("deleted")).drop("deleted")


def document_headers(current: DataFrame) -> DataFrame:
    """Adds ``is_object``, ``class_fqn`` and ``body_id`` read from the JSON text.

    ``class_fqn`` is the ``@class`` member only when it is a JSON string; the
    member is read as a variant so that numbers or objects are told apart from
    strings, and repeated keys elsewhere in the document do not matter.
    """
    raw = F.col("raw")
    members = "struct<`@class`: variant, `_id`: variant>"
    # One pass that also checks the whole text: the document is the first of two elements,
    # so whatever follows it adds elements or breaks the array.
    pair = F.from_json(F.concat(F.lit("["), raw, F.lit(',{"_id":"end"}]')), f"array<{members}>", {"allowSingleQuotes": "false"})

    def header(whole: Column, head: Column) -> Column:
        return F.struct(whole.alias("is_object"), _string(head["@class"]).alias("class_fqn"), _string(head["_id"]).alias("body_id"))

    def read(p: Column) -> Column:
        alone = (F.size(p) == 2) & (_string(F.get(p, 1)["_id"]) == "end") & opens_with(raw, "{")
        # Few texts get here: no objects, or with members that the typed parse refuses.
        apart = let(is_object(raw), lambda whole: header(whole, F.when(whole, F.from_json(raw, members))))
        return F.when(alone, header(F.lit(True), F.get(p, 0))).otherwise(apart)

    return current.withColumn("_header", let(pair, read)).select(*current.columns, "_header.*")


def _string(member: Column) -> Column:
    """The text of a JSON string; NULL for any other value."""
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))


def export_quality(couch_docs: DataFrame) -> DataFrame:
    """Per database: repeats, revisions, late arrivals, deletions, bad JSON.

    The document text only enters as a SHA-256 digest (to recognise identical
    rows) and an is-object flag, so the shuffles move a few short columns
    instead of whole documents.
    """
    slim = couch_docs.select(
        "database", "doc_id", "rev", "seq", "deleted", "exported_at",
        F.sha2(F.col("raw"), 256).alias("digest"),
        is_object(F.col("raw")).alias("is_object"),
    )
    rows = slim.groupBy(*slim.columns).agg(F.count(F.lit(1)).alias("copies"))
    gen = revision_generation(F.col("rev"))
    # A distinct row arrives late when a row of the same document exported
    # strictly earlier has a higher generation.
    per_time = rows.groupBy("database", "doc_id", "exported_at").agg(F.max(gen).alias("g"))
    earlier_max = per_time.select(
        "database",
        "doc_id",
        "exported_at",
        F.max("g").over(_doc_window().orderBy("exported_at").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier_gen"),
    )
    flagged = rows.join(earlier_max, ["database", "doc_id", "exported_at"]).select(
        "database", "doc_id", "rev", "copies", "seq", "deleted", "digest", "is_object",
        F.coalesce(gen < F.col("earlier_gen"), F.lit(False)).alias("late"),
    )
    rank = F.struct(gen.alias("gen"), "rev", "seq", "deleted", "digest", "is_object")
    per_doc = flagged.groupBy("database", "doc_id").agg(
        F.sum("copies").alias("n_rows"),
        F.sum(F.col("copies") - 1).alias("n_repeated"),
        F.count_distinct("rev").alias("n_revs"),
        F.sum(F.col("late").cast("long")).alias("n_late"),
        F.max(rank).alias("w"),
    )
    return per_doc.groupBy("database").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_repeated").alias("n_repeated"),
        F.count(F.lit(1)).alias("n_docs"),
        F.sum((F.col("n_revs") > 1).cast("long")).alias("n_multi_revision"),
        F.sum("n_late").alias("n_late"),
        F.sum(F.col("w.deleted").cast("long")).alias("n_deleted"),
        F.sum((~F.col("w.deleted") & ~F.col("w.is_object")).cast("long")).alias("n_bad_json"),
    )


def _doc_window():
    from pyspark.sql import Window

    return Window.partitionBy("database", "doc_id")


# Reference SQL (DuckDB) for current_documents: the winner per document by
# generation, then revision string; winning tombstones dropped.
CURRENT_DOCUMENTS_SQL = """
WITH r AS (
  SELECT DISTINCT database, doc_id, rev, seq, deleted, raw,
         TRY_CAST(split_part(rev, '-', 1) AS BIGINT) AS gen
  FROM couch_docs
), w AS (
  SELECT *, row_number() OVER (PARTITION BY database, doc_id
                               ORDER BY gen DESC NULLS LAST, rev DESC, seq DESC, deleted DESC, raw DESC) AS rn
  FROM r
)
SELECT database, doc_id, rev, seq, raw FROM w WHERE rn = 1 AND NOT deleted
"""

# Reference SQL (DuckDB) for export_quality_counts.
EXPORT_QUALITY_COUNTS_SQL = """
WITH d AS (
  SELECT database, doc_id, rev, seq, deleted, exported_at, raw, count(*) AS copies,
         TRY_CAST(split_part(rev, '-', 1) AS BIGINT) AS gen
  FROM couch_docs GROUP BY ALL
), flagged AS (
  SELECT a.*, EXISTS (SELECT 1 FROM d b WHERE b.database = a.database AND b.doc_id = a.doc_id
                      AND b.exported_at < a.exported_at AND b.gen > a.gen) AS late
  FROM d a
), w AS (
  SELECT database, doc_id, deleted, raw, row_number() OVER (PARTITION BY database, doc_id
         ORDER BY gen DESC NULLS LAST, rev DESC, seq DESC, deleted DESC, raw DESC) AS rn
  FROM d
), per_doc AS (
  SELECT database, doc_id, sum(copies) AS n_rows, sum(copies - 1) AS n_repeated,
         count(DISTINCT rev) AS n_revs, sum(CASE WHEN late THEN 1 ELSE 0 END) AS n_late
  FROM flagged GROUP BY ALL
)
SELECT p.database, sum(n_rows)::BIGINT AS n_rows, sum(n_repeated)::BIGINT AS n_repeated, count(*)::BIGINT AS n_docs,
       sum(CASE WHEN n_revs > 1 THEN 1 ELSE 0 END)::BIGINT AS n_multi_revision, sum(n_late)::BIGINT AS n_late,
       sum(CASE WHEN w.deleted THEN 1 ELSE 0 END)::BIGINT AS n_deleted,
       sum(CASE WHEN NOT w.deleted AND NOT (CASE WHEN json_valid(w.raw) THEN json_type(w.raw) = 'OBJECT' ELSE false END) THEN 1 ELSE 0 END)::BIGINT AS n_bad_json
FROM per_doc p JOIN w ON p.database = w.database AND p.doc_id = w.doc_id AND w.rn = 1
GROUP BY p.database
"""

# Reference SQL (DuckDB) for read_documents: id and class discriminator of
# every current document, NULL where the text is not a JSON object.
READ_DOCUMENTS_SQL = (
    "WITH cur AS (" + CURRENT_DOCUMENTS_SQL + "), j AS ("
    " SELECT database, doc_id, raw,"
    " CASE WHEN json_valid(raw) THEN json_type(raw) = 'OBJECT' ELSE false END AS is_object FROM cur)"
    " SELECT database, doc_id, is_object,"
    " CASE WHEN is_object AND json_type(raw, '$.\"@class\"') = 'VARCHAR'"
    "      THEN json_extract_string(raw, '$.\"@class\"') END AS class_fqn,"
    " CASE WHEN is_object AND json_type(raw, '$._id') = 'VARCHAR' THEN json_extract_string(raw, '$._id')"
    "      WHEN is_object AND json_type(raw, '$._id') NOT IN ('NULL') THEN CAST(json_extract(raw, '$._id') AS VARCHAR)"
    " END AS body_id FROM j"
)

# Reference SQL (DuckDB) for typed_documents.
TYPED_DOCUMENTS_SQL = (
    "SELECT database, doc_id, class_fqn FROM (" + READ_DOCUMENTS_SQL + ") WHERE length(class_fqn) > 0"
)

# Reference SQL (DuckDB) for folded_documents: A-Z lowered, nothing else changed.
FOLDED_DOCUMENTS_SQL = (
    "SELECT database, doc_id, translate(raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded"
    " FROM (" + CURRENT_DOCUMENTS_SQL + ")"
)
