"""Ecore class-model files read with Spark's XML support."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One EPackage per file: its eClassifiers children with the XML attributes we
# use, read by name (Spark prefixes attributes with '_').
_PACKAGE_SCHEMA = (
    "eClassifiers array<struct<"
    "`_xsi:type`:string, _name:string, _abstract:string, _eSuperTypes:string, "
    "eStructuralFeatures:array<struct<`_xsi:type`:string, _name:string>>>>"
)


def read_classifiers(model_files: DataFrame) -> DataFrame:
    """One row per eClassifiers element of every model file.

    Columns: file_name, name, classifier_type, is_abstract, supertypes,
    features (names as written, in document order) and feature_types.
    """
    parsed = model_files.select(
        "file_name", F.from_xml(F.col("xml"), _PACKAGE_SCHEMA).alias("pkg")
    )
    c = F.col("c")
    feats = F.coalesce(c["eStructuralFeatures"], F.array().cast(
        "array<struct<`_xsi:type`:string, _name:string>>"))
    return parsed.select("file_name", F.explode(F.col("pkg.eClassifiers")).alias("c")).select(
        "file_name",
        c["_name"].alias("name"),
        c.getField("_xsi:type").alias("classifier_type"),
        F.coalesce(c["_abstract"] == "true", F.lit(False)).alias("is_abstract"),
        c["_eSuperTypes"].alias("supertypes"),
        F.transform(feats, lambda f: f["_name"]).alias("features"),
        F.transform(feats, lambda f: f.getField("_xsi:type")).alias("feature_types"),
    )
