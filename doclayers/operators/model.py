"""Class model: features, supertypes, inheritance and class-table schemas.

The model is a DAG of classes with multiple supertypes. Attributes flow down
at most ``max_depth`` ancestor levels; the walk is a bounded loop of joins on
a small edge table, with ``distinct`` collapsing diamonds and cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclayers.config import DEFAULT, Settings
from doclayers.functions.text import fold_ascii

ECLASS = "ecore:EClass"


def eclasses(classifiers: DataFrame) -> DataFrame:
    return classifiers.filter(F.col("classifier_type") == ECLASS)


def merged_classes(classifiers: DataFrame) -> DataFrame:
    """Distinct classes over all files: files declaring them, abstract, own features."""
    feats = eclasses(classifiers).select(
        "name", "file_name", "is_abstract", F.explode_outer("features").alias("f")
    )
    return feats.groupBy(F.col("name").alias("class_name")).agg(
        F.count_distinct("file_name").cast("int").alias("n_files"),
        F.bool_or("is_abstract").alias("is_abstract"),
        F.count_distinct(F.lower(F.trim(F.col("f")))).cast("int").alias("n_own_features"),
    )


def features(classifiers: DataFrame) -> DataFrame:
    """(class_name, attribute, feature_kind): own features, trimmed and lower-cased.

    Attributes and references both count; 'attribute' wins when both kinds
    share a cleaned name.
    """
    rows = eclasses(classifiers).select(
        F.col("name").alias("class_name"),
        F.explode(F.arrays_zip("features", "feature_types")).alias("f"),
    )
    kind = F.when(F.col("f.feature_types") == "ecore:EReference", "reference").otherwise("attribute")
    return (
        rows.select(
            "class_name",
            F.lower(F.trim(F.col("f.features"))).alias("attribute"),
            kind.alias("kind"),
        )
        .filter(F.col("attribute").isNotNull() & (F.col("attribute") != ""))
        .groupBy("class_name", "attribute")
        # 'attribute' sorts before 'reference'
        .agg(F.min("kind").alias("feature_kind"))
    )


def supertypes(classifiers: DataFrame) -> DataFrame:
    """(class_name, parent): one row per direct supertype reference.

    A reference is '#//Name' or '<file>#//Name'; the parent is the text after
    the last '#//' whatever file it points to.
    """
    refs = eclasses(classifiers).select(
        F.col("name").alias("class_name"),
        F.explode(F.split(F.trim(F.col("supertypes")), r"\s+")).alias("ref"),
    )
    return (
        refs.filter(F.col("ref").contains("#//"))
        .select("class_name", F.substring_index("ref", "#//", -1).alias("parent"))
        .filter(F.col("parent") != "")
        .distinct()
    )


def ancestors(classes: DataFrame, edges: DataFrame, max_depth: int) -> DataFrame:
    """(class_name, ancestor, depth) for depth 0..max_depth, smallest depth kept.

    One flat chain of ``max_depth`` left joins builds every ancestor path at
    once (each join reads the previous level's result, not a re-derived one);
    the path columns are then unpivoted. Cycles simply stop at the bound.
    """
    paths = classes.select("class_name", F.col("class_name").alias("a0"))
    for d in range(1, max_depth + 1):
        step = edges.select(F.col("class_name").alias(f"a{d - 1}"), F.col("parent").alias(f"a{d}"))
        paths = paths.join(step, f"a{d - 1}", "left")
    levels = F.array(*[F.struct(F.col(f"a{d}").alias("ancestor"), F.lit(d).alias("depth")) for d in range(max_depth + 1)])
    return (
        paths.select("class_name", F.explode(levels).alias("l"))
        .filter(F.col("l.ancestor").isNotNull())
        .groupBy("class_name", F.col("l.ancestor").alias("ancestor"))
        .agg(F.min("l.depth").alias("depth"))
    )


def inherited_attributes(classifiers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(class_name, attribute, depth): owned or inherited within max depth."""
    classes = eclasses(classifiers).select(F.col("name").alias("class_name")).distinct()
    anc = ancestors(classes, supertypes(classifiers), settings.max_inheritance_depth)
    own = features(classifiers).select(F.col("class_name").alias("ancestor"), "attribute")
    return (
        anc.join(own, "ancestor")
        .groupBy("class_name", "attribute")
        .agg(F.min("depth").alias("depth"))
    )


def all_class_attributes(classifiers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(class_name, attributes sorted, n_inherited)."""
    return (
        inherited_attributes(classifiers, settings)
        .groupBy("class_name")
        .agg(
            F.array_sort(F.collect_set("attribute")).alias("attributes"),
            F.sum((F.col("depth") > 0).cast("int")).cast("int").alias("n_inherited"),
        )
    )


def class_columns(classifiers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(table_name, columns): '_id' then the sorted attributes of every class.

    ``table_name`` is the class name with A-Z lowered, the name documents are
    routed by; classes without attributes get just '_id'.
    """
    classes = eclasses(classifiers).select(F.col("name").alias("class_name")).distinct()
    attrs = inherited_attributes(classifiers, settings).filter(F.col("attribute") != "_id")
    per_class = classes.join(attrs, "class_name", "left").groupBy(
        fold_ascii(F.col("class_name")).alias("table_name")
    ).agg(F.array_sort(F.collect_set("attribute")).alias("attributes"))
    return per_class.select(
        "table_name",
        F.concat(F.array(F.lit("_id")), F.col("attributes")).alias("columns"),
        "attributes",
    )


def table_ddl(schema_name, table_name, attributes):
    """'create table if not exists <schema>.<table>( _id text, a text ,b text )'."""
    cols = F.array_join(F.transform(attributes, lambda a: F.concat(a, F.lit(" text "))), ",")
    return F.concat(
        F.lit("create table if not exists "), schema_name, F.lit("."), table_name,
        F.lit("( _id text, "), cols, F.lit(")"),
    )
