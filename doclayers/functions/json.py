"""Column functions that read JSON text without leaving the JVM.

Values of class tables are JSON text or plain strings. These helpers find the
object elements of arrays, turn an object into key/value entries with the
later of two equal keys winning, and decide whether a value is a nested array
of objects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from doclayers.functions.bind import let

ENTRY = "array<struct<key:string,value:string>>"


def dedupe_entries(entries: Column) -> Column:
    """Keep the last entry of each key, in order (JSON objects may repeat keys)."""

    def last_ones(all_of: Column) -> Column:
        return F.filter(
            all_of,
            lambda e, i: ~F.exists(
                F.slice(all_of, i + 2, F.greatest(F.size(all_of), F.lit(1))),
                lambda o: o["key"] == e["key"],
            ),
        )

    # Comparing all keys with each other is left to the few objects that repeat one.
    return let(entries, lambda x: F.when(F.size(F.array_distinct(x["key"])) == F.size(x), x).otherwise(last_ones(x)))


def object_entries(text: Column) -> Column:
    """Entries of a JSON object given as text; NULL when it is not an object.

    Strings come back as themselves, other values as JSON text, JSON null as
    NULL. Repeated keys keep the later value.
    """
    return dedupe_entries(F.map_entries(F.from_json(text, "map<string,string>")))


def opens_with(text: Column, bracket: str) -> Column:
    return F.ltrim(text, F.lit(" \t\n\r")).startswith(bracket)


def is_object(text: Column) -> Column:
    """Whether the whole text is one JSON object, with nothing after it and no single quotes."""
    # As the first of two elements: whatever follows the object adds elements or breaks the array.
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',"end"]')), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(opens_with(text, "{") & (F.size(pair) == 2) & (F.get(pair, 1) == "end"), F.lit(False))


def _looks_like_object(text: Column) -> Column:
    return opens_with(text, "{") & F.from_json(text, "map<string,string>").isNotNull()


def array_elements(value: Column) -> Column:
    """Elements of a JSON array as ``array<struct<position, text, is_object>>``.

    NULL when the value is not a JSON array. Element types come from a typed
    (variant) parse; when that parse fails, for example on keys repeated after
    case folding, an element counts as an object when its text parses as one.
    """
    texts = F.from_json(value, "array<string>")
    typed = F.transform(
        F.from_json(value, "array<variant>"),
        lambda e: F.schema_of_variant(e).startswith("OBJECT"),
    )
    return let(
        typed,
        lambda objects: F.transform(
            texts,
            lambda t, i: F.struct(
                (i + 1).alias("position"),
                t.alias("text"),
                F.coalesce(F.get(objects, i), _looks_like_object(t), F.lit(False)).alias("is_object"),
            ),
        ),
    )


def object_elements(value: Column) -> Column:
    """Object elements of a JSON array: ``array<struct<position, entries>>``.

    Position is the 1-based index among all elements; non-object elements are
    skipped. NULL or an empty array when the value holds no array.
    """
    return F.transform(
        F.filter(array_elements(value), lambda e: e["is_object"]),
        lambda e: F.struct(
            e["position"].alias("position"), object_entries(e["text"]).alias("entries")
        ),
    )


def is_nested_value(value: Column) -> Column:
    """True for a JSON array with at least one element and only objects in it.

    A cheap prefix test keeps the parse off plain scalar values.
    """
    only_objects = let(array_elements(value), lambda elems: (F.size(elems) > 0) & F.forall(elems, lambda e: e["is_object"]))
    return F.when(opens_with(value, "["), F.coalesce(only_objects, F.lit(False))).otherwise(F.lit(False))


def is_nonempty_array(value: Column) -> Column:
    """True for a JSON array with at least one element."""
    return F.coalesce(F.json_array_length(value) > 0, F.lit(False))


def entries_to_map(entries: Column, drop_keys=(), drop_null=True) -> Column:
    """Map of deduplicated entries, leaving out NULL values and the given keys."""
    keep = entries
    if drop_null:
        keep = F.filter(keep, lambda e: e["value"].isNotNull())
    if drop_keys:
        banned = F.array(*[F.lit(k) for k in drop_keys])
        keep = F.filter(keep, lambda e: ~F.array_contains(banned, e["key"]))
    return F.map_from_entries(keep)
