from doclayers.operators import nested, profile


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_columns_that_hold_arrays_are_read_for_nested_values(spark, monkeypatch):
    # Made-up class rows for the test.
    values = [("t", "a", "1", "x", ' [{"k": 1}]', "[1]", None), ("t", "a", "2", "y", None, "[]", None), ("t", "b", "3", "[{}]", None, None, None)]
    rows = spark.createDataFrame(values, "tenant string, table_name string, _id string, s string, n string, m string, e string")
    declared = spark.createDataFrame([("t", "a", c) for c in ("_id", "s", "n", "m", "e")], "tenant string, table_name string, column_name string")
    read = []
    monkeypatch.setattr(profile, "long_rows", lambda rows, names, f=profile.long_rows: read.append(set(names)) or f(rows, names))
    found = profile.table_profiles(rows, ["_id", "e", "m", "n", "s"], declared)
    assert {r["column_name"]: (r["n_values"], r["role"]) for r in found.collect()} == {
        "_id": (2, "scalar"), "s": (2, "scalar"), "n": (1, "nested"), "m": (2, "scalar"), "e": (0, "empty"),
    }
    assert read == [{"m", "n"}]
    assert profile.nested_columns(found) == ["n"]
    without = profile.table_profiles(rows.select("tenant", "table_name", "_id", "s"), ["_id", "s"], declared)
    assert {r["column_name"]: r["role"] for r in without.collect()}["s"] == "scalar"


def test_columns_are_counted_a_few_at_a_time(spark, monkeypatch):
    # Made-up class rows for the test.
    rows = spark.createDataFrame([("t", "a", "1", "x", None, " [{}]"), ("t", "a", "2", "", None, None)], "tenant string, table_name string, _id string, b string, c string, d string")
    tables = spark.createDataFrame([("t", "a")], "tenant string, table_name string")
    classes = spark.createDataFrame([("a", ["_id", "b", "c", "d"]), ("z", ["_id"])], "table_name string, columns array<string>")
    declared = profile.declared_columns(classes, tables)
    monkeypatch.setattr(profile, "COLUMNS_AT_ONCE", 3)
    found = profile.table_profiles(rows, ["_id", "b", "c", "d"], declared)
    assert {r["column_name"]: (r["n_values"], r["role"]) for r in found.collect()} == {"_id": (2, "scalar"), "b": (2, "scalar"), "c": (0, "empty"), "d": (1, "nested")}


def test_nested_members_are_picked_without_a_map_of_every_element(spark):
    # Made-up child elements for the test.
    entries = [{"key": "id", "value": "o1"}, {"key": "photos", "value": '[{"id": "p1"}, 2, {"id": "p2"}]'}]
    schema = "tenant string, table_name string, view_name string, _id string, position int, entries array<struct<key: string, value: string>>"
    elements = spark.createDataFrame([("t", "a", "v_a", "1", 1, entries), ("t", "a", "v_a", "2", 1, entries[:1])], schema)
    profiles = spark.createDataFrame([("t", "v_a", "photos", "nested")], "tenant string, object_name string, column_name string, role string")
    found = nested.grandchild_elements(elements, profiles)
    assert sorted((r["parent_doc"], r["parent_id"], r["position"], r["entries"][0]["value"]) for r in found.collect()) == [("1", "o1", 1, "p1"), ("1", "o1", 3, "p2")]
    assert "map_from_entries" not in _plan(found)
