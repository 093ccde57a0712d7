from pyspark.sql import functions as F

from doclayers.functions.json import dedupe_entries, entries_to_map, is_nested_value, is_object, object_elements


def test_object_elements_positions_and_last_key_wins(spark):
    # Made-up element arrays for the test.
    rows = [
        ('[{"k":"1","k":"2"},"s",{"z":null,"n":1.5},3]',),
        ('{"a":1}',),
        ("[]",),
        ("text with [{ brace",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "v string")
    out = df.select(
        "v",
        F.transform(object_elements(F.col("v")), lambda e: F.struct(e["position"].alias("p"), entries_to_map(e["entries"]).alias("m"))).alias("o"),
    ).collect()
    first = out[0]["o"]
    assert [e["p"] for e in first] == [1, 3]
    assert first[0]["m"] == {"k": "2"}
    assert first[1]["m"] == {"n": "1.5"}
    assert not out[1]["o"] and not out[2]["o"] and not out[3]["o"]


def test_is_nested_value(spark):
    rows = [
        ('[{"a":1}]', True),
        ("[]", False),
        ('{"a":1}', False),
        ('[{"a":1}, "x"]', False),
        ("visite {voir fiche}", False),
        ("[{ not json", False),
        (None, False),
    ]
    df = spark.createDataFrame(rows, "v string, want boolean")
    for r in df.select("want", is_nested_value(F.col("v")).alias("got")).collect():
        assert r["got"] == r["want"]


def test_nested_value_after_other_white_space(spark):
    df = spark.createDataFrame([('\n\t[{"a":1}]',)], "v string")
    assert df.select(is_nested_value(F.col("v"))).first()[0]


def test_is_object_takes_the_whole_text(spark):
    # Made-up texts, most of them damaged on purpose.
    texts = {
        '{"a":{"b":[1]},"a":2}': True,
        ' \n{}\t': True,
        '{"a":1} junk': False,
        '{"a":1}}': False,
        '{"a":1},{"b":2}': False,
        '{"a":1},"k":2': False,
        '{"a":1},"end"': False,
        '{"a":1},': False,
        "{'a':1}": False,
        '{"a":': False,
        '{"a":1': False,
        "[1]": False,
        "7": False,
        "": False,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in df.select("t", is_object(F.col("t"))).collect()} == texts


def test_documents_are_parsed_once_per_object(spark):
    """Parsing stands once in the expression, not again for every key of an object."""
    plan = spark.range(1).select(F.lit('{"a":1}').alias("t")).select(dedupe_entries(F.map_entries(F.from_json("t", "map<string,string>"))))
    assert plan._jdf.queryExecution().analyzed().toString().count("from_json") == 1
