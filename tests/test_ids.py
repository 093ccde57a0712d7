from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from doclayers.operators.ids import dense_number
from doclayers.sources.sinks import write_dataset


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 50), st.integers(0, 3)), min_size=1, max_size=120),
    st.integers(1, 7),
)
def test_dense_numbers_follow_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, k int, p int")
    out = dense_number(df, ["g"], [F.col("k"), F.col("p")], "n", num_partitions=parts).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["g"], []).append((r["n"], r["k"], r["p"]))
    for g, items in by_group.items():
        items.sort()
        assert [n for n, _, _ in items] == list(range(1, len(items) + 1))
        keys = [(k, p) for _, k, p in items]
        assert keys == sorted(keys)


def test_many_rows_with_payload_are_numbered_without_gaps(spark, tmp_path):
    rows = spark.range(200_000).select(
        (F.col("id") % 3).alias("g"), F.xxhash64("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("payload")
    )
    dense_number(rows, ["g"], [F.col("k")], "n", num_partitions=16).write.parquet(f"{tmp_path}/numbered")
    numbered = spark.read.parquet(f"{tmp_path}/numbered")
    stats = numbered.groupBy("g").agg(F.count("*"), F.count_distinct("n"), F.min("n"), F.max("n"), F.count_distinct("payload")).collect()
    assert sum(r[1] for r in stats) == 200_000
    assert all(r[1] == r[2] == r[4] == r[5] and r[3] == 1 for r in stats)


def test_numbered_rows_stay_where_they_are(spark, tmp_path, capsys):
    rows = spark.range(1000).select((F.col("id") % 3).alias("g"), "id")
    numbered = dense_number(rows, ["g"], [F.col("id")], "n", num_partitions=4)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        capsys.readouterr()
        numbered.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    written = write_dataset(numbered, f"{tmp_path}/rows", ("g",), ("n",), dealt=True)
    assert {(r["g"], r["n"]) for r in written.collect()} == {(i % 3, i // 3 + 1) for i in range(1000)}
    # Four ranges and three groups: at most six pieces.
    assert len(written.inputFiles()) <= 6
