from pyspark.sql import functions as F

from doclayers.functions import wkt
from doclayers.operators import geometry


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_measured_geometries_are_parsed_once(spark):
    # Made-up and partly broken geometries for the test.
    texts = ["LINESTRING (0 0, 3 4)", "POINT EMPTY", "POINT (1", None, "POINT (1 2)"]
    rows = spark.createDataFrame([("t", "a", str(i), g) for i, g in enumerate(texts)], "tenant string, table_name string, _id string, geometry string")
    measured = geometry.measured_geometries(rows)
    assert {r["_id"]: (r["length"], r["kind"]) for r in measured.collect()} == {"0": (5.0, "linestring"), "4": (0.0, "point")}
    once = _plan(rows.select(wkt.parse_wkt(F.col("geometry")).alias("g"))).count("^(point|")
    assert _plan(measured).count("^(point|") == once
