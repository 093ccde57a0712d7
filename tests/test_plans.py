import tempfile

import pytest
from pyspark.sql import functions as F

from doclayers.operators.ingest import class_rows
from doclayers.plans import outputs
from doclayers.plans.refresh import Refresh
from tests.golden import write_inputs

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture(scope="module")
def refresh(spark):
    folder = tempfile.mkdtemp(prefix="plans-", dir="/tmp")
    write_inputs(spark, folder)
    return Refresh.load(spark, folder)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "stage",
    ["current", "rows", "long", "profiles0", "measured", "layer_rows", "layers", "children", "grandchildren", "child_decoded"],
)
def test_stage_plans_stay_in_the_jvm_without_cartesian_joins(refresh, stage):
    plan = _plan(getattr(refresh, stage))
    for bad in BANNED:
        assert bad not in plan, (stage, bad)


def test_objects_are_measured_without_values_that_no_layer_shows(refresh):
    assert "_vals" not in refresh.geometries.columns
    carried = {r["name"] for r in refresh.measured.select(F.explode("_vals").alias("name", "value")).select("name").distinct().collect()}
    assert "designation" in carried and not carried & {"geometry", "observations"}


def test_row_numbering_is_not_a_single_partition_window(refresh):
    plan = _plan(refresh.layers)
    assert "singlepartition" not in plan.lower()
    # The range shuffle ran when the ranges were written; rows read their range's number back.
    assert "_part:bigint" in plan


def test_relation_graph_has_no_cartesian_join(refresh):
    plan = _plan(outputs.relation_graph(refresh))
    for bad in BANNED:
        assert bad not in plan


def test_declared_columns_are_looked_up_per_class_not_per_document(spark):
    loaded = spark.createDataFrame([("t", "d", "a", "x", '{"j": 2, "k": 1}')], "tenant string, database string, table_name string, doc_id string, raw string")
    classes = spark.createDataFrame([("a", ["_id", "k"])], "table_name string, columns array<string>")
    rows = class_rows(loaded, classes, ["_id", "j", "k"])
    assert [(r["j"], r["k"]) for r in rows.collect()] == [(None, "1")]
    assert "array_contains" not in rows._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
