"""Reports on the golden tenant; expected rows are worked out by hand."""

import tempfile
from datetime import datetime

import pytest

from doclayers.plans import nightly
from doclayers.plans import queries as q
from tests.golden import doc, write_inputs


@pytest.fixture(scope="module")
def base(spark):
    folder = tempfile.mkdtemp(prefix="golden-", dir="/tmp")
    write_inputs(spark, folder)
    return folder


def test_layer_extent_covers_the_displayed_shapes(spark, base):
    got = {r["view_name"]: tuple(r)[2:] for r in q.layer_extent(spark, base).collect()}
    assert got["v_desordre_p"] == (2154, 2.0, 2.0, 7.0, 8.0, 2)
    assert got["v_desordre_m"] == (2154, 0.0, 0.0, 10.0, 10.0, 2)
    assert got["v_desordre_l"] == (2154, 0.0, 0.0, 4.0, 10.0, 3)


def test_undecoded_values(spark, base):
    got = sorted(tuple(r)[1:] for r in q.undecoded_values(spark, base).collect())
    assert got == [
        ("desordre", 0, "categorieid", "refcategorie", "2", "no_abbreviation", 1),
        ("v_desordreobservations", 1, "urgenceid", "refurgence", "9", "no_code", 1),
    ]


def test_defects_show_their_latest_observation(spark, base):
    got = {r["_id"]: tuple(r)[5:] for r in q.defect_urgency_map(spark, base).collect()}
    assert set(got) == {"d1", "d2", "d3", "d4", "d5", "d6", "d9"}
    assert got["d1"] == ("2", "2024-02-01", None, 2)
    assert got["d2"] == (None, None, None, 0)


def test_section_conditions(spark, tmp_path):
    write_inputs(spark, str(tmp_path))
    urgent, calm = ({"id": k, "date": d, "urgenceId": "RefUrgence:1"} for k, d in (("o8", "2025-03-01"), ("o9", None)))
    more = [
        doc("e1", "Desordre", linearId="t2", observations=[urgent, {"id": "o7", "date": "2024-01-01"}]),
        doc("e2", "Desordre", linearId="t2", observations=[calm]),
        doc("t3", "TronconDigue", digueId="nowhere", designation="T3"),
    ]
    rows = [(f"more{i}", "demo_db", "1-a", 900 + i, False, datetime(2026, 5, 1), raw) for i, raw in enumerate(more)]
    couch = spark.read.parquet(f"{tmp_path}/couch_docs.parquet")
    spark.createDataFrame(rows, couch.schema).write.mode("append").parquet(f"{tmp_path}/couch_docs.parquet")
    got = {r["section_id"]: tuple(r)[2:] for r in q.section_condition_report(spark, str(tmp_path)).collect()}
    assert got == {
        "t1": ("t1", None, "se1", 1.0, 8, 7, {}, "2024-02-01"),  # one of them has a geometry that can't be read
        "t2": ("t2", None, None, 1.0, 3, 1, {"Haute": 2}, "2025-03-01"),
        "more2": ("t3", None, None, None, 0, 0, {}, None),
    }


def test_observations_are_published_as_one_table(spark, base):
    rows = nightly.publish_observations(spark, base, tempfile.mkdtemp(prefix="refresh-", dir="/tmp"))
    got = sorted((r["gid"], r["_id"], r["position"], r["id"], r["urgence"], r["valid"]) for r in rows.collect())
    assert got == [("1", "d1", 1, "o1", "Haute", "true"), ("2", "d1", 2, "o2", None, None), ("3", "d7", 1, "o3", None, None)]
    assert spark.table("doclayers.observations").count() == 3


def test_table_columns_match_the_published_tables(spark, base):
    rows = nightly.write_table_columns(spark, base, tempfile.mkdtemp(prefix="refresh-", dir="/tmp")).collect()
    got = {r["table_name"]: [c["name"] for c in r["columns"]] for r in rows}
    assert got["vanished"] == ["_id"] and got["desordre"][0] == "_id" and "commentaire" in got["desordre"]
    assert {r["run_time"] for r in rows} == {"2026-10-01 02:00"}
    for table, columns in got.items():
        assert spark.table(f"digue_demo_obj.{table}").columns == columns


def test_outdated_views_are_dropped(spark, base):
    spark.sql("CREATE DATABASE IF NOT EXISTS digue_demo_obj")
    spark.sql("CREATE OR REPLACE VIEW digue_demo_obj.v_desordrelit_l AS SELECT 1 AS gid1")
    rows = nightly.drop_outdated_views(spark, base, tempfile.mkdtemp(prefix="refresh-", dir="/tmp")).collect()
    assert [tuple(r) for r in rows] == [("demo", "v_desordrelit_l")]
    assert not spark.catalog.tableExists("digue_demo_obj.v_desordrelit_l")
    assert spark.catalog.tableExists("digue_demo_obj.v_desordre_l")
