"""Documents whose names or shapes can't be published; all made up for the tests."""

from datetime import datetime

import pytest

from doclayers.plans import nightly
from doclayers.plans import queries as q
from tests.golden import doc, write_inputs


@pytest.fixture
def base(spark, tmp_path):
    """The golden tenant; call it with more documents by id and more lookup mappings."""

    def write(documents, mappings=()):
        folder = str(tmp_path)
        write_inputs(spark, folder)
        couch = spark.read.parquet(f"{folder}/couch_docs.parquet").schema
        rows = [(k, "demo_db", "1-a", 900 + i, False, datetime(2026, 5, 1), raw) for i, (k, raw) in enumerate(documents.items())]
        spark.createDataFrame(rows, couch).write.mode("append").parquet(f"{folder}/couch_docs.parquet")
        if mappings:
            known = spark.read.parquet(f"{folder}/lookup_mapping.parquet").schema
            spark.createDataFrame(mappings, known).write.mode("append").parquet(f"{folder}/lookup_mapping.parquet")
        return folder

    return write


def test_only_strings_are_bad_geometries(spark, base):
    shapes = {"g1": 12, "g2": {"type": "Point"}, "g3": [1, 2], "g4": "12", "g5": '{"type": "Point"}', "g6": "point empty", "g7": True}
    folder = base({k: doc(k, "Desordre", linearId="t1", geometry=g) for k, g in shapes.items()})
    bad = {r["doc_id"] for r in q.rejected_documents(spark, folder).collect() if r["reason"] == "bad_geometry"}
    assert bad == {"x7", "g4", "g5"}


def test_colliding_names_stop_every_publishing_job(spark, base, tmp_path):
    observation = {"id": "o", "gid": "1", "urgenceId": "RefUrgence:1", "urgenceXy": "RefUrgence:1"}
    folder = base({"e1": doc("e1", "Desordre", linearId="t1", observations=[observation])}, [("AbstractObservation", "urgenceXy", "refurgence")])
    found = {tuple(r)[1:] for r in q.view_name_conflicts(spark, folder).collect()}
    assert found == {("v_desordreobservations", "urgence", "decoded_column"), ("v_desordreobservations", "gid", "reserved_key")}
    for job in (nightly.build_and_publish_layers, nightly.build_and_publish_children):
        with pytest.raises(RuntimeError, match="would collide"):
            job(spark, folder, str(tmp_path / "out"))
