import tempfile

import pytest
from pyspark.sql import functions as F

from doclayers.plans import queries as q
from doclayers.plans.refresh import Refresh
from tests.golden import write_inputs


@pytest.fixture(scope="module")
def base(spark):
    folder = tempfile.mkdtemp(prefix="golden-", dir="/tmp")
    write_inputs(spark, folder)
    return folder


def norm(items):
    return sorted(items, key=lambda t: tuple("" if v is None else str(v) for v in t))


def rows(df, *cols):
    return norm(tuple(r[c] for c in cols) for r in df.collect())


def test_current_documents_drop_tombstones_and_copies(spark, base):
    cur = q.current_documents(spark, base)
    ids = [r["doc_id"] for r in cur.collect()]
    assert "gone" not in ids
    assert len(ids) == len(set(ids))
    assert cur.filter(F.col("doc_id") == "se1").first()["rev"] == "2-b"


def test_document_status(spark, base):
    got = {(r["table_name"], r["status"]): r["n_docs"] for r in q.document_status_counts(spark, base).collect()}
    assert got[(None, "bad_json")] == 1
    assert got[(None, "untyped")] == 2
    assert got[("refurgence", "skipped")] == 1
    assert got[("sub.thing", "skipped")] == 1
    assert got[("unknown", "unknown_class")] == 1
    assert got[("desordre", "loaded")] == 10


def test_rejected_documents(spark, base):
    got = rows(q.rejected_documents(spark, base), "table_name", "reason")
    assert got == norm([(None, "bad_json"), ("unknown", "unknown_class"), ("desordre", "bad_geometry")])


def test_model_inheritance(spark, base):
    attrs = {r["class_name"]: r["attributes"] for r in q.all_class_attributes(spark, base).collect()}
    assert attrs["Desordre"] == sorted(
        ["author", "categorieid", "commentaire", "designation", "geometry", "linearid", "observations",
         "positiondebut", "positionfin", "valid"]
    )
    # five ancestor levels at most
    assert attrs["C0"] == ["f0", "f1", "f2", "f3", "f4", "f5"]
    assert "SystemeEndiguement" in attrs
    schemas = {r["table_name"]: r for r in q.class_table_schemas(spark, base).collect()}
    assert schemas["desordre"]["columns"][0] == "_id"
    assert schemas["systemeendiguement"]["ddl"] == (
        "create table if not exists digue_demo_obj.systemeendiguement( _id text, "
        "author text ,designation text ,valid text )"
    )


def test_ingest_folds_and_drops_undeclared(spark, base):
    long = q.ingest_class_tables(spark, base).filter(F.col("_id") == "d1")
    vals = {r["column_name"]: r["value"] for r in long.collect()}
    assert vals["designation"] == "Érosion a"
    assert vals["categorieid"] == "refcategorie:1"
    assert vals["valid"] == "true"
    assert "undeclared" not in vals and "_rev" not in vals


def test_layers(spark, base):
    lay = q.build_geometry_layers(spark, base).filter(F.col("view_name").startswith("v_desordre_"))
    got = {r["_id"]: r for r in lay.collect()}
    assert set(got) == {"d1", "d2", "d3", "d4", "d5", "d6", "d9"}
    assert {k: got[k]["view_name"][-1] for k in got} == {
        "d1": "l", "d2": "l", "d3": "p", "d4": "p", "d5": "m", "d6": "m", "d9": "l"
    }
    assert got["d1"]["designation"] == "se1 Érosion a"
    assert got["d2"]["designation"] == "demo b"
    assert got["d4"]["designation"] is None
    assert got["d1"]["attributes"] == {"categorie": "ERO:Erosion", "linearid": "t1"}
    assert got["d2"]["attributes"] == {"linearid": "t2"}

    def pt(g):
        return [[[(v["x"], v["y"]) for v in ring] for ring in part] for part in g]

    assert pt(got["d2"]["geom"]) == [[[(1.0, 1.0), (4.0, 5.0)]]]
    assert pt(got["d3"]["geom"]) == [[[(2.0, 2.0)]]]
    assert pt(got["d4"]["geom"]) == [[[(7.0, 8.0)]]]
    assert len(got["d6"]["geom"]) == 1
    ids = sorted((r["view_name"], r["gid1"]) for r in lay.collect())
    for v in {"v_desordre_p", "v_desordre_l", "v_desordre_m"}:
        assert [g for vv, g in ids if vv == v] == list(range(1, 1 + sum(1 for vv, _ in ids if vv == v)))


def test_layers_of_tables_without_coded_columns_keep_their_attributes(spark, base):
    lay = q.line_layer(spark, base).filter("view_name = 'v_troncondigue_l'")
    assert {r["_id"]: r["attributes"] for r in lay.collect()} == {"t1": {"digueid": "dg1"}, "t2": {"digueid": "dg2"}}


def test_objects_carry_only_the_values_they_have(spark, base):
    carried = Refresh.load(spark, base).measured.select(F.explode("_vals").alias("name", "value"))
    assert carried.filter("value IS NULL").isEmpty() and not carried.isEmpty()


def test_measures(spark, base):
    lengths = {r["_id"]: r["length"] for r in q.geometry_lengths(spark, base).collect()}
    areas = {r["_id"]: r["area"] for r in q.geometry_areas(spark, base).collect()}
    assert lengths["d1"] == pytest.approx(11.0)
    assert lengths["d9"] == pytest.approx(5.0)
    assert areas["d5"] == pytest.approx(96.0)
    assert areas["d6"] == pytest.approx(6.0)
    assert "x7" not in lengths


def test_orphans(spark, base):
    assert rows(q.orphan_objects(spark, base), "_id", "reason") == [("d7", "no_section")]


def test_children_and_grandchildren(spark, base):
    ch = q.child_rows(spark, base).filter(F.col("view_name") == "v_desordreobservations")
    got = rows(ch, "gid", "_id", "position")
    assert got == [("1", "d1", 1), ("2", "d1", 2), ("3", "d7", 1)]
    o1 = ch.filter(F.col("gid") == "1").first()["element"]
    assert o1["valid"] == "true" and o1["id"] == "o1"
    gc = q.grandchild_rows(spark, base).filter(F.col("view_name") == "v_desordreobservationsphotos")
    g = sorted((r["gid"], r["parent_id"], r["position"], r["element"].get("chemin"), "valid" in r["element"]) for r in gc.collect())
    assert g == [(1, "o1", 1, "img/a.jpg", False), (2, "o1", 2, "img/b.jpg", False)]


def test_child_decoding(spark, base):
    b = rows(q.child_lookup_bindings(spark, base), "view_name", "key", "ref_table")
    assert b == [("v_desordreobservations", "urgenceid", "refurgence")]
    dec = rows(q.decoded_child_lookups(spark, base), "gid", "code", "label")
    assert dec == [("1", "1", "Haute"), ("2", "9", None)]
    disp = rows(q.observation_display_labels(spark, base), "gid", "display")
    assert disp == [("1", "2024-01-05 : Haute"), ("2", None)]


def test_relation_graph(spark, base):
    names = sorted(r["name"] for r in q.relation_graph(spark, base).collect())
    assert names == sorted([
        "r1-v_desordre_l-v_desordreobservations",
        "r1-v_desordre_p-v_desordreobservations",
        "r1-v_desordre_m-v_desordreobservations",
        "r2-v_desordreobservations-v_desordreobservationsphotos",
    ])


def test_refresh_plan_and_drift(spark, base):
    plan = {(r["tenant"], r["table_name"]): (r["existed"], r["loaded_rows"]) for r in q.full_refresh_plan(spark, base).collect()}
    assert plan[("demo", "vanished")] == (True, 0)
    assert plan[("demo", "desordre")] == (True, 10)
    assert plan[("demo", "digue")] == (False, 2)
    drift = rows(q.schema_drift(spark, base).filter(F.col("table_name") == "desordre"), "column_name", "change")
    assert ("oldcol", "extra") in drift and ("geometry", "missing") in drift
    new = rows(q.new_classes(spark, base), "table_name")
    assert ("desordre",) not in new and ("digue",) in new


def test_profiles(spark, base):
    prof = {(r["object_name"], r["column_name"]): r["role"] for r in q.column_profiles(spark, base).collect()}
    assert prof[("desordre", "observations")] == "nested"
    assert prof[("desordre", "commentaire")] == "empty"
    assert prof[("desordre", "designation")] == "scalar"
    assert prof[("v_desordreobservations", "photos")] == "nested"


def test_nightly_refresh_twice(spark, base):
    from doclayers.plans.nightly import nightly_refresh

    out = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    first = sorted(tuple(r) for r in nightly_refresh(spark, base, out).collect())
    second = sorted(tuple(r) for r in nightly_refresh(spark, base, out).collect())
    assert first == second
    got = {(t, o): (k, n) for t, o, k, n in first}
    assert got[("demo", "v_desordre_l")] == ("layer", 3)
    assert got[("demo", "vanished")] == ("table", 0)
    assert got[("demo", "v_desordreobservationsphotos")] == ("grandchild", 2)
    assert spark.table("digue_demo_obj.v_desordre_m").count() == 2
    assert spark.table("digue_demo_obj.vanished").count() == 0
    assert spark.table("digue_demo_obj.desordre").count() == got[("demo", "desordre")][1]


def test_relations_can_be_followed_in_published_views(spark, base):
    from doclayers.plans.nightly import nightly_refresh

    nightly_refresh(spark, base, tempfile.mkdtemp(prefix="refresh-", dir="/tmp"))
    layer = spark.table("digue_demo_obj.v_desordre_l").select("_id").distinct()
    child = spark.table("digue_demo_obj.v_desordreobservations")
    photos = spark.table("digue_demo_obj.v_desordreobservationsphotos")
    assert "urgenceid" not in child.columns
    assert {r["urgence"] for r in child.collect()} == {"Haute", None}
    met = layer.join(child, "_id").join(photos, child["id"] == photos["idv_desordreobservations"])
    assert met.count() == 2


def test_a_stopped_run_leaves_the_last_one_readable(spark, base, monkeypatch):
    from doclayers.plans import nightly

    out = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    nightly.nightly_refresh(spark, base, out)
    before = rows(spark.table("digue_demo_obj.v_desordre_l"), "gid1", "_id", "designation")

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(nightly, "write_children", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        nightly.nightly_refresh(spark, base, out)
    assert rows(spark.table("digue_demo_obj.v_desordre_l"), "gid1", "_id", "designation") == before


def test_observation_urgency_counts(spark, base):
    got = rows(q.observation_urgency_counts(spark, base), "table_name", "urgence", "n_observations", "n_with_photos")
    assert got == norm([("desordre", "Haute", 1, 1), ("desordre", None, 2, 0)])


def test_layer_measures_by_system(spark, base):
    got = {
        (r["system_id"], r["kind"]): (r["system_designation"], r["n_objects"], r["total_length"], r["total_area"])
        for r in q.layer_measures_by_system(spark, base).filter(F.col("tenant") == "demo").collect()
    }
    assert got[("se1", "linestring")][:2] == ("se1", 2)
    assert got[("se1", "linestring")][2] == pytest.approx(16.0)
    assert got[("se1", "point")][1] == 2
    assert got[("se1", "multipolygon")][1] == 2 and got[("se1", "multipolygon")][3] == pytest.approx(102.0)
    assert got[("se2", "linestring")][0] is None
    assert got[("se2", "linestring")][2] == pytest.approx(5.0)


def test_section_object_counts(spark, base):
    got = {
        (r["linearid"], r["kind"]): (r["n_objects"], r["total_length"], r["total_area"])
        for r in q.section_object_counts(spark, base).collect()
    }
    assert got[("t1", "linestring")][0] == 2 and got[("t1", "linestring")][1] == pytest.approx(16.0)
    assert got[("t1", "point")][0] == 2
    assert got[("t1", "multipolygon")][2] == pytest.approx(102.0)
    assert got[("t2", "linestring")][1] == pytest.approx(2 * 50 ** 0.5)
    assert got[("t9", "linestring")] == (1, pytest.approx(1.0), 0.0)


def test_published_geometries_read_back(spark, base):
    from doclayers.plans.nightly import build_and_publish_layers
    from tests.test_wkb import read

    built = build_and_publish_layers(spark, base, tempfile.mkdtemp(prefix="refresh-", dir="/tmp"))
    wanted = {(r["view_name"], r["gid1"]): [[[(v["x"], v["y"]) for v in ring] for ring in part] for part in r["geom"]] for r in built.collect()}
    assert len(wanted) > 7
    for view in {v for v, _ in wanted}:
        published = {r["gid1"]: read(bytes(r["geom"]))[1] for r in spark.table(f"digue_demo_obj.{view}").collect()}
        assert published == {gid: geom for (v, gid), geom in wanted.items() if v == view}


def test_exported_layers_have_real_columns_and_a_coordinate_system(spark, base):
    import json

    import pyarrow.parquet as pq
    from pyarrow import fs

    from doclayers.plans import nightly
    from tests.test_wkb import read

    rows = nightly.export_layers(spark, base, tempfile.mkdtemp(prefix="gis-", dir="/tmp"))
    got = {(r["view_name"], r["gid1"], r["_id"]): (r["srid"], read(bytes(r["geom_wkb"]))) for r in rows.collect()}
    built = {(r["view_name"], r["gid1"], r["_id"]): [[[(v["x"], v["y"]) for v in ring] for ring in p] for p in r["geom"]] for r in q.build_geometry_layers(spark, base).collect()}
    assert {k: g for k, (_, (_, g)) in got.items()} == built
    assert {(k[0][-1], srid, kind) for k, (srid, (kind, _)) in got.items()} == {("p", 2154, 1), ("l", 2154, 5), ("m", 2154, 6)}
    file = next(f for f in rows.inputFiles() if "view_name=v_desordre_l" in f)
    system, path = fs.FileSystem.from_uri(file.replace("file:/", "file:///", 1) if not file.startswith("file:///") else file)
    table = pq.ParquetFile(path, filesystem=system)
    assert table.schema_arrow.names == ["gid1", "_id", "designation", "categorie", "linearid", "geom"]
    geo = json.loads(table.metadata.metadata[b"geo"])["columns"]["geom"]
    assert geo["geometry_types"] == ["MultiLineString"] and geo["crs"]["id"] == {"authority": "EPSG", "code": 2154}
    assert {r["_id"]: (r["designation"], r["categorie"]) for r in pq.read_table(path.rpartition("/")[0], partitioning=None).to_pylist()} == {
        "d1": ("se1 Érosion a", "ERO:Erosion"), "d2": ("demo b", None), "d9": ("se1 i", None)
    }


def test_chosen_databases_are_refreshed_alone_and_join_the_registry(spark, base):
    from doclayers.plans import nightly
    from doclayers.sources import sinks

    out = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    before = rows(nightly.nightly_refresh(spark, base, out), "tenant", "object_name", "kind", "row_count")
    reads = sinks._datasets_of(spark, sinks.current_view("digue_demo_obj"))
    chosen = nightly.refresh_selected_databases(spark, base, [("demo_db", "copy"), ("demo_db", "copy"), ("quiet_db", "quiet")], out)
    got = rows(chosen, "database", "object_name", "kind", "row_count")
    assert got == norm([("demo_db", *r[1:]) for r in before if r[0] == "demo" and r[1] != "vanished"])
    assert sinks._datasets_of(spark, sinks.current_view("digue_demo_obj")) == reads
    assert spark.table("digue_copy_obj.v_desordre_l").count() == spark.table("digue_demo_obj.v_desordre_l").count() == 3
    after = rows(nightly.nightly_refresh(spark, base, out), "tenant", "object_name", "kind", "row_count")
    assert {t for t, *_ in after} == {"demo", "copy"}
    assert [r for r in after if r[0] == "demo"] == before


def test_pairs_registered_by_two_runs_at_once_count_once(spark, base):
    from concurrent.futures import ThreadPoolExecutor

    from doclayers.plans import nightly

    out = tempfile.mkdtemp(prefix="registry-", dir="/tmp")
    given = spark.read.parquet(f"{base}/tenant_registry.parquet")
    with ThreadPoolExecutor(2) as pool:
        found = list(pool.map(lambda _: rows(nightly.register_tenant_pairs(spark, base, [("x", "x"), ("demo_db", "demo")], out), "database", "tenant", "is_new"), range(2)))
    assert found[0] == found[1] == [("demo_db", "demo", False), ("quiet_db", "quiet", False), ("x", "x", True)]
    assert rows(nightly.registry(given, out), "database", "tenant") == [("demo_db", "demo"), ("quiet_db", "quiet"), ("x", "x")]


def test_replaced_datasets_leave_the_catalog_after_a_while(spark, base):
    from pathlib import Path
    from urllib.parse import urlparse

    from doclayers.plans import nightly
    from doclayers.sources import sinks

    out = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    nightly.build_and_publish_children(spark, base, out)
    old = sinks._datasets_of(spark, sinks.current_view("digue_demo_obj"))["children"]
    nightly.build_and_publish_children(spark, base, out)
    assert not sinks.retire_replaced_datasets(spark)
    assert spark.catalog.tableExists(old)
    retired = sinks.retire_replaced_datasets(spark, waiting_seconds=0)
    assert retired and not spark.catalog.tableExists(old)
    assert all(Path(urlparse(folder).path).is_dir() for folder in retired)
    assert spark.table("digue_demo_obj.v_desordreobservations").count() == 3


def test_related_records_follow_the_relations(spark, base):
    got = q.related_records(spark, base).where("tenant = 'demo'").collect()
    assert all(r["record"] is None and r["gid"] is None for r in got if r["depth"] == 0)
    assert {r["_id"] for r in got if r["depth"] == 0} >= {"d1", "d2", "d3", "t1", "t2"}
    below = {(r["layer"], r["_id"], r["depth"], r["view_name"], r["parent_gid"], r["gid"]): r["record"] for r in got if r["depth"]}
    child, photos = "v_desordreobservations", "v_desordreobservationsphotos"
    assert {k[1:] for k in below} == {
        ("d1", 1, child, None, "1"), ("d1", 1, child, None, "2"), ("d1", 2, photos, "1", "1"), ("d1", 2, photos, "1", "2")
    }
    first = below["v_desordre_l", "d1", 1, child, None, "1"]
    assert first["urgence"] == "Haute" and first["id"] == "o1" and "urgenceid" not in first and "_id" not in first
    assert below["v_desordre_l", "d1", 2, photos, "1", "2"] == {"id": "p2", "chemin": "img/b.jpg"}


def test_nested_elements_and_their_keys_are_derived_once(spark, base):
    r = Refresh.load(spark, base)
    # Stored stages are read from files of their own, not from the elements they come from.
    source = set(r.elements.inputFiles())
    for derived in (r.profiles1, r.gelements, r.keys0, r.child_bindings):
        assert not source & set(derived.inputFiles())
