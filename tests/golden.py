"""A small tenant written as input tables: class model, lookups, registry and
documents of every kind the refresh meets. All names and values are made up
for the tests."""

from __future__ import annotations

import json
from datetime import datetime

P = "org.demo.obj.model."  # a 19-character package prefix

CORE = """<?xml version="1.0" encoding="UTF-8"?>
<ecore:EPackage xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance" xmlns:ecore="http://www.eclipse.org/emf/2002/Ecore" name="core">
  <eClassifiers xsi:type="ecore:EEnum" name="Mode"/>
  <eClassifiers xsi:type="ecore:EClass" name="Base" abstract="true">
    <eStructuralFeatures xsi:type="ecore:EAttribute" name="designation"/>
    <eStructuralFeatures xsi:type="ecore:EAttribute" name="author"/>
    <eStructuralFeatures xsi:type="ecore:EAttribute" name="valid"/>
  </eClassifiers>
  <eClassifiers xsi:type="ecore:EClass" name="Positionable" abstract="true" eSuperTypes="#//Base">
    <eStructuralFeatures xsi:type="ecore:EAttribute" name="geometry"/>
    <eStructuralFeatures xsi:type="ecore:EAttribute" name="positionDebut"/>
    <eStructuralFeatures xsi:type="ecore:EAttribute" name="positionFin"/>
  </eClassifiers>
  <eClassifiers eSuperTypes="#//Positionable #//Base" name="Objet" xsi:type="ecore:EClass" abstract="true">
    <eStructuralFeatures xsi:type="ecore:EReference" name="linearId"/>
  </eClassifiers>
  <eClassifiers xsi:type="ecore:EClass" name="TronconDigue" eSuperTypes="#//Base">
    <eStructuralFeatures xsi:type="ecore:EReference" name="digueId"/>
    <eStructuralFeatures xsi:type="ecore:EAttribute" name="geometry"/>
  </eClassifiers>
  <eClassifiers xsi:type="ecore:EClass" name="Digue" eSuperTypes="#//Base">
    <eStructuralFeatures xsi:type="ecore:EReference" name="systemeEndiguementId"/>
  </eClassifiers>
  <eClassifiers xsi:type="ecore:EClass" name="SystemeEndiguement" eSuperTypes="#//Base"/>
  <eClassifiers xsi:type="ecore:EClass" name="C0" eSuperTypes="#//C1"><eStructuralFeatures xsi:type="ecore:EAttribute" name="f0"/></eClassifiers>
  <eClassifiers xsi:type="ecore:EClass" name="C1" eSuperTypes="#//C2"><eStructuralFeatures xsi:type="ecore:EAttribute" name="f1"/></eClassifiers>
  <eClassifiers xsi:type="ecore:EClass" name="C2" eSuperTypes="#//C3"><eStructuralFeatures xsi:type="ecore:EAttribute" name="f2"/></eClassifiers>
  <eClassifiers xsi:type="ecore:EClass" name="C3" eSuperTypes="#//C4"><eStructuralFeatures xsi:type="ecore:EAttribute" name="f3"/></eClassifiers>
  <eClassifiers xsi:type="ecore:EClass" name="C4" eSuperTypes="#//C5"><eStructuralFeatures xsi:type="ecore:EAttribute" name="f4"/></eClassifiers>
  <eClassifiers xsi:type="ecore:EClass" name="C5" eSuperTypes="#//C6"><eStructuralFeatures xsi:type="ecore:EAttribute" name="f5"/></eClassifiers>
  <eClassifiers xsi:type="ecore:EClass" name="C6"><eStructuralFeatures xsi:type="ecore:EAttribute" name="f6"/></eClassifiers>
</ecore:EPackage>
"""

DEFECTS = """<?xml version="1.0" encoding="UTF-8"?>
<ecore:EPackage xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance" xmlns:ecore="http://www.eclipse.org/emf/2002/Ecore" name="defects">
  <eClassifiers xsi:type="ecore:EClass" name="Desordre" eSuperTypes="core.ecore#//Objet">
    <eStructuralFeatures xsi:type="ecore:EReference" name="categorieId"/>
    <eStructuralFeatures xsi:type="ecore:EAttribute" name="commentaire"/>
    <eStructuralFeatures xsi:type="ecore:EAttribute" name="Commentaire"/>
    <eStructuralFeatures xsi:type="ecore:EReference" name="observations"/>
  </eClassifiers>
</ecore:EPackage>
"""


def doc(_id, cls, **body):
    d = {"_id": _id, "_rev": "1-a"}
    if cls is not None:
        d["@class"] = P + cls if cls else ""
    d.update(body)
    return json.dumps(d, ensure_ascii=False)


def documents():
    obs1 = [
        {"id": "o1", "date": "2024-01-05", "urgenceId": "RefUrgence:1", "valid": True,
         "photos": [{"id": "p1", "chemin": "IMG/A.JPG", "valid": True}, {"id": "p2", "chemin": "IMG/B.JPG"}]},
        {"id": "o2", "date": "2024-02-01", "urgenceId": "RefUrgence:9"},
    ]
    return [
        doc("se1", "SystemeEndiguement", designation="SE1"),
        doc("se2", "SystemeEndiguement"),
        doc("dg1", "Digue", systemeEndiguementId="se1"),
        doc("dg2", "Digue", systemeEndiguementId="se2"),
        doc("t1", "TronconDigue", digueId="dg1", designation="T1", geometry="LINESTRING (0 0, 1 0)"),
        doc("t2", "TronconDigue", digueId="dg2", designation="T2", geometry="LINESTRING (0 0, 0 1)"),
        doc("d1", "Desordre", designation="Érosion A", linearId="t1", categorieId="RefCategorie:1", valid=True,
            undeclared=1, geometry="LINESTRING (0 0, 3 4, 3 10)", observations=obs1),
        doc("d2", "Desordre", designation="B", linearId="t2", categorieId="RefCategorie:2",
            geometry="LINESTRING (0 0, 5 5, 10 0)", positionDebut="POINT (1 1)", positionFin="POINT (4 5)"),
        doc("d3", "Desordre", designation="C", linearId="t1", geometry="LINESTRING (2 2, 2 2)", observations=[]),
        doc("d4", "Desordre", linearId="t1", geometry="LINESTRING (2 2, 2 2)", positionDebut="POINT (7 8)", positionFin=None),
        doc("d5", "Desordre", designation="E", linearId="t1",
            geometry="MULTIPOLYGON (((0 0, 10 0, 10 10, 0 10, 0 0), (2 2, 4 2, 4 4, 2 4, 2 2)))",
            positionDebut="POINT (1 1)", positionFin="POINT (2 2)"),
        doc("d6", "Desordre", designation="F", linearId="t1", geometry="POLYGON ((0 0, 4 0, 0 3, 0 0))"),
        doc("d7", "Desordre", designation="G", linearId="t9", geometry="LINESTRING (0 0, 1 0)", observations=[{"id": "o3"}]),
        doc("d8", "Desordre", designation="H", linearId="t1", geometry=None, positionDebut="POINT (1 1)", positionFin="POINT (2 2)"),
        doc("d9", "Desordre", designation="I", linearId="t1", geometry="MULTILINESTRING ((0 0, 0 2), (1 0, 1 3))",
            positionDebut="POINT (9 9)", positionFin=None),
        doc("x1", None, designation="no class"),
        doc("x2", "", designation="empty class"),
        doc("x3", "RefUrgence", designation="lookup"),
        doc("x4", "sub.Thing", designation="sub-package"),
        doc("x5", "Unknown", designation="not in the model"),
        '{"_id": ',
        doc("x7", "Desordre", designation="bad", linearId="t1", geometry="LINESTRING (0 0"),
    ]


def write_inputs(spark, folder):
    ts = datetime(2026, 5, 1)
    raws = documents()
    def key(i, raw):
        try:
            return json.loads(raw)["_id"]
        except ValueError:
            return f"broken{i}"

    couch = [(key(i, raw), "demo_db", "1-a", i + 1, False, ts, raw) for i, raw in enumerate(raws)]
    # A newer revision that deletes one document, an older copy arriving late,
    # and a row delivered twice.
    couch.append(("se1", "demo_db", "2-b", 200, False, datetime(2026, 4, 1), doc("se1", "SystemeEndiguement", designation="SE1")))
    couch.append(("gone", "demo_db", "1-a", 300, False, ts, doc("gone", "Desordre", designation="old")))
    couch.append(("gone", "demo_db", "2-c", 301, True, ts, '{"_id": "gone", "_rev": "2-c", "_deleted": true}'))
    couch.append(couch[0])
    spark.createDataFrame(
        couch, "doc_id string, database string, rev string, seq bigint, deleted boolean, exported_at timestamp, raw string"
    ).write.mode("overwrite").parquet(f"{folder}/couch_docs.parquet")
    spark.createDataFrame(
        [("core.ecore", "core", CORE), ("defects.ecore", "defects", DEFECTS)], "file_name string, package string, xml string"
    ).write.mode("overwrite").parquet(f"{folder}/model_files.parquet")
    spark.createDataFrame(
        [("refcategorie", "1", "ERO", "Erosion"), ("refcategorie", "2", None, "Fissure"), ("refurgence", "1", "H", "Haute")],
        "ref_table string, code string, abbr string, label string",
    ).write.mode("overwrite").parquet(f"{folder}/lookup_values.parquet")
    spark.createDataFrame(
        [("Desordre", "categorieId", "refcategorie"), ("AbstractObservation", "urgenceId", "refurgence"),
         ("Desordre", "categorieId", "refcategorie")],
        "class_name string, attribute string, ref_table string",
    ).write.mode("overwrite").parquet(f"{folder}/lookup_mapping.parquet")
    spark.createDataFrame(
        [("demo_db", "demo", ts), ("demo_db", "demo", ts), ("quiet_db", "quiet", ts)],
        "database string, tenant string, registered_at timestamp",
    ).write.mode("overwrite").parquet(f"{folder}/tenant_registry.parquet")
    catalog = [
        ("wh", "digue_demo_obj", "desordre", "_id", 1, "text", "YES", "BASE TABLE"),
        ("wh", "digue_demo_obj", "desordre", "oldcol", 2, "text", "YES", "BASE TABLE"),
        ("wh", "digue_demo_obj", "vanished", "_id", 1, "text", "YES", "BASE TABLE"),
        ("wh", "digue_demo_obj", "v_desordre_l", "_id", 1, "text", "NO", "VIEW"),
        ("wh", "digue_demo_obj", "v_desordrelit_l", "_id", 1, "text", "NO", "VIEW"),
        ("wh", "digue_demo_obj", "v_desordreobservations", "gid", 1, "text", "NO", "VIEW"),
        ("wh", "digue_demo_obj", "v_desordreobservations", "_id", 2, "text", "NO", "VIEW"),
        ("wh", "digue_demo_obj", "v_desordreobservationsphotos", "gid", 1, "text", "NO", "VIEW"),
        ("wh", "digue_demo_obj", "v_desordreobservationsphotos", "idv_desordreobservations", 2, "text", "NO", "VIEW"),
        ("wh", "other", "v_x_p", "_id", 1, "text", "NO", "VIEW"),
    ]
    spark.createDataFrame(
        catalog,
        "table_catalog string, table_schema string, table_name string, column_name string, ordinal_position int, "
        "data_type string, is_updatable string, table_type string",
    ).write.mode("overwrite").parquet(f"{folder}/target_catalog.parquet")
