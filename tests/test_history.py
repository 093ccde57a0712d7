"""The change log against a refresh of each day's documents. All documents are made up."""

import json
import tempfile
from dataclasses import replace
from datetime import datetime

from pyspark.sql import functions as F

from doclayers.plans import outputs
from doclayers.plans.refresh import Refresh
from doclayers.sources.tables import Inputs
from tests.golden import doc, write_inputs

DDL = "doc_id string, database string, rev string, seq bigint, deleted boolean, exported_at timestamp, raw string"


def revisions():
    """(id, revision, day, body): late, repeated, deleted, restored and moved documents."""
    def body(key, name="a", cls="Desordre", **more):
        return doc(key, cls, designation=name, **more)

    return [
        ("a", "1-a", 1, body("a")), ("a", "2-a", 2, body("a", "b")), ("a", "2-a", 3, body("a", "b")), ("a", "3-a", 3, body("a", "B")),
        ("b", "2-a", 1, body("b")), ("b", "1-z", 2, body("b", "old")), ("b", "3-a", 4, body("b", commentaire="x")),
        ("c", "1-a", 1, body("c")), ("c", "2-a", 2, None), ("c", "3-a", 4, body("c", "again")),
        ("d", "1-a", 1, body("d")), ("d", "2-a", 3, body("d", cls="Digue")),
        ("e", "1-a", 1, body("e")), ("e", "2-a", 2, '{"_id": '), ("e", "10-a", 3, body("e", cls="Unknown")),
        ("f", "1-a", 2, body("f", observations=[{"id": 1, "date": "x"}])), ("f", "2-a", 3, body("f", observations=[{"date": "x", "id": 1}])),
        ("g", "1-a", 1, None), ("h", "1-a", 4, body("h")), ("h", "2-a", 4, None), ("i", "1-a", 4, body("i", "x")), ("i", "2-a", 4, body("i", "y")),
    ]


def test_log_equals_a_refresh_per_day(spark):
    folder = tempfile.mkdtemp(prefix="golden-", dir="/tmp")
    write_inputs(spark, folder)
    rows = [(key, "demo_db", rev, i, body is None, datetime(2026, 5, day, 23, 30), body or "{}") for i, (key, rev, day, body) in enumerate(revisions())]
    docs = spark.createDataFrame(rows, DDL)
    inputs = replace(Inputs.load(spark, folder), couch_docs=docs)
    found = {(r.day.day, r.table_name, r._id, r.change, tuple(r.changed_columns or ())) for r in outputs.object_change_log(Refresh(inputs)).collect()}
    wanted, before = set(), {}
    for day in range(1, 5):
        until = docs.where(F.col("exported_at") < F.lit(datetime(2026, 5, day + 1)))
        now = {}
        for r in Refresh(replace(inputs, couch_docs=until)).long.collect():
            value = json.loads(r.value) if r.value[:1] in "[{" else r.value
            now.setdefault((r.table_name, r._id), {})[r.column_name] = value
        for key in before.keys() | now.keys():
            old, new = before.get(key), now.get(key)
            if old is None or new is None:
                wanted.add((day, *key, "added" if old is None else "removed", ()))
            elif old != new:
                wanted.add((day, *key, "changed", tuple(sorted(k for k in old.keys() | new.keys() if old.get(k) != new.get(k)))))
        before = now
    assert found == wanted
    assert (4, "desordre", "b", "changed", ("commentaire",)) in found and (3, "digue", "d", "added", ()) in found
