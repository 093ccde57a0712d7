import duckdb
import pytest

from doclayers.oracle import ORACLE_SQL
from doclayers.plans import queries as q
from doclayers.sources.tables import INPUT_TABLES


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(t):
    return tuple("" if v is None else str(v) for v in t)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_dir, name, sf):
    folder = f"{data_dir}/{sf}"
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in res.description]
    want = sorted((tuple(_norm(v) for v in row) for row in res.fetchall()), key=_key)
    df = getattr(q, name)(spark, folder).select(*cols)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    assert got == want
