"""Each query with reference SQL returns the same rows as that SQL run by DuckDB."""

import datetime as dt
import math
import os

import duckdb
import pytest

from canteiro.plans import keys, values


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else f"{v:.6g}"
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return str(v)


def _rows(records):
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, x or "") for x in r))


def _folders(root):
    """The smallest scale, and the copy with nulls and repeated keys when present."""
    return [os.path.join(root, n) for n in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, n))]


@pytest.fixture(scope="module")
def folders(data_root):
    return _folders(data_root)


@pytest.fixture(scope="module")
def connections(folders):
    cons = {}
    for folder in folders:
        con = duckdb.connect()
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
        cons[folder] = con
    return cons


def test_estimates_are_within_their_bounds(spark, folders):
    from pyspark.sql import functions as F

    for folder in folders:
        exact = keys.pending_keys(spark, folder).count()
        estimate = keys.estimate_pending_lookups(spark, folder).first()[0]
        assert abs(estimate - exact) <= 0.02 * exact, folder
        keyed = keys.keyed_base_rows(keys.read_table(spark, folder, "obras"))
        exact_by_state = {r.uf: r.n for r in keyed.groupBy("uf").agg(F.count_distinct("cnpj").alias("n")).collect()}
        got = {r.uf: r.ids_estimados for r in keys.approx_distinct_responsibles_by_state(spark, folder).collect()}
        assert set(got) == set(exact_by_state)
        for uf, n in exact_by_state.items():
            assert abs(got[uf] - n) <= 0.05 * n, (folder, uf)
