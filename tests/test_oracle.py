"""Each job against the DuckDB statement kept beside it, over the sf0.01 tables and the
small tables with nulls, repeated rows and repeated keys."""

import math
import os

import duckdb
import pytest

from aerobrief.plans import jobs
from aerobrief.plans.oracle import ORACLE_SQL

TABLES = ["stations", "glossary", "providers", "payloads", "weather_reports", "notice_snapshots",
          "notice_store", "summary_results", "requests"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_statement(spark, duck, folder, name):
    ours = getattr(jobs, name)(spark, folder)
    want = duck.execute(ORACLE_SQL[name]).fetchall()
    cols = ours.columns
    got = [tuple(_norm(v) for v in r) for r in ours.collect()]
    want = [tuple(_norm(v) for v in r) for r in want]
    assert len(want[0]) == len(cols) if want else True
    got.sort(key=_key)
    want.sort(key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w)), (name, cols, g, w)


def _same(a, b):
    """Equal values; floats may differ in the last bits from summation order."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
