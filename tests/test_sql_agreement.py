"""Every query with a DuckDB statement of its result returns the same rows on the small tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from dispersa.plans import catalog
from dispersa.plans.statements import load_statements

TABLES = ["text_lines", "label_lines", "pickups", "pickup_lines", "feature_vectors", "center_sets",
          "events", "documents", "embeddings"]
SQL = load_statements()


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple(repr(round(x, 6)) if isinstance(x, float) else repr(x) for x in row)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_its_sql(spark, duck, small_dir, name):
    want = sorted((_norm(tuple(r)) for r in duck.execute(SQL[name]).fetchall()), key=_sort_key)
    got = sorted((_norm(tuple(r)) for r in getattr(catalog, name)(spark, small_dir).collect()), key=_sort_key)
    assert len(got) == len(want)
    assert all(_same(a, b) for a, b in zip(got, want))
