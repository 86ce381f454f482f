"""Spark jobs against their result SQL, run by DuckDB over the same raw feeds."""

import math

import duckdb
import pandas as pd
import pytest

from cinesift.plans.registry import JOBS
from cinesift.plans.sql import oracle_queries
from cinesift.sources.schemas import FEED_NAMES

ORACLES = oracle_queries()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = pd.to_datetime(df[c])
            df[c] = s.dt.tz_convert("UTC").dt.tz_localize(None) if s.dt.tz is not None else s
            df[c] = df[c].astype("datetime64[us]")
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, (str, bytes))
                              else v)
    df = df.astype(object).where(df.notna(), None)
    return df.sort_values(list(df.columns), key=lambda s: s.map(repr)).reset_index(drop=True)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf01}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_result_sql(spark, sf01, duck, name):
    want = duck.execute(ORACLES[name]).fetchdf()
    got = JOBS[name](spark, sf01).toPandas()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    g, w = _normalise(got), _normalise(want)
    for col in g.columns:
        mismatches = [i for i, (x, y) in enumerate(zip(g[col], w[col])) if not _same(x, y)]
        assert not mismatches, f"{name}.{col}: first mismatch {g.iloc[mismatches[0]].to_dict()} vs {w.iloc[mismatches[0]].to_dict()}"
