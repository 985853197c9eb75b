"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("panel_hist", "panel_recent", "model_scores", "tuning_trials", "calendar_events")


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"}:
            return {k: _norm(x) for k, x in zip(list(v["key"]), list(v["value"]))}
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2:
            return {k: _norm(x) for k, x in v}
        return [_norm(x) for x in v]
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, keys, rel=1e-6, abs_=1e-6):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    keys = list(keys)
    got = got.sort_values(keys, kind="mergesort", na_position="first").reset_index(drop=True)
    expected = expected.sort_values(keys, kind="mergesort", na_position="first").reset_index(drop=True)
    bad = []
    for col in got.columns:
        for i, (a, b) in enumerate(zip(got[col].tolist(), expected[col].tolist())):
            if not _close(a, b, rel, abs_):
                bad.append((col, i, [got.loc[i, k] for k in keys], a, b))
                if len(bad) > 5:
                    break
    assert not bad, bad
