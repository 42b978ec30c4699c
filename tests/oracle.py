"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("feed_actions", "message_actions", "experiment_plan")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, str) and pd.isna(v)) else v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, data_dir: str, sql: str) -> None:
    got = spark_df.toPandas()
    want = duckdb_result(data_dir, sql)
    cols = list(got.columns)
    assert cols == list(want.columns), (cols, list(want.columns))
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)


def canon(rows) -> list[tuple]:
    """Rows as tuples in a stable order that tolerates NULLs."""
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))
