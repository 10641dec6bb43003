"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

LAKE_TABLES = (
    "raw_ohlcv", "raw_prices", "raw_sentiment", "price_payloads", "metadata_payloads",
    "sentiment_payloads", "candle_payloads", "coin_pairs", "dag_runs",
)


def duckdb_result(lake_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LAKE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{lake_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = datetime.datetime(v.year, v.month, v.day)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row: tuple):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6g}" if math.isfinite(v) else str(v)))
        else:
            key.append((1, str(v)))
    return key


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df: pd.DataFrame, ref_df: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9,
                     ignore: tuple[str, ...] = ()) -> None:
    columns = [c for c in spark_df.columns if c not in ignore]
    assert list(ref_df.columns) == list(spark_df.columns), (list(spark_df.columns), list(ref_df.columns))
    left = sorted(_rows(spark_df, columns), key=_sort_key)
    right = sorted(_rows(ref_df, columns), key=_sort_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    bad = [(a, b) for a, b in zip(left, right)
           if not all(_close(x, y, rel, abs_) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
