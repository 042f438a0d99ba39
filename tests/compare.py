"""Order-insensitive comparison of a Spark result with DuckDB SQL."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("instruments", "holdings", "scenarios", "shipment_topic", "tracking_updates", "tracking_state")


def duckdb_result(sql: str, data_dir: Path) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = data_dir / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _key(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return (0, "")
    if isinstance(value, float):
        return (1, f"{value:.6e}")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return (2, bytes(value).hex())
    return (3, str(value))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, (bytes, bytearray, memoryview)) or isinstance(b, (bytes, bytearray, memoryview)):
        return bytes(a) == bytes(b)
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    return a == b


def _plain(v):
    """Nulls as None, bytes as bytes, timestamps as naive UTC."""
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, str):
        return v
    if isinstance(v, (list, tuple, dict)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_plain(v) for v in rec) for rec in df[cols].itertuples(index=False, name=None)]


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same column names, same multiset of rows (floats within ``rel``)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    assert len(got) == len(expected), (len(got), len(expected))
    g = sorted(_rows(got, cols), key=lambda r: tuple(_key(v) for v in r))
    e = sorted(_rows(expected, cols), key=lambda r: tuple(_key(v) for v in r))
    for i, (x, y) in enumerate(zip(g, e)):
        for c, a, b in zip(cols, x, y):
            assert _close(a, b, rel), f"row {i} column {c}: spark={a!r} duckdb={b!r}"
