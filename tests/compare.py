"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd


def duckdb_frame(data_dir: str, sql: str, tables=("invoice_lines", "stored_lines", "invoice_files")) -> pd.DataFrame:
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _canon(value):
    if value is None or value is pd.NA:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if hasattr(value, "item") and not isinstance(value, (list, tuple)):
        return _canon(value.item())
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return float(value)
    return value


def _key(v) -> str:
    if v is None:
        return ""
    if isinstance(v, bool):
        return repr(v)
    if isinstance(v, (int, float)):
        return f"{float(v):.4f}"
    return repr(v)


def _rows(frame: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_canon(v) for v in row) for row in frame.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    left, right = _rows(got), _rows(expected)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b)
        assert all(_close(x, y) for x, y in zip(a, b)), f"row {i}: {a} != {b}"
