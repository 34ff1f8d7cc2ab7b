"""Comparing Spark results with DuckDB results of the same SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

VIEWS = ("readings", "landing_files", "blocks", "predictions", "class_params", "model_coefficients", "subjects")


class Result:
    """Column names and rows of a DuckDB query, values as Python objects (NULL is None)."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duckdb_result(sql: str, tables_dir: str) -> Result:
    """Run SQL on DuckDB with each table of the folder registered as a view under its name."""
    con = duckdb.connect()
    for name in VIEWS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def _norm(v):
    if v is None or v is pd.NaT:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6) + 0.0)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return ("ts", v.to_pydatetime().replace(tzinfo=None))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("ts", dt.datetime(v.year, v.month, v.day))
    if v is pd.NaT:
        return ("null",)
    try:
        if pd.isna(v):
            return ("null",)
    except (TypeError, ValueError):
        pass
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", float(v))
    return ("val", v)


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_df, expected: Result) -> None:
    """Same columns and the same multiset of rows, doubles compared to 6 decimals."""
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, expected.columns)
    a = rows_of(spark_df.collect())
    b = rows_of(expected.rows)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from DuckDB"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
