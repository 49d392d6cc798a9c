"""Comparing a Spark result with the reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

from tickforge.sources.schemas import TABLES


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every table registered as a view by name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def _key(row, float_cols):
    out = []
    for i, v in enumerate(row):
        if v is None:
            out.append((0, ""))
        elif i in float_cols:
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, keys: list[str] | None = None,
                     rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Assert both results hold the same multiset of rows (floats within tolerance)."""
    got = spark_df.toPandas()
    columns = list(spark_df.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    a, b = rows_of(got, columns), rows_of(expected, columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)}, reference {len(b)}"
    float_cols = {i for i, f in enumerate(spark_df.schema.fields)
                  if f.dataType.typeName() in ("double", "float")}
    order = [columns.index(k) for k in keys] if keys else list(range(len(columns)))
    def sort_key(row):
        k = _key(row, float_cols)
        return [k[i] for i in order] + k
    a.sort(key=sort_key)
    b.sort(key=sort_key)
    for ra, rb in zip(a, b):
        for i, (x, y) in enumerate(zip(ra, rb)):
            if i in float_cols and x is not None and y is not None:
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (columns[i], ra, rb)
            else:
                assert x == y, (columns[i], ra, rb)
