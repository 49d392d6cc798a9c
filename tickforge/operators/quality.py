"""Declared data checks: not-null and unique, and a report that runs them all.

A check finds failing rows; the report turns each into one row with its
failure count, so one failed check never hides the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["model", "column_name", "check_name", "n_failures", "passed"]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with their count."""
    return check_unique_key(df, [column])


def check_unique_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` (no NULL part) held by more than one row."""
    present = df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in columns)))
    counts = present.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records"))
    return counts.where(F.col("n_records") > 1)


@dataclass(frozen=True)
class Check:
    """One declared check: ``kind`` is 'not_null' or 'unique' over ``columns``."""

    model: str
    kind: str
    columns: tuple[str, ...]

    @property
    def column_name(self) -> str:
        return ", ".join(self.columns)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Report rows for several checks over one DataFrame.

    All not-null checks share one aggregate; each unique check is one grouped
    count whose failing groups are counted.
    """
    parts = []
    nn = [c for c in checks if c.kind == "not_null"]
    if nn:
        aggs = [F.count_if(F.col(c.columns[0]).isNull()).cast("bigint").alias(f"_f{i}")
                for i, c in enumerate(nn)]
        row = df.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c.model).alias("model"), F.lit(c.column_name).alias("column_name"),
                     F.lit("not_null").alias("check_name"), F.col(f"_f{i}").alias("n_failures"))
            for i, c in enumerate(nn)]))
        parts.append(row.select(stacked.alias("_r")).select("_r.*"))
    for c in checks:
        if c.kind != "unique":
            continue
        failing = check_unique_key(df, list(c.columns))
        parts.append(failing.agg(F.count(F.lit(1)).alias("n_failures")).select(
            F.lit(c.model).alias("model"), F.lit(c.column_name).alias("column_name"),
            F.lit("unique").alias("check_name"), "n_failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("n_failures") == 0).select(*REPORT_COLUMNS)


def run_keyed_checks(df: DataFrame, checks: Sequence[Check], key: Sequence[str]) -> DataFrame:
    """Report rows for checks over one DataFrame in a single grouped pass.

    Every unique check must be on ``key``; not-null checks may name any column.
    Rows are grouped by ``key`` once (with a partial aggregate, and no shuffle
    when the input is already partitioned by it); each group carries its row
    count and its NULL counts, and one small global aggregate turns those into
    failure counts.
    """
    key = list(key)
    nn = [c for c in checks if c.kind == "not_null"]
    uniq = [c for c in checks if c.kind == "unique"]
    if any(list(c.columns) != key for c in uniq):
        raise ValueError("unique checks must be on the grouping key")
    groups = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c.columns[0]).isNull()).alias(f"_z{i}") for i, c in enumerate(nn)])
    complete = F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in key))
    totals = groups.agg(
        *[F.sum(f"_z{i}").cast("bigint").alias(f"_f{i}") for i in range(len(nn))],
        F.count_if(complete & (F.col("_n") > 1)).cast("bigint").alias("_dup"))
    rows = [F.struct(F.lit(c.model).alias("model"), F.lit(c.column_name).alias("column_name"),
                     F.lit("not_null").alias("check_name"),
                     F.coalesce(F.col(f"_f{i}"), F.lit(0).cast("bigint")).alias("n_failures"))
            for i, c in enumerate(nn)]
    rows += [F.struct(F.lit(c.model).alias("model"), F.lit(c.column_name).alias("column_name"),
                      F.lit("unique").alias("check_name"), F.col("_dup").alias("n_failures"))
             for c in uniq]
    out = totals.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
    return out.withColumn("passed", F.col("n_failures") == 0).select(*REPORT_COLUMNS)
