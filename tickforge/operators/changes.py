"""What a rebuild changed: two versions of a table compared by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _same(old: Column, new: Column, is_double: bool, tolerance: float) -> Column:
    """NULL equals NULL; doubles are equal within the relative ``tolerance``."""
    same = old.eqNullSafe(new)
    if is_double:
        close = F.abs(old - new) <= F.greatest(F.abs(old), F.abs(new)) * tolerance
        same = same | F.coalesce(close, F.lit(False))
    return same


def table_changes(before: DataFrame, after: DataFrame, keys: Sequence[str], tolerance: float = 1e-9) -> DataFrame:
    """One row: rows before and after, keys found only afterwards, and keys whose rows differ.

    Both versions hold each key once and have the same columns. One join on the
    key serves all four counts.
    """
    doubles = {name for name, kind in after.dtypes if kind == "double"}
    old, new = (df.select(F.struct(*keys).alias("key"), F.struct(*after.columns).alias(name)) for df, name in
                ((before, "old"), (after, "new")))
    same = F.lit(True)
    for name in after.columns:
        same = same & _same(F.col(f"old.{name}"), F.col(f"new.{name}"), name in doubles, tolerance)
    held_before, held_after = F.col("old").isNotNull(), F.col("new").isNotNull()
    return old.join(new, "key", "full").agg(
        F.count_if(held_before).alias("n_before"), F.count_if(held_after).alias("n_after"),
        F.count_if(~held_before).alias("n_added"), F.count_if(held_before & held_after & ~same).alias("n_changed"))
