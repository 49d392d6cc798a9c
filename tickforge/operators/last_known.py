"""As-of join: each row with the latest fact known at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions import hour_floor


def join_last_known(rows: DataFrame, facts: DataFrame, key: str, time: str, slots: DataFrame | None = None) -> DataFrame:
    """Add ``known`` to ``rows``: the fact of the same ``key`` with the greatest ``known_at`` up to ``time``, or NULL.

    ``facts`` has ``key``, ``known_at`` and ``known``. Both sides are merged in
    time order and the last fact is carried forward. Keys are cut into hours, so a busy one is spread
    over many tasks; each hour starts with what was known at its beginning,
    which one small row per key and hour hands over. ``slots`` may name the
    (``key``, ``slot``) hours of the rows, where these are cheaper to find elsewhere.
    """
    facts = facts.select(key, "known_at", "known", hour_floor("known_at").alias("slot"))
    rows = rows.select(F.struct("*").alias("row"), key, F.col(time).alias("time"), hour_floor(time).alias("slot"))
    if slots is None:
        slots = rows.select(key, "slot")
    last = facts.groupBy(key, "slot").agg(F.max_by("known", "known_at").alias("last"))
    earlier = Window.partitionBy(key).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    openings = (last.withColumn("asked", F.lit(False)).unionByName(slots.distinct().withColumn("asked", F.lit(True)), True)
                .groupBy(key, "slot").agg(F.max("last").alias("last"), F.max("asked").alias("asked"))
                .withColumn("known", F.last("last", ignorenulls=True).over(earlier))
                .where(F.col("asked") & F.col("known").isNotNull()).select(key, "slot", F.col("slot").alias("time"), "known"))
    # A fact known at the very time of a row counts, and one from the slot's start on takes the place of the opening one.
    events = (rows.withColumn("place", F.lit(2))
              .unionByName(facts.withColumnRenamed("known_at", "time").withColumn("place", F.lit(1)), True)
              .unionByName(openings.withColumn("place", F.lit(0)), True))
    so_far = Window.partitionBy(key, "slot").orderBy("time", "place").rowsBetween(Window.unboundedPreceding, 0)
    return (events.withColumn("known", F.last("known", ignorenulls=True).over(so_far))
            .where(F.col("row").isNotNull()).select("row.*", "known"))
