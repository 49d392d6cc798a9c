"""Keyed parquet tables that take upserts without rewriting their base.

Parquet has no MERGE, so a keyed table is kept as a base table (read-only)
plus numbered upsert batches under ``<root>/batch_id=N``. Writing a batch
costs only the batch; replaying a batch id overwrites that batch, so a retried
write is idempotent. Reading resolves each key to the newest batch holding
it; base rows whose key no batch holds are kept unchanged, repeats included.
``compact`` folds the batches into a new base at a new path.

A table may name a partition column derived from its key (for candles, the
month of the opening hour). Base rows in partitions no batch touches then
pass through untouched: no join, and no read at all when a caller filters
them out. Only the touched partitions meet the batch keys. ``compact`` writes
the base partitioned by that column, so those filters prune whole folders.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


class KeyedTable:
    """A keyed table: ``base`` rows plus upsert batches stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 keys: Sequence[str], base: DataFrame | None = None,
                 partition: tuple[str, Callable[[], F.Column]] | None = None, n_batches: int | None = None):
        """``n_batches`` leaves out batches numbered so high or higher, which a stopped run may have left."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.has_base = base is not None
        self.base = base if base is not None else spark.createDataFrame([], schema)
        self.partition = partition
        self.n_batches = n_batches

    def _batches(self) -> DataFrame | None:
        schema = T.StructType(list(self.schema.fields) + [T.StructField("batch_id", T.LongType())])
        if self.n_batches == 0:
            return None
        try:
            batches = self.spark.read.schema(schema).parquet(self.root)
            return batches if self.n_batches is None else batches.where(F.col("batch_id") < self.n_batches)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def last_batch_id(self) -> int:
        """The highest batch id written so far, -1 when there is none."""
        batches = self._batches()
        if batches is None:
            return -1
        row = batches.agg(F.max("batch_id").alias("m")).first()
        return -1 if row is None or row["m"] is None else int(row["m"])

    def write_batch(self, batch: DataFrame, batch_id: int | None = None) -> int:
        """Store ``batch`` as upsert number ``batch_id`` (the next one by default)."""
        if batch_id is None:
            batch_id = self.last_batch_id() + 1
        (batch.select(*self.schema.fieldNames()).write.mode("overwrite")
         .parquet(f"{self.root}/batch_id={batch_id}"))
        return batch_id

    def versions(self) -> DataFrame:
        """All rows ever stored, replaced ones included: enough for the latest time of a key, and without a join."""
        batches, cols = self._batches(), self.schema.fieldNames()
        base = self.base.select(*cols)
        return base if batches is None else base.unionByName(batches.select(*cols))

    def read(self) -> DataFrame:
        """The table as of the newest batch."""
        cols = self.schema.fieldNames()
        batches = self._batches()
        if batches is None:
            return self.base.select(*cols)
        # rank keeps every row of a key's newest batch (a batch may repeat a row)
        newest_first = Window.partitionBy(*self.keys).orderBy(F.col("batch_id").desc())
        winners = (batches.withColumn("_rank", F.rank().over(newest_first))
                   .where(F.col("_rank") == 1))
        if not self.has_base:
            return winners.select(*cols)
        batch_keys = batches.select(*self.keys).distinct()
        if self.partition is None:
            kept = self.base.join(batch_keys, self.keys, "left_anti")
            return kept.select(*cols).unionByName(winners.select(*cols))
        name, derive = self.partition
        base = self.base if name in self.base.columns else self.base.withColumn(name, derive())
        touched = [r[0] for r in batches.select(derive().alias(name)).distinct().collect()]
        in_touched = F.col(name).isin(touched)
        untouched = base.where(~in_touched | F.col(name).isNull())
        replaced = base.where(in_touched).join(batch_keys, self.keys, "left_anti")
        return (untouched.select(*cols).unionByName(replaced.select(*cols))
                .unionByName(winners.select(*cols)))

    def compact(self, path: str) -> DataFrame:
        """Write the resolved table to ``path`` as a new base and return it."""
        resolved = self.read()
        if self.partition is None:
            resolved.write.mode("overwrite").parquet(path)
            return self.spark.read.schema(self.schema).parquet(path)
        name, derive = self.partition
        resolved.withColumn(name, derive()).write.mode("overwrite").partitionBy(name).parquet(path)
        return self.spark.read.parquet(path)
