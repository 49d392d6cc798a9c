"""Reading stored tables, keyed upserts, publishing models and CSV snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.sources import schemas


def scan_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored or landed table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{tables_dir}/{name}.parquet")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read the parquet table at ``path``, or an empty one with ``schema`` if none exists yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    return spark.createDataFrame([], schema)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
           batch_is_small: bool = False) -> DataFrame:
    """Keyed upsert: batch rows replace every target row with the same key.

    Target rows with other keys are kept unchanged, repeats included; nothing is
    deleted. Applying the same batch twice gives the same result. When the
    caller knows the batch is small, its keys are broadcast so the large target
    is filtered without a shuffle.
    """
    batch_keys = batch.select(*keys).distinct()
    if batch_is_small:
        batch_keys = F.broadcast(batch_keys)
    kept = target.join(batch_keys, list(keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a staged or intermediate model to SQL under ``name``."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rebuild a mart in full at ``path`` and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv_snapshot(df: DataFrame, path: str) -> None:
    """Write a small mart as one CSV file with a header row.

    NULL becomes an empty field, an empty string a quoted empty field, dates
    ``yyyy-MM-dd`` and booleans ``true``/``false``; whitespace is kept.
    Snapshots are written for small marts only, hence the single file.
    """
    (df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS)
     .option("emptyValue", '""').csv(path))


def read_csv_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV snapshot back with the mart's declared schema.

    An unquoted empty field reads as NULL and a quoted empty field as an empty
    string. The reader's null marker is set to a NUL character, which the
    parser returns for unquoted empty fields; with an empty-string marker both
    cases would read as NULL.
    """
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("nullValue", "\u0000")
            .option("multiLine", True)
            .option("mode", "FAILFAST").csv(path))
