"""Reading the corpus tables and keeping intermediate results in shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.session import new_run_dir

# The white space that separates words: space, and tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"
REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of what is written inside, once it is there."""
    before = spark.conf.get(REMOVE_SHUFFLE_FILES)
    spark.conf.set(REMOVE_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLE_FILES, before)


def stored(frame: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """``frame`` written below ``spark.checkpoint.dir`` and read back.

    Later steps start from the files, so a lost executor costs its running
    tasks only, and what a task numbered or sampled no longer changes. Spark
    removes the shuffle files of the write once the table is there.
    """
    spark = frame.sparkSession
    path = new_run_dir(spark, name)
    writer = frame.write.option("compression", "zstd")
    with shuffle_files_removed(spark):
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def with_keys(docs: DataFrame, **keys: Column) -> DataFrame:
    """Each row packed into ``row``, beside ``keys``, so that no column of the row can clash with theirs."""
    return docs.select(F.struct("*").alias("row"), *[key.alias(name) for name, key in keys.items()])


def text_or_empty(text: str) -> Column:
    """The column with nulls as empty text."""
    return F.coalesce(F.col(text), F.lit(""))
