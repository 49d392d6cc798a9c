"""Removing lines that recur across documents, with levelled sorted runs of line hashes.

Documents come in batches, the largest ids first. A run is a table of line keys
sorted by hash. Each batch is anti-joined with the runs so far: a line that no
run holds is new, and its newest document becomes its keeper; of the others only
the number of documents is added. Runs of one level are merged into one run of
the next when there are enough of them, so a batch meets few runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.llm.tables import SPACES, read, stored, text_or_empty

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
BATCHES = 4
RUNS_PER_LEVEL = 3
KEY = ["key_high", "key_low"]


def _long_lines(min_length: int):
    """Keys and places of a document's lines of at least ``min_length`` code points."""
    def lines(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            owners, places, keys = [], [], []
            for owner, text in enumerate(frame.text):
                for place, line in enumerate(text.split("\n")):
                    line = line.strip(SPACES)
                    if len(line) >= min_length:
                        owners.append(owner)
                        places.append(place)
                        # Lower-casing bytes changes A to Z only.
                        keys.append(hashlib.blake2b(line.encode().lower(), digest_size=16).digest())
            halves = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
            rows = frame[["doc_id", "version", "batch"]].iloc[owners]
            yield rows.assign(line=np.array(places, "int32"), key_high=halves[:, 0], key_low=halves[:, 1])

    return lines


def _batch_bounds(docs: DataFrame, batches: int) -> list[int]:
    """``doc_id`` values that split the documents into about equal batches."""
    shares = [i / batches for i in range(1, batches)]
    found = docs.select(F.percentile_approx("doc_id", shares)).first()[0]
    return sorted(set(found or []))


class LineRuns:
    """The levelled runs: each row has a line's key, its documents and, where it was new, its keeper."""

    def __init__(self, runs_per_level: int = RUNS_PER_LEVEL):
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = [[]]

    def rows(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Add one batch: distinct (key, ``doc_id``) rows of documents older than all before."""
        batch = lines.groupBy(*KEY).agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        known = self.rows()
        if known is not None:
            batch = stored(batch, "line_batch")
            fresh = batch.join(known.select(*KEY), KEY, "left_anti")
            again = batch.join(known.select(*KEY), KEY, "left_semi").withColumn("keeper", F.lit(None).cast("long"))
            batch = fresh.unionByName(again)
        self.levels[0].append(self._run(batch))
        self._compact()

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) < self.runs_per_level:
                return
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._run(merged(reduce(DataFrame.unionByName, runs))))
            runs.clear()

    def _run(self, rows: DataFrame) -> DataFrame:
        return stored(rows.sortWithinPartitions(*KEY), "line_run")


def merged(runs: DataFrame) -> DataFrame:
    """One row per key: documents added up, and the keeper from the run where the line was new."""
    return runs.groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))


@F.pandas_udf(T.StringType())
def _without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    def keep(text: str, places) -> str:
        if places is None:
            return text
        places = set(places)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in places)

    return pd.Series([keep(*row) for row in zip(texts, dropped)], dtype=object)


def drop_common_lines(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS,
                      batches: int = BATCHES) -> DataFrame:
    """``doc_id`` and ``text`` of every row, with lines common to many documents left in one only.

    A line's key is the line without white space at its ends, A to Z in lower
    case. Keys of ``min_length`` code points or more that occur in at least
    ``min_documents`` documents stay only in the largest ``doc_id`` holding
    them, there in every place. ``n_lines`` counts lines before, ``n_dropped``
    those taken out.

    Null and empty texts are one empty line. Rows that share a ``doc_id`` count
    as one document. Rows without one together count as one, older than all
    others. An empty table gives no rows.
    """
    docs = docs.select("doc_id", text_or_empty("text").alias("text")).withColumn("version", F.xxhash64("text"))
    batch = F.lit(0)
    for bound in _batch_bounds(docs, batches):
        batch = batch + F.when(F.col("doc_id") > bound, 1).otherwise(0)
    lines = stored(docs.withColumn("batch", batch).mapInPandas(
        _long_lines(min_length), "doc_id long, version long, batch int, line int, key_high long, key_low long"),
        "line_keys", partition_by="batch")

    runs = LineRuns()
    for number in reversed(range(batches)):
        runs.add(lines.where(F.col("batch") == number).select("doc_id", *KEY).distinct())
    common = merged(runs.rows()).where(F.col("documents") >= min_documents).select(*KEY, "keeper")
    dropped = (lines.join(common, KEY).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
               .agg(F.collect_set("line").alias("_dropped")))
    return (docs.join(dropped.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("_id"))
                      & (F.col("version") == F.col("_version")), "left")
            .select("doc_id", _without("text", "_dropped").alias("text"),
                    (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1)
                    .cast("long").alias("n_lines"),
                    F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).cast("long")
                    .alias("n_dropped")))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its lines, those dropped as common, and a digest of the text that stays."""
    return drop_common_lines(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
