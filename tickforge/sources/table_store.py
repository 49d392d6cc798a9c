"""Stored tables that live from one run to the next.

A table is a folder with a base and numbered upsert batches. A run that changed
tables writes down, after everything else and in one small row, which folder
and how many batches each now has. A run that stops before leaves the tables
as they were, and one that gets there changes all its tables at once. Readers
keep what they opened: no base is overwritten, and old folders stay until the
storage's own retention removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickforge.sources.store import KeyedTable
from tickforge.sources.tables import read_or_empty

_VERSIONS = ("tables map<string, struct<base: string, folder: string, n_batches: int>>, version int")


@dataclass(frozen=True)
class Definition:
    """What a stored table holds: its columns, its key, and a partition column made from the key."""

    schema: StructType
    keys: Sequence[str]
    partition: tuple[str, Callable[[], Column]] | None = None


@dataclass(frozen=True)
class _State:
    """Where a table's rows are: a base (None: empty), and so many batches below a folder."""

    base: str | None
    folder: str
    n_batches: int = 0


class TableStore:
    """The tables below ``root``, as of the newest version plus this run's own changes.

    ``commit`` makes the changes visible to other runs; until then only this one reads them.
    """

    def __init__(self, spark: SparkSession, root: str, definitions: dict[str, Definition]):
        self.spark, self.root, self.definitions = spark, root.rstrip("/"), definitions
        self.version, self._opened = self._newest()
        self._changed: dict[str, _State] = {}

    def _newest(self) -> tuple[int, dict[str, _State]]:
        """The last version and, for each table, where the last version that changed it says it is."""
        changes = (read_or_empty(self.spark, f"{self.root}/versions", _VERSIONS)
                   .select("version", F.explode("tables").alias("name", "state")))
        tables = changes.groupBy("name").agg(F.max("version").alias("version"), F.max_by("state", "version").alias("state")).collect()
        return max((row["version"] for row in tables), default=0), {row["name"]: _State(*row["state"]) for row in tables}

    def _state(self, name: str) -> _State | None:
        return self._changed.get(name, self._opened.get(name))

    def _new_folder(self, name: str) -> str:
        return f"{self.root}/tables/{name}/{uuid.uuid4().hex}"

    def exists(self, name: str) -> bool:
        return self._state(name) is not None

    def ensure(self, *names: str) -> None:
        """Create those tables that do not exist yet, without rows."""
        for name in names:
            if not self.exists(name):
                self._changed[name] = _State(None, self._new_folder(name))

    def adopt(self, name: str, path: str) -> None:
        """Start a table from the parquet table at ``path``, which is read where it is and never written."""
        self._changed[name] = _State(path, self._new_folder(name))

    def table(self, name: str) -> KeyedTable:
        """The table with its batches; one that does not exist is an error."""
        state, known = self._state(name), self.definitions[name]
        if state is None:
            raise KeyError(f"no stored table {name}")
        base = None if state.base is None else self.spark.read.schema(known.schema).parquet(state.base)
        return KeyedTable(self.spark, f"{state.folder}/batches", known.schema, known.keys, base, known.partition, state.n_batches)

    def read(self, name: str) -> DataFrame:
        """The rows of a table, one version per key that was upserted."""
        return self.table(name).read()

    def upsert(self, name: str, batch: DataFrame) -> DataFrame:
        """Store rows that take the place of those with their key; returns them as written."""
        state, table = self._state(name), self.table(name)
        table.write_batch(batch, state.n_batches)
        self._changed[name] = _State(state.base, state.folder, state.n_batches + 1)
        return self.spark.read.schema(table.schema).parquet(f"{table.root}/batch_id={state.n_batches}")

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Store ``rows`` as the whole table; returns them as written."""
        known, folder = self.definitions[name], self._new_folder(name)
        rows = rows.select(*known.schema.fieldNames())
        if known.partition:
            column, derive = known.partition
            rows.withColumn(column, derive()).write.partitionBy(column).parquet(f"{folder}/base")
        else:
            rows.write.parquet(f"{folder}/base")
        self._changed[name] = _State(f"{folder}/base", folder)
        return self.read(name)

    def commit(self) -> int:
        """Switch all changed tables to their new rows and return the version.

        Fails if another run changed one of them since this one opened the store.
        """
        taken = 0
        while self._changed:
            version, tables = self._newest()
            # Tables that others changed stay as they left them.
            clash = [name for name in self._changed if tables.get(name) != self._opened.get(name)]
            if clash:
                raise RuntimeError(f"changed by another run: {', '.join(sorted(clash))}")
            version = max(version, taken) + 1
            row = {name: (state.base, state.folder, state.n_batches) for name, state in self._changed.items()}
            try:
                # One row is one file, which appears as a whole or not at all.
                (self.spark.createDataFrame([(row, version)], _VERSIONS).drop("version").coalesce(1)
                 .write.mode("errorifexists").parquet(f"{self.root}/versions/version={version}"))
            except AnalysisException as error:
                if "PATH_ALREADY_EXISTS" not in str(error):
                    raise
                taken = version
                continue
            self.version, self._opened, self._changed = version, tables | self._changed, {}
        return self.version
