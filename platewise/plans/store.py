"""Warehouse tables as Parquet folders, with load cursors committed alongside the data.

Every write of a table goes to a new folder. A small append-only manifest (Parquet rows
written by Spark) records each commit: which folder is now current for a table, and
optionally the new cursor of the load that produced it. The data files are complete
before the commit row is written, so a job that stops in between leaves the previous
table and cursor current and its rerun repeats the batch; data and cursor never disagree.

A job can read a table and write its next state in one step, since the write never goes
to the folder being read. Cursors per layer are exposed as the ``srv_wf_settings`` view:
workflow key to JSON settings.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST = T.StructType(
    [
        T.StructField("commit", T.LongType()),
        T.StructField("table", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("workflow_key", T.StringType()),
        T.StructField("workflow_settings", T.StringType()),
        T.StructField("parts", T.StringType()),
        T.StructField("schema", T.StringType()),
    ]
)

# Folder-name column of partitioned tables (a copy of the partition value; the data
# files keep every column, so partition folders can be read on their own).
PART = "pvalue"


class TableStore:
    """Versioned Parquet tables and load cursors under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._current: dict[str, tuple[int, str]] = {}
        self._parts: dict[str, tuple[dict[str, str], T.StructType]] = {}
        self._cursors: dict[str, dict[str, dict]] = {}
        # The files of a version never change, so they are listed once for all its readers.
        self._frames: dict[str, DataFrame] = {}
        self._commit = 0
        self._held: list[tuple] | None = None
        self._load_manifest()

    @property
    def _manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _load_manifest(self) -> None:
        try:
            rows = self.spark.read.schema(_MANIFEST).parquet(self._manifest_path).orderBy("commit").collect()
        except AnalysisException:
            return
        for r in rows:
            self._apply(*[r[f.name] for f in _MANIFEST.fields])

    def _apply(self, commit, table, version, path, layer, key, settings, parts=None, schema=None) -> None:
        self._commit = max(self._commit, int(commit))
        if table is not None:
            self._frames.pop(table, None)
            self._current[table] = (int(version), path)
            if parts is not None:
                # A commit names only the folders it adds, and with null those it drops.
                folders = {**self._parts.get(table, ({}, None))[0], **json.loads(parts)}
                self._parts[table] = ({k: v for k, v in folders.items() if v}, T.StructType.fromJson(json.loads(schema)))
            else:
                self._parts.pop(table, None)
        if layer is not None:
            self._cursors.setdefault(layer, {})[key] = json.loads(settings)

    def _append(self, table=None, version=None, path=None, cursor=None, parts=None, schema=None) -> None:
        layer, key, settings = cursor if cursor else (None, None, None)
        text = json.dumps(settings, ensure_ascii=False, sort_keys=True) if cursor else None
        parts_text = json.dumps(parts, sort_keys=True) if parts is not None else None
        schema_text = schema.json() if schema is not None else None
        row = (self._commit + 1, table, version, path, layer, key, text, parts_text, schema_text)
        if self._held is None:
            self._commit_rows([row])
        else:
            self._held.append(row)
        self._apply(*row)

    def _commit_rows(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode("append").parquet(self._manifest_path)

    @contextmanager
    def together(self) -> Iterator[None]:
        """Commit all tables and cursors written inside at once, at the end; if it fails, none of them.

        Inside, this store already reads what it has written.
        """
        before = copy.deepcopy((self._current, self._parts, self._cursors, self._commit))
        self._held = []
        try:
            yield
            if self._held:
                self._commit_rows(self._held)
        except BaseException:
            self._current, self._parts, self._cursors, self._commit = before
            self._frames.clear()
            raise
        finally:
            self._held = None

    def exists(self, name: str) -> bool:
        return name in self._current

    def read(self, name: str) -> DataFrame | None:
        """The current state of a table, or None if it was never written."""
        if name not in self._current:
            return None
        if name not in self._frames:
            self._frames[name] = self._open(name)
        return self._frames[name]

    def _open(self, name: str) -> DataFrame:
        if name in self._parts:
            folders, schema = self._parts[name]
            if not folders:
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).parquet(*folders.values())
        return self.spark.read.parquet(self._current[name][1])

    def read_partitions(self, name: str, prefixes: list[str]) -> DataFrame | None:
        """Only the partitions of a partitioned table whose value starts with one of ``prefixes``
        (for example the months '2026-03' of day partitions); the others are not listed."""
        if name not in self._parts:
            return self.read(name)
        folders, schema = self._parts[name]
        chosen = [p for v, p in folders.items() if any(v.startswith(x) for x in prefixes)]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        if len(chosen) == len(folders):
            return self.read(name)
        return self.spark.read.schema(schema).parquet(*chosen)

    def write_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_col: str,
        touched: list,
        cursor: tuple[str, str, dict] | None = None,
    ) -> DataFrame:
        """Replace only the partitions whose ``partition_col`` value is in ``touched``.

        ``df`` holds the complete new content of those partitions. The new version is made
        of the previous version's folders for untouched partitions plus new folders for the
        touched ones that still have rows; a touched partition left without rows simply
        drops out of the version. Untouched partitions are neither read nor rewritten.
        The rows of a partition are brought together first, so a small one is a single file;
        adaptive execution splits a large one.
        """
        version = self._current.get(name, (0, ""))[0] + 1
        path = f"{self.root}/{name}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        folders: dict[str, str | None] = {str(value): None for value in touched}
        present = [r[0] for r in df.select(F.col(partition_col).cast("string")).distinct().collect()]
        if present:
            placed = df.withColumn(PART, F.col(partition_col).cast("string")).hint("rebalance", F.col(PART))
            placed.write.mode("errorifexists").partitionBy(PART).parquet(path)
            for value in present:
                folders[value] = f"{path}/{PART}={value}"
        self._append(name, version, path, cursor, parts=folders, schema=df.schema)
        return self.read(name)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        cursor: tuple[str, str, dict] | None = None,
    ) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and commit it, together with the
        (layer, workflow_key, settings) ``cursor`` of the load when one is given."""
        version = self._current.get(name, (0, ""))[0] + 1
        path = f"{self.root}/{name}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._append(name, version, path, cursor)
        return self.read(name)

    def append(self, name: str, df: DataFrame, cursor: tuple[str, str, dict] | None = None) -> DataFrame:
        """Add the rows of ``df`` to a table, with the ``cursor`` of the load, and return them as stored.

        Nothing stored before is read or written.
        """
        folder = self._next_folder(name)
        path = f"{self.root}/{name}/{folder}"
        df.write.mode("errorifexists").parquet(path)
        self._add_folder(name, folder, df.schema, cursor)
        return self.spark.read.schema(df.schema).parquet(path)

    def append_runs(self, name: str, df: DataFrame, run: Column, cursors: dict[int, tuple[str, str, dict]]) -> None:
        """Add the rows of several runs to a table with one write, and then commit run after run with its own cursor.

        ``run`` gives each row's run, and ``cursors`` each run's cursor in the order to commit.
        """
        folder = self._next_folder(name)
        df.withColumn(PART, run).write.mode("errorifexists").partitionBy(PART).parquet(f"{self.root}/{name}/{folder}")
        for number, cursor in cursors.items():
            self._add_folder(name, f"{folder}/{PART}={number}", df.schema, cursor)

    def _next_folder(self, name: str) -> str:
        return f"v{self._current.get(name, (0, ''))[0] + 1:06d}-{uuid.uuid4().hex[:8]}"

    def _add_folder(self, name: str, folder: str, schema: T.StructType, cursor: tuple[str, str, dict] | None) -> None:
        version, last = self._current.get(name, (0, ""))
        path = f"{self.root}/{name}/{folder}"
        whole = {last.rsplit("/", 1)[1]: last} if last and name not in self._parts else {}
        self._append(name, version + 1, path, cursor, parts={**whole, folder: path}, schema=schema)

    # -------------------------------------------------------------- cursors

    def cursors(self, layer: str) -> dict[str, dict]:
        return {k: dict(v) for k, v in self._cursors.get(layer, {}).items()}

    def get_cursor(self, layer: str, key: str, default: dict) -> dict:
        return self.cursors(layer).get(key, default)

    def set_cursor(self, layer: str, key: str, settings: dict) -> None:
        """Move a workflow's cursor without writing data (for example, to reset it)."""
        self._append(cursor=(layer, key, settings))

    def settings_table(self, layer: str) -> DataFrame:
        """The layer's cursor table: workflow_key, workflow_settings (JSON text)."""
        rows = [(k, json.dumps(v, ensure_ascii=False, sort_keys=True)) for k, v in sorted(self.cursors(layer).items())]
        return self.spark.createDataFrame(rows, "workflow_key string, workflow_settings string")
