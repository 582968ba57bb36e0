"""Versioned Parquet tables with an append-only manifest.

Every write goes to a new folder; a version becomes visible only when its manifest row is
appended after the data write has finished.  Readers take the newest published version, so a
failed or half-written version is never read, a path being read is never overwritten, and
nothing is deleted.  One writer per store is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType
from pyspark.errors import AnalysisException

MANIFEST = StructType([
    StructField("table", StringType()),
    StructField("version", LongType()),
    StructField("path", StringType()),
    StructField("published_at", TimestampType()),
])


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``); an error when unset."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder for their tables")
    return folder


def new_store_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables inside the shared checkpoint folder."""
    return _join(shared_folder(spark), f"{name}-{uuid.uuid4().hex[:12]}")


class TableStore:
    """Named tables under ``root``, each a series of immutable versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = _join(self.root, "_manifest")
        self._versions: list[tuple[str, int, str, datetime]] | None = None
        self._waiting: list[tuple[str, int, str, datetime]] | None = None

    def _manifest_rows(self) -> list[tuple[str, int, str, datetime]]:
        """The manifest, read once (one small row per published version) and then kept current.

        The store has a single writer, so after the first read every publish updates this copy.
        """
        if self._versions is None:
            try:
                rows = self.spark.read.schema(MANIFEST).parquet(self.manifest_path).collect()
            except AnalysisException:
                rows = []
            self._versions = [(r["table"], r["version"], r["path"], r["published_at"]) for r in rows]
        return self._versions

    def latest_version(self, table: str, before: int | None = None) -> tuple[int, str] | None:
        """(version, path) of the newest published version, optionally older than ``before``."""
        found = [
            (v, published, path) for t, v, path, published in self._manifest_rows()
            if t == table and (before is None or v < before)
        ]
        if not found:
            return None
        v, _, path = max(found, key=lambda x: (x[0], x[1]))
        return v, path

    def read(self, table: str, schema: StructType, before: int | None = None) -> DataFrame:
        """The newest published version of ``table`` (older than ``before``), or an empty table."""
        latest = self.latest_version(table, before)
        if latest is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(latest[1])

    def new_path(self, table: str, version: int) -> str:
        """A folder that no version has used."""
        return _join(self.root, table, f"v{version:08d}-{uuid.uuid4().hex[:12]}")

    def write(self, table: str, version: int, df: DataFrame, partition_by: list[str] | None = None,
              sort_by: list[str] | None = None, range_by: list[str] | None = None) -> str:
        """Write a new version and publish it; returns its path.

        ``range_by`` range-partitions the rows and ``sort_by`` sorts each file, so Parquet min/max
        statistics let lookups by those columns skip most row groups.
        """
        path = self.new_path(table, version)
        out = df
        if range_by:
            out = out.repartitionByRange(*range_by)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._publish(table, version, path)
        return path

    def _publish(self, table: str, version: int, path: str) -> None:
        rows = self._manifest_rows()
        row = (table, int(version), path, datetime.now(timezone.utc).replace(tzinfo=None))
        if self._waiting is None:
            self._append_to_manifest([row])
        else:
            self._waiting.append(row)
        rows.append(row)

    def _append_to_manifest(self, rows: list[tuple[str, int, str, datetime]]) -> None:
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(self.manifest_path)

    @contextmanager
    def published_together(self) -> Iterator[None]:
        """Publish all versions written inside at once, or none if something fails."""
        before = list(self._manifest_rows())
        self._waiting = []
        try:
            yield
            if self._waiting:
                self._append_to_manifest(self._waiting)
        except BaseException:
            self._versions = before
            raise
        finally:
            self._waiting = None

    def published_at(self, table: str, version: int) -> datetime | None:
        """When the version was last published, or None."""
        return max((p.replace(tzinfo=None) for t, v, _, p in self._manifest_rows() if (t, v) == (table, version)), default=None)

    def put_part(self, table: str, part: int, df: DataFrame) -> None:
        """Write one part (a load) of a table made of parts; writing it again replaces it."""
        self.write(f"{table}/part", part, df)

    def read_parts(self, table: str, schema: StructType) -> DataFrame:
        """All parts of a table, each as it was last written."""
        newest: dict[int, tuple[datetime, str]] = {}
        for t, v, path, published in self._manifest_rows():
            if t == f"{table}/part":
                newest[v] = max(newest.get(v, (datetime.min, "")), (published.replace(tzinfo=None), path))
        if not newest:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(path for _, path in newest.values()))

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to an append-only table (audit events, quarantine)."""
        df.write.mode("append").parquet(_join(self.root, table))
        if self.latest_version(f"_appended/{table}") is None:
            self._publish(f"_appended/{table}", 0, _join(self.root, table))

    def read_appended(self, table: str, schema: StructType) -> DataFrame:
        """All rows appended to ``table`` so far (an empty table before the first append)."""
        if self.latest_version(f"_appended/{table}") is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(_join(self.root, table))
