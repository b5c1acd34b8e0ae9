"""Persistent index of document frequency per line, stored LSM-style as levels of sorted runs of line hashes."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.execution import union_all
from patronlens.sources.versions import VersionedFolder

_RUN_SCHEMA = "line_hash binary, documents bigint"
_MANIFEST_FILE = "manifest.json"


class LineIndex:
    """Tracks which lines have occurred in at least ``min_documents`` documents, across any number of batches.

    Each batch writes a level-0 run with the updated totals for its lines, so a line's total is its maximum across all
    runs. Once a level has ``fanout`` runs, they are compacted into one run on the next level. This keeps both the run
    count and write amplification logarithmic. Runs are Parquet tables, bucketed and sorted by hash, so they are never
    shuffled, either when sort-merge joined with a batch or during compaction.

    A batch is committed when its manifest is published, so an interrupted job can safely retry it. ``min_documents``
    and ``buckets`` (default: the session's shuffle partition count) are fixed by the first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_documents: int = 10,
        fanout: int = 4,
        buckets: int | None = None,
    ):
        if min_documents < 1 or fanout < 2:
            raise ValueError("min_documents must be at least 1 and fanout at least 2.")
        self.spark = spark
        self.min_documents = min_documents
        self.fanout = fanout
        self._versions = VersionedFolder(spark, path)
        manifest = self._manifest()
        if manifest.get("min_documents", min_documents) != min_documents:
            raise ValueError(
                f"The index in {path} was built with min_documents={manifest['min_documents']}."
            )
        self.buckets = (
            manifest.get("buckets")
            or buckets
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def levels(self) -> list[list[str]]:
        """Return the paths of the active runs by level, relative to the index root. Other runs can be expired."""
        return self._manifest().get("levels", [])

    def common_lines(self) -> DataFrame:
        """Return the ``line_hash`` of every line that has reached ``min_documents``."""
        run_paths = [self._folder(run) for level in self.levels() for run in level]
        entries = self.spark.read.schema(_RUN_SCHEMA).parquet(*run_paths)
        return entries.filter(F.col("documents") >= self.min_documents).select(
            "line_hash"
        )

    def add(self, occurrences: DataFrame, batch_id: int) -> None:
        """Count one document for each row's ``line_hash``. Batch IDs at or below the last committed ID are skipped."""
        if batch_id <= self._manifest().get("batch", batch_id - 1):
            return
        levels = self.levels()
        entries = self._new_totals(
            occurrences, [run for level in levels for run in level]
        )
        with self._versions.publish() as version:
            for level, runs in enumerate(levels := [*levels, []]):
                runs.append(
                    self._write_run(
                        entries, f"{version.rpartition('/')[2]}/level-{level}"
                    )
                )
                if len(runs) < self.fanout:
                    break
                entries = self._merged(runs)
                runs.clear()
            manifest = {
                "batch": batch_id,
                "min_documents": self.min_documents,
                "buckets": self.buckets,
            }
            manifest["levels"] = levels if levels[-1] else levels[:-1]
            self._versions.files.create(
                f"{version}/{_MANIFEST_FILE}", json.dumps(manifest)
            )

    def _new_totals(self, occurrences: DataFrame, runs: list[str]) -> DataFrame:
        """Add the batch's counts to the stored totals. Lines that are already common need no update and are omitted."""
        counts = occurrences.groupBy("line_hash").agg(F.count("*").alias("added"))
        counts = counts.repartition(self.buckets, "line_hash").withColumn(
            "known", F.lit(0)
        )
        for run in runs:
            joined = counts.join(self._read_run(run).hint("merge"), "line_hash", "left")
            counts = joined.withColumn("known", F.greatest("known", "documents")).drop(
                "documents"
            )
        return counts.filter(F.col("known") < self.min_documents).selectExpr(
            "line_hash", "known + added AS documents"
        )

    def _merged(self, runs: list[str]) -> DataFrame:
        return (
            union_all(map(self._read_run, runs))
            .groupBy("line_hash")
            .agg(F.max("documents").alias("documents"))
        )

    def _write_run(self, entries: DataFrame, run: str) -> str:
        with self._table_name() as name:
            writer = entries.write.bucketBy(self.buckets, "line_hash").sortBy(
                "line_hash"
            )
            writer.saveAsTable(name, format="parquet", path=self._folder(run))
        return run

    def _read_run(self, run: str) -> DataFrame:
        location = self._folder(run).replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, since bucketing requires the catalog. Dropping the external table keeps its files."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _folder(self, run: str) -> str:
        return self._versions.files.qualified(f"{self._versions.path}/{run}")

    def _manifest(self) -> dict[str, Any]:
        version = self._versions.current()
        return (
            json.loads(self._versions.files.read(f"{version}/{_MANIFEST_FILE}"))
            if version
            else {}
        )
