"""Publishing CSV exports, tables and reports."""

import json
import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.execution import make_unique_path
from patronlens.sources.tables import CSV_DIALECT
from patronlens.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


def write_csv(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write CSV with a header to a new directory. For a sorted DataFrame, part file names follow the sort order."""
    df.write.options(**CSV_DIALECT, header="true").partitionBy(*partition_by).csv(path)


def export_table(df: DataFrame, path: str, *partition_by: str) -> str:
    """Publish ``df`` as the next CSV version under ``path`` and return that version's directory."""
    with VersionedFolder(df.sparkSession, path).publish() as version_dir:
        write_csv(df, version_dir, *partition_by)
    log.info("Exported %s", version_dir)
    return version_dir


def export_ids(
    df: DataFrame, path: str, id_col: str = "customer_id", header: str | None = None
) -> str:
    """Publish one column as an ID list. The new list supersedes the previous version even if it is empty."""
    return export_table(df.select(F.col(id_col).alias(header or id_col)), path)


class JobOutput:
    """A job's output directory, with one versioned subdirectory for each named result.

    If ``output_dir`` is omitted, results are written to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            str(output_dir) if output_dir else make_unique_path(spark, "output")
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def versions(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path(name))

    def current(self, name: str) -> str:
        """Return the directory of a result's latest committed version."""
        version_dir = self.versions(name).current()
        if version_dir is None:
            raise FileNotFoundError(f"Nothing is published under {self.path(name)}.")
        return version_dir

    def csv(self, name: str, df: DataFrame, *partition_by: str) -> str:
        return export_table(df, self.path(name), *partition_by)

    def ids(self, name: str, df: DataFrame, header: str) -> str:
        return export_ids(df, self.path(name), header=header)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as Parquet and return the stored table."""
        with self.versions(name).publish() as version_dir:
            df.write.parquet(version_dir)
        log.info("Stored %s", version_dir)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def report(self, name: str, metrics: Any) -> None:
        """Publish a small set of metrics as JSON and log them."""
        versioned_folder = self.versions(name)
        with versioned_folder.publish() as version_dir:
            versioned_folder.files.create(
                f"{version_dir}/report.json", json.dumps(metrics, indent=2)
            )
        log.info("%s: %s", name, metrics)

    def read_csv(self, name: str) -> DataFrame:
        """Read the current version of a CSV export, with all columns as strings."""
        return self.spark.read.options(
            **CSV_DIALECT, header="true", multiLine="true"
        ).csv(self.current(name))

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current(name))

    def read_report(self, name: str) -> Any:
        return json.loads(
            self.versions(name).files.read(f"{self.current(name)}/report.json")
        )
