"""Upserts of re-exported rows into a customer snapshot.

An update replaces the customer's whole row, and the latest ``exported_at`` wins regardless of arrival
order. ``change_type`` is ``kept``, ``updated``, or ``inserted`` for a customer not in the original snapshot.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.operators.ranking import get_latest_per_key
from patronlens.sources.schemas import CUSTOMER_SNAPSHOT, SNAPSHOT_UPDATES
from patronlens.sources.stores import KeyedTable


def get_latest_exports(updates: DataFrame) -> DataFrame:
    """Return the latest exported row for each customer. Also supports streaming DataFrames."""
    return get_latest_per_key(updates, ["master_id"], ["exported_at"])


def apply_snapshot_updates(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the snapshot with the updates applied, without persisting anything."""
    latest_updates = get_latest_exports(updates)
    return snapshot.join(latest_updates, "master_id", "left_anti").unionByName(
        latest_updates.select(*CUSTOMER_SNAPSHOT)
    )


class SnapshotStore:
    """A persisted snapshot with idempotent merges; update batches may arrive out of order or be replayed."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, {**SNAPSHOT_UPDATES, "change_type": "string"}, ["master_id"]
        )

    def exists(self) -> bool:
        return bool(self.table.versions_in_use())

    def build(self, snapshot: DataFrame) -> None:
        self.table.replace(
            snapshot.selectExpr(
                "*", "NULL::TIMESTAMP_NTZ AS exported_at", "'kept' AS change_type"
            )
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert the updates that are newer than the stored rows. Only three stored columns are read."""
        stored = self.read().selectExpr(
            "master_id", "exported_at AS stored_at", "change_type AS stored_as"
        )
        newer_updates = (
            get_latest_exports(updates)
            .join(stored, "master_id", "left")
            .filter("stored_at IS NULL OR exported_at > stored_at")
        )
        change_type = F.expr(
            "IF(stored_as IN ('kept', 'updated'), 'updated', 'inserted')"
        )
        self.table.upsert(newer_updates.withColumn("change_type", change_type))

    def read(self) -> DataFrame:
        return self.table.read()
