"""Persisted customer metrics, updated incrementally from new invoice lines without rescanning the history."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.execution import run_concurrently, materialize_with_metrics
from patronlens.functions.money import decimal_total
from patronlens.operators.cleaning import filter_booked_lines
from patronlens.operators.joins import lookup_join
from patronlens.sources.versions import VersionedFolder

_CUSTOMER_SCHEMA = "customer_id bigint, last_purchase timestamp_ntz, frequency bigint, spend decimal(38, 4)"

# Schema of each deduplication ledger. The first column is the sort key.
_LEDGER_SCHEMAS = {
    "invoices": "invoice string, customer_id bigint",
    "line_ids": "line_id bigint",
}


class RfmState:
    """Per-customer metrics in a versioned folder, with deduplication ledgers that make merges idempotent.

    Every version holds the full ``customers`` table and one part of each ledger, ``invoices`` and ``line_ids``. The
    ledgers prevent double counting of invoices that span batches and of redelivered lines. All three are published
    atomically, so an interrupted merge leaves the previous state intact.

    A merge reads only the ledger row groups within its batch's key range, and shuffles only the entries that match
    the batch. Parts are compacted on a binary-counter schedule: merge 8 compacts the parts from merges 4, 6 and 7.
    The number of active parts therefore grows logarithmically, and the initial build's part is never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        return self.folder.current() is not None

    def build(self, history: DataFrame) -> None:
        """Build the initial state from raw invoice lines without ids; duplicate lines are all counted."""
        if self.exists():
            raise FileExistsError(f"{self.folder.path} already holds a state.")
        with self.folder.publish() as version:
            invoices = _aggregate_by_invoice(filter_booked_lines(history)).withColumn(
                "frequency", F.lit(1).cast("long")
            )
            invoices.sortWithinPartitions("invoice").write.parquet(
                f"{version}/invoices"
            )
            self._write_customers(
                version,
                self.spark.read.schema(_CUSTOMER_SCHEMA).parquet(f"{version}/invoices"),
            )

    def merge(self, feed: DataFrame) -> int:
        """Merge the booked feed lines whose ``line_id`` is new, and return the number of lines merged."""
        versions = self._versions()
        base_versions = versions[:1]
        delta_versions = [versions[i] for i in _binary_prefixes(len(versions) - 1)]
        required_cols = [
            "line_id",
            "customer_id",
            "invoice",
            "invoice_date",
            "quantity",
            "price",
        ]
        # Deduplicate first, so that a repeatedly redelivered line cannot become a hot key in the join.
        new_lines, stats = _materialize_batch(
            filter_booked_lines(feed).select(*required_cols).distinct()
        )
        if delta_versions and stats["lines"]:
            new_lines, stats = _materialize_batch(
                new_lines.join(
                    self._known("line_ids", delta_versions, new_lines, stats),
                    "line_id",
                    "left_anti",
                )
            )
        if not stats["lines"]:
            return 0
        seen_invoices = self._known(
            "invoices", base_versions + delta_versions, new_lines, stats
        ).withColumn("frequency", F.lit(0).cast("long"))
        invoices = (
            _aggregate_by_invoice(new_lines)
            .join(seen_invoices, ["customer_id", "invoice"], "left")
            .fillna({"frequency": 1})
        )
        versions_to_compact = delta_versions[len(_binary_prefixes(len(versions))) - 1 :]
        with self.folder.publish() as version:
            run_concurrently(
                self.spark,
                lambda: self._write_ledger(
                    version, "line_ids", new_lines, versions_to_compact
                ),
                lambda: self._write_ledger(
                    version,
                    "invoices",
                    invoices.filter("frequency = 1"),
                    versions_to_compact,
                ),
                lambda: self._write_customers(
                    version,
                    invoices.drop("invoice").unionByName(self._customers(versions[-1])),
                ),
            )
        return stats["lines"]

    def activity(self, initial: bool = False) -> DataFrame:
        """Return ``last_purchase``, ``frequency`` and ``monetary`` per customer from the latest or initial version."""
        customers = self._customers(self._versions()[0 if initial else -1])
        return customers.selectExpr(
            "customer_id", "last_purchase", "frequency", "double(spend) AS monetary"
        )

    def _versions(self) -> list[str]:
        versions = list(self.folder.newest_first())[::-1]
        if not versions:
            raise FileNotFoundError(f"No state has been built in {self.folder.path}.")
        return versions

    def _customers(self, version: str) -> DataFrame:
        return self.spark.read.schema(_CUSTOMER_SCHEMA).parquet(f"{version}/customers")

    def _ledger(self, name: str, versions: list[str]) -> DataFrame:
        return self.spark.read.schema(_LEDGER_SCHEMAS[name]).parquet(
            *[f"{version}/{name}" for version in versions]
        )

    def _known(
        self,
        name: str,
        versions: list[str],
        batch: DataFrame,
        key_ranges: dict[str, Any],
    ) -> DataFrame:
        """Return the ledger entries that also appear in the batch."""
        ledger = self._ledger(name, versions)
        in_range = ledger.filter(ledger[0].between(*key_ranges[ledger.columns[0]]))
        return lookup_join(
            in_range,
            batch.select(*ledger.columns).distinct(),
            ledger.columns,
            "left_semi",
        )

    def _write_ledger(
        self,
        version: str,
        name: str,
        entries: DataFrame,
        versions_to_compact: list[str],
    ) -> None:
        existing = self._ledger(name, versions_to_compact)
        merged = entries.select(*existing.columns).union(existing)
        merged.sortWithinPartitions(existing.columns[0]).write.parquet(
            f"{version}/{name}"
        )

    def _write_customers(self, version: str, partial_totals: DataFrame) -> None:
        customers = partial_totals.groupBy("customer_id").agg(
            F.max("last_purchase").alias("last_purchase"),
            F.sum("frequency").alias("frequency"),
            F.sum("spend").alias("spend"),
        )
        customers.write.parquet(f"{version}/customers")


def _binary_prefixes(merge_count: int) -> list[int]:
    """Return the merge numbers whose ledger parts cover the first ``merge_count`` merges, e.g. [4, 6, 7] for 7."""
    return sorted(
        {merge_count >> bit << bit for bit in range(merge_count.bit_length())}
    )


def _materialize_batch(lines: DataFrame) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a batch and return it with its row count and its min/max range for each ledger's sort key."""
    bounds = {
        f"{bound}_{name}": f"{bound}({name})"
        for name in ("line_id", "invoice")
        for bound in ("min", "max")
    }
    batch, stats = materialize_with_metrics(lines, lines="count(*)", **bounds)
    return batch, stats | {
        name: (stats[f"min_{name}"], stats[f"max_{name}"])
        for name in ("line_id", "invoice")
    }


def _aggregate_by_invoice(lines: DataFrame) -> DataFrame:
    aggregations = [
        F.max("invoice_date").alias("last_purchase"),
        decimal_total().alias("spend"),
    ]
    return lines.groupBy("customer_id", "invoice").agg(*aggregations)
