"""Parquet tables that are updated incrementally, by monthly partition overwrite or by keyed upsert."""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.execution import create_local_df, union_all
from patronlens.operators.joins import Lookup
from patronlens.operators.ranking import get_latest_per_key
from patronlens.sources.schemas import Schema, to_ddl
from patronlens.sources.versions import VersionedFolder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FINGERPRINT_FILE = "_STAMP"
_MANIFEST_FILE = "_manifest.json"

# Maps each bucket to the versions that contain a part of it, oldest first.
_Parts = dict[int, list[str]]


class MonthlyTable:
    """A table partitioned by a nullable column that holds the first day of a month.

    A write atomically overwrites the partitions it covers and leaves the others unchanged.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema, month: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.schema = schema
        self.month = month

    def write(self, df: DataFrame, stamps: Mapping[date, str] | None = None) -> None:
        """Overwrite the partitions present in ``df``, plus those in ``stamps`` even if they have no rows.

        ``stamps`` maps a month to a fingerprint, stored with the partition to identify the inputs it was built from.
        """
        with self.folder.publish() as version_path:
            df.select(*self.schema).write.partitionBy(self.month).parquet(version_path)
            for month, fingerprint in (stamps or {}).items():
                self.folder.files.create(
                    f"{version_path}/{self.month}={month}/{_FINGERPRINT_FILE}",
                    fingerprint,
                )

    def stamps(self) -> dict[date | None, str]:
        """Return the fingerprint of each monthly partition that has one."""
        paths = {
            month: f"{partition_path}/{_FINGERPRINT_FILE}"
            for month, partition_path in self.months().items()
        }
        return {
            month: self.folder.files.read(path)
            for month, path in paths.items()
            if self.folder.files.exists(path)
        }

    def months(self) -> dict[date | None, str]:
        """Return the current partition path of each month, with ``None`` as the key of the null partition."""
        partition_paths: dict[date | None, str] = {}
        for version_path in self.folder.newest_first():
            for name in self.folder.files.children(version_path):
                column, _, value = name.partition("=")
                if column == self.month:
                    month = (
                        None if value == _NULL_PARTITION else date.fromisoformat(value)
                    )
                    partition_paths.setdefault(month, f"{version_path}/{name}")
        return partition_paths

    def read(self, months: Sequence[date | None] | None = None) -> DataFrame:
        """Read the given months, or all by default. Other partitions are pruned without listing their files."""
        paths_by_version: dict[str, list[str]] = {}
        for month, partition_path in self.months().items():
            if months is None or month in months:
                paths_by_version.setdefault(
                    partition_path.rpartition("/")[0], []
                ).append(partition_path)
        if not paths_by_version:
            return create_local_df(self.spark, [], to_ddl(self.schema))
        return union_all(
            self.spark.read.schema(to_ddl(self.schema))
            .option("basePath", version_path)
            .parquet(*partition_paths)
            for version_path, partition_paths in paths_by_version.items()
        ).select(*self.schema)


class KeyedTable:
    """A merge-on-read table with one row per key and last-write-wins semantics.

    Rows are hash-bucketed by the first key column and sorted by key. An upsert writes only its input rows and is
    idempotent. When a bucket has more than ``max_parts`` parts, the newest ones are compacted; an older part is
    included only once the newer ones add up to its size. Write cost therefore scales with batch size, not table size.
    ``buckets`` defaults to the square root of the session's shuffle partition count and is fixed by the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        max_parts: int = 8,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.schema = schema
        self.key = list(key)
        self.max_parts = max_parts
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.buckets = (
            self._manifest().get("buckets") or buckets or math.isqrt(shuffle_partitions)
        )

    def versions_in_use(self) -> list[str]:
        """Return the current version and those its manifest references, oldest first. The others can be expired."""
        referenced = {
            f"{self.folder.path}/{version}"
            for versions in self._parts().values()
            for version in versions
        }
        return sorted(filter(None, referenced | {self.folder.current()}))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._publish(df, {})

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df`` and return its rows as read back from storage. Keys must be unique and non-null."""
        self._compact()
        return self._scan(self._publish(df, self._parts()))

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``matching`` on the first key column.

        With ``matching``, the scan is pruned to the buckets of its keys and to the row groups within their range.
        """
        if matching is None:
            return self._current(self._parts())
        join_key = self.key[0]
        lookup = Lookup.of(matching.select(join_key).distinct())
        buckets, min_key, max_key = lookup.table.agg(
            F.collect_set(self._bucket()), F.min(join_key), F.max(join_key)
        ).first()
        parts = {
            bucket: versions
            for bucket, versions in self._parts().items()
            if bucket in buckets
        }
        in_range = F.col(join_key).between(min_key, max_key)
        return self._current(
            parts, lambda df: lookup.join(df.filter(in_range), [join_key], "left_semi")
        )

    def _current(
        self,
        parts: _Parts,
        filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the latest row for each key within the given parts."""
        current_df = filter_rows(
            self._scan([(versions[0], bucket) for bucket, versions in parts.items()])
        )
        deltas = defaultdict(list)
        for bucket, versions in parts.items():
            for version in versions[1:]:
                deltas[version].append((version, bucket))
        if deltas:
            changes_df = filter_rows(
                union_all(
                    self._scan(delta).withColumn("_version", F.lit(name))
                    for name, delta in deltas.items()
                )
            )
            latest_df = (
                get_latest_per_key(changes_df, self.key, ["_version"])
                if len(deltas) > 1
                else changes_df
            )
            current_df = current_df.join(changes_df, self.key, "left_anti").unionByName(
                latest_df.drop("_version")
            )
        return current_df.select(*self.schema)

    def _compact(self) -> None:
        parts = self._parts()
        to_compact = {
            bucket: self._newest_run(bucket, versions)
            for bucket, versions in parts.items()
            if len(versions) > self.max_parts
        }
        if to_compact:
            retained_parts = {
                bucket: versions[: len(versions) - len(to_compact.get(bucket, ()))]
                for bucket, versions in parts.items()
            }
            self._publish(self._current(to_compact), retained_parts)

    def _newest_run(self, bucket: int, versions: list[str]) -> list[str]:
        """Select a bucket's newest parts for compaction, always at least two.

        The selection starts at the oldest part that is no larger than all newer parts combined.
        """
        sizes = [
            self.folder.files.size(self._path(version, bucket)) for version in versions
        ]
        return versions[
            next(
                (i for i in range(len(sizes) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
                -2,
            ) :
        ]

    def _publish(self, df: DataFrame, retained_parts: _Parts) -> list[tuple[str, int]]:
        """Publish ``df`` as new parts appended to ``retained_parts``, and return the new parts."""
        bucketed_df = df.select(*self.schema, self._bucket().alias("_bucket")).hint(
            "rebalance", "_bucket"
        )
        with self.folder.publish() as version_path:
            bucketed_df.sortWithinPartitions("_bucket", *self.key).write.partitionBy(
                "_bucket"
            ).parquet(version_path)
            version = version_path.rpartition("/")[2]
            buckets = [
                int(child.partition("=")[2])
                for child in self.folder.files.children(version_path)
                if "=" in child
            ]
            parts = retained_parts | {
                bucket: [*retained_parts.get(bucket, ()), version] for bucket in buckets
            }
            self.folder.files.create(
                f"{version_path}/{_MANIFEST_FILE}",
                json.dumps({"buckets": self.buckets, "parts": parts}),
            )
        return [(version, bucket) for bucket in buckets]

    def _bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.key[0]).cast("string")), F.lit(self.buckets)
        )

    def _manifest(self) -> dict:
        version_path = self.folder.current()
        return (
            json.loads(self.folder.files.read(f"{version_path}/{_MANIFEST_FILE}"))
            if version_path
            else {}
        )

    def _parts(self) -> _Parts:
        return {
            int(bucket): versions
            for bucket, versions in self._manifest().get("parts", {}).items()
        }

    def _path(self, version: str, bucket: int) -> str:
        return f"{self.folder.path}/{version}/_bucket={bucket}"

    def _scan(self, parts: Sequence[tuple[str, int]]) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *[self._path(*part) for part in parts]
        )
