"""Run restartable streaming queries over directories of Parquet files."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from patronlens.execution import is_local, transient_tables
from patronlens.sources.exports import JobOutput
from patronlens.sources.files import Files, escape_glob
from patronlens.sources.schemas import TABLES, to_ddl
from patronlens.sources.stores import KeyedTable

# Late data is always accepted, so state is never evicted. RocksDB keeps it on disk instead of on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs an extra read on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store settings that are unset in the session. A query copies them on start."""
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Each partition has its own state store, and Spark never coalesces partitions as it does in batch queries.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _SETTINGS_LOCK:
        unset_names = [name for name in settings if spark.conf.get(name, None) is None]
        for name in unset_names:
            spark.conf.set(name, settings[name])
        try:
            yield
        finally:
            for name in unset_names:
                spark.conf.unset(name)


class StreamJob:
    """Manages the sources, sinks and checkpoints of one streaming job.

    By default a run processes the files that arrived since the last run with the same ``output_dir`` and then
    stops, which suits scheduled jobs. With an ``interval`` such as ``"1 minute"``, it keeps running on that trigger.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ):
        self.spark = spark
        self.output = JobOutput(spark, output_dir)
        self._source_options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._writers: dict[str, DataStreamWriter] = {}

    def read(self, data_dir: str, table: str) -> DataFrame:
        """Read a known input table as a stream with its declared schema. Its directory may still be empty."""
        if not Files(self.spark).exists(f"{data_dir}/{table}.parquet"):
            raise FileNotFoundError(f"{data_dir} does not hold {table}.parquet.")
        # A glob pattern lets the source path be either a single file or a directory.
        pattern = f"{escape_glob(str(data_dir))}/{{{table}.parquet}}"
        # By default Spark skips files modified more than a week before the newest file it has seen.
        options = {**self._source_options, "maxFileAge": "36500d"}
        return (
            self.spark.readStream.schema(to_ddl(TABLES[table]))
            .options(**options)
            .parquet(pattern)
        )

    def keyed_table(
        self, name: str, template_df: DataFrame, key: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, self.output.path(name), dict(template_df.dtypes), key
        )

    def append(self, name: str, stream_df: DataFrame, *partition_by: str) -> None:
        """Append a stream to a Parquet table. Spark's file sink commits every micro-batch exactly once."""
        writer = stream_df.writeStream.format("parquet").option(
            "path", self.output.path(name)
        )
        self._writers[name] = writer.partitionBy(*partition_by)

    def appended(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read the rows that :meth:`append` has committed so far."""
        return self.spark.read.schema(template_df.schema).parquet(
            self.output.path(name)
        )

    def on_change(
        self,
        name: str,
        aggregated_df: DataFrame,
        handler: Callable[[DataFrame], object],
    ) -> None:
        """Pass the aggregate rows updated by each micro-batch to ``handler``, which must be idempotent.

        Intermediate tables are removed at the end of each micro-batch.
        """

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with transient_tables(self.spark):
                handler(batch_df)

        self._writers[name] = aggregated_df.writeStream.outputMode(
            "update"
        ).foreachBatch(process_batch)

    def upsert(
        self, name: str, aggregated_df: DataFrame, key: Sequence[str]
    ) -> KeyedTable:
        """Upsert a streaming aggregate into a keyed table. Replaying a micro-batch is idempotent."""
        table = self.keyed_table(name, aggregated_df, key)
        self.on_change(name, aggregated_df, table.upsert)
        return table

    def run(self) -> None:
        """Run all queries concurrently until they terminate. If one fails, the others are stopped."""
        queries = []
        try:
            with _apply_state_settings(self.spark):
                for name, writer in self._writers.items():
                    checkpoint_path = self.output.path(f"checkpoints/{name}")
                    queries.append(
                        writer.option("checkpointLocation", checkpoint_path)
                        .trigger(**self._trigger)
                        .start()
                    )
            active_queries = queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()
