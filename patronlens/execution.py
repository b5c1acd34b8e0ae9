"""Helpers for materializing intermediate tables, creating small local DataFrames and running concurrent actions."""

import math
import os
import queue
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronlens.sources.files import Files

LOCAL_DIR_ENV_VAR = "PATRONLENS_LOCAL_DIR"

_MAX_LOCAL_ROWS = 20_000
_OBSERVATION_SECONDS = 10
_ROWS_PER_TASK = 500_000

# Thread-local Spark property, inherited by the threads that run_concurrently starts.
_TEMP_DIR_KEY = "patronlens.transientFolder"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting. It then uses the folder in the environment variable
    ``PATRONLENS_LOCAL_DIR``, or else its warehouse folder. The session is never changed.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return (
        checkpoint_dir
        or os.environ.get(LOCAL_DIR_ENV_VAR)
        or spark.conf.get("spark.sql.warehouse.dir")
    ).rstrip("/")


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/patronlens/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss, and later scans benefit from column pruning.
    It is deleted when the application ends or the enclosing :func:`transient_tables` block exits.
    """
    spark = df.sparkSession
    temp_dir = spark.sparkContext.getLocalProperty(_TEMP_DIR_KEY)
    path = (
        f"{temp_dir}/{uuid.uuid4().hex}"
        if temp_dir
        else make_unique_path(spark, "intermediate")
    )
    df.write.parquet(path)
    if not temp_dir:
        Files(spark).remove_on_exit(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def transient_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block when it exits, e.g. after each micro-batch."""
    sc = spark.sparkContext
    temp_dir = make_unique_path(spark, "transient")
    previous_dir = sc.getLocalProperty(_TEMP_DIR_KEY)
    sc.setLocalProperty(_TEMP_DIR_KEY, temp_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_TEMP_DIR_KEY, previous_dir)
        Files(spark).remove(temp_dir)


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and evaluate the named SQL aggregates over it in the same pass."""
    observation = Observation()
    metric_cols = [
        F.expr(aggregate).alias(name) for name, aggregate in aggregates.items()
    ]
    materialized_df = materialize(df.observe(observation, *metric_cols))
    # Observed metrics arrive via Spark's listener bus, which drops events under heavy load, so recompute on timeout.
    metrics_queue = queue.SimpleQueue()
    threading.Thread(
        target=lambda: metrics_queue.put(observation.get), daemon=True
    ).start()
    try:
        return materialized_df, metrics_queue.get(timeout=_OBSERVATION_SECONDS)
    except queue.Empty:
        return materialized_df, materialized_df.agg(*metric_cols).collect()[0].asDict()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows on the driver. Reading it does not start a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    if not records:
        return spark.range(0).select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in struct]
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def pages(df: DataFrame, key: str, size: int) -> Iterator[list[Row]]:
    """Yield the rows of a model parameter table in pages of at most ``size``, ordered by the unique ``key``."""
    while page := df.orderBy(key).limit(size).collect():
        yield page
        if len(page) < size:
            return
        df = materialize(df.where(F.col(key) > page[-1][key]))


def create_df_from_pages(
    spark: SparkSession, results: Iterable[Sequence[Sequence[Any]]], schema: str
) -> DataFrame:
    """Create a DataFrame from paginated results, flushing buffered rows to Parquet as they accumulate."""
    flushed_dfs, buffer = [], []
    for page in results:
        buffer += page
        if len(buffer) > _MAX_LOCAL_ROWS:
            flushed_dfs.append(materialize(create_local_df(spark, buffer, schema)))
            buffer = []
    return union_all([*flushed_dfs, create_local_df(spark, buffer, schema)])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, for stored tables that are small but expensive to process per row."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Return a partition count of at least one per core that limits each sort or group task to about 500,000 rows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / _ROWS_PER_TASK))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
