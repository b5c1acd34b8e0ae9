"""Ranking, sorting and top-k operators. Ties are always broken by explicit columns, never by row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from patronlens.execution import materialize

Order = Sequence[Column | str]

_WORKING_COLUMNS = ("_slice", "_row", "_run", "_shift", "_size")


def add_row_number(
    df: DataFrame,
    order: Order,
    by: Sequence[str] = (),
    position: str = "position",
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each ``by`` group, sorted by ``order``, whose last column must be unique.

    ``size`` names an optional column for the group's row count.

    A window would move each group into a single task. Instead, the table is range-partitioned and sorted, which
    gives balanced partitions regardless of group skew or ties, and each partition numbers its own rows. The
    per-partition row counts then determine the offset to add to those numbers.
    """
    sorted_df = _range_partition_and_sort(df, [*by, *order])
    return _apply_offsets(
        sorted_df,
        _count_partition_rows(sorted_df, by),
        by,
        F.col("_row"),
        position,
        size,
    )


def sort_with_row_number(
    df: DataFrame, order: Order, position: str = "position"
) -> DataFrame:
    """Number all rows like :func:`add_row_number` and return them in that order.

    Materialized partitions have no guaranteed read order. Repartitioning by the original partition ID restores it
    and avoids the sampling pass that a second range sort would need to find its bounds.
    """
    sorted_df = _range_partition_and_sort(df, order)
    partition_stats = _count_partition_rows(sorted_df).collect()
    num_partitions = max((row["_slice"] for row in partition_stats), default=0) + 1
    ranked_df = _apply_partition_offsets(sorted_df, partition_stats).withColumn(
        position, F.col("_row") + F.col("_shift")
    )
    return (
        ranked_df.repartitionById(num_partitions, "_slice")
        .sortWithinPartitions(position)
        .drop(*_WORKING_COLUMNS)
    )


def add_running_total(
    df: DataFrame,
    count_col: str,
    order: Order,
    by: Sequence[str] = (),
    total: str = "total",
    size: str | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``count_col`` sorted by ``order``, a weighted version of :func:`add_row_number`."""
    sorted_df = _range_partition_and_sort(df, [*by, *order])
    stats_df = sorted_df.groupBy("_slice", *by).agg(
        F.sum(count_col).alias("amount"), F.sum(count_col).alias("last")
    )
    running_window = (
        Window.partitionBy("_slice", *by)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return _apply_offsets(
        sorted_df, stats_df, by, F.sum(count_col).over(running_window), total, size
    )


def _range_partition_and_sort(df: DataFrame, order: Order) -> DataFrame:
    """Sort, add partition and row IDs, and materialize, since range bounds are resampled on every execution."""
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order).withColumns(id_cols))


def _count_partition_rows(sorted_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return sorted_df.groupBy("_slice", *by).agg(
        F.count("*").alias("amount"), F.max("_row").alias("last")
    )


def _apply_offsets(
    sorted_df: DataFrame,
    stats_df: DataFrame,
    by: Sequence[str],
    local_value: Column,
    output_col: str,
    size: str | None,
) -> DataFrame:
    """Offset partition-local values so that each partition's ``last`` equals its group's cumulative ``amount``."""
    offset_df = (
        _apply_group_offsets(sorted_df, stats_df, by)
        if by
        else _apply_partition_offsets(sorted_df, stats_df.collect())
    )
    new_cols = {output_col: local_value + F.col("_shift")} | (
        {size: F.col("_size")} if size else {}
    )
    return offset_df.withColumns(new_cols).drop(*_WORKING_COLUMNS)


def _apply_partition_offsets(
    sorted_df: DataFrame, partition_stats: Sequence[Row]
) -> DataFrame:
    """Add offsets for ungrouped data. There is one per shuffle partition, so they fit in an array literal."""
    offsets, total = {}, 0
    for partition_id, amount, last in sorted(partition_stats):
        total += amount
        offsets[partition_id] = total - last
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return sorted_df.selectExpr(
        "*", f"array({offsets_sql})[_slice] AS _shift", f"{total}L AS _size"
    )


def _apply_group_offsets(
    sorted_df: DataFrame, stats_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join per-group offsets. A group has at most one per partition, and no join key has more rows than a partition."""
    group_window = Window.partitionBy(*by)
    join_key = F.struct("_slice", *by).alias("_run")
    offsets_df = stats_df.select(
        join_key,
        (F.sum("amount").over(group_window.orderBy("_slice")) - F.col("last")).alias(
            "_shift"
        ),
        F.sum("amount").over(group_window).alias("_size"),
    )
    return sorted_df.select("*", join_key).join(materialize(offsets_df), "_run")


def descending_order(col: str, tie_break: Sequence[str]) -> list[Column]:
    """Return sort expressions for ``col`` descending, then ``tie_break`` ascending, all with nulls last."""
    return [F.desc_nulls_last(col), *map(F.asc_nulls_last, tie_break)]


def sort_by(df: DataFrame, col: str, tie_break: Sequence[str]) -> DataFrame:
    """Sort all rows by ``col`` in descending order."""
    return df.orderBy(*descending_order(col, tie_break))


def take_ordered(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order``, ranked in ``place``. Each task emits only its local top k."""
    return (
        df.orderBy(*order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order)).alias("place"), "*")
    )


def top_k(df: DataFrame, col: str, k: int, tie_break: Sequence[str]) -> DataFrame:
    """Return the ``k`` rows with the largest non-null values of ``col``, ranked in ``place``."""
    return take_ordered(
        df.filter(F.isnotnull(col)), descending_order(col, tie_break), k
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], col: str, k: int, tie_break: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` rows of each group. Spark limits each task to k rows per group before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*by).orderBy(*descending_order(col, tie_break))
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def head_tail(df: DataFrame, order_by: Sequence[str], n: int = 10) -> DataFrame:
    """Return the first and last ``n`` rows in ascending order, nulls last. Tail rows are numbered from the end.

    The leading sort column is scanned on its own first. The resulting bounds let the full scan skip
    row groups that cannot contain a head or tail row.
    """
    sort_col = order_by[0]
    keys_df = df.select(sort_col).filter(F.isnotnull(sort_col))
    head_filter = (
        F.col(sort_col)
        <= keys_df.orderBy(sort_col).limit(n).agg(F.max(sort_col)).scalar()
    )
    tail_filter = (
        F.col(sort_col)
        >= keys_df.orderBy(F.desc(sort_col)).limit(n).agg(F.min(sort_col)).scalar()
    )
    head = take_ordered(
        df.filter(head_filter | F.isnull(sort_col)),
        [F.asc_nulls_last(name) for name in order_by],
        n,
    )
    tail = take_ordered(
        df.filter(tail_filter | F.isnull(sort_col)),
        [F.desc_nulls_first(name) for name in order_by],
        n,
    )
    return head.selectExpr("'head' AS side", "*").union(
        tail.selectExpr("'tail' AS side", "*")
    )


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by``. Each task shuffles at most one row per key."""
    if df.isStreaming:
        payload = F.struct(*[name for name in df.columns if name not in key])
        latest_df = df.groupBy(*key).agg(
            F.max_by(payload, F.struct(*order_by)).alias("_latest")
        )
        return latest_df.select(*key, "_latest.*").select(*df.columns)
    window = Window.partitionBy(*key).orderBy(*map(F.desc, order_by))
    return (
        df.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )
