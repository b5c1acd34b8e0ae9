"""Read WARC files of any size in parallel by verifying the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Tasks therefore only emit
*candidates*, each with the offset of its successor. The valid records are those reachable from offset 0.
Pointer jumping finds them in a logarithmic number of steps: first within each split, which maps every candidate to
the offset where its chain exits the split, and then across splits, by joining that small set of pointers.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from patronlens.execution import materialize, materialize_with_metrics
from patronlens.llm.frames import join_lookup
from patronlens.llm.warc.archive import Archive, CorruptArchiveError, split_http

_TASK_BYTES = 128 << 20
_OFFSETS_TYPE = pa.list_(pa.int64())
_CANDIDATES_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "split": pa.int64(),
        "offsets": _OFFSETS_TYPE,
        "successors": _OFFSETS_TYPE,
        "exits": _OFFSETS_TYPE,
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.string(),
        "payload": pa.binary(),
    }
)
_NAMED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
}


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 8 << 20, strict: bool = True
) -> DataFrame:
    """Read WARC records from a file, directory or glob pattern, uncompressed or with one gzip member per record.

    Returns ``path``, ``offset`` and ``length`` in the file, all header ``fields`` (lowercase keys), ``http_header``,
    ``payload``, ``record_type``, ``record_id``, ``url`` and ``refers_to``. Payloads are never shuffled. Empty files
    yield no records. A broken record chain, as in a truncated file, fails the job; with ``strict=False`` the file is
    read up to that point instead.

    Tasks read byte ranges through PyArrow, which must have access to the file system: local, HDFS, S3 or GCS.
    """
    listing_df = spark.read.format("binaryFile").load(path).where("length > 0")
    files_df, metrics = materialize_with_metrics(
        listing_df.selectExpr("_metadata.file_path AS path", "length"),
        size="sum(length)",
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (metrics["size"] or 0) // _TASK_BYTES
    )

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            with Archive(split["path"]) as archive:
                offsets, successors = archive.candidates(
                    split["split"] * split_bytes, (split["split"] + 1) * split_bytes
                )
            pointers = {
                "offsets": offsets,
                "successors": successors,
                "exits": successors[_build_jump_tables(offsets, successors)[-1]],
            }
            yield pa.RecordBatch.from_pylist([split | pointers], _CANDIDATES_SCHEMA)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                records = []
                try:
                    records.extend(
                        _read_split_records(**batch.slice(row_idx, 1).to_pylist()[0])
                    )
                except CorruptArchiveError:
                    if strict:
                        raise
                yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

    splits_df = files_df.selectExpr(
        "path", f"explode(sequence(0, (length - 1) div {int(split_bytes)})) AS split"
    )
    candidates_df = materialize(
        splits_df.repartition(num_partitions, "path", "split").mapInArrow(
            scan_splits, from_arrow_schema(_CANDIDATES_SCHEMA)
        )
    )
    entries_df = _find_split_entry_offsets(files_df, candidates_df).withColumn(
        "split", F.expr(f"entry div {int(split_bytes)}")
    )
    chains_df = (
        entries_df.join(candidates_df.drop("exits"), ["path", "split"])
        .repartition(num_partitions, "path", "entry")
        .drop("split")
    )
    records_df = chains_df.mapInArrow(read_splits, from_arrow_schema(_RECORDS_SCHEMA))
    return records_df.withColumns(
        {name: F.col("fields")[field] for name, field in _NAMED_FIELDS.items()}
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Fill ``columns``, such as the payload, of each revisit record from the record it refers to.

    The values are null if that record is missing. ``records_df`` is scanned several times, so it should be a
    materialized table.
    """
    is_revisit = F.col("record_type") == "revisit"
    referenced_ids_df = (
        records_df.where(is_revisit)
        .select(F.col("refers_to").alias("record_id"))
        .distinct()
    )
    originals_df = (
        records_df.select("record_id", *columns)
        .join(referenced_ids_df, "record_id")
        .dropDuplicates(["record_id"])
    )
    return join_lookup(
        records_df,
        F.col("refers_to"),
        originals_df,
        lambda original: {
            name: F.when(is_revisit, original[name]).otherwise(F.col(name))
            for name in columns
        },
    )


def _build_jump_tables(offsets: np.ndarray, successors: np.ndarray) -> list[np.ndarray]:
    """Map each candidate in a split to the index 1, 2, 4, ... hops ahead. The last in a chain points to itself."""
    next_idx = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    jump_tables = [
        np.where(offsets[next_idx] == successors, next_idx, np.arange(len(offsets)))
    ]
    while not np.array_equal(
        next_table := jump_tables[-1][jump_tables[-1]], jump_tables[-1]
    ):
        jump_tables.append(next_table)
    return jump_tables


def _find_split_entry_offsets(
    files_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return each ``entry`` offset at which the record chain from the start of a file enters a split or breaks."""
    pointers_df = candidates_df.select(
        "path", F.inline(F.arrays_zip("offsets", "exits"))
    ).toDF("path", "entry", "target")
    reachable_df = files_df.selectExpr("path", "0L AS entry")
    targets_df = reachable_df.union(pointers_df.select("path", "target")).distinct()
    file_ends_df = files_df.toDF("path", "target")
    jumps_df = pointers_df.join(targets_df, ["path", "entry"], "left_semi").join(
        file_ends_df, ["path", "target"], "left_anti"
    )
    while True:
        jumps_df, metrics = materialize_with_metrics(jumps_df, pointers="count(*)")
        if not metrics["pointers"]:
            return reachable_df
        reachable_df = materialize(
            reachable_df.union(
                reachable_df.join(jumps_df, ["path", "entry"]).select("path", "target")
            )
        )
        next_hop_df = jumps_df.selectExpr("path", "entry AS target", "target AS beyond")
        jumps_df = jumps_df.join(next_hop_df, ["path", "target"]).selectExpr(
            "path", "entry", "beyond AS target"
        )


def _read_split_records(
    path: str, entry: int, offsets: list[int], successors: list[int]
) -> Iterator[dict]:
    """Yield the records of one split that are reachable from its verified entry offset."""
    is_reachable = np.array(offsets, np.int64) == entry
    if not is_reachable.any():
        raise CorruptArchiveError(f"No whole record begins at byte {entry} of {path}.")
    for jump_table in _build_jump_tables(np.array(offsets), np.array(successors)):
        is_reachable[jump_table[is_reachable]] = True
    with Archive(path) as archive:
        for start, end in (
            (offsets[i], successors[i]) for i in np.flatnonzero(is_reachable)
        ):
            for fields, block in archive.records(start, end):
                yield dict(
                    zip(
                        _RECORDS_SCHEMA.names,
                        (path, start, end - start, fields, *split_http(fields, block)),
                    )
                )
