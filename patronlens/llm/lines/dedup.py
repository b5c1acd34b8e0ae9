"""Drop common lines from a full corpus, or incrementally from incoming batches.

Texts are split on ``\\n``. Lines are compared after trimming ASCII whitespace and lowercasing ASCII letters. Blank
lines are always kept. Every row counts as a document, including duplicate rows, and adds at most one to a line's
document frequency. A null text is treated as an empty string (one blank line) and is returned as an empty string.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.execution import make_unique_path, materialize
from patronlens.functions.sql import unique_column_name
from patronlens.llm.columns import ascii_lower, evaluate_once, digest, normalize_text
from patronlens.llm.lines.index import LineIndex
from patronlens.sources.files import Files


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, batches: int = 4
) -> DataFrame:
    """Remove lines that occur in at least ``min_documents`` documents from the ``text`` column.

    Adds ``n_lines`` (the original line count) and ``n_dropped``. Rows are kept even if all their lines are removed.
    The corpus is indexed in ``batches`` batches, which limits the size of each shuffle without affecting the result.
    """
    spark = docs.sparkSession
    index_path = make_unique_path(spark, "line-index")
    index = LineIndex(spark, index_path, min_documents)
    hashed_docs = _hash_lines(docs)
    for batch_id in range(batches):
        index.add(
            _line_occurrences(
                hashed_docs.filter(
                    F.pmod(F.xxhash64("row_key"), F.lit(batches)) == batch_id
                )
            ),
            batch_id,
        )
    Files(spark).remove_on_exit(index_path)
    return _remove_indexed_lines(docs, hashed_docs, index)


def dedup_lines_incrementally(
    docs: DataFrame, index: LineIndex, batch_id: int
) -> DataFrame:
    """Add a batch to a persistent index, then remove the lines that are now common from that batch.

    Batch IDs must increase, as they do in ``foreachBatch``; a replayed batch is not counted twice. Earlier batches
    keep lines that only became common later, unless they are reprocessed with their original IDs.
    """
    hashed_docs = _hash_lines(docs)
    index.add(_line_occurrences(hashed_docs), batch_id)
    return _remove_indexed_lines(docs, hashed_docs, index)


def _split_lines() -> Column:
    return F.split(normalize_text(), "\n")


def _row_key() -> Column:
    """Build a key that distinguishes texts even with null or duplicate IDs. The ID salts duplicate texts to avoid skew."""
    return F.unhex(
        digest(
            F.concat(F.xxhash64("doc_id").cast("string"), F.lit(" "), normalize_text())
        )
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each document's line hashes in order, with null for blank lines."""

    def hash_line(line: Column) -> Column:
        return evaluate_once(
            F.btrim(line, F.lit(string.whitespace)),
            lambda trimmed: F.when(trimmed != "", digest(ascii_lower(trimmed))),
        )

    return materialize(
        docs.select(
            _row_key().alias("row_key"),
            F.transform(_split_lines(), hash_line).alias("hashes"),
        )
    )


def _line_occurrences(hashed_docs: DataFrame) -> DataFrame:
    occurrences = hashed_docs.select(
        F.explode(F.array_distinct("hashes")).alias("line_hash")
    ).dropna()
    return occurrences.withColumn("line_hash", F.unhex("line_hash"))


def _remove_indexed_lines(
    docs: DataFrame, hashed_docs: DataFrame, index: LineIndex
) -> DataFrame:
    """Remove the index's common lines. Both joins shuffle both sides, so AQE can split skewed line or row keys."""
    lines = hashed_docs.select(
        "row_key", F.posexplode("hashes").alias("position", "line_hash")
    )
    lines = lines.withColumn("line_hash", F.unhex("line_hash"))
    rare_lines = lines.dropna().join(
        index.common_lines().hint("merge"), "line_hash", "left_anti"
    )
    retained_lines = rare_lines.unionByName(lines.filter(F.col("line_hash").isNull()))
    key_col = unique_column_name("key", docs.columns)
    positions_col = unique_column_name("kept", docs.columns)
    positions_by_row = retained_lines.groupBy(F.col("row_key").alias(key_col)).agg(
        F.sort_array(F.collect_set("position")).alias(positions_col)
    )

    positions = F.coalesce(positions_col, F.array().cast("array<int>"))
    n_lines = F.size(_split_lines()).cast("long")
    text = evaluate_once(
        _split_lines(),
        lambda doc_lines: F.array_join(
            F.transform(positions, lambda i: doc_lines[i]), "\n"
        ),
    )
    output_cols = {
        "text": text,
        "n_lines": n_lines,
        "n_dropped": n_lines - F.size(positions),
    }
    return (
        docs.withColumn(key_col, _row_key())
        .join(materialize(positions_by_row), key_col, "left")
        .withColumns(output_cols)
        .drop(key_col, positions_col)
    )
