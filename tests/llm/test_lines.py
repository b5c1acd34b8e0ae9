import random
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from patronlens.llm import jobs, jobs_sql
from patronlens.llm.lines.dedup import dedup_lines_incrementally, drop_common_lines
from patronlens.llm.lines.index import LineIndex
from tests.llm.support import (
    ascii_lower,
    assert_extra_columns_preserved,
    to_multiset,
    document,
    create_documents_df,
    edge_case_documents,
)
from tests.support import assert_same_rows, collect_rows

COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def key_of(line):
    return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))


def reference_strip_lines(rows, seen_rows, min_documents):
    doc_counts = Counter(
        key
        for row in seen_rows
        for key in set(map(key_of, (row["text"] or "").split("\n")))
        if key
    )
    results = []
    for row in rows:
        lines = (row["text"] or "").split("\n")
        retained_lines = [
            line for line in lines if doc_counts[key_of(line)] < min_documents
        ]
        results.append(
            dict(
                zip(
                    COLUMNS,
                    (
                        row["doc_id"],
                        "\n".join(retained_lines),
                        len(lines),
                        len(lines) - len(retained_lines),
                    ),
                )
            )
        )
    return results


def test_drops_common_lines_from_every_document(scattered):
    texts = [f"own {i}\n\n \tShare THIS\r\nÉté\nnine\nshare this\n" for i in range(9)]
    texts += ["share this", "été\n\xa0nine", "once\n" * 30]
    rows = [
        *map(document, range(len(texts)), texts),
        *edge_case_documents(),
        *[document(None, "same row")] * 10,
    ]
    actual = collect_rows(
        drop_common_lines(create_documents_df(scattered, rows), batches=2)
    )
    assert to_multiset(actual, *COLUMNS) == to_multiset(
        reference_strip_lines(rows, rows, 10), *COLUMNS
    )
    assert {row["text"] for row in actual if row["doc_id"] in (0, 9)} == {
        "own 0\n\nÉté\nnine\n",
        "",
    }
    assert_extra_columns_preserved(actual)


def test_index_counts_persist_across_batches_restarts_and_compactions(spark, tmp_path):
    rng, seen_rows = random.Random(13), []
    for batch_id, runs_per_level in enumerate(
        [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]
    ):
        rows = [
            document(
                len(seen_rows) + i,
                "\n".join(f"line {rng.randrange(40)}" for _ in range(4)),
            )
            for i in range(6)
        ]
        seen_rows += rows
        index = LineIndex(spark, str(tmp_path), min_documents=3, fanout=2, buckets=2)
        actual = collect_rows(
            dedup_lines_incrementally(create_documents_df(spark, rows), index, batch_id)
        )
        assert to_multiset(actual, *COLUMNS) == to_multiset(
            reference_strip_lines(rows, seen_rows, 3), *COLUMNS
        )
        assert list(map(len, index.levels())) == runs_per_level

    replayed = collect_rows(
        dedup_lines_incrementally(create_documents_df(spark, seen_rows[:6]), index, 0)
    )
    assert to_multiset(replayed, *COLUMNS) == to_multiset(
        reference_strip_lines(seen_rows[:6], seen_rows, 3), *COLUMNS
    )
    for part_file in (tmp_path / index.levels()[2][0]).glob("part-*"):
        hashes = pq.read_table(part_file)["line_hash"].to_pylist()
        assert hashes == sorted(set(hashes))
    assert not spark.catalog.listTables(pattern="line_run*")
    with pytest.raises(ValueError, match="min_documents=3"):
        LineIndex(spark, str(tmp_path), min_documents=4)


def test_job_matches_reference_sql_despite_lost_shuffle_output(forgetful, corpus):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
        expected = connection.sql(jobs_sql.LINE_DEDUP_SQL).to_arrow_table().to_pylist()
    assert any(row["n_dropped"] for row in expected)
    assert_same_rows(
        collect_rows(jobs.common_line_removal(forgetful, corpus)), expected
    )
