"""Tests for WARC reading and writing. All pages and archives are synthetic, and some are deliberately corrupt."""

import gzip
import random
from itertools import accumulate

import duckdb
import pytest
from pyspark.errors import PythonException

from patronlens.execution import materialize
from patronlens.llm import jobs, jobs_sql
from patronlens.llm.warc.archive import Archive
from patronlens.llm.warc.reader import read_warc, resolve_revisits
from patronlens.llm.warc.writer import write_warc
from tests.llm.support import create_pages_df, write_corpus
from tests.support import assert_same_rows, collect_rows


def make_warc_header(content_length):
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nNote: folded\r\n\tvalue\r\ncontent-length: %d\r\n\r\n"
        % content_length
    )


def record(payload):
    return make_warc_header(len(payload)) + payload + b"\r\n\r\n"


@pytest.fixture(scope="module")
def payloads():
    """Return binary payloads, including embedded archives and a fake record ending exactly where its parent ends."""
    rng = random.Random(14)
    embedded_archive = record(b"inner") * 12
    edge_cases = [
        b"",
        embedded_archive,
        gzip.compress(embedded_archive),
        make_warc_header(4) + b"tail",
        b"WARC/1.1\r\n" * 50,
        make_warc_header(10**9),
        b"x" * 3000,
    ]
    return [
        rng.choice(edge_cases) if i % 2 else rng.randbytes(rng.randrange(300))
        for i in range(40)
    ] + edge_cases


@pytest.fixture(scope="module")
def pages():
    boundary_html = "é" * 500
    large_html = "<p>" + record(b"quoted").decode() * 40
    htmls = [
        None,
        "",
        boundary_html,
        boundary_html,
        "y" * 999,
        "y" * 999,
        large_html,
        large_html,
        large_html,
        "\r\n\r\n😀\0",
        "long " * 200_000,
    ]
    pages = [
        {"page_id": page_id, "url": f"http://example.com/{page_id}", "html": html}
        for page_id, html in enumerate(htmls)
    ]
    header_injection_page = {
        "page_id": 20,
        "url": "http://example.com/\r\nContent-Length: 1\r\n\r\n" + "u" * 200_000,
        "html": "z",
    }
    return [
        *pages,
        pages[6],
        pages[8],
        header_injection_page,
        {"page_id": None, "url": None, "html": large_html},
    ]


def test_candidate_offsets_include_embedded_records(tmp_path, payloads):
    path = tmp_path / "plain.warc"
    size = path.write_bytes(b"".join(map(record, payloads)))
    with Archive(path.as_uri()) as archive:
        all_offsets = archive.candidates(0, size)[0].tolist()
        assert [
            offset
            for start in range(0, size, 53)
            for offset in archive.candidates(start, start + 53)[0]
        ] == all_offsets
    assert len(all_offsets) > len(payloads) + 12


@pytest.mark.parametrize("split_bytes", [700, 1 << 20])
def test_reads_only_top_level_records_regardless_of_split_size(
    spark, tmp_path, payloads, split_bytes
):
    records_by_file = {
        "a b%20.warc": [record(payload) for payload in payloads],
        "members.warc.gz": [
            gzip.compress(record(payload), compresslevel=0) for payload in payloads
        ],
        "empty.warc": [],
    }
    for name, records in records_by_file.items():
        (tmp_path / name).write_bytes(b"".join(records))
    actual = sorted(
        collect_rows(read_warc(spark, str(tmp_path), split_bytes)),
        key=lambda row: (row["path"], row["offset"]),
    )
    assert [row["payload"] for row in actual] == payloads * 2
    assert [row["offset"] + row["length"] for row in actual] == [
        end
        for file_records in records_by_file.values()
        for end in accumulate(map(len, file_records))
    ]
    assert {(row["record_type"], dict(row["fields"])["note"]) for row in actual} == {
        ("resource", "folded value")
    }


def test_truncated_file_raises_if_strict_and_stops_early_otherwise(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record(b"whole") + record(record(b"inner") * 3)[:-20]
    )
    with pytest.raises(
        PythonException,
        match=f"No whole record begins at byte {len(record(b'whole'))} ",
    ):
        read_warc(spark, str(tmp_path)).collect()
    assert [
        row["payload"]
        for row in collect_rows(read_warc(spark, str(tmp_path), strict=False))
    ] == [b"whole"]


def test_write_read_round_trip_preserves_pages(scattered, tmp_path, pages):
    write_warc(create_pages_df(scattered, pages), str(tmp_path / "warc"))
    records_df = materialize(
        read_warc(scattered, str(tmp_path / "warc"), split_bytes=150_000)
    )
    assert [
        row["payload"]
        for row in collect_rows(records_df.filter("record_type = 'revisit'"))
    ] == [b""] * 5
    resolved_rows = collect_rows(resolve_revisits(records_df, "payload"))
    actual = sorted(
        (dict(row["fields"]).get("warc-page-id", "None"), row["payload"].decode())
        for row in resolved_rows
    )
    assert actual == sorted(
        (str(page["page_id"]), page["html"] or "") for page in pages
    )


def test_page_archive_matches_reference_sql(spark, tmp_path, corpus, pages):
    for data_dir in (corpus, write_corpus(tmp_path, [], pages)):
        with duckdb.connect() as connection:
            connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
            expected = (
                connection.sql(jobs_sql.ARCHIVED_PAGES_SQL).to_arrow_table().to_pylist()
            )
        assert_same_rows(collect_rows(jobs.page_archive(spark, data_dir)), expected)
