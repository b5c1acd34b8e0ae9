"""Streams end with the same tables however their input is cut up, and wherever they are stopped."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from patronlens.execution import run_concurrently, materialize
from patronlens.plans import feeds, feeds_sql
from patronlens.sources.stores import KeyedTable
from patronlens.streaming.runner import StreamJob
from patronlens.streaming.transforms import deduplicate_feed
from tests import made_up
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    collect_rows,
    query_duckdb,
    write_tables,
)

APPEND_JOBS = {
    feeds.stream_feed_ingest: feeds_sql.LINES_WITH_OUTCOME,
    feeds.stream_outlier_alerts: feeds_sql.OUTLIER_ALERTS,
}
UPSERT_JOBS = {
    feeds.stream_customer_totals: feeds_sql.CUSTOMER_TOTALS,
    feeds.stream_daily_revenue: feeds_sql.DAILY_REVENUE,
    feeds.stream_invoice_baskets: feeds_sql.ASSEMBLED_BASKETS,
    feeds.stream_cltv_scoring: feeds_sql.LATEST_SCORES,
    feeds.stream_reactivated_customers: feeds_sql.REACTIVATED_CUSTOMERS,
}
NUM_PARTS = 3


class FileStreamSimulator:
    """A data folder whose two feeds fill up file by file."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.tables = made_up.edge_case_tables()
        self.complete = write_tables(folder / "complete", self.tables)
        self.data = folder / "arriving"
        self.output = folder / "out"
        self.data.mkdir()
        self.set_history(self.tables["invoice_lines"])

    def set_history(self, lines: list[dict]) -> None:
        pq.write_table(
            to_arrow_table("invoice_lines", lines), self.data / "invoice_lines.parquet"
        )

    def deliver(self, part: int) -> None:
        for name in ("invoice_feed", "snapshot_updates"):
            path = self.data / f"{name}.parquet" / f"{part}.parquet"
            path.parent.mkdir(exist_ok=True)
            unfinished = path.with_name(f"_{path.name}")
            pq.write_table(
                to_arrow_table(name, self.tables[name][part::NUM_PARTS]), unfinished
            )
            # Each file claims to be a month older than the one before, as a restored file would.
            stamp = 1_600_000_000 - part * 30 * 86400
            os.utime(unfinished, (stamp, stamp))
            unfinished.rename(path)

    def run(self, job) -> list[dict]:
        return collect_rows(
            job(self.spark, str(self.data), str(self.output), files_per_batch=1)
        )


@pytest.fixture
def arrivals(scattered, tmp_path):
    return FileStreamSimulator(scattered, tmp_path)


@pytest.mark.parametrize("job", UPSERT_JOBS, ids=lambda job: job.__name__)
def test_a_batch_that_stops_after_writing_is_not_counted_twice(
    arrivals, job, monkeypatch
):
    arrivals.deliver(0)
    assert_same_rows(arrivals.run(job), query_duckdb(arrivals.data, UPSERT_JOBS[job]))

    arrivals.deliver(1)
    arrivals.deliver(2)
    arrivals.set_history([])
    upsert = KeyedTable.upsert

    def write_then_stop(table, rows):
        upsert(table, rows)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", write_then_stop)
        arrivals.run(job)
    assert_same_rows(
        arrivals.run(job), query_duckdb(arrivals.complete, UPSERT_JOBS[job])
    )


@pytest.mark.parametrize("job", APPEND_JOBS, ids=lambda job: job.__name__)
def test_a_batch_that_lost_its_commit_is_not_appended_twice(arrivals, job):
    arrivals.deliver(0)
    arrivals.deliver(1)
    assert_same_rows(arrivals.run(job), query_duckdb(arrivals.data, APPEND_JOBS[job]))

    commits = list(arrivals.output.glob("checkpoints/*/commits/*1*"))
    assert commits
    for commit in commits:
        commit.unlink()
    arrivals.deliver(2)
    arrivals.set_history([])
    assert_same_rows(
        arrivals.run(job), query_duckdb(arrivals.complete, APPEND_JOBS[job])
    )


def test_clean_feed_lines_are_divided_by_month(sample):
    folder = Path(sample.output(feeds.stream_feed_ingest).path("feed_lines"))
    clean = [
        row
        for row in sample.rows(feeds.stream_feed_ingest)
        if row["outcome"] == "clean"
    ]
    months = {f"invoice_month={row['invoice_date']:%Y-%m}-01" for row in clean}
    assert {path.name for path in folder.glob("invoice_month=*")} == months


def test_state_is_on_disk_and_the_session_is_left_as_it_was(arrivals):
    arrivals.deliver(0)
    before = arrivals.spark.conf.getAll
    arrivals.run(feeds.stream_daily_revenue)
    assert arrivals.spark.conf.getAll == before and not arrivals.spark.streams.active
    assert (
        "RocksDBStateStoreProvider"
        in (arrivals.output / "checkpoints/daily_revenue/offsets/0").read_text()
    )


def test_copies_are_dropped_before_the_shuffle(spark, tmp_path):
    spark.range(30_000, numPartitions=1).selectExpr(
        "IF(id % 3 = 0, -1, id) AS line_id"
    ).write.parquet(f"{tmp_path}/in")
    once = deduplicate_feed(
        spark.readStream.schema("line_id bigint").parquet(f"{tmp_path}/in")
    )
    writer = once.writeStream.option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    ).trigger(availableNow=True)
    query = writer.start(f"{tmp_path}/out")
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == 20_001
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_intermediate_tables_do_not_pile_up_over_ten_batches(spark, tmp_path):
    (tmp_path / "invoice_feed.parquet").mkdir()
    for number in range(10):
        pq.write_table(
            to_arrow_table("invoice_feed", [made_up.make_feed_line(number)]),
            tmp_path / f"invoice_feed.parquet/{number}",
        )
    job = StreamJob(spark, str(tmp_path / "out"), files_per_batch=1)
    folders = []
    alive = []

    def store_twice(rows) -> None:
        for stored in run_concurrently(
            spark, lambda: materialize(rows), lambda: materialize(rows)
        ):
            folders.append(Path(urlparse(stored.inputFiles()[0]).path).parent)
        alive.append(sum(folder.exists() for folder in folders))

    job.on_change("copies", job.read(str(tmp_path), "invoice_feed"), store_twice)
    job.run()
    assert alive == [2] * 10 and not any(folder.exists() for folder in folders)


def test_a_missing_feed_is_an_error_and_an_empty_one_is_not(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="invoice_feed"):
        feeds.stream_feed_ingest(spark, str(tmp_path), str(tmp_path / "out"))
    (tmp_path / "invoice_feed.parquet").mkdir()
    for job in (feeds.stream_feed_ingest, feeds.stream_customer_totals):
        assert collect_rows(job(spark, str(tmp_path), str(tmp_path / "out"))) == []


def test_with_an_interval_a_job_keeps_taking_new_files(arrivals):
    arrivals.deliver(0)
    with ThreadPoolExecutor() as pool:
        folders = str(arrivals.data), str(arrivals.output)
        running = pool.submit(
            feeds.stream_daily_revenue, arrivals.spark, *folders, interval="1 second"
        )
        while not (arrivals.spark.streams.active or running.done()):
            time.sleep(0.1)
        (query,) = arrivals.spark.streams.active
        try:
            query.processAllAvailable()
            arrivals.deliver(1)
            query.processAllAvailable()
        finally:
            query.stop()
        assert_same_rows(
            collect_rows(running.result()),
            query_duckdb(arrivals.data, feeds_sql.DAILY_REVENUE),
        )
