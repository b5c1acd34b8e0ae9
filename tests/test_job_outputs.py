"""Tests for job outputs, idempotent reruns and recovery from interrupted runs."""

import random
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from patronlens import cli
from patronlens.operators import rfm_history
from patronlens.operators.rfm_state import RfmState
from patronlens.plans import (
    campaigns,
    clusters,
    customer_table,
    exploration,
    ingest,
    ingest_sql,
    quality,
    segmentation,
    segmentation_sql,
    value,
)
from patronlens.sources.exports import JobOutput
from patronlens.sources.files import Files
from tests import made_up
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    read_csv_lines,
    create_df,
    collect_rows,
    query_duckdb,
    write_tables,
)


@pytest.fixture(scope="module")
def tables():
    return made_up.edge_case_tables()


def stop(*_):
    raise InterruptedError


def ids(rows: list[dict]) -> list[str]:
    return sorted(str(row["customer_id"]) for row in rows)


def read_sorted_csv_rows(folder: str, header: str) -> list[str]:
    actual_header, *data_lines = read_csv_lines(folder)
    assert actual_header == header
    return sorted(data_lines)


@pytest.mark.parametrize(
    "job, name",
    [
        (segmentation.rfm_segmentation, "rfm_segments"),
        (value.historical_cltv, "historical_cltv"),
    ],
)
def test_csv_exports_match_returned_rows(sample, job, name):
    rows = sample.rows(job)
    exported = collect_rows(sample.output(job).read_csv(name))
    assert_same_rows(
        [
            {column: type(rows[0][column])(text) for column, text in row.items()}
            for row in exported
        ],
        rows,
    )


def test_exports_segment_and_audience_id_lists(sample):
    job = segmentation.rfm_segment_id_lists
    for segment, header in segmentation.ID_LIST_HEADERS.items():
        members = [row for row in sample.rows(job) if row["segment"] == segment]
        assert read_sorted_csv_rows(sample.output(job).current(segment), header) == ids(
            members
        )
    for job in (campaigns.new_brand_audience, campaigns.discount_audience):
        assert read_sorted_csv_rows(
            sample.output(job).current(job.__name__), "master_id"
        ) == ids(sample.rows(job))


def test_exports_audience_changes_by_audience_and_change_type(sample):
    rows = sample.rows(campaigns.audience_changes)
    output = sample.output(campaigns.audience_changes)
    for name in (
        "new_brand_added",
        "new_brand_removed",
        "discount_added",
        "discount_removed",
    ):
        changes = [
            row for row in rows if f"{row['audience']}_{row['change_type']}" == name
        ]
        assert read_sorted_csv_rows(output.current(name), "master_id") == ids(changes)


def test_exports_member_list_and_size_for_every_campaign(sample):
    rows = sample.rows(campaigns.campaign_audiences)
    output = sample.output(campaigns.campaign_audiences)
    sizes = {
        int(row.campaign_id): int(row.customers)
        for row in output.read_csv("campaign_sizes").collect()
    }
    assert len(sizes) == len(sample.sql("FROM campaigns")) and 0 in sizes.values()
    for campaign_id, size in sizes.items():
        members = ids([row for row in rows if row["campaign_id"] == campaign_id])
        assert (
            read_sorted_csv_rows(
                f"{output.current('campaign_lists')}/campaign_id={campaign_id}",
                "master_id",
            )
            == members
        )
        assert size == len(members)


def test_ranked_results_are_sorted(awkward):
    ranks = [row["place"] for row in awkward.rows(exploration.invoice_totals)]
    assert ranks == list(range(1, len(ranks) + 1))
    counts = [
        (row["column_name"], -row["line_count"])
        for row in awkward.rows(exploration.invoice_value_counts)
    ]
    assert counts == sorted(counts)
    csv_rows = read_csv_lines(
        awkward.output(value.win_back_list).current("win_back_list")
    )[1:]
    assert csv_rows and [int(row.rpartition(",")[2]) for row in csv_rows] == list(
        range(1, len(csv_rows) + 1)
    )


def test_reports_account_for_excluded_and_invalid_rows(awkward):
    job = segmentation.snapshot_rfm_segmentation
    unsegmented_df = (
        awkward.output(job)
        .read_csv("unsegmented_customers")
        .select("master_id")
        .distinct()
    )
    assert unsegmented_df.count() + len(awkward.rows(job)) == len(
        awkward.sql("FROM customer_snapshot")
    )
    job = ingest.snapshot_preparation
    assert awkward.output(job).read_csv("bad_dates").count() == sum(
        row["bad_dates"] for row in awkward.rows(job)
    )
    output = awkward.output(quality.cleaning_funnel)
    lines = output.read_table("clean_lines").union(
        output.read_table("line_quarantine").drop("outcome")
    )
    assert_same_rows(collect_rows(lines), awkward.sql("FROM invoice_lines"))


def test_invoice_ingest_loads_each_file_once(spark, tables, tmp_path):
    raw_lines = tables["invoice_files"]
    output = str(tmp_path / "out")
    partial_dir = write_tables(
        tmp_path / "early",
        {"invoice_files": [row for row in raw_lines if "_0" in row["file_name"]]},
    )
    full_dir = write_tables(tmp_path / "late", {"invoice_files": raw_lines})
    for data_dir in (partial_dir, full_dir, full_dir):
        loaded = ingest.invoice_csv_ingest(spark, str(data_dir), output)
        assert_same_rows(
            collect_rows(loaded),
            query_duckdb(data_dir, ingest_sql.ACCEPTED_INVOICE_LINES),
        )
    files = collect_rows(spark.read.parquet(f"{output}/invoice_loads/*/files"))
    quarantine = collect_rows(
        spark.read.parquet(f"{output}/invoice_loads/*/quarantine")
    )
    assert len(files) == 3 and sum(
        row["accepted"] + row["rejected"] + row["skipped"] for row in files
    ) == len(raw_lines)
    assert len(quarantine) == sum(row["rejected"] for row in files)
    assert all(row.pop("reason") and row in raw_lines for row in quarantine)


def test_campaign_run_reads_csv_files_and_publishes_atomically(
    spark, tmp_path, monkeypatch
):
    lines = [
        "header",
        *[
            made_up.csv_line(made_up.make_snapshot_row(f"c{i}", orders=(i, 1.0)))
            for i in range(10)
        ],
        "damaged",
    ]
    (tmp_path / "snapshot_files").mkdir()
    (tmp_path / "snapshot_files" / "export.csv").write_text("\r\n".join(lines))
    output = JobOutput(spark, str(tmp_path / "out"))
    campaigns.campaign_files_run(spark, str(tmp_path), output.folder)
    first_version = output.current("campaign_files")
    assert read_sorted_csv_rows(f"{first_version}/new_brand", "master_id") == [
        "c6",
        "c7",
        "c8",
        "c9",
    ]
    assert read_sorted_csv_rows(f"{first_version}/discount", "master_id") == []
    assert output.read_table("customer_quarantine").collect() == [
        ("export.csv", 12, "damaged", "wrong_field_count")
    ]

    def fail_on_discount_write(df, path, write_csv=campaigns.write_csv):
        return stop() if path.endswith("discount") else write_csv(df, path)

    monkeypatch.setattr(campaigns, "write_csv", fail_on_discount_write)
    with pytest.raises(InterruptedError):
        campaigns.campaign_files_run(spark, str(tmp_path), output.folder)
    assert output.current("campaign_files") == first_version


def test_snapshot_upsert_is_idempotent_and_order_independent(
    spark, tables, tmp_path, monkeypatch
):
    newest_first = sorted(
        tables["snapshot_updates"], key=lambda row: row["exported_at"], reverse=True
    )
    output = str(tmp_path / "out")

    def upsert(batch_name: str, updates: list[dict]):
        data_dir = write_tables(
            tmp_path / batch_name, tables | {"snapshot_updates": updates}
        )
        return ingest.snapshot_upsert(spark, str(data_dir), output)

    before = collect_rows(upsert("middle", newest_first[60:150]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Files, "create", stop)
        upsert("stopped", newest_first[:60])
    assert_same_rows(collect_rows(upsert("again", newest_first[60:150])), before)
    upsert("newer", newest_first[:60])
    expected = query_duckdb(
        write_tables(tmp_path / "all", tables), ingest_sql.UPDATED_SNAPSHOT
    )
    assert_same_rows(collect_rows(upsert("older", newest_first[150:])), expected)


def test_incremental_refresh_handles_overlapping_batches_failures_and_missing_history(
    spark, tables, tmp_path, monkeypatch
):
    feed = tables["invoice_feed"]
    output = str(tmp_path / "out")
    first_dir = write_tables(
        tmp_path / "first",
        {"invoice_lines": tables["invoice_lines"], "invoice_feed": feed[:500]},
    )
    second_dir = write_tables(tmp_path / "second", {"invoice_feed": feed[300:]})
    segmentation.incremental_rfm_refresh(spark, str(first_dir), output)

    state = RfmState(spark, f"{output}/rfm_state")
    before = collect_rows(state.activity())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Files, "create", stop)
        state.merge(spark.read.parquet(f"{second_dir}/invoice_feed.parquet"))
    assert_same_rows(collect_rows(state.activity()), before)

    refreshed = segmentation.incremental_rfm_refresh(spark, str(second_dir), output)
    full_dir = write_tables(tmp_path / "all", tables)
    assert_same_rows(
        collect_rows(refreshed),
        query_duckdb(full_dir, segmentation_sql.REFRESHED_SEGMENTS),
    )
    assert state.merge(spark.read.parquet(f"{full_dir}/invoice_feed.parquet")) == 0


def test_monthly_history_resumes_and_recomputes_single_month(
    spark, tmp_path, monkeypatch
):
    lines = [
        made_up.make_invoice_line(f"{m}-{i}", i, f"2011-0{m}-1{i} 10:00", 2.5, i)
        for m in (1, 2, 4)
        for i in range(1, 4)
    ]
    data_dir = str(write_tables(tmp_path / "data", {"invoice_lines": lines}))
    output = str(tmp_path / "out")
    month_batches = []
    segment_runs = rfm_history.segment_runs

    def fail_on_second_call(activity, runs):
        month_batches.append([run.month.month for run in runs])
        return stop() if len(month_batches) == 2 else segment_runs(activity, runs)

    monkeypatch.setattr(rfm_history, "segment_runs", fail_on_second_call)
    with pytest.raises(InterruptedError):
        segmentation.monthly_segment_history(spark, data_dir, output, months_per_step=2)
    segmentation.monthly_segment_history(spark, data_dir, output)
    history = segmentation.monthly_segment_history(
        spark, data_dir, output, redo_month="2011-02"
    )
    assert month_batches == [[1, 2], [4], [4], [2]]
    assert_same_rows(
        collect_rows(history), query_duckdb(data_dir, segmentation_sql.MONTHLY_SEGMENTS)
    )


def test_monthly_history_recomputes_from_earliest_changed_month(spark, tmp_path):
    lines = [
        made_up.make_invoice_line(f"{m}-{i}", i, f"2011-0{m}-1{i} 10:00", 2.5, i)
        for m in (1, 2, 3, 4)
        for i in range(1, 4)
    ]
    open_month_line = made_up.make_invoice_line("open", when="2011-04-20")
    late_line = made_up.make_invoice_line("late", when="2011-02-01")
    for version, (new_lines, recomputed_months) in enumerate(
        [([], "1234"), ([open_month_line], "4"), ([late_line], "234")], 1
    ):
        lines += new_lines
        data_dir = write_tables(tmp_path / f"data{version}", {"invoice_lines": lines})
        history = segmentation.monthly_segment_history(
            spark, str(data_dir), str(tmp_path / "out")
        )
        assert_same_rows(
            collect_rows(history),
            query_duckdb(data_dir, segmentation_sql.MONTHLY_SEGMENTS),
        )
        partitions = (tmp_path / f"out/segment_history/v{version:06d}").glob(
            "run_month=*"
        )
        assert {path.name for path in partitions} == {
            f"run_month=2011-0{month}-01" for month in recomputed_months
        }
    segmentation.monthly_segment_history(spark, str(data_dir), str(tmp_path / "out"))
    assert len(list((tmp_path / "out/segment_history").iterdir())) == 3


def test_rfm_state_deduplicates_across_compactions(spark, tmp_path):
    state = RfmState(spark, str(tmp_path))
    state.build(create_df(spark, "invoice_lines", [made_up.make_invoice_line("0")]))
    feed = [
        made_up.make_feed_line(line_id, invoice=str(line_id % 3))
        for line_id in range(1, 6)
    ]
    for batch_size in range(1, 6):
        assert state.merge(create_df(spark, "invoice_feed", feed[:batch_size])) == 1
    assert state.activity().select("frequency", "monetary").collect() == [(3, 30.0)]
    assert [
        spark.read.parquet(f"{tmp_path}/v{version:06d}/line_ids").count()
        for version in (4, 5, 6)
    ] == [1, 4, 1]


def test_csv_round_trip_preserves_special_characters_and_extreme_values(
    spark, tmp_path
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("a ,\"'\\#\t\r\n\ufeffé\U0001f381", k=rng.randint(1, 5)))
        for _ in range(2000)
    ]
    lines = [
        made_up.make_invoice_line(text, description=text, country=text)
        for text in texts
    ]
    lines += [
        made_up.make_invoice_line(
            quantity=-(2**63),
            when="0999-03-04 05:06:07.000089",
            price=0.1 + 0.2,
            customer_id=2**62 + 1,
        )
    ]
    lines += [made_up.make_invoice_line(price=1e-7), dict.fromkeys(lines[0])]
    loaded = ingest.invoice_csv_round_trip(
        spark, str(write_tables(tmp_path, {"invoice_lines": lines})), f"{tmp_path}/out"
    )
    assert_same_rows(collect_rows(loaded.drop("segment")), lines)
    exported = read_csv_lines(
        JobOutput(spark, f"{tmp_path}/out").current("invoice_export")
    )
    assert exported[0] == ",".join(ingest.WORKBOOK_HEADER) and any(
        f",{2**62 + 1}.0," in text for text in exported
    )


def test_segments_from_csv_export_match_original(sample, tmp_path):
    export_path = sample.output(ingest.invoice_csv_round_trip).current("invoice_export")
    (tmp_path / "invoice_lines.csv").symlink_to(export_path)
    segments = segmentation.rfm_segmentation(sample.spark, str(tmp_path)).select(
        "customer_id", "segment"
    )
    expected_sql = f"SELECT DISTINCT customer_id, segment FROM ({ingest_sql.RELOADED_LINES}) WHERE segment IS NOT NULL"
    assert_same_rows(collect_rows(segments), sample.sql(expected_sql))


def test_customer_measure_summary_matches_pandas_describe(sample):
    expected = pd.DataFrame(sample.rows(value.historical_cltv)).describe()
    rows = [
        row
        for row in sample.rows(exploration.customer_measure_summary)
        if row["source"] == "historical_cltv"
    ]
    assert len(rows) == 8
    for row in rows:
        assert list(row.values())[2:] == pytest.approx(
            expected[row["measure"]].tolist()
        )


def test_customer_table_resumes_without_recomputing_completed_steps(
    sample, tmp_path, monkeypatch
):
    output = JobOutput(sample.spark, str(tmp_path))

    def run_job(**kwargs) -> list[dict]:
        return collect_rows(
            customer_table.customer_analytics_run(
                sample.spark, sample.folder, output.folder, **kwargs
            )
        )

    def count_versions() -> list[int]:
        names = (
            "segments",
            "historical_value",
            "predicted_value",
            "purchase_model",
            "customer_table",
        )
        return [len(list(output.versions(name).newest_first())) for name in names]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(customer_table, "summarize_lifetimes", stop)
        run_job()
    assert count_versions() == [1, 1, 0, 0, 0]
    assert_same_rows(run_job(), sample.rows(customer_table.customer_analytics_run))
    assert count_versions() == [1, 1, 1, 1, 1]
    run_job(profit=0.2)
    assert count_versions() == [1, 2, 1, 1, 2]


def test_saved_cluster_model_is_not_refitted(awkward):
    job = clusters.cluster_assignment_refresh
    output = awkward.output(job)
    rerun_df = job(awkward.spark, awkward.folder, output.folder, max_k=2)
    assert_same_rows(collect_rows(rerun_df), awkward.rows(job))


def test_csv_and_parquet_inputs_give_same_results(spark, tables, tmp_path):
    def is_csv_safe(row: dict) -> bool:
        """Return whether the row has no empty strings (read as null) or line breaks (unsupported in CSV tables)."""
        return "" not in row.values() and "\n" not in made_up.csv_line(row)

    names = ("invoice_lines", "customer_snapshot")
    rows = {name: list(filter(is_csv_safe, tables[name])) for name in names}
    for name in names:
        header = ",".join(rows[name][0]).upper()
        (tmp_path / f"{name}.csv").write_text(
            "\n".join([header, *map(made_up.csv_line, rows[name])])
        )
    parquet_dir = write_tables(tmp_path / "parquet", rows)
    profile = segmentation.segment_profile(spark, str(tmp_path))
    assert_same_rows(
        collect_rows(profile),
        query_duckdb(parquet_dir, segmentation_sql.SEGMENT_PROFILES),
    )


def test_cli_runs_job_with_options(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data", made_up.single_customer_tables())
    cli.main(
        [
            "rfm_segmentation",
            str(data_dir),
            str(tmp_path / "out"),
            "--as-of",
            "2012-01-01",
        ]
    )
    assert "new_customers" in capsys.readouterr().out
    assert (
        JobOutput(spark, str(tmp_path / "out")).read_table("result").first().recency
        == 22
    )


def test_cli_reports_missing_column(spark, tmp_path, capsys):
    pq.write_table(
        to_arrow_table("invoice_lines", []).drop_columns("price"),
        tmp_path / "invoice_lines.parquet",
    )
    with pytest.raises(SystemExit, match="1"):
        cli.main(["customer_analytics_run", str(tmp_path), str(tmp_path / "out")])
    assert "column price is missing" in capsys.readouterr().err
    assert not Path(tmp_path / "out").exists()
