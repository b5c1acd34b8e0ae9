"""Test input readers, exports, and versioned output directories and tables."""

import random
import time
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Observation

from patronlens import execution
from patronlens.execution import create_local_df, materialize, get_shared_dir
from patronlens.sources import csv_records
from patronlens.sources.exports import export_ids, export_table
from patronlens.sources.schemas import INVOICE_LINES
from patronlens.sources.stores import KeyedTable, MonthlyTable
from patronlens.sources.tables import (
    SchemaError,
    load_snapshot,
    load_transactions,
    read_csv,
    read_table,
)
from patronlens.sources.versions import VersionedFolder
from tests.made_up import (
    PRODUCTS,
    csv_line,
    make_snapshot_row,
    make_invoice_line,
    make_raw_lines,
)
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    read_csv_lines,
    create_df,
    get_physical_plan,
    collect_rows,
)

SHEET_COLUMNS = [
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
]


def test_parquet_columns_are_matched_by_normalized_name_and_upcast(spark, tmp_path):
    table = to_arrow_table("invoice_lines", [make_invoice_line()]).rename_columns(
        SHEET_COLUMNS
    )
    table = table.set_column(3, "Quantity", pa.array([1], pa.int32())).append_column(
        "note", pa.array(["x"])
    )
    pq.write_table(
        table.select(table.column_names[::-1]), tmp_path / "invoice_lines.parquet"
    )
    lines_df = read_table(spark, str(tmp_path), "invoice_lines")
    assert dict(lines_df.dtypes) == INVOICE_LINES and collect_rows(lines_df) == [
        make_invoice_line()
    ]


def test_exact_column_name_takes_precedence_over_normalized_match(spark, tmp_path):
    table = to_arrow_table("invoice_lines", [make_invoice_line()]).append_column(
        "_price", pa.array(["other"])
    )
    pq.write_table(table, tmp_path / "invoice_lines.parquet")
    assert collect_rows(read_table(spark, str(tmp_path), "invoice_lines")) == [
        make_invoice_line()
    ]


def test_read_table_reports_schema_mismatches_and_missing_tables(spark, tmp_path):
    table = (
        to_arrow_table("invoice_lines", [make_invoice_line()])
        .set_column(5, "price", pa.array(["5"]))
        .drop_columns("country")
    )
    pq.write_table(table, tmp_path / "invoice_lines.parquet")
    with pytest.raises(
        SchemaError,
        match="column price is string, expected double; column country is missing",
    ):
        read_table(spark, str(tmp_path), "invoice_lines")
    with pytest.raises(FileNotFoundError, match="campaigns"):
        read_table(spark, str(tmp_path), "campaigns")


def test_date_range_filter_is_pushed_down_for_csv_and_parquet(spark, tmp_path):
    lines = [
        make_invoice_line(when=timestamp)
        for timestamp in (
            "2010-11-30 23:59",
            "2010-12-01 00:00",
            "2011-12-10 00:00",
            None,
        )
    ]
    (tmp_path / "lines.csv").write_text(
        "\n".join([",".join(SHEET_COLUMNS), *map(csv_line, lines)])
    )
    pq.write_table(to_arrow_table("invoice_lines", lines), tmp_path / "lines.parquet")
    for file_format in ("csv", "parquet"):
        filtered_df = load_transactions(
            spark,
            str(tmp_path / f"lines.{file_format}"),
            file_format,
            "2010-12-01",
            "2011-12-10",
        )
        assert collect_rows(filtered_df) == [lines[1]]
        assert "GreaterThanOrEqual(" in get_physical_plan(filtered_df)


def test_export_table_round_trips(spark, tmp_path):
    lines = [
        make_invoice_line(description=name or None, price=0.1 + 0.2)
        for name in [*PRODUCTS, "two\nlines"]
    ]
    lines.append(make_invoice_line(price=float("nan")))
    export_path = export_table(
        create_df(spark, "invoice_lines", lines), str(tmp_path / "lines")
    )
    assert_same_rows(
        collect_rows(read_csv(spark, export_path, INVOICE_LINES, multiline=True)), lines
    )
    customers = [
        make_snapshot_row(interested_in_categories_12="[KADIN, ERKEK]"),
        make_snapshot_row("b", last="unknown"),
    ]
    export_path = export_table(
        create_df(spark, "customer_snapshot", customers), str(tmp_path / "customers")
    )
    assert_same_rows(collect_rows(load_snapshot(spark, export_path)), customers)


def test_export_ids_writes_only_header_and_ids(spark, tmp_path):
    members_df = create_local_df(
        spark, [(17850, "x")], "customer_id bigint, segment string"
    )
    assert read_csv_lines(
        export_ids(members_df, str(tmp_path), header="new_customer_id")
    ) == ["new_customer_id", "17850"]
    assert read_csv_lines(export_ids(members_df.limit(0), str(tmp_path))) == [
        "customer_id"
    ]


def test_uncommitted_versions_are_ignored(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "result"))
    assert folder.current() is None
    first_version = export_table(spark.range(1), folder.path)
    with pytest.raises(InterruptedError), folder.publish() as uncommitted_version:
        spark.range(2).write.csv(uncommitted_version)
        raise InterruptedError
    assert folder.current() == first_version
    third_version = export_table(spark.range(3), folder.path)
    assert (
        list(folder.newest_first()) == [third_version, first_version]
        and Path(uncommitted_version).exists()
    )


def test_overwriting_a_month_preserves_other_partitions(spark, tmp_path):
    january = date(2011, 1, 1)
    february = date(2011, 2, 1)
    store = MonthlyTable(spark, str(tmp_path), {"month": "date", "v": "int"}, "month")
    assert collect_rows(store.read()) == []
    store.write(
        create_local_df(
            spark, [(january, 1), (february, 2), (None, 3)], "month date, v int"
        )
    )
    store.write(create_local_df(spark, [(february, 4)], "month date, v int"))
    assert dict(store.read().collect()) == {january: 1, february: 4, None: 3}
    assert all(
        "month=2011-01-01" in path for path in store.read([january]).inputFiles()
    )
    store.write(
        create_local_df(spark, [], "month date, v int"), stamps={january: "empty"}
    )
    assert (
        dict(store.read().collect()) == {february: 4, None: 3}
        and january in store.months()
    )


def test_upserts_replace_by_key_and_trigger_compaction(spark, tmp_path):
    store = KeyedTable(
        spark, str(tmp_path), {"k": "int", "v": "int"}, ["k"], max_parts=2, buckets=1
    )
    expected = {}
    for step in range(6):
        updates = {0: step, step % 4 + 1: step}
        store.upsert(create_local_df(spark, updates.items(), "k int, v int"))
        expected |= updates
        assert sorted(map(tuple, store.read().collect())) == sorted(expected.items())
        assert len(store.versions_in_use()) <= 3
    assert dict(
        store.read(matching=create_local_df(spark, [(2,), (9,)], "k int")).collect()
    ) == {2: 5}


def test_small_batches_avoid_full_scan_and_rewrite_of_keyed_table(spark, tmp_path):
    store = KeyedTable(
        spark,
        str(tmp_path),
        {"k": "bigint", "v": "bigint"},
        ["k"],
        max_parts=2,
        buckets=4,
    )
    store.replace(spark.range(20_000).selectExpr("id AS k", "id AS v"))
    for step in range(4):
        store.upsert(create_local_df(spark, [(7, -step)], "k bigint, v bigint"))
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("*/*/part-*")
        if "v000001" not in path.parts
    ]
    assert rows_per_file == [1] * 6 and len(store.versions_in_use()) == 3
    matched_df = store.read(matching=create_local_df(spark, [(7,)], "k bigint"))
    assert matched_df.collect() == [(7, -3)] and store.read().count() == 20_000
    assert (
        len(
            {
                Path(path).parent.name
                for path in matched_df.inputFiles()
                if str(tmp_path) in path
            }
        )
        == 1
    )
    assert "GreaterThanOrEqual(k,7)" in get_physical_plan(matched_df)


def test_csv_reader_handles_float_formatted_ids_and_multiline_records(spark, tmp_path):
    lines = [
        make_invoice_line(description="two\nlines", customer_id=13085),
        make_invoice_line(customer_id=None),
    ]
    for line_ending in ("\n", "\r\n"):
        path = tmp_path / f"{len(line_ending)}.csv"
        pd.DataFrame(lines).to_csv(path, index=False, lineterminator=line_ending)
        assert (
            "13085.0" in path.read_text()
            and collect_rows(load_transactions(spark, str(path), "csv")) == lines
        )
    path.write_text(path.read_text().replace("13085.0", "13085.5"))
    with pytest.raises(
        PySparkException,
        match="customer_id holds text that is not a whole number: 13085.5",
    ):
        load_transactions(spark, str(path), "csv").collect()


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        "a.csv": [f"line {i}" if i % 7 else "" for i in range(1, 400)],
        "b.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    expected = [
        row for name, lines in files.items() for row in make_raw_lines(name, lines)
    ]
    assert_same_rows(
        collect_rows(csv_records.read_text_lines(session, str(tmp_path))), expected
    )


def test_parse_records_assigns_status_and_rejection_reason(spark):
    # The malformed lines are synthetic test data.
    valid_template = "1,S1,{},2,2011-11-01 10:00:00,5.0,17850.0,Fiji"
    expected_by_line = {
        "Invoice,StockCode": ("skipped", None, None),
        "": ("skipped", None, None),
        valid_template.format('" a, ""b"" "'): ("accepted", None, ' a, "b" '),
        valid_template.format('7" frame\\'): ("accepted", None, '7" frame\\'),
        valid_template.format('""'): ("accepted", None, None),
        "#" + valid_template.format("x"): ("accepted", None, "x"),
        ",,,,,,,": ("accepted", None, None),
        "  ": ("rejected", "wrong_field_count", None),
        valid_template.format("x") + ",": ("rejected", "wrong_field_count", "x"),
        valid_template.format("x").replace("Fiji", '"Fiji'): (
            "rejected",
            "bad_quoting",
            "x",
        ),
        valid_template.format("x").replace(",2,", ",six,"): (
            "rejected",
            "invalid_quantity",
            "x",
        ),
        valid_template.format("x").replace("5.0", '"5,0"'): (
            "rejected",
            "invalid_price",
            "x",
        ),
    }
    raw_df = create_df(
        spark, "invoice_files", make_raw_lines("a.csv", list(expected_by_line))
    )
    parsed_df = csv_records.parse_records(raw_df, csv_records.INVOICE_RECORD).orderBy(
        "line_no"
    )
    assert [
        (row.status, row.reason, row.description) for row in parsed_df.collect()
    ] == list(expected_by_line.values())


def test_csv_records_round_trip_special_characters(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices("a ,\"'\\#\t\r\n\0\ufeff\uffffé\U0001f381", k=rng.randint(1, 5))
        )
        for _ in range(3000)
    ]
    lines = [make_invoice_line(text, description=text, country=text) for text in texts]
    raw_df = create_df(
        spark,
        "invoice_files",
        make_raw_lines("a.csv", ["header", *map(csv_line, lines)]),
    )
    parsed_df = csv_records.parse_records(raw_df, csv_records.INVOICE_RECORD)
    assert_same_rows(
        collect_rows(parsed_df.where("status = 'accepted'").select(*INVOICE_LINES)),
        lines,
    )


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_metrics_are_recomputed_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(execution, "_OBSERVATION_SECONDS", 0.1)
    monkeypatch.setattr(Observation, "get", property(lambda _: time.sleep(5)))
    assert execution.materialize_with_metrics(spark.range(3), total="sum(id)")[1] == {
        "total": 3
    }


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_shared_dir_falls_back_to_env_var_then_warehouse_dir(monkeypatch):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/warehouse"}
    )
    monkeypatch.setenv(execution.LOCAL_DIR_ENV_VAR, "/scratch")
    assert get_shared_dir(session) == "/scratch"
    monkeypatch.delenv(execution.LOCAL_DIR_ENV_VAR)
    assert get_shared_dir(session) == "file:/warehouse"
