"""Check that running a job with a date range is equivalent to running it on input pre-filtered to that range."""

from datetime import datetime

import pytest

from patronlens.plans import (
    clusters,
    forecasting,
    market_baskets_sql,
    segmentation,
    segmentation_sql,
    value,
    value_sql,
)
from patronlens.plans.trading_years import TRADING_YEARS, trading_year_analytics_run
from patronlens.sources.exports import JobOutput
from tests.support import (
    assert_same_rows,
    index_by_key,
    only,
    collect_rows,
    query_duckdb,
    write_tables,
)

YEAR = "2010-2011"
PERIOD = dict(zip(("start", "end"), TRADING_YEARS[YEAR]))


@pytest.fixture(scope="module")
def year_folder(datasets, tmp_path_factory):
    for name in ("sample", "lone"):
        datasets[name].start(trading_year_analytics_run)
    start, end = map(datetime.fromisoformat, PERIOD.values())
    lines = [
        row
        for row in datasets["sample"].sql("FROM invoice_lines")
        if start <= (row["invoice_date"] or end) < end
    ]
    return write_tables(tmp_path_factory.mktemp("year"), {"invoice_lines": lines})


@pytest.mark.parametrize(
    "job, statement",
    [
        (segmentation.rfm_segmentation, segmentation_sql.INVOICE_SEGMENTS),
        (value.historical_cltv, value_sql.HISTORICAL_VALUES),
    ],
    ids=["segments", "value"],
)
def test_period_filter_matches_prefiltered_input(sample, year_folder, job, statement):
    assert_same_rows(
        collect_rows(job(sample.spark, sample.folder, **PERIOD)),
        query_duckdb(year_folder, statement),
    )


def test_trading_year_results_match_individual_jobs(sample, year_folder):
    sources = [
        (
            query_duckdb(year_folder, value_sql.HISTORICAL_VALUES),
            {"historical_cltv": "cltv", "historical_tier": "segment"},
        ),
        (
            forecasting.cltv_prediction,
            {"predicted_cltv": "cltv", "predicted_tier": "segment"},
        ),
        (clusters.kmeans_segmentation, {"cluster": "cluster"}),
        (
            clusters.hierarchical_segmentation,
            {"leaf": "leaf", "hc_cluster": "hc_cluster"},
        ),
    ]
    customers_sql = f"SELECT DISTINCT '{YEAR}' AS trading_year, customer_id FROM invoice_lines WHERE customer_id IS NOT NULL"
    expected = query_duckdb(year_folder, customers_sql)
    for source, column_mapping in sources:
        rows_by_customer = index_by_key(
            collect_rows(source(sample.spark, sample.folder, **PERIOD))
            if callable(source)
            else source
        )
        for row in expected:
            row |= {
                name: rows_by_customer.get(row["customer_id"], {}).get(column)
                for name, column in column_mapping.items()
            }
    rows = sample.rows(trading_year_analytics_run)
    assert {row["trading_year"] for row in rows} == set(TRADING_YEARS)
    assert_same_rows([row for row in rows if row["trading_year"] == YEAR], expected)

    output = JobOutput(
        sample.spark, sample.output(trading_year_analytics_run).path(YEAR)
    )
    expected_rules = query_duckdb(year_folder, market_baskets_sql.ASSOCIATION_RULES)
    assert_same_rows(collect_rows(output.read_table("basket_rules")), expected_rules)
    assert output.read_report("purchase_model_report")["converged"]


def test_explicit_period_overrides_trading_years(datasets):
    dataset = datasets["lone"]
    period_rows = collect_rows(
        trading_year_analytics_run(dataset.spark, dataset.folder, **PERIOD)
    )
    assert_same_rows(period_rows, dataset.rows(trading_year_analytics_run))
    assert only(period_rows, "trading_year", "cluster") == [
        {"trading_year": YEAR, "cluster": 1}
    ]
    with pytest.raises(ValueError, match="both"):
        trading_year_analytics_run(dataset.spark, dataset.folder, start="2011-01-01")
