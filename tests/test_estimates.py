"""Verify that sketch-based jobs stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from patronlens.operators import sketches
from patronlens.operators.rfm import METRICS, SCORES, add_rfm_scores
from patronlens.plans import exploration, segmentation
from patronlens.plans.common_sql import IS_PAID
from patronlens.plans.segmentation_sql import INVOICE_SEGMENTS
from tests.support import assert_same_rows, index_by_key, to_matrix, only, collect_rows


@pytest.fixture(scope="module", autouse=True)
def started(datasets):
    for dataset in datasets.values():
        dataset.start(
            exploration.approx_distinct_counts, exploration.approx_frequent_products
        )
        dataset.start(exploration.approx_percentiles, segmentation.approx_rfm_scores)


def test_distinct_counts_per_month_and_overall(dataset):
    exact = dataset.sql("""
        SELECT coalesce(month, 'all') AS period, count(*) AS line_count, count(DISTINCT customer_id) AS customers,
               count(DISTINCT invoice) AS invoices, count(DISTINCT description) AS products
        FROM (SELECT *, strftime(invoice_date, '%Y-%m') AS month FROM invoice_lines WHERE invoice_date IS NOT NULL)
        GROUP BY ROLLUP (month)
    """)
    estimates = index_by_key(dataset.rows(exploration.approx_distinct_counts), "period")
    assert_same_rows(
        only(list(estimates.values()), "period", "line_count"),
        only(exact, "period", "line_count"),
    )
    for row in exact:
        for name in ("customers", "invoices", "products"):
            assert estimates[row["period"]][name] == pytest.approx(row[name], rel=0.02)


def test_frequent_products(dataset):
    count_rows = dataset.sql(
        "SELECT description, count(*) AS n FROM invoice_lines WHERE description NOT NULL GROUP BY 1"
    )
    exact = {row["description"]: row["n"] for row in count_rows}
    total = sum(exact.values())
    estimates = index_by_key(
        dataset.rows(exploration.approx_frequent_products), "description"
    )
    assert {name for name, count in exact.items() if count >= 0.005 * total} <= set(
        estimates
    )
    for name, row in estimates.items():
        assert row["total_lines"] == total and exact[name] >= 0.004 * total
        assert abs(row["line_count"] - exact[name]) <= 0.0005 * total


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    values_df = spark.range(600_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 150 = 1 THEN 'warm' WHEN id % 300 = 2 THEN 'cool'"
        " ELSE string(id) END AS v"
    )
    estimates = {
        row.v: row.row_count
        for row in sketches.find_frequent_values(values_df, "v").collect()
    }
    assert estimates == pytest.approx({"hot": 200_000, "warm": 4000}, abs=300)


def test_percentiles_per_country(dataset):
    sorted_values = dataset.sql(f"""
        SELECT country, list_sort(list(quantity)) AS quantity, list_sort(list(price)) AS price,
               list_sort(list(quantity * price)) AS total_price
        FROM invoice_lines WHERE {IS_PAID} GROUP BY country
    """)
    countries = index_by_key(sorted_values, "country")
    rows = dataset.rows(exploration.approx_percentiles)
    assert (
        len({(row["country"], row["column_name"], row["pct"]) for row in rows})
        == len(rows)
        == 21 * len(countries)
    )
    for row in rows:
        values = countries[row["country"]][row["column_name"]]
        min_rank = bisect_left(values, row["estimate"]) + 1
        max_rank = bisect_right(values, row["estimate"])
        tolerance = 0.001 * len(values) + 1
        assert row["value_count"] == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * row["pct"] / 100
            <= max_rank + tolerance
        )


def assert_scores_are_close(estimated: list[dict], exact: list[dict]) -> None:
    sort_keys = [
        lambda row: -row["recency"],
        lambda row: (row["frequency"], row["customer_id"]),
        lambda row: row["monetary"],
    ]
    for score, sort_key in zip(SCORES, sort_keys):
        ordered_scores = [
            row[score]
            for row in sorted(estimated, key=lambda row: (sort_key(row), -row[score]))
        ]
        assert ordered_scores == sorted(ordered_scores) and set(ordered_scores) <= {
            1,
            2,
            3,
            4,
            5,
        }
        estimated_counts, exact_counts = (
            (to_matrix(rows, score) <= [1, 2, 3, 4]).sum(axis=0)
            for rows in (estimated, exact)
        )
        assert np.abs(estimated_counts - exact_counts).max() <= 0.005 * len(exact) + 1


def test_approximate_scores_of_invoice_customers(dataset):
    estimated = dataset.rows(segmentation.approx_rfm_scores)
    exact = dataset.sql(INVOICE_SEGMENTS)
    assert_same_rows(
        only(estimated, "customer_id", *METRICS), only(exact, "customer_id", *METRICS)
    )
    assert_scores_are_close(estimated, exact)


def test_approximate_scores_with_sketch_compression(spark):
    metrics_df = spark.range(150_000).selectExpr(
        "id + IF(id % 2 = 0, 9000000000000000000, 0) AS customer_id",
        "pmod(hash(id), 700) AS recency",
        "IF(id % 10 < 7, 1, id % 10) AS frequency",
        "exp(hash(id, 1) / 1e9) AS monetary",
    )
    assert_scores_are_close(
        collect_rows(sketches.add_approximate_rfm_scores(metrics_df)),
        collect_rows(add_rfm_scores(metrics_df)),
    )
