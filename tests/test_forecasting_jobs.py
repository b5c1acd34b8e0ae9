"""Verify that model-fitting jobs minimize their objectives and match predictions from reference fits."""

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from patronlens.plans import customer_table, forecasting, scoring
from patronlens.plans.common_sql import IS_PAID
from patronlens.plans.forecasting_sql import INVOICE_LIFETIMES, SNAPSHOT_LIFETIMES
from patronlens.plans.quality_sql import CLAMPED_TOTALS
from patronlens.plans.segmentation_sql import INVOICE_SEGMENTS
from patronlens.plans.value_sql import HISTORICAL_VALUES
from tests import brute_force
from tests.support import assert_same_rows, index_by_key, to_matrix, only, collect_rows

HISTORY_COLUMNS = ("frequency", "recency_weeks", "tenure_weeks")
FITTING_JOBS = (
    forecasting.purchase_model_fit,
    forecasting.spend_model_fit,
    forecasting.country_purchase_models,
    forecasting.cltv_prediction,
    forecasting.snapshot_cltv_prediction,
    forecasting.predicted_cltv_tier_summary,
    forecasting.snapshot_cltv_tier_report,
    forecasting.purchase_forecast_backtest,
    forecasting.fitted_model_checks,
    scoring.snapshot_top_predicted_customers,
    customer_table.customer_analytics_run,
)


@pytest.fixture(scope="module", autouse=True)
def started(datasets):
    for job in FITTING_JOBS:
        for dataset in datasets.values():
            dataset.start(job)


def best_purchase_fit(rows):
    history = to_matrix(rows, *HISTORY_COLUMNS)
    return brute_force.minimize_with_restarts(
        lambda params: brute_force.purchase_objective(params, history), 4
    )


def best_spend_fit(rows):
    spending = to_matrix(rows, "frequency", "monetary_avg")
    return brute_force.minimize_with_restarts(
        lambda params: brute_force.spend_objective(params, spending), 3
    )


@pytest.mark.parametrize("job", FITTING_JOBS, ids=lambda job: job.__name__)
def test_handles_empty_and_single_customer_datasets(job, datasets):
    assert datasets["empty"].rows(job) == []
    # One customer is too few for a country model, and all of this customer's purchases follow the backtest cutoff.
    jobs_with_empty_output = (
        forecasting.country_purchase_models,
        forecasting.purchase_forecast_backtest,
    )
    assert bool(datasets["lone"].rows(job)) == (job not in jobs_with_empty_output)


def test_purchase_model_minimizes_objective(populated):
    customers, (fit,) = populated.sql(INVOICE_LIFETIMES), populated.rows(
        forecasting.purchase_model_fit
    )
    params = [fit[name] for name in ("r", "alpha", "a", "b")]
    expected_objective = brute_force.purchase_objective(
        params, to_matrix(customers, *HISTORY_COLUMNS)
    )
    assert fit["customers"] == len(customers) and min(params) > 0
    assert fit["objective"] == pytest.approx(expected_objective, abs=1e-10)
    assert fit["objective"] <= best_purchase_fit(customers)[0] + 1e-8
    assert populated.output(forecasting.purchase_model_fit).read_report(
        "purchase_model_report"
    )["converged"]


def test_spend_model_minimizes_objective(populated):
    customers, (fit,) = populated.sql(INVOICE_LIFETIMES), populated.rows(
        forecasting.spend_model_fit
    )
    params = [fit[name] for name in ("p", "q", "v")]
    expected_objective = brute_force.spend_objective(
        params, to_matrix(customers, "frequency", "monetary_avg")
    )
    assert fit["objective"] == pytest.approx(expected_objective, abs=1e-10)
    assert fit["objective"] <= best_spend_fit(customers)[0] + 1e-8
    assert populated.output(forecasting.spend_model_fit).read_report(
        "spend_model_report"
    )["converged"]


def test_fits_optimal_model_per_country_with_enough_customers(populated):
    customers = populated.sql(f"""
        FROM ({INVOICE_LIFETIMES}) JOIN (
            SELECT customer_id, first(country ORDER BY invoice_date DESC, country) AS country
            FROM invoice_lines WHERE {IS_PAID} GROUP BY customer_id) USING (customer_id)
    """)
    customer_counts = Counter(row["country"] for row in customers)
    fits = index_by_key(populated.rows(forecasting.country_purchase_models), "country")
    assert {name: fit["customers"] for name, fit in fits.items()} == {
        name: n for name, n in customer_counts.items() if n >= 30
    }
    for country, fit in fits.items():
        country_rows = [row for row in customers if row["country"] == country]
        params = [fit[name] for name in ("r", "alpha", "a", "b")]
        assert fit["objective"] == pytest.approx(
            brute_force.purchase_objective(
                params, to_matrix(country_rows, *HISTORY_COLUMNS)
            )
        )
        assert fit["objective"] <= best_purchase_fit(country_rows)[0] + 1e-8
    output = populated.output(forecasting.country_purchase_models)
    assert output.read_csv("skipped_countries").count() == len(customer_counts) - len(
        fits
    )
    assert all(
        row["converged"] for row in collect_rows(output.read_table("country_models"))
    )


@pytest.mark.parametrize(
    "job, lifetimes, horizons, months",
    [
        (forecasting.cltv_prediction, INVOICE_LIFETIMES, (1, 4, 12), 3),
        (forecasting.snapshot_cltv_prediction, SNAPSHOT_LIFETIMES, (12, 24), 6),
    ],
    ids=["invoices", "snapshot"],
)
def test_predictions_match_reference_models(
    populated, job, lifetimes, horizons, months
):
    rows = populated.rows(job)
    customers = populated.sql(lifetimes)
    assert_same_rows(only(rows, *customers[0]), customers)
    purchase_params = best_purchase_fit(rows)[1]
    spend_params = best_spend_fit(rows)[1]
    history, (mean_spend, cltv) = (
        to_matrix(rows, *HISTORY_COLUMNS),
        to_matrix(rows, "monetary_avg", "cltv").T,
    )
    for weeks in horizons:
        expected = brute_force.expected_purchases(purchase_params, history, weeks)
        assert to_matrix(rows, f"expected_purchases_{weeks}w")[:, 0] == pytest.approx(
            expected, rel=2e-3, abs=1e-4
        )
    expected = brute_force.discounted_value(
        purchase_params, spend_params, history, mean_spend, months
    )
    assert cltv == pytest.approx(expected, rel=2e-3, abs=1e-3)
    quartile_indices = (cltv[:, None] > np.quantile(cltv, [0.25, 0.5, 0.75])).sum(
        axis=1
    )
    assert [row["segment"] for row in rows] == [
        "DCBA"[index] for index in quartile_indices
    ]


def test_snapshot_prediction_scales_cltv_and_reconciles_customer_counts(populated):
    rows = populated.rows(forecasting.snapshot_cltv_prediction)
    assert to_matrix(rows, "scaled_cltv") == pytest.approx(
        brute_force.min_max_scale(to_matrix(rows, "cltv"))
    )
    excluded_df = populated.output(forecasting.snapshot_cltv_prediction).read_csv(
        "unfit_customers"
    )
    assert excluded_df.select("master_id").distinct().count() + len(rows) == len(
        populated.sql("FROM customer_snapshot")
    )


def compute_tier_totals(predictions: list[dict]) -> list[dict]:
    totals = []
    for tier in "ABCD":
        tier_rows = [row for row in predictions if row["segment"] == tier]
        for measure in list(predictions[0])[1:-1]:
            total = sum(float(row[measure]) for row in tier_rows)
            aggregates = {
                "mean": total / len(tier_rows),
                "customers": len(tier_rows),
                "total": total,
            }
            totals.append({"segment": tier, "measure": measure, **aggregates})
    return totals


def test_invoice_tier_summary_aggregates_predictions(populated):
    job = forecasting.predicted_cltv_tier_summary
    assert_same_rows(
        populated.rows(job),
        compute_tier_totals(
            collect_rows(populated.output(job).read_csv("cltv_prediction"))
        ),
    )


def test_tier_report_aggregates_predictions_from_clamped_totals(populated):
    output = populated.output(forecasting.snapshot_cltv_tier_report)
    predictions = collect_rows(output.read_csv("snapshot_predictions"))
    assert_same_rows(
        populated.rows(forecasting.snapshot_cltv_tier_report),
        compute_tier_totals(predictions),
    )
    clamped_totals = index_by_key(populated.sql(CLAMPED_TOTALS), "master_id")
    for row in predictions:
        _, online_orders, store_orders, store_spend, online_spend = clamped_totals[
            row["customer_id"] or ""
        ].values()
        assert int(row["frequency"]) == online_orders + store_orders
        assert float(row["monetary_avg"]) == pytest.approx(
            (store_spend + online_spend) / int(row["frequency"])
        )
    top_cltv_values = sorted(
        float(row["cltv"])
        for row in collect_rows(output.read_csv("most_valuable_customers"))
    )
    assert top_cltv_values == sorted(float(row["cltv"]) for row in predictions)[-20:]


def test_backtest_fits_before_cutoff_and_evaluates_on_holdout(populated):
    lines = populated.sql(f"FROM invoice_lines WHERE {IS_PAID}")
    cutoff = datetime.combine(
        max(row["invoice_date"] for row in lines), datetime.min.time()
    ) - timedelta(days=83)
    expected = populated.sql(f"""
        SELECT customer_id, count(DISTINCT invoice) FILTER (early) AS frequency,
               day(max(invoice_date) FILTER (early) - min(invoice_date)) / 7 AS recency_weeks,
               day(TIMESTAMP '{cutoff}' - min(invoice_date)) / 7 AS tenure_weeks,
               count(DISTINCT invoice) FILTER (NOT early) AS actual_purchases
        FROM (SELECT *, invoice_date < TIMESTAMP '{cutoff}' AS early FROM invoice_lines WHERE {IS_PAID})
        GROUP BY customer_id HAVING frequency > 1
    """)
    rows = populated.rows(forecasting.purchase_forecast_backtest)
    assert_same_rows(only(rows, *expected[0]), expected)
    predicted, actual = to_matrix(rows, "predicted_purchases", "actual_purchases").T
    reference_forecast = brute_force.expected_purchases(
        best_purchase_fit(rows)[1], to_matrix(rows, *HISTORY_COLUMNS), 12
    )
    assert predicted == pytest.approx(reference_forecast, rel=2e-3, abs=1e-4)
    report = populated.output(forecasting.purchase_forecast_backtest).read_report(
        "backtest"
    )
    assert report["mean_absolute_error"] == pytest.approx(
        np.abs(predicted - actual).mean()
    )
    assert (report["predicted_total"], report["actual_total"]) == pytest.approx(
        (predicted.sum(), actual.sum())
    )


def test_holdout_forecast_outperforms_mean_baseline(sample):
    rows = sample.rows(forecasting.purchase_forecast_backtest)
    predicted, actual = to_matrix(rows, "predicted_purchases", "actual_purchases").T
    assert np.abs(predicted - actual).mean() < np.abs(actual.mean() - actual).mean()


def test_customer_table_joins_rfm_with_historical_and_predicted_cltv(populated):
    expected = populated.sql(f"""
        SELECT customer_id, recency, frequency, monetary, segments.segment AS rfm_segment,
               cltv AS historical_cltv, tiers.segment AS historical_tier
        FROM (SELECT DISTINCT customer_id FROM invoice_lines WHERE customer_id IS NOT NULL)
        LEFT JOIN ({INVOICE_SEGMENTS}) segments USING (customer_id)
        LEFT JOIN ({HISTORICAL_VALUES}) tiers USING (customer_id)
    """)
    predictions = index_by_key(populated.rows(forecasting.cltv_prediction))
    for row in expected:
        prediction = predictions.get(row["customer_id"], {})
        row |= {
            "predicted_cltv": prediction.get("cltv"),
            "predicted_tier": prediction.get("segment"),
        }
    assert_same_rows(populated.rows(customer_table.customer_analytics_run), expected)


def test_saved_models_score_without_refitting(sample):
    models_dir = sample.output(forecasting.cltv_prediction).folder
    scored_df = scoring.discounted_cltv(
        sample.spark, sample.folder, models_dir=models_dir
    )
    expected = only(sample.rows(forecasting.cltv_prediction), "customer_id", "cltv")
    assert_same_rows(
        collect_rows(scored_df.selectExpr("customer_id", "cltv_3m AS cltv")), expected
    )


def test_snapshot_top_customers_match_ranked_predictions(populated):
    predictions = populated.rows(forecasting.snapshot_cltv_prediction)
    top_k_by_measure = {
        "expected_purchases_12w": 10,
        "expected_purchases_24w": 10,
        "cltv_6m": 20,
    }
    expected = [
        {
            "measure": measure,
            "place": rank,
            "customer_id": row["customer_id"],
            "score": row[column],
        }
        for measure, k in top_k_by_measure.items()
        for column in [measure.removesuffix("_6m")]
        for rank, row in enumerate(
            sorted(predictions, key=lambda row: (-row[column], row["customer_id"]))[:k],
            1,
        )
    ]
    assert_same_rows(populated.rows(scoring.snapshot_top_predicted_customers), expected)


@pytest.mark.parametrize(
    "source, job",
    [
        ("invoices", forecasting.cltv_prediction),
        ("snapshot", forecasting.snapshot_cltv_prediction),
    ],
)
def test_model_checks_match_prediction_models(populated, source, job):
    checks = index_by_key(
        [
            row
            for row in populated.rows(forecasting.fitted_model_checks)
            if row["source"] == source
        ],
        "purchases",
    )
    output = populated.output(job)
    customers = pd.DataFrame(populated.rows(job))
    fit_report = output.read_report("purchase_model_report") | output.read_report(
        "spend_model_report"
    )
    assert sorted(checks) == list(range(9))
    assert sum(row["expected_customers"] for row in checks.values()) == pytest.approx(
        len(customers)
    )
    for purchases, row in checks.items():
        bucket = customers[customers.frequency.clip(upper=8) == purchases]
        means = (
            bucket[["monetary_avg", "expected_order_value"]].mean().tolist()
            if len(bucket)
            else [None, None]
        )
        assert row["observed_customers"] == len(bucket)
        assert [
            row["observed_order_value"],
            row["expected_order_value"],
        ] == pytest.approx(means)
        assert row["correlation"] == pytest.approx(
            customers.monetary_avg.corr(customers.expected_order_value)
        )
        assert all(
            row[name] == pytest.approx(fit_report[name])
            for name in ("r", "alpha", "a", "b", "p", "q", "v")
        )
    published_rows = collect_rows(output.read_csv("frequency_check"))
    for row in published_rows + (
        populated.rows(scoring.snapshot_frequency_fit) if source == "snapshot" else []
    ):
        assert float(row["expected_customers"]) == pytest.approx(
            checks[int(row["purchases"])]["expected_customers"]
        )


def test_undiscounted_cltv_equals_purchases_times_order_value(sample):
    rows = collect_rows(
        forecasting.cltv_prediction(sample.spark, sample.folder, discount=0.0)
    )
    fit = sample.output(forecasting.cltv_prediction).read_report(
        "purchase_model_report"
    )
    params = [fit[name] for name in ("r", "alpha", "a", "b")]
    order_value, cltv = to_matrix(rows, "expected_order_value", "cltv").T
    assert cltv == pytest.approx(
        order_value
        * brute_force.expected_purchases(
            params, to_matrix(rows, *HISTORY_COLUMNS), 13.035
        )
    )
