"""Test the purchase and spend models against published values, brute-force references and simulated data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel

from patronlens.models import hypergeometric
from patronlens.models.base import NoCustomersError
from patronlens.models.fitting import fit_models
from patronlens.models.likelihoods import log_gamma, purchase_sums, spend_sums
from patronlens.models.purchases import (
    PURCHASE_LIKELIHOOD,
    PurchaseEstimator,
    PurchaseModel,
)
from patronlens.models.spend import SpendEstimator, SpendModel
from patronlens.models.valuation import LifetimeModels
from tests import brute_force
from tests.support import index_by_key, to_matrix, collect_rows

SUMMARY_COLUMNS = ["frequency", "recency_weeks", "tenure_weeks", "monetary_avg"]
PUBLISHED_MODELS = LifetimeModels.published()


def create_summary_df(spark, rows, **extra_columns):
    return spark.createDataFrame(
        pd.DataFrame(np.array(rows, dtype=float), columns=SUMMARY_COLUMNS).assign(
            **extra_columns
        )
    )


def values(df, column) -> list:
    return [row[0] for row in df.select(column).collect()]


def simulate_customers(
    count: int, seed: int, r=1.2, alpha=6.0, a=0.8, b=5.0, p=5.0, q=4.0, v=30.0
) -> np.ndarray:
    """Simulate customer summaries from the BG/NBD purchase model and the Gamma-Gamma spend model."""
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(count):
        rate = rng.gamma(r, 1 / alpha)
        dropout = rng.beta(a, b)
        tenure = rng.uniform(20, 80)
        purchases, last_purchase_time = 0, 0.0
        while (
            next_purchase_time := last_purchase_time + rng.exponential(1 / rate)
        ) < tenure:
            purchases = purchases + 1
            last_purchase_time = next_purchase_time
            if rng.random() < dropout:
                break
        order_values = rng.gamma(p, 1 / rng.gamma(q, 1 / v), max(purchases, 1))
        rows.append((purchases, last_purchase_time, tenure, order_values.mean()))
    return np.array(rows)


def test_log_gamma_matches_standard_library():
    inputs = np.array([1e-12, 0.3, 1, 2.5, 9.9, 123.4, 1e9])
    assert log_gamma(inputs)[0] == pytest.approx(
        [math.lgamma(z) for z in inputs], rel=1e-13, abs=1e-13
    )
    assert log_gamma(1.0)[1:, 0] == pytest.approx(
        [-np.euler_gamma, math.pi**2 / 6], rel=1e-11
    )


def test_log_likelihoods_match_reference_values():
    weights = np.ones(1)
    assert purchase_sums(
        [0.243, 4.414, 0.793, 2.426], np.c_[[2, 30.43, 38.86]], weights
    )[0] == pytest.approx(-9.458606)
    assert spend_sums([6.25, 3.74, 15.44], np.c_[[2, 22.35]], weights)[
        0
    ] == pytest.approx(-3.551317)


@pytest.mark.parametrize(
    "sums, point, customers",
    [
        (
            purchase_sums,
            [0.7, 9.0, 0.4, 2.2],
            [[0, 0, 12], [1, 3, 40], [6, 30, 31], [400, 50, 52]],
        ),
        (spend_sums, [3.0, 0.6, 4.0], [[1, 5], [2, 22.35], [300, 900]]),
    ],
)
def test_derivatives_match_finite_differences(sums, point, customers):
    num_params = len(point)
    weights = np.arange(1.0, len(customers) + 1)

    def evaluate(parameters):
        return sums(parameters, np.array(customers, dtype=float).T, weights)

    differences = np.array(
        [
            (evaluate(point + step) - evaluate(point - step)) / 2e-5
            for step in np.eye(num_params) * 1e-5
        ]
    )
    assert evaluate(point)[1 : num_params + 1] == pytest.approx(
        differences[:, 0], rel=1e-5
    )
    assert evaluate(point)[num_params + 1 :] == pytest.approx(
        differences[:, 1 : num_params + 1].ravel(), rel=1e-5
    )


def test_scores_match_reference_values(spark):
    customers = create_summary_df(
        spark, [(2, 30.43, 38.86, 22.35), (7, 29.43, 38.86, 73.74), (5, 4, 50, 10)]
    )
    cases = [
        (PUBLISHED_MODELS.expected_purchases(0), [0, 0, 0]),
        (PUBLISHED_MODELS.expected_purchases(4), [0.147334, 0.417503, 0.000172]),
        (PUBLISHED_MODELS.expected_purchases(12), [0.424116, 1.188109, 0.000494]),
        (PUBLISHED_MODELS.expected_purchases(39), [1.226028, 3.337053, 0.001430]),
        (PUBLISHED_MODELS.expected_order_value(), [24.663714, 71.469671, 12.032951]),
        (PUBLISHED_MODELS.discounted_value(3), [11.085822, 89.877046, 0.006304]),
    ]
    for column, expected in cases:
        assert values(customers, column) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "parameters",
    [(0.243, 4.414, 0.793, 2.426), (9, 0.5, 7, 3), (3.83, 80.49, 1e-12, 1e-9)],
)
def test_forecasts_match_brute_force_series(spark, parameters):
    customers = np.array(
        [
            (0, 0, 10, 1),
            (2, 0, 0, 1),
            (2, 1, 400, 1),
            (50, 99, 100, 1),
            (3000, 104, 104.1, 1),
        ]
    )
    model = PurchaseModel(**dict(zip(["r", "alpha", "a", "b"], parameters)))
    for weeks in (1, 26):
        expected = brute_force.expected_purchases(parameters, customers[:, :3], weeks)
        assert values(
            create_summary_df(spark, customers), model.expected_purchases(weeks)
        ) == pytest.approx(expected, rel=1e-9)


def test_forecast_is_continuous_at_a_equals_one(spark):
    customer = create_summary_df(spark, [(3, 20, 30, 1)])
    models = [PurchaseModel(r=1, alpha=5, a=a, b=2) for a in (1 - 1e-9, 1, 1 + 1e-9)]
    below_one, at_one, above_one = (
        values(customer, model.expected_purchases(12))[0] for model in models
    )
    assert below_one > at_one > above_one
    assert at_one == pytest.approx(below_one, rel=1e-8)


def test_forecasts_stay_finite_for_a_million_purchases(spark):
    active, churned = values(
        create_summary_df(spark, [(1e6, 104, 104, 1), (1e6, 50, 104, 1)]),
        PUBLISHED_MODELS.expected_purchases(1),
    )
    assert active == pytest.approx(1e6 / 108.414, rel=0.01)
    assert churned == 0


@pytest.mark.parametrize(
    "parameters",
    [[0.243, 4.414, 0.793, 2.426], [3, 80, 1e-9, 1e-5], [2, 5, 1, 1], [1, 9, 40, 300]],
)
def test_integral_fallback_matches_series(parameters, monkeypatch):
    customers = np.array([0.0, 1, 2, 30, 5000]), np.array([0.0, 3, 40, 100, 104])
    series_result = hypergeometric.expected_purchases_if_alive(
        parameters, 24, *customers
    )
    monkeypatch.setattr(hypergeometric, "_SERIES_TERMS", 1)
    assert hypergeometric.expected_purchases_if_alive(
        parameters, 24, *customers
    ) == pytest.approx(series_result, rel=1e-9)


def test_slowly_converging_series_is_not_truncated():
    """With r = 1, a = 2 and b = 1, the forecast for a new customer has a closed form in weeks / alpha."""
    (purchases,) = hypergeometric.expected_purchases_if_alive(
        [1, 1e-6, 2, 1], 24, np.zeros(1), np.zeros(1)
    )
    assert purchases == pytest.approx(2 - 2 * math.log1p(24e6) / 24e6, rel=1e-12)


def test_order_value_is_null_without_a_finite_mean(spark):
    customers = create_summary_df(spark, [(2, 1, 2, 10), (20, 1, 2, 10)])
    assert values(customers, SpendModel(p=0.2, q=0.1, v=1).expected_order_value()) == [
        None,
        pytest.approx(40.2 / 3.1),
    ]


def test_purchase_count_probabilities_match_reference_and_sum_to_one(spark):
    probabilities = values(
        PUBLISHED_MODELS.purchases.frequency_fit(
            create_summary_df(spark, [(2, 1, 38.86, 1)])
        ),
        "expected_customers",
    )
    assert probabilities[:3] == pytest.approx([0.574237, 0.199324, 0.085361], abs=1e-6)
    short_tenure_fit = PUBLISHED_MODELS.purchases.frequency_fit(
        create_summary_df(spark, [(2, 1, 2, 1)]), max_frequency=20
    )
    assert sum(values(short_tenure_fit, "expected_customers")) == pytest.approx(1)


def test_fit_recovers_simulation_parameters(spark):
    customers = create_summary_df(spark, simulate_customers(20000, seed=1))
    purchase_report = PurchaseEstimator(penalizer=0).fit(customers).report()
    spend_report = (
        SpendEstimator(penalizer=0).fit(customers.where("frequency > 0")).report()
    )
    assert [
        purchase_report[name] for name in ("r", "alpha", "a", "b")
    ] == pytest.approx([1.2, 6, 0.8, 5], rel=0.12)
    assert [spend_report[name] for name in ("p", "q", "v")] == pytest.approx(
        [5, 4, 30], rel=0.12
    )
    assert purchase_report["converged"] and spend_report["converged"]


def test_fit_converges_with_zero_dropout(spark):
    customers = np.array(
        [(x, tenure, tenure, 1) for x in range(2, 9) for tenure in (10, 30, 70)],
        dtype=float,
    )
    report = PurchaseEstimator().fit(create_summary_df(spark, customers)).report()
    min_objective, _ = brute_force.minimize_with_restarts(
        lambda params: brute_force.purchase_objective(params, customers[:, :3]), 4
    )
    assert report["converged"] and 0 < report["a"] < 1e-6
    assert report["objective"] <= min_objective + 1e-8


def test_fit_counts_zero_recency_customers_and_reports_local_minimum(spark):
    regular = simulate_customers(200, seed=5)
    mixed = np.vstack([regular, [(2, 0, 30, 1)] * 6])
    customers_df = create_summary_df(
        spark, np.vstack([regular, mixed]), shop=["regular"] * 200 + ["mixed"] * 206
    )
    fits = index_by_key(
        collect_rows(PurchaseEstimator().fit_groups(customers_df, "shop")), "shop"
    )
    assert [
        (fits[shop]["zero_recency_customers"], fits[shop]["minimum"])
        for shop in ("regular", "mixed")
    ] == [
        (0, "lowest_found"),
        (6, "local"),
    ]
    report = PurchaseEstimator().fit(customers_df.where("shop = 'mixed'")).report()
    assert (
        report["converged"],
        report["zero_recency_customers"],
        report["minimum"],
    ) == (True, 6, "local")


def test_batched_group_fits_match_independent_fits(scattered):
    customers = np.vstack(
        [simulate_customers(150, seed, alpha=3.0 * seed) for seed in (1, 2, 3)]
        + [simulate_customers(4, 4)]
    )
    customers_df = create_summary_df(
        scattered,
        customers,
        shop=["x"] * 150 + ["y"] * 150 + [""] * 150 + ["tiny", "tiny", None, None],
    )
    fits = index_by_key(
        collect_rows(
            fit_models(
                customers_df, PURCHASE_LIKELIHOOD, 0.001, "shop", 30, groups_at_once=2
            )
        ),
        "shop",
    )
    assert set(fits) == {"x", "y", ""}
    for i, shop in enumerate(["x", "y", ""]):
        group = customers[150 * i : 150 * (i + 1), :3]
        min_objective, _ = brute_force.minimize_with_restarts(
            lambda params, group=group: brute_force.purchase_objective(params, group), 4
        )
        assert fits[shop]["objective"] == pytest.approx(min_objective, abs=1e-8)


@pytest.mark.parametrize(
    "estimator, row, complaint",
    [
        (PurchaseEstimator(), (2.5, 1, 2, 10), "whole frequency"),
        (PurchaseEstimator(), (2, 3, 2, 10), "recency between"),
        (PurchaseEstimator(), (2, 1, math.nan, 10), "recency between"),
        (SpendEstimator(), (2, 1, 2, 0), "positive spend"),
        (SpendEstimator(), (0, 0, 2, 10), "positive frequency"),
    ],
)
def test_fit_rejects_invalid_customers(spark, estimator, row, complaint):
    with pytest.raises(ValueError, match=f"1 without .*{complaint}"):
        estimator.fit(create_summary_df(spark, [(3, 1, 2, 10), row]))


def test_fit_rejects_empty_input(spark):
    with pytest.raises(NoCustomersError):
        PurchaseEstimator().fit(
            create_summary_df(spark, [(3, 1, 2, 10)]).where("frequency < 0")
        )


def test_estimators_support_ml_pipelines_and_persistence(spark, tmp_path):
    customers = create_summary_df(spark, simulate_customers(300, seed=2)).where(
        "frequency > 0"
    )
    fitted = Pipeline(stages=[PurchaseEstimator(), SpendEstimator()]).fit(customers)
    fitted.save(str(tmp_path / "models"))
    loaded = PipelineModel.load(str(tmp_path / "models"))
    score_columns = [
        "probability_alive",
        "expected_purchases_24w",
        "expected_order_value",
    ]
    assert [stage.report() for stage in loaded.stages] == [
        stage.report() for stage in fitted.stages
    ]
    assert np.array_equal(
        *(
            to_matrix(collect_rows(model.transform(customers)), *score_columns)
            for model in (loaded, fitted)
        )
    )
