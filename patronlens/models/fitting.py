"""Penalized maximum likelihood estimation over all customers, for a single model or one per group.

The objective is the mean negative log-likelihood plus the penalizer times the sum of squared parameters.

1. Customers with identical measures are aggregated into weighted rows and validated.
2. Those rows are pooled into coarse log-scale bins, so the row count does not grow with the number of customers.
   One task per group runs a multi-start optimization on its bins, which accounts for most of the iterations.
3. Newton steps on the exact likelihood refine the fit, usually in three passes. In each pass, every task sums
   the value, gradient and Hessian over its partition, for all groups at once.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from patronlens.execution import materialize_with_metrics, pages, create_df_from_pages
from patronlens.functions.sql import quoted
from patronlens.models.newton import minimize

# Keep pooled minima within this margin of the best one, since they may be lower on the exact objective.
_CANDIDATE_MARGIN = 0.02
_MAX_POOLED_STEPS = 300


@dataclass(frozen=True)
class LikelihoodSpec:
    """The model-specific inputs to the fitting procedure."""

    parameters: Sequence[str]
    measures: Sequence[str]
    # SQL predicates that every customer must satisfy, keyed by description.
    requirements: Mapping[str, str]
    # SQL expressions that assign a customer to a coarse bin.
    cell: Sequence[str]
    # Maps parameters, measures and weights to the summed log-likelihood and its derivatives.
    sums: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    # Maps the mean of each measure to the initial parameter sets.
    starts: Callable[..., Sequence[Sequence[float]]]
    # Maps the maximum of each measure to the divisor applied to each parameter in the penalty.
    penalty_scales: Callable[..., Sequence[float]]
    # SQL predicates whose matching customers are counted in the fit report, keyed by output column name.
    tallies: Mapping[str, str] = field(default_factory=dict)


def fit_models(
    summary_df: DataFrame,
    likelihood: LikelihoodSpec,
    penalizer: float,
    by: str | None = None,
    min_customers: int = 1,
    max_passes: int = 100,
    groups_at_once: int = 2048,
) -> DataFrame:
    """Return one row per fitted model: ``customers``, the parameters, ``objective``, ``converged`` and the tallies.

    If the string column ``by`` is given, a separate model is fitted to each group with at least ``min_customers``.
    The driver holds the parameters of at most ``groups_at_once`` groups at a time.
    """
    weighted_df = _build_weighted_rows(summary_df, likelihood, by)
    pooled_fits_df = _fit_pooled(weighted_df, likelihood, penalizer, min_customers)
    parameters_ddl = ", ".join(f"{name} double" for name in likelihood.parameters)
    schema = f"group string, customers bigint, {parameters_ddl}, objective double, converged boolean"
    schema += "".join(f", {name} bigint" for name in likelihood.tallies)
    fit_pages = (
        _fit_exact(weighted_df, likelihood, page, max_passes)
        for page in pages(pooled_fits_df, "group", groups_at_once)
    )
    fits_df = create_df_from_pages(summary_df.sparkSession, fit_pages, schema)
    return fits_df.withColumnRenamed("group", by) if by else fits_df.drop("group")


def _build_weighted_rows(
    summary_df: DataFrame, likelihood: LikelihoodSpec, by: str | None
) -> DataFrame:
    measure_exprs = [f"double({name}) AS {name}" for name in likelihood.measures]
    customers_df = summary_df.selectExpr(
        f"string({quoted(by)}) AS group" if by else "'' AS group", *measure_exprs
    )
    weighted_df = (
        customers_df.filter("group IS NOT NULL")
        .groupBy(*customers_df.columns)
        .agg(F.count("*").alias("weight"))
    )
    materialized_df, violations = materialize_with_metrics(
        weighted_df,
        **{
            rule: f"sum(IF({predicate}, 0, weight))"
            for rule, predicate in likelihood.requirements.items()
        },
    )
    if any(violations.values()):
        details = "; ".join(
            f"{count} without {rule}" for rule, count in violations.items() if count
        )
        raise ValueError(f"The model cannot take these customers: {details}.")
    return materialized_df


def _evaluate_objective(
    sums: np.ndarray,
    parameters: np.ndarray,
    customer_counts: np.ndarray,
    penalties: np.ndarray,
):
    """Return the objective's values, gradients and Hessians in log-parameter space, with one problem per row."""
    num_params = parameters.shape[1]
    loss = -sums / np.reshape(customer_counts, (-1, 1))
    l2_terms = penalties * parameters**2
    gradients = loss[:, 1 : num_params + 1] * parameters + 2 * l2_terms
    hessians = (
        loss[:, num_params + 1 :].reshape(-1, num_params, num_params)
        * parameters[:, :, None]
        * parameters[:, None, :]
    )
    hessians += np.eye(num_params) * (gradients + 2 * l2_terms)[:, None, :]
    return loss[:, 0] + l2_terms.sum(axis=1), gradients, hessians


def _fit_pooled(
    weighted_df: DataFrame,
    likelihood: LikelihoodSpec,
    penalizer: float,
    min_customers: int,
) -> DataFrame:
    """Fit each group on binned data, returning its size, penalty weights and the log-parameters of its best minima."""
    measures = likelihood.measures

    def fit_group(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by([(name, "ascending") for name in measures])
        weight = bins["weight"].to_numpy()
        num_customers = int(weight.sum())
        means = np.stack([bins[name].to_numpy() for name in measures])
        scales = likelihood.penalty_scales(
            *[pc.max(bins[f"max_{name}"]).as_py() for name in measures]
        )
        penalties = penalizer / np.square(scales)

        def objective_fn(_, points):
            sums = np.stack(
                [
                    likelihood.sums(parameters, means, weight)
                    for parameters in np.exp(points)
                ]
            )
            return _evaluate_objective(sums, np.exp(points), num_customers, penalties)

        candidates = np.log(likelihood.starts(*(means @ weight / num_customers)))
        if num_customers >= min_customers:
            points, values, converged = minimize(
                objective_fn, candidates, _MAX_POOLED_STEPS
            )
            if converged.any():
                points, values = points[converged], values[converged]
            order = np.argsort(values)
            is_distinct = np.diff(values[order], prepend=-np.inf) > 1e-7
            candidates = points[
                order[is_distinct & (values[order] < values.min() + _CANDIDATE_MARGIN)]
            ]
        fit = {
            "customers": [num_customers],
            "penalties": [penalties.tolist()],
            "candidates": [candidates.tolist()],
        }
        tallies = pa.array(
            [[pc.sum(bins[name]).as_py() for name in likelihood.tallies]],
            pa.list_(pa.int64()),
        )
        return pa.table({"group": bins["group"][:1], **fit, "tallies": tallies})

    bin_cols = [
        F.expr(expression).alias(f"cell_{i}")
        for i, expression in enumerate(likelihood.cell)
    ]
    bins_df = weighted_df.groupBy("group", *bin_cols).agg(
        F.sum("weight").alias("weight"),
        *[F.expr(f"sum({name} * weight) / sum(weight) AS {name}") for name in measures],
        *[F.expr(f"max({name}) AS max_{name}") for name in measures],
        *[
            F.expr(f"sum(IF({predicate}, weight, 0)) AS {name}")
            for name, predicate in likelihood.tallies.items()
        ],
    )
    schema = "group string, customers bigint, penalties array<double>, candidates array<array<double>>"
    schema += ", tallies array<bigint>"
    # Repartition explicitly: the binned data is so small that Spark would coalesce all groups into one task.
    grouped_bins = bins_df.repartition(
        weighted_df.sparkSession.sparkContext.defaultParallelism, "group"
    ).groupBy("group")
    return grouped_bins.applyInArrow(fit_group, schema).filter(
        F.col("customers") >= min_customers
    )


def _fit_exact(
    weighted_df: DataFrame,
    likelihood: LikelihoodSpec,
    pooled_fits: Sequence[Row],
    max_passes: int,
) -> list[tuple]:
    """Refine every candidate on the full data and return each group's best fit, preferring converged ones."""
    fit_by_candidate = [fit for fit in pooled_fits for _ in fit.candidates]
    customer_counts = np.array([fit.customers for fit in fit_by_candidate])
    penalties = np.array([fit.penalties for fit in fit_by_candidate])

    def objective_fn(indices, points):
        sums = _sum_likelihood(
            weighted_df,
            likelihood,
            [fit_by_candidate[i].group for i in indices],
            np.exp(points),
        )
        return _evaluate_objective(
            sums, np.exp(points), customer_counts[indices], penalties[indices]
        )

    points, values, converged = minimize(
        objective_fn, np.vstack([fit.candidates for fit in pooled_fits]), max_passes
    )
    best_idx_by_group = {
        fit_by_candidate[i].group: i for i in np.lexsort((-values, converged))
    }
    # Round for reproducible forecasts: the last digits depend on the order in which tasks finish.
    parameters = [
        [float(f"{parameter:.9g}") for parameter in fit] for fit in np.exp(points)
    ]
    return [
        (
            group,
            int(customer_counts[i]),
            *parameters[i],
            float(values[i]),
            bool(converged[i]),
            *fit_by_candidate[i].tallies,
        )
        for group, i in best_idx_by_group.items()
    ]


def _sum_likelihood(
    weighted_df: DataFrame,
    likelihood: LikelihoodSpec,
    groups: list[str],
    parameters: np.ndarray,
) -> np.ndarray:
    """Sum the likelihood terms in one pass. Row i of the result is for ``groups[i]`` at ``parameters[i]``."""
    num_params = parameters.shape[1]
    shape = (len(groups), 1 + num_params + num_params**2)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            measures = np.stack(
                [batch[name].to_numpy() for name in likelihood.measures]
            )
            weight = batch["weight"].to_numpy()
            encoded_groups = batch["group"].dictionary_encode()
            code_by_group = {
                group: code
                for code, group in enumerate(encoded_groups.dictionary.to_pylist())
            }
            for i, group in enumerate(groups):
                if group in code_by_group:
                    group_mask = (
                        encoded_groups.indices.to_numpy() == code_by_group[group]
                    )
                    totals[i] += likelihood.sums(
                        parameters[i], measures[:, group_mask], weight[group_mask]
                    )
        nonzero_idx = np.flatnonzero(totals)
        yield pa.record_batch(
            {"slot": nonzero_idx, "total": totals.ravel()[nonzero_idx]}
        )

    partial_sums_df = weighted_df.mapInArrow(sum_partition, "slot bigint, total double")
    sums_table = (
        partial_sums_df.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(shape)
    totals.flat[sums_table["slot"].to_numpy()] = sums_table["total"].to_numpy()
    return totals
