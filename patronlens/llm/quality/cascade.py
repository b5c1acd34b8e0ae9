"""Apply quality rules in cost-based order, so that low-quality texts are rejected early and cheaply."""

import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.functions.sql import unique_column_name
from patronlens.llm.batches import apply_text_kernel, split_batches, make_struct_array
from patronlens.llm.columns import sampling_hash, normalize_text
from patronlens.llm.frames import bounded_sample
from patronlens.llm.quality.measures import TextMetrics
from patronlens.llm.quality.rules import STANDARD_RULES, Rules


@dataclass(frozen=True)
class RuleCascade:
    """An ordered set of rules with short-circuit evaluation: once a text is rejected, later rules skip it.

    The order affects the cost and which rule is reported for a text that fails several, but never whether a text is
    kept. Each row is evaluated independently on its full text; null text is treated as empty.
    """

    rules: Rules

    @classmethod
    def calibrate(
        cls,
        docs: DataFrame,
        rules: Rules = STANDARD_RULES,
        sample_size: int = 1000,
        seed: int = 0,
    ) -> Self:
        """Order ``rules`` by their cost and rejections on a random sample of at most ``sample_size`` documents."""

        def profile_rules(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                for name, rule in rules.items():
                    start_time = time.process_time()
                    rejected = rule(TextMetrics(batch["text"]))
                    seconds = time.process_time() - start_time
                    yield pa.record_batch(
                        {"rule": [name], "seconds": [seconds], "rejected": [rejected]}
                    )

        texts = docs.select("doc_id", normalize_text().alias("text"))
        fraction = F.lit(sample_size / max(docs.count(), 1))
        sample = bounded_sample(
            texts, sampling_hash(seed, "doc_id", "text"), fraction, sample_size
        )
        costs = dict.fromkeys(rules, 0.0)
        rejections = {name: [] for name in rules}
        for row in sample.mapInArrow(
            profile_rules, "rule string, seconds double, rejected array<boolean>"
        ).collect():
            costs[row.rule] += row.seconds
            rejections[row.rule] += row.rejected
        return cls(
            {
                name: rules[name]
                for name in order_by_rejections_per_cost(costs, rejections)
            }
        )

    def first_broken(self, metrics: TextMetrics) -> pa.Array:
        """Return the name of the first rule that rejects each text, or null if it passes all rules."""
        failed_rule_indices = np.full(len(metrics.texts), -1)
        remaining = np.arange(len(failed_rule_indices))
        for rule_index, rule in enumerate(self.rules.values()):
            if not len(remaining):
                break
            rejected = rule(metrics)
            failed_rule_indices[remaining[rejected]] = rule_index
            remaining = remaining[~rejected]
            metrics = metrics.only(~rejected)
        return pa.array(list(self.rules), pa.string()).take(
            pa.array(failed_rule_indices, mask=failed_rule_indices < 0)
        )

    def judge(self, docs: DataFrame, report: Sequence[str] = ()) -> DataFrame:
        """Add ``rejected_by``, ``kept`` and the metrics named in ``report``, which are computed for every row."""

        def evaluate(texts: pa.Array) -> pa.StructArray:
            metrics = TextMetrics(texts)
            reported_metrics = {
                name: pa.array(getattr(metrics, name), pa.int64()) for name in report
            }
            return make_struct_array(
                **reported_metrics, rejected_by=self.first_broken(metrics)
            )

        temp_col = unique_column_name("verdict", docs.columns)
        schema = ", ".join([*(f"{name} long" for name in report), "rejected_by string"])
        output_cols = {name: F.col(temp_col)[name] for name in (*report, "rejected_by")}
        evaluated = docs.withColumn(temp_col, apply_text_kernel(evaluate, schema))
        return evaluated.withColumns(
            {**output_cols, "kept": output_cols["rejected_by"].isNull()}
        ).drop(temp_col)

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass all rules."""
        return docs.filter(
            apply_text_kernel(
                lambda texts: self.first_broken(TextMetrics(texts)), "string"
            ).isNull()
        )


def order_by_rejections_per_cost(
    costs: Mapping[str, float], rejections: Mapping[str, Sequence[bool]]
) -> list[str]:
    """Greedily order rules by rejections of the remaining sample per unit cost, breaking ties by lowest cost."""
    remaining = {
        name: np.array(rejected, bool) for name, rejected in rejections.items()
    }
    order = []
    while remaining:
        best_rule = max(
            remaining,
            key=lambda name: (
                remaining[name].sum() / max(costs[name], 1e-9),
                -costs[name],
            ),
        )
        newly_rejected = remaining.pop(best_rule)
        remaining = {
            name: rejected & ~newly_rejected for name, rejected in remaining.items()
        }
        order.append(best_rule)
    return order
