import random
from collections import Counter

import pytest

from patronlens.llm import jobs
from patronlens.llm.mixing import SourceMix, mix_sources
from tests.llm.support import (
    assert_extra_columns_preserved,
    document,
    create_documents_df,
    edge_case_documents,
    split_words,
)
from tests.support import index_by_key, collect_rows

BUDGETS = (0.3, 1.0, 5.0)


def source_sizes(rows):
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
    return sizes


def reference_source_targets(sizes, budget):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        tokens_per_weight = (
            budget * sum(sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * tokens_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * tokens_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]
    return targets


def assert_token_accounting(allocations, rows, budget):
    sizes = source_sizes(rows)
    assert len(allocations) == len(rows)
    for source, target in reference_source_targets(sizes, budget).items():
        source_rows = [
            allocations[row["doc_id"]] for row in rows if row["source"] == source
        ]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row["taken"] == row["copies"] * row["size"] and row["copies"] <= 3
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 0.5
        )


@pytest.fixture(scope="module")
def rows():
    """Build documents with a skewed source distribution.

    Includes one dominant source, small sources that hit the repetition cap, a source with no words,
    and source names that must be sorted by code point.
    """
    rng = random.Random(12)
    doc_counts = {"big": 4000, "Z": 30, "a": 500, "￿": 200, "😀": 300, None: 100}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    texts = ["w " * rng.randint(0, 9) for _ in sources]
    return [
        *map(document, range(len(texts)), texts, [None] * len(texts), sources),
        document(-1, None, source="mute"),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return SourceMix.plan(create_documents_df(spark, rows), (5, 2, 1), BUDGETS)


def test_samples_meet_targets_and_are_nested_across_budgets(mix, rows):
    allocations_per_budget = [
        index_by_key(collect_rows(mix.accounts(budget)), "doc_id") for budget in BUDGETS
    ]
    for budget, allocations in zip(BUDGETS, allocations_per_budget):
        assert_token_accounting(allocations, rows, budget)
    for doc_id in allocations_per_budget[0]:
        copies = [
            allocations[doc_id]["copies"] for allocations in allocations_per_budget
        ]
        assert copies == sorted(copies)


def test_sampling_matches_planned_copies_regardless_of_partitioning(
    scattered, mix, rows
):
    sampled = collect_rows(
        mix_sources(
            create_documents_df(scattered, rows[::-1]).repartition(5), (5, 2, 1)
        )
    )
    assert Counter(row["doc_id"] for row in sampled) == Counter(
        {row["doc_id"]: row["copies"] for row in collect_rows(mix.accounts())}
    )
    assert_extra_columns_preserved(sampled)


def test_mixing_handles_edge_case_rows_with_named_weights(spark):
    rows = [*edge_case_documents(), document(1, "not named", source="other")]
    sampled_sizes = source_sizes(
        collect_rows(
            mix_sources(
                create_documents_df(spark, rows),
                {"web": 1, None: 1, "absent": 9},
                budget=2,
            )
        )
    )
    input_sizes = source_sizes(rows)
    assert (
        sampled_sizes.keys() == {"web", None}
        and sampled_sizes[None] == 3 * input_sizes[None]
    )
    assert sampled_sizes["web"] == pytest.approx(2 * input_sizes["web"], rel=0.01)


def test_rejects_unplanned_budget(mix):
    with pytest.raises(ValueError, match="planned"):
        mix.accounts(0.5)


def test_job_meets_source_targets(spark, corpus, corpus_documents):
    assert_token_accounting(
        index_by_key(collect_rows(jobs.source_mix(spark, corpus)), "doc_id"),
        corpus_documents,
        1.0,
    )
