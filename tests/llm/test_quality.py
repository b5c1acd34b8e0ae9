import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronlens.llm import jobs
from patronlens.llm.quality.cascade import RuleCascade, order_by_rejections_per_cost
from patronlens.llm.quality.measures import TextMetrics
from patronlens.llm.quality.rules import STANDARD_RULES
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    edge_case_documents,
    random_text,
    edge_case_texts,
    split_words,
)
from tests.support import index_by_key, collect_rows

CLEAN_TEXT = random_text(random.Random(3), 60)

# Synthetic low-quality texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(CLEAN_TEXT.split()[:19]),
    "repetitive": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "few_lettered_words": CLEAN_TEXT.replace(" ", " 123 "),
    "odd_word_length": CLEAN_TEXT.replace(" ", "abcdefghij "),
    "capitals": CLEAN_TEXT.upper(),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "duplicate_lines": "".join(f"{word}\nread more\n" for word in CLEAN_TEXT.split()),
}


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        ),
    }


@given(
    st.lists(
        edge_case_texts
        | st.lists(st.sampled_from(["a ", "b\n"]), max_size=60).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=300)
def test_metrics_match_brute_force(texts):
    metrics = TextMetrics(pa.array(texts))
    for i, text in enumerate(texts):
        expected = reference_quality_counts(text) | {
            "n_echoed_words": sum(
                word == next_word for word, next_word in pairwise(split_words(text))
            ),
            "n_capitals": sum(map(str.isupper, text)),
            "n_lettered_words": sum(
                any(map(str.isalpha, word)) for word in split_words(text)
            ),
        }
        assert {name: getattr(metrics, name)[i] for name in expected} == expected


@pytest.mark.parametrize("rule", STANDARD_RULES)
def test_each_rule_rejects_low_quality_text_and_accepts_clean_text(rule):
    assert STANDARD_RULES[rule](
        TextMetrics(pa.array([LOW_QUALITY_TEXTS[rule], CLEAN_TEXT]))
    ).tolist() == [True, False]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"costly": 10, "cheap": 1, "cheap_twin": 1.5, "idle": 0.1}
    rejections = {
        "costly": [1, 1, 1, 0],
        "cheap": [1, 1, 0, 0],
        "cheap_twin": [1, 1, 0, 0],
        "idle": [0, 0, 0, 0],
    }
    assert order_by_rejections_per_cost(costs, rejections) == [
        "cheap",
        "costly",
        "idle",
        "cheap_twin",
    ]


def test_later_rules_skip_already_rejected_texts():
    evaluated_texts = []

    def spy_rule(metrics):
        evaluated_texts.extend(metrics.texts.to_pylist())
        return np.zeros(len(metrics.texts), bool)

    failed_rules = RuleCascade({**STANDARD_RULES, "watch": spy_rule}).first_broken(
        TextMetrics(pa.array([*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT]))
    )
    assert failed_rules.to_pylist() == [*LOW_QUALITY_TEXTS, None]
    assert evaluated_texts == [CLEAN_TEXT]


def test_cascade_handles_edge_case_rows(scattered):
    docs_df = create_documents_df(scattered, edge_case_documents())
    cascade = RuleCascade.calibrate(docs_df)
    actual = collect_rows(cascade.judge(docs_df, list(reference_quality_counts(""))))
    assert sorted(cascade.rules) == sorted(STANDARD_RULES)
    assert all(
        reference_quality_counts(row["text"]).items() <= row.items() for row in actual
    )
    assert [row["kept"] for row in actual] == [row["n_words"] >= 20 for row in actual]
    assert cascade.keep(docs_df).count() == sum(row["kept"] for row in actual) == 7
    assert_extra_columns_preserved(actual)


def test_job_agrees_with_quality_labels(spark, corpus, corpus_documents):
    rows_by_id = index_by_key(
        collect_rows(jobs.quality_verdicts(spark, corpus)), "doc_id"
    )
    for doc in corpus_documents:
        row, counts = rows_by_id[doc["doc_id"]], reference_quality_counts(doc["text"])
        assert counts.items() <= row.items()
        assert row["base_failed"] == (
            counts["n_words"] < 20
            or 100 * counts["n_repeat_words"] > 30 * counts["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
    labels = [
        row
        for row in pq.read_table(f"{corpus}/labels.parquet").to_pylist()
        if not rows_by_id[row["doc_id"]]["base_failed"]
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    rows_by_id[row["doc_id"]]["kept"] == quality
                    for row in labels
                    if row["quality"] == quality
                ]
            )
            >= 0.97
        )
