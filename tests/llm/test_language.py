import itertools
import random
import zlib

import numpy as np
import pytest

from patronlens.llm import jobs
from patronlens.llm.language.chain import ChainPosterior
from patronlens.llm.language.identifier import LanguageIdentifier
from patronlens.llm.language.training import TrainingConfig
from tests.llm.support import (
    assert_extra_columns_preserved,
    document,
    create_documents_df,
    edge_case_documents,
    random_text,
)
from tests.support import index_by_key, collect_rows


def brute_force_marginals(scores, transitions):
    """Compute the marginals and expected transition counts of one sequence by enumerating all label paths."""
    n_labels, n_words = scores.shape
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for path in map(np.array, itertools.product(range(n_labels), repeat=n_words)):
        weight = np.exp(
            scores[path, np.arange(n_words)].sum()
            + transitions[path[:-1], path[1:]].sum()
        )
        marginals[path, np.arange(n_words)] += weight
        np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    return marginals / marginals[:, 0].sum(), transition_counts / marginals[:, 0].sum()


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    transitions = rng.normal(size=(3, 3))
    sequences = [rng.normal(size=(3, length)) for length in rng.integers(1, 6, 70)]
    is_sequence_start = np.concatenate(
        [np.arange(scores.shape[1]) == 0 for scores in sequences]
    )
    posterior = ChainPosterior(np.hstack(sequences), transitions, is_sequence_start)
    marginals, transition_counts = zip(
        *(brute_force_marginals(scores, transitions) for scores in sequences)
    )
    np.testing.assert_allclose(posterior.marginals, np.hstack(marginals), rtol=1e-5)
    np.testing.assert_allclose(
        posterior.expected_transitions(), sum(transition_counts), rtol=1e-5
    )


def test_evidence_propagates_across_chunks():
    n_words, p_switch = 1000, 1e-3
    scores = np.zeros((2, n_words))
    scores[0, 0] = 25
    posterior = ChainPosterior(
        scores,
        np.log([[1 - p_switch, p_switch], [p_switch, 1 - p_switch]]),
        np.arange(n_words) == 0,
    )
    np.testing.assert_allclose(
        posterior.marginals[0],
        (1 + (1 - 2 * p_switch) ** np.arange(n_words)) / 2,
        rtol=1e-5,
    )


@pytest.fixture(scope="module")
def labelled(scattered):
    rng = random.Random(4)
    langs = ["north"] * 300 + ["south"] * 40 + ["east"] * 3
    rows = [
        document(doc_id, random_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate(langs)
    ]
    return create_documents_df(scattered, rows + edge_case_documents())


@pytest.fixture(scope="module")
def identifier(labelled):
    return LanguageIdentifier.fit(labelled, TrainingConfig(documents=90, steps=20))


def test_training_sample_is_bounded_and_includes_rare_language(labelled):
    languages, words, labels = TrainingConfig(
        documents=30, words_per_document=10
    ).sample(labelled)
    assert languages == ["east", "north", "south"]
    assert len(words) == len(labels) <= 300


def test_duplicates_do_not_change_training_sample(spark):
    rng = random.Random(8)
    rows = [
        document(doc_id, random_text(rng, 10, lang), lang)
        for doc_id, lang in enumerate(["north", "east"] * 30)
    ]
    config = TrainingConfig(documents=40)
    baseline, with_duplicates = (
        config.sample(create_documents_df(spark, input_rows))
        for input_rows in (rows, rows + rows[-1:] * 10_000)
    )
    assert with_duplicates[0] == ["east", "north"] and with_duplicates[1] == baseline[1]


def test_identify_handles_edge_case_rows(scattered, identifier):
    actual = collect_rows(
        identifier.identify(create_documents_df(scattered, edge_case_documents()))
    )
    assert len(actual) == len(edge_case_documents())
    for row in actual:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] in identifier.languages, 0 < row["score"] <= 1) == (
            has_letter,
            has_letter,
        )
        assert has_letter or (row["lang_pred"], row["score"]) == ("und", 0)
    assert [row["lang_pred"] for row in actual if row["doc_id"] in (-4, -7)] == [
        "north",
        "north",
        "south",
    ]
    assert_extra_columns_preserved(actual)


def test_code_switched_text_is_segmented_and_scored_at_document_level(
    scattered, identifier
):
    rng = random.Random(5)
    text_by_lang = {
        "south": random_text(rng, 30, "south"),
        "east": random_text(rng, 30, "east"),
        "north": random_text(rng, 40),
    }
    docs_df = create_documents_df(
        scattered,
        [
            document(1, ". ".join(text_by_lang.values())),
            document(2, None),
            document(3, text_by_lang["east"]),
        ],
    )
    mixed_row, null_text_row, _ = collect_rows(
        identifier.segment(identifier.identify(docs_df))
    )
    assert {
        segment["lang"]: mixed_row["text"][segment["start"] : segment["end"]]
        for segment in mixed_row["segments"]
    } == text_by_lang
    assert mixed_row["lang_pred"] == "north" and 0.3 < mixed_row["score"] < 0.5
    assert null_text_row["segments"] == []
    assert [row["doc_id"] for row in collect_rows(identifier.keep(docs_df))] == [3]
    assert identifier.keep(docs_df, languages=["north"]).count() == 0


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = create_documents_df(
        spark, [document(1, "some words", None), document(2, "123")]
    )
    identifier = LanguageIdentifier.fit(docs_df)
    actual = collect_rows(identifier.segment(identifier.identify(docs_df)))
    assert [(row["lang_pred"], row["score"], row["segments"]) for row in actual] == [
        ("und", 0, [])
    ] * 2


def test_job_is_accurate_on_held_out_documents(spark, corpus, corpus_documents):
    rows_by_id = index_by_key(
        collect_rows(jobs.document_languages(spark, corpus)), "doc_id"
    )
    held_out = [
        doc
        for doc in corpus_documents
        if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
    ]
    assert {doc_id for doc_id, row in rows_by_id.items() if row["held_out"]} == {
        doc["doc_id"] for doc in held_out
    }
    assert (
        np.mean(
            [rows_by_id[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out]
        )
        >= 0.98
    )
