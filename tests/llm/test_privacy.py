"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronlens.llm import jobs
from patronlens.llm.columns import normalize_text
from patronlens.llm.privacy.disclosure import (
    PrivacyPolicy,
    find_co_occurrences,
    compute_disclosure_scores,
    find_mentions,
)
from patronlens.llm.privacy.identifiers import find_identifiers
from patronlens.llm.privacy.sanitising import sanitise
from tests.llm.support import (
    assert_extra_columns_preserved,
    document,
    create_documents_df,
    edge_case_documents,
    random_text,
)
from tests.support import index_by_key, collect_rows

CARD_NUMBER = "4111 1111-1111 1111"
POLICY = PrivacyPolicy(protected=("moon fever",), max_disclosure=0.8)
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, candidate):
    digits = [int(char) for char in reversed(candidate) if char.isdigit()]
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit] for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or (
        8 <= len(digits) <= 15
        if kind == "phone"
        else max(map(int, candidate.split("."))) <= 255
    )


def reference_pii_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [(kind, *match.span()) for kind, match in matches if passes(kind, match[0])]


@given(
    st.lists(
        st.sampled_from(
            [*"a_@.+- ()😀019", "255", "256", "1.2.", "a@b.c", "+1 (555) ", CARD_NUMBER]
        ),
        max_size=25,
    ).map("".join)
)
@settings(deadline=None, max_examples=1000)
def test_identifiers_match_reference_patterns(text):
    assert list(find_identifiers(text)) == reference_pii_spans(text)


@pytest.mark.parametrize("run", ["a", "1", "1 ", "a@", "+1", "9."])
def test_scans_long_repetitive_input_in_linear_time(run):
    assert list(find_identifiers(run * 200_000 + " 😀 x@y.z"))[0].kind == "email"


@pytest.fixture(scope="module")
def docs(spark):
    texts = [
        "😀 Write to Zorvath at z.k@example.com today",
        "Zorvath wrote from Z.K@example.com of quillon",
        "Ask ZORVATH of quillon: z.k@example.com",
        "Later Zorvath left",
        "Moon Fever calls for lunarin",
        "lunarin eases moon fever",
        f"Pay {CARD_NUMBER} or call +1 10.0.0.255 9",
        *["Copied rarity from copy@example.org"] * 5,
        *["Write to us today, ask of quiet lunch from home at example com"] * 40,
    ]
    return create_documents_df(
        spark, [*map(document, range(len(texts)), texts), *edge_case_documents()]
    )


def collect_scores(docs_df, **kwargs):
    texts_df = docs_df.select(
        F.unhex(F.md5(normalize_text())).alias("text_key"),
        normalize_text().alias("text"),
    )
    scores_df = compute_disclosure_scores(
        find_co_occurrences(texts_df, find_mentions(texts_df, POLICY), **kwargs)
    )
    return {(row["entity"], row["term"]): row for row in collect_rows(scores_df)}


def texts_to_df(spark, texts):
    return create_documents_df(spark, list(map(document, range(len(texts)), texts)))


def sanitise_texts(spark, texts, policy=PrivacyPolicy()):
    rows_by_id = index_by_key(
        collect_rows(sanitise(texts_to_df(spark, texts), policy)), "doc_id"
    )
    return [rows_by_id[doc_id]["text"] for doc_id in range(len(texts))]


def test_redacts_name_regardless_of_distance_from_email(spark):
    filler = "and so on " * 500
    pii_texts = [
        f"Zorvath {verb} {filler}zq@example.com"
        for verb in ("asks", "writes", "agrees")
    ]
    clean_texts = [f"Nobody asks writes agrees {filler}"] * 20
    expected = [
        text.replace("Zorvath", "[REMOVED]").replace("zq@example.com", "[EMAIL]")
        for text in pii_texts
    ]
    assert sanitise_texts(spark, pii_texts + clean_texts) == expected + clean_texts


@pytest.mark.parametrize("copies", [1, 50])
def test_redacts_name_with_single_context(scattered, copies):
    clean_texts = ["Write to us at noon, quietly"] * 20
    actual = sanitise_texts(
        scattered, ["Write to Zorvath Quillon at zq@example.com"] * copies + clean_texts
    )
    assert actual == ["Write to [REMOVED] qui* at [EMAIL]"] * copies + clean_texts


def test_keeps_single_context_term_in_documents_without_entity(spark):
    texts = ["Zorvath at zq@example.com", "Zorvath at noon", *["at noon"] * 60]
    assert sanitise_texts(spark, texts, POLICY) == ["[REMOVED] at [EMAIL]", *texts[1:]]


def test_document_frequency_pruning_keeps_all_high_disclosure_terms(spark):
    rng = random.Random(7)
    texts = [
        random_text(rng, 80) + (f" u{rng.randrange(8)}@example.com" if i < 30 else "")
        for i in range(150)
    ]
    texts += texts[:3] * 4
    word_sets = [set(re.findall("[a-z0-9]+", text)) for text in texts]
    term_sets = [
        frozenset(words | {word[:3] + "*" for word in words}) for words in word_sets
    ]
    expected = {}
    for email in set(re.findall(r"u.@example\.com", " ".join(texts))):
        contexts = {terms for text, terms in zip(texts, term_sets) if email in text}
        for term in frozenset.union(*contexts):
            support = sum(term in terms for terms in contexts)
            n_other_docs = sum(
                term in terms
                for text, terms in zip(texts, term_sets)
                if email not in text
            )
            expected[f"email:{email}", term] = 1 - math.log(
                support / (support + n_other_docs), len(contexts) / len(texts)
            )
    actual = {
        pair: row["disclosure"]
        for pair, row in collect_scores(texts_to_df(spark, texts), least=0.7).items()
    }
    assert (
        set()
        < {pair for pair, score in expected.items() if score >= 0.7}
        <= set(actual)
        < set(expected)
    )
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})


def test_email_list_does_not_cross_join_entities_and_terms(spark):
    email_list = " ".join(f"u{i}@example.com" for i in range(300))
    assert 300 < len(collect_scores(texts_to_df(spark, [email_list, "other"]))) < 1000


def test_disclosure_is_pmi_normalized_by_entity_information_content(docs):
    scores = collect_scores(docs)
    name_row = scores["email:z.k@example.com", "zorvath"]
    n_docs = docs.count()
    assert name_row["support"] == 3 and name_row["pmi"] == pytest.approx(
        math.log2((3 / 4) / (3 / n_docs))
    )
    assert name_row["disclosure"] == pytest.approx(
        name_row["pmi"] / math.log2(n_docs / 3)
    )
    assert scores["protected:moon fever", "lunarin"]["disclosure"] == pytest.approx(1)
    assert scores["email:z.k@example.com", "of"]["disclosure"] < 0.1
    assert scores["email:copy@example.org", "rarity"]["support"] == 1
    assert scores["email:copy@example.org", "rarity"]["disclosure"] == pytest.approx(1)


def test_redacts_only_identifiers_and_high_disclosure_terms(docs):
    actual = collect_rows(sanitise(docs.withColumn("before", F.col("text")), POLICY))
    assert {
        row["doc_id"]: row["text"]
        for row in actual
        if row["text"] != (row["before"] or "")
    } == {
        0: "😀 Write to [REMOVED] at [EMAIL] today",
        1: "[REMOVED] [REMOVED] from [EMAIL] of qui*",
        2: "Ask [REMOVED] of qui*: [EMAIL]",
        3: "Later [REMOVED] left",
        4: "[PROTECTED] [REMOVED] [REMOVED] lun*",
        5: "lun* eas* [PROTECTED]",
        6: "[REMOVED] [CARD] [REMOVED] [REMOVED] [PHONE]",
        **dict.fromkeys(range(7, 12), "[REMOVED] [REMOVED] from [EMAIL]"),
    }
    assert len(actual) == docs.count()
    assert_extra_columns_preserved(actual)


def test_job_reports_all_identifiers_with_few_false_positives(
    spark, corpus, corpus_documents
):
    rows_by_id = index_by_key(
        collect_rows(jobs.personal_data_spans(spark, corpus)), "doc_id"
    )
    false_positives = 0
    for doc in corpus_documents:
        row, spans = rows_by_id[doc["doc_id"]], reference_pii_spans(doc["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row["base_sha256"] == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and row["spans"].startswith(serialized_spans)
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(kind)
            for kind in REFERENCE_PATTERNS
        )
        false_positives += bool(row["spans"] and not spans)
    assert false_positives <= 0.005 * len(corpus_documents)
