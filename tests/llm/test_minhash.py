import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronlens.llm import jobs
from patronlens.llm.minhash.dedup import drop_near_duplicates, near_duplicate_groups
from patronlens.llm.minhash.sketch import MinHash
from tests.llm import support
from tests.llm.support import (
    to_multiset,
    document,
    create_documents_df,
    apply_random_edits,
    random_text,
)
from tests.support import collect_rows

STRICT_MINHASH = MinHash(3, 0.85)
COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text, size):
    words = support.split_words(support.ascii_lower(text or ""))
    return (
        {
            " ".join(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else set()
    )


def brute_force_components(rows, minhash):
    shingle_sets = [shingles(row["text"], minhash.shingle_words) for row in rows]
    threshold = Fraction(str(minhash.threshold))

    def is_near_duplicate(left, right):
        min_size, max_size = sorted((len(left), len(right)))
        return (
            min_size > 0.5 * max_size
            and (overlap := len(left & right))
            and overlap >= threshold * (min_size + max_size - overlap)
        )

    roots = support.components(
        len(rows),
        [
            (a, b)
            for a, b in combinations(range(len(rows)), 2)
            if is_near_duplicate(shingle_sets[a], shingle_sets[b])
        ],
    )
    return [
        {
            "doc_id": row["doc_id"],
            "n_shingles": len(shingle_set),
            "component_id": min_doc_id,
            "kept": min_doc_id == row["doc_id"],
            "root": root,
        }
        for row, shingle_set, min_doc_id, root in zip(
            rows, shingle_sets, support.min_doc_ids_by_component(rows, roots), roots
        )
    ]


@pytest.fixture(scope="module")
def rows():
    """Build documents that cover the main near-duplicate cases.

    Includes exact duplicates, clusters near the similarity threshold, a chain of cumulative edits,
    documents sharing a passage, and two borderline pairs.
    """
    rng = random.Random(8)
    base_text = random_text(rng, 120)
    excluded_base_text = random_text(rng, 150)
    shared_passage = random_text(rng, 100)
    texts = [random_text(rng, 50)] * 40 + [
        "Two Words",
        "two\tWORDS ",
        "two",
        "Àb",
        "àb",
    ]
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(120)]
    texts += [apply_random_edits(rng, excluded_base_text, 2) for _ in range(60)]
    texts += [
        f"{random_text(rng, rng.randint(5, 30))} {shared_passage}" for _ in range(40)
    ]
    texts.append(random_text(rng, 200))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 4))
    for prefix, shorter_length in (("on", 19), ("under", 18)):
        texts += [
            " ".join(f"{prefix}{i}" for i in range(n_words))
            for n_words in (22, shorter_length)
        ]
    rng.shuffle(texts)
    return [
        *map(document, range(len(texts)), texts),
        document(None, base_text),
        *support.edge_case_documents(),
    ]


@given(st.lists(support.edge_case_texts, min_size=1, max_size=6), st.integers(1, 5))
@settings(deadline=None)
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, size):
    hashes, offsets = MinHash(size).shingle_sets(pa.array(texts))
    hashed_sets = [set(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])]
    shingle_sets = [shingles(text, size) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, shingle_sets))
    assert [len(a & b) for a, b in combinations(hashed_sets, 2)] == [
        len(a & b) for a, b in combinations(shingle_sets, 2)
    ]


def test_signatures_estimate_jaccard_similarity_with_no_false_negatives_at_threshold():
    texts = pa.array(
        [
            " ".join(f"{pair_id}x{i}" for i in range(n_words))
            for pair_id in range(2000)
            for n_words in (22, 19)
        ]
    )
    signatures = STRICT_MINHASH.minima(*STRICT_MINHASH.shingle_sets(texts))
    match_counts = (signatures[:, ::2] == signatures[:, 1::2]).sum(axis=0)
    assert match_counts.mean() == pytest.approx(
        0.85 * STRICT_MINHASH.n_hashes, rel=0.005
    )
    assert match_counts.var() == pytest.approx(
        0.85 * 0.15 * STRICT_MINHASH.n_hashes, rel=0.15
    )
    assert match_counts.min() >= STRICT_MINHASH.min_agreement
    bands = np.array(STRICT_MINHASH.banded(texts).field("bands").to_pylist())
    assert (bands[::2] == bands[1::2]).any(axis=1).all()


@pytest.mark.parametrize(("session", "slice_size"), [("spark", 512), ("scattered", 8)])
def test_groups_match_brute_force_regardless_of_slice_size(
    request, rows, session, slice_size
):
    docs_df = create_documents_df(request.getfixturevalue(session), rows)
    assert to_multiset(
        collect_rows(near_duplicate_groups(docs_df, STRICT_MINHASH, slice_size)),
        *COLUMNS,
    ) == to_multiset(brute_force_components(rows, STRICT_MINHASH), *COLUMNS)


def test_dedup_keeps_one_row_per_group(spark, rows):
    deduplicated = collect_rows(drop_near_duplicates(create_documents_df(spark, rows)))
    min_doc_id_by_root = {
        row["root"]: row["component_id"]
        for row in brute_force_components(rows, MinHash())
    }
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        min_doc_id_by_root.values()
    )
    support.assert_extra_columns_preserved(deduplicated)


def test_job_matches_brute_force_despite_lost_shuffle_output(
    forgetful, corpus, corpus_documents
):
    expected = brute_force_components(corpus_documents, STRICT_MINHASH)
    assert to_multiset(
        collect_rows(jobs.near_duplicates(forgetful, corpus)), *COLUMNS
    ) == to_multiset(expected, *COLUMNS)
