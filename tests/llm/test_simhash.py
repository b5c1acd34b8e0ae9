import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.dataset as ds
import pytest
import xxhash
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from patronlens.execution import create_local_df
from patronlens.llm.simhash import search
from patronlens.llm.simhash.fingerprints import as_hex, fingerprint_texts
from patronlens.llm.simhash.search import (
    cluster_fingerprints,
    find_near_fingerprint_pairs,
)
from tests.llm import support
from tests.llm.support import (
    to_multiset,
    document,
    create_documents_df,
    apply_random_edits,
    random_text,
)
from tests.support import get_physical_plan, collect_rows

SPARK_SEED = 42


def voted(text):
    bit_sums = np.zeros(64, int)
    for word, count in Counter(support.split_words((text or "").lower())).items():
        length = min(len(word), 15)
        key = xxhash.xxh64_intdigest(word.encode(), SPARK_SEED) & ~15 | length
        bits = np.uint64(
            xxhash.xxh64_intdigest(key.to_bytes(8, "little"), SPARK_SEED)
        ) >> np.arange(64, dtype=np.uint64)
        bit_sums += np.where(bits & 1, 1, -1) * length * count.bit_length()
    return sum(1 << bit for bit in range(64) if bit_sums[bit] > 0)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.fixture(scope="module")
def fingerprints():
    """Return random fingerprints plus two dense clusters, including duplicates."""
    rng = random.Random(9)
    values = [rng.getrandbits(64) for _ in range(50)]
    for centre in (0, rng.getrandbits(64)):
        bits = [0, 63, *rng.sample(range(1, 63), 12)]
        values += [
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 5)))
            for _ in range(100)
        ]
    return [value - (value >> 63 << 64) for value in values]


def test_fingerprints_match_reference_simhash(spark):
    rng = random.Random(10)
    texts = [
        random_text(rng, 300, "south").title(),
        " ".join(f"{i % 128:020}" for i in range(5000)),
    ]
    docs_df = create_documents_df(
        spark, [*support.edge_case_documents(), *map(document, range(9), texts)]
    )
    result_df = fingerprint_texts(docs_df, ["doc_id", "odd.name"]).withColumn(
        "fingerprint", as_hex(F.col("fingerprint"))
    )
    expected = [
        row | {"fingerprint": f"{voted(row['text']):016x}"}
        for row in collect_rows(docs_df)
    ]
    assert to_multiset(collect_rows(result_df), *result_df.columns) == to_multiset(
        expected, *result_df.columns
    )
    assert "Python" not in get_physical_plan(result_df)


def test_word_weight_increases_when_term_frequency_doubles(spark):
    counts = sorted({2**power + offset for power in range(11) for offset in (-1, 0, 1)})
    texts = [
        None,
        "",
        " \t",
        *(
            "ash " * count + "elm " * (count + 1) + "oak\n" * (count // 2)
            for count in counts
        ),
    ]
    texts += ["ash " * count + "elm " * (count + 1) for count in counts]
    rows = [
        *enumerate(texts),
        (0, None),
        (None, texts[-1]),
        (None, texts[-1]),
        (1, texts[-1]),
    ]
    actual = fingerprint_texts(
        create_local_df(spark, rows, "doc_id long, text string")
    ).collect()
    assert Counter((key, value % 2**64) for key, value in actual) == Counter(
        (key, voted(text)) for key, text in rows
    )


def test_plan_has_one_interpreted_lambda_before_shuffle(spark):
    result_df = fingerprint_texts(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    )
    pre_shuffle_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rpartition("Exchange")[2]
    )
    assert pre_shuffle_plan.count("lambdafunction") == 1


def test_hamming_distance_is_small_for_edits_and_large_for_unrelated_texts():
    rng = random.Random(11)
    texts = [random_text(rng, 300) for _ in range(20)]
    assert (
        np.mean(
            [
                distance(voted(text), voted(apply_random_edits(rng, text, 3)))
                for text in texts
            ]
        )
        < 3
    )
    assert (
        min(distance(left, right) for left, right in combinations(map(voted, texts), 2))
        > 12
    )


@pytest.mark.parametrize(
    ("radius", "max_bucket"), [(0, 256), (1, 30), (3, 25), (6, 256)]
)
def test_finds_each_near_duplicate_pair_exactly_once(
    spark, fingerprints, radius, max_bucket
):
    df = create_local_df(
        spark, [(value,) for value in [*fingerprints, None]], "fingerprint long"
    )
    expected = [
        (a, b, distance(a, b))
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if distance(a, b) <= radius
    ]
    assert (
        sorted(
            map(tuple, find_near_fingerprint_pairs(df, radius, max_bucket).collect())
        )
        == expected
    )


def test_bucket_comparison_uses_codegen(spark, fingerprints):
    pairs_df = find_near_fingerprint_pairs(
        create_local_df(
            spark, [(value,) for value in fingerprints], "fingerprint long"
        ),
        7,
    )
    assert "lambdafunction" not in get_physical_plan(pairs_df)


def test_finds_each_pair_once_when_max_block_tests_is_exceeded(
    spark, fingerprints, monkeypatch
):
    monkeypatch.setattr(search, "_MAX_BLOCK_TESTS", 2)
    df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    expected = [
        (a, b, distance(a, b))
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if distance(a, b) <= 3
    ]
    assert sorted(map(tuple, find_near_fingerprint_pairs(df).collect())) == expected


def test_clusters_and_link_counts_match_brute_force(spark, fingerprints):
    values = [
        *enumerate(fingerprints),
        (0, fingerprints[0]),
        (None, fingerprints[1]),
        (None, 0x5555 << 20),
        (-1, None),
    ]
    rows = [{"doc_id": doc_id, "fingerprint": value} for doc_id, value in values]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows) - 1), 2)
        if distance(values[a][1], values[b][1]) <= 3
    ]
    degrees = Counter(node for edge in edges for node in edge)
    for i, min_doc_id in enumerate(
        support.min_doc_ids_by_component(rows, support.components(len(rows), edges))
    ):
        rows[i] |= {"n_links": degrees[i], "class_id": min_doc_id}
    docs_df = support.with_colliding_columns(
        create_local_df(spark, values, "doc_id long, fingerprint long")
    )
    actual = collect_rows(cluster_fingerprints(docs_df))
    assert to_multiset(actual, *rows[0]) == to_multiset(rows, *rows[0])
    support.assert_extra_columns_preserved(actual)


def assert_classes_match_all_pairs(spark, values, radius, max_bucket):
    rows = [
        {"doc_id": doc_id, "fingerprint": value} for doc_id, value in enumerate(values)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if distance(values[a], values[b]) <= radius
    ]
    degrees = Counter(node for edge in edges for node in edge)
    for i, min_doc_id in enumerate(
        support.min_doc_ids_by_component(rows, support.components(len(rows), edges))
    ):
        rows[i] |= {"n_links": degrees[i], "class_id": min_doc_id}
    docs_df = create_local_df(spark, enumerate(values), "doc_id long, fingerprint long")
    assert to_multiset(
        collect_rows(cluster_fingerprints(docs_df, radius, max_bucket)), *rows[0]
    ) == to_multiset(rows, *rows[0])


def test_clusters_near_duplicates_without_materializing_all_pairs(spark, monkeypatch):
    written_row_counts = []

    def write_and_count_rows(writer, path, original_write=DataFrameWriter.parquet):
        original_write(writer, path)
        if writer._spark is session:
            written_row_counts.append(ds.dataset(path).count_rows())

    session = spark.newSession()
    rng = random.Random(12)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_rows)
    near_duplicates = [
        sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 5)))
        for _ in range(600)
    ]
    assert_classes_match_all_pairs(session, near_duplicates, 7, 4096)
    assert max(written_row_counts) <= 8 * len(near_duplicates)


def test_splitting_oversized_buckets_preserves_sparse_clusters(spark):
    rng = random.Random(13)
    bits = rng.sample(range(63), 10)
    assert_classes_match_all_pairs(
        spark,
        [sum(rng.getrandbits(1) << bit for bit in bits) for _ in range(250)],
        1,
        8,
    )
