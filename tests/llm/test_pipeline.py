import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from patronlens.execution import materialize
from patronlens.llm import jobs
from patronlens.llm.bpe.codec import default_tokenizer_file
from patronlens.llm.tables import DOCUMENTS_SCHEMA
from tests.llm.support import (
    SYLLABLES,
    document,
    create_documents_df,
    apply_random_edits,
    edge_case_documents,
    random_text,
    split_words,
    write_corpus,
)
from tests.support import collect_rows

FOOTER = "the end of the thing"
JOBS = [
    jobs.document_fingerprints,
    jobs.page_texts,
    jobs.source_mix,
    jobs.page_archive,
    jobs.personal_data_spans,
    jobs.common_line_removal,
    jobs.document_languages,
    jobs.near_duplicates,
    jobs.token_round_trip,
    jobs.quality_verdicts,
]


@pytest.fixture(scope="module")
def stages(spark):
    """Run the pipeline and return the output rows of each stage, keyed by stage name.

    Documents 200 and 201 are exact and near duplicates of document 0. Document 202 mixes three languages.
    """
    rng = random.Random(15)
    langs = list(SYLLABLES)
    sources = ["a", "b", "c", "c"]
    rows = [
        document(
            i,
            f"{random_text(rng, 100, langs[i % 3])}\n{FOOTER}",
            langs[i % 3],
            sources[i % 4],
        )
        for i in range(120)
    ]
    rows += [
        document(200, rows[0]["text"]),
        document(201, apply_random_edits(rng, rows[0]["text"].split("\n")[0], 1)),
    ]
    rows += [
        document(202, " ".join(random_text(rng, 40, lang) for lang in langs), None),
        *edge_case_documents(),
    ]
    docs_df = create_documents_df(spark, [row for row in rows if row["doc_id"] != -4])
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""))
        rows_by_stage[name] = collect_rows(docs_df)
    return rows_by_stage


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_only_last_stage_extends_documents_schema(stages):
    assert [list(rows[0]) for rows in stages.values()] == [
        list(DOCUMENTS_SCHEMA)
    ] * 4 + [[*DOCUMENTS_SCHEMA, "ids", "n_tokens"]]


def test_language_id_drops_documents_without_dominant_language(stages):
    retained_ids = ids(stages["language_id"])
    assert set(range(120)) <= set(retained_ids) and not {
        -1,
        -2,
        -3,
        202,
        2**63 - 1,
    } & set(retained_ids)


def test_line_dedup_removes_common_lines_and_keeps_all_documents(stages):
    assert ids(stages["line_dedup"]) == ids(stages["language_id"])
    assert all(
        FOOTER not in row["text"] and row["n_chars"] == len(row["text"])
        for row in stages["line_dedup"]
    )


def test_near_dedup_removes_duplicates(stages):
    assert ids(stages["line_dedup"]) - ids(stages["near_dedup"]) == {
        200: 1,
        201: 1,
        -6: 1,
    }


def test_source_mixing_respects_weights(stages):
    word_counts = Counter(
        row["source"]
        for row in stages["source_mixing"]
        for _ in split_words(row["text"])
    )
    assert [word_counts["a"] / 5, word_counts["b"] / 2] == pytest.approx(
        [word_counts["c"]] * 2, abs=100
    )


def test_bpe_encodes_every_sampled_row(stages):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    assert Counter(row["text"] for row in stages["bpe_encoding"]) == Counter(
        row["text"] for row in stages["source_mixing"]
    )
    assert all(
        row["ids"] == tokenizer.encode(row["text"]).ids
        for row in stages["bpe_encoding"]
    )


def test_empty_tables_produce_empty_results(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [])
    with ThreadPoolExecutor(max_workers=4) as pool:
        row_counts = pool.map(
            lambda job: len(job(spark, corpus_dir).collect()),
            [corpus_pipeline.run, *JOBS],
        )
    assert set(row_counts) == {0}
