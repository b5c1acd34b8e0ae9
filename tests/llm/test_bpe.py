import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patronlens.llm import jobs
from patronlens.llm.batches import make_list_array
from patronlens.llm.bpe.codec import BpeCodec, default_tokenizer_file
from patronlens.llm.bpe.splitting import WordSplitter
from patronlens.llm.bpe.transducer import Transducer, compile_transducer
from patronlens.llm.bpe.vocabulary import Vocabulary
from tests.llm.support import (
    assert_extra_columns_preserved,
    document,
    create_documents_df,
    edge_case_documents,
    random_text,
    edge_case_texts,
)
from tests.support import index_by_key, collect_rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(default_tokenizer_file())


def expected_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_with_merges(vocabulary, texts):
    words, offsets = WordSplitter(vocabulary.added).split(pa.array(texts))
    return [
        sum(word_ids, [])
        for word_ids in make_list_array(vocabulary.merge(words), offsets).to_pylist()
    ]


def build_transducer(directory, lexicon):
    path = directory / f"lexicon-{len(os.listdir(directory))}"
    path.write_bytes(compile_transducer(lexicon))
    return Transducer(str(path))


def test_splitting_and_merging_match_tokenizers_library(tokenizer, vocabulary):
    @given(st.lists(edge_case_texts | st.text(), min_size=1, max_size=6))
    @settings(deadline=None, max_examples=300)
    def check(texts):
        assert encode_with_merges(vocabulary, texts) == [
            expected_ids(tokenizer, text) for text in texts
        ]

    check()


def test_encoding_handles_long_words_and_text_boundaries(tokenizer, vocabulary):
    long_word = random_text(random.Random(1), 4000).replace(" ", "")
    texts = [
        long_word,
        "a" * 5001,
        " " * 300,
        "=" * 47,
        "漢字" * 99,
        "it'",
        "s",
        "<|endof",
        "text|>",
        "a ",
        "b",
        "'",
        "ll",
    ]
    assert encode_with_merges(vocabulary, texts) == [
        expected_ids(tokenizer, text) for text in texts
    ]


def test_decoding_random_ids_matches_tokenizers_library(tokenizer, vocabulary):
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(rng.randrange(12))]
        for _ in range(2000)
    ]
    decoded = vocabulary.decode(
        pa.array([*id_lists, [50_256], None], pa.list_(pa.int32()))
    ).to_pylist()
    assert decoded == tokenizer.decode_batch(
        [*id_lists, [50_256], []], skip_special_tokens=False
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_transducer_accepts_exactly_its_lexicon(tmp_path):
    word_strategy = st.lists(st.sampled_from(b"ab\0\xff"), min_size=1, max_size=5).map(
        bytes
    )

    @given(
        st.dictionaries(word_strategy, st.lists(st.integers(0, 2), max_size=4)),
        st.lists(word_strategy),
    )
    @settings(deadline=None)
    def check(lexicon, extra_words):
        queries = [*extra_words, *lexicon]
        accepted, ids = build_transducer(tmp_path, lexicon).look_up(
            pa.array(queries, pa.binary())
        )
        assert accepted.tolist() == [word in lexicon for word in queries]
        assert ids.to_pylist() == [lexicon[word] for word in queries if word in lexicon]

    check()


def test_transducer_shares_common_suffixes(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"ing": 7, b"ed": 8}
    lexicon = {
        stem + suffix: [stem_id, suffix_id]
        for stem, stem_id in stems.items()
        for suffix, suffix_id in suffixes.items()
    }
    assert build_transducer(tmp_path, lexicon).n_arcs == len("wtb" "alk" "ing" "ed" "$")


def test_codec_round_trips_edge_case_rows(scattered, tokenizer):
    rows = [*edge_case_documents(), document(1, "one<|endoftext|> two<|endoftext|>")]
    docs_df = create_documents_df(scattered, rows)
    codec = BpeCodec.compile(docs_df, lexicon_words=200)
    actual = collect_rows(codec.decode(codec.encode(docs_df)))
    assert len(actual) == len(rows)
    assert all(row["ids"] == expected_ids(tokenizer, row["text"]) for row in actual)
    assert all(row["decoded"] == (row["text"] or "") for row in actual)
    assert_extra_columns_preserved(actual)


def test_job_hashes_token_ids_and_text(spark, corpus, corpus_documents, tokenizer):
    rows_by_id = index_by_key(
        collect_rows(jobs.token_round_trip(spark, corpus)), "doc_id"
    )
    for doc in corpus_documents:
        ids = expected_ids(tokenizer, doc["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"])
        ]
        assert list(rows_by_id[doc["doc_id"]].values()) == [
            doc["doc_id"],
            len(ids),
            *digests,
        ]
