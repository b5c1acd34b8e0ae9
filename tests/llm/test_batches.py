import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from patronlens.llm.batches import (
    PackedStrings,
    Spans,
    make_list_array,
    offsets_to_parent_indices,
    iter_text_slices,
)
from tests.llm.support import edge_case_texts, split_words

text_lists = st.lists(edge_case_texts | st.text(), min_size=1, max_size=5)


@given(text_lists)
@settings(deadline=None)
def test_words_and_offsets_match_regex_reference(texts):
    packed = PackedStrings.of(pa.array(["left out", *texts])[1:])
    words = packed.words()
    assert make_list_array(words.to_arrow(), words.bounds).to_pylist() == [
        split_words(text) for text in texts
    ]
    parent_indices = offsets_to_parent_indices(words.bounds)
    starts, ends = (
        packed.code_point_offsets(byte_offsets, parent_indices)
        for byte_offsets in (words.starts, words.ends)
    )
    assert [
        texts[i][start:end] for i, start, end in zip(parent_indices, starts, ends)
    ] == words.to_arrow().to_pylist()


@given(text_lists)
@settings(deadline=None)
def test_byte_classes_match_character_classes(texts):
    expected = [ord(char) % 7 for char in "".join(texts) for _ in char.encode()]
    assert (
        PackedStrings.of(pa.array(texts)).classes(lambda char: ord(char) % 7).tolist()
        == expected
    )


def test_hashes_are_sensitive_to_every_byte_and_independent_of_row_order():
    strings = sorted(
        {
            "a" * prefix_len + char + "a" * suffix_len
            for prefix_len in range(70)
            for suffix_len in range(9)
            for char in "ab\0"
        }
    )
    hashes = Spans.whole(pa.array(strings)).hashes()
    assert len(set(hashes)) == len(strings)
    assert np.array_equal(Spans.whole(pa.array(strings[::-1])).hashes()[::-1], hashes)


def test_slices_cover_all_texts_and_respect_soft_size_limit():
    texts = pa.array(["x" * size for size in (3, 0, 50, 4, 4, 4, 4, 0, 9)])
    chunks = [texts[row_slice].to_pylist() for row_slice in iter_text_slices(texts, 10)]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(len("".join(chunk[1:])) < 10 for chunk in chunks)
