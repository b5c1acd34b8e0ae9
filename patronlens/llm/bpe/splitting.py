r"""Pre-tokenization: split texts into the words that byte-level BPE merges independently.

The splits match the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. They
depend only on the classes of adjacent characters, so the search is vectorized over all bytes of a slice.
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from patronlens.llm.batches import PackedStrings

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_LETTER, _NUMBER, _OTHER, _SPACE = range(4)


class WordSplitter:
    """Splits texts into words. Every occurrence of one of the ``added_tokens`` becomes a separate word."""

    def __init__(self, added_tokens: Collection[bytes]):
        self._added = b"|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._known_classes: dict[str, int] = {}

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of words and the offsets that group them by text."""
        packed = PackedStrings.of(texts)
        data = packed.data
        classes = packed.classes(self._classify)
        added_spans = self._find_added(packed)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[packed.bounds] = is_hard_boundary[added_spans] = True

        is_split = is_hard_boundary.copy()
        is_split[1:-1] |= classes[1:] != classes[:-1]
        _split_trailing_whitespace(is_split, is_hard_boundary, data, classes)
        _split_contractions(is_split, is_hard_boundary, data)
        for start, end in added_spans:
            is_split[start + 1 : end] = False
        word_offsets = np.flatnonzero(is_split)
        return PackedStrings(data, word_offsets).to_arrow(), np.searchsorted(
            word_offsets, packed.bounds
        )

    def _classify(self, char: str) -> int:
        """Classify a character by probing ``tokenizers``, since character classes vary between Unicode versions."""
        if char not in self._known_classes:
            pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
            examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
            matches = (
                char_class
                for char_class, example in examples.items()
                if len(pre_tokenize(example + char)) == 1
            )
            self._known_classes[char] = next(matches, _SPACE)
        return self._known_classes[char]

    def _find_added(self, packed: PackedStrings) -> np.ndarray:
        pattern = re.compile(self._added)
        content = packed.data.tobytes()
        text_ranges = (
            pairwise(packed.bounds.tolist())
            if self._added and pattern.search(content)
            else ()
        )
        spans = [
            match.span()
            for start, end in text_ranges
            for match in pattern.finditer(content, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _split_trailing_whitespace(
    is_split: np.ndarray,
    is_hard_boundary: np.ndarray,
    data: np.ndarray,
    classes: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word. A space prefixes that word; others become their own word."""
    is_whitespace = classes == _SPACE
    last_positions = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
    )
    is_split[last_positions[data[last_positions] == ord(" ")] + 1] = False
    while (is_continuation := (data[last_positions] & 0xC0) == 0x80).any():
        last_positions -= is_continuation
    is_split[last_positions] = True


def _split_contractions(
    is_split: np.ndarray, is_hard_boundary: np.ndarray, data: np.ndarray
) -> None:
    """Join a word-initial apostrophe to a following contraction suffix, and split right after the suffix."""
    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(suffix)] = True
