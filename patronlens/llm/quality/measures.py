"""Document-level text metrics, computed lazily on first access."""

from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronlens.llm.batches import (
    HASH_MULTIPLIER,
    PackedStrings,
    Spans,
    offsets_to_parent_indices,
    segment_sums,
    window_hashes,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


class TextMetrics:
    """Metrics for a batch of texts, as arrays with one value per text. Words are delimited by ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        self.texts = texts

    def only(self, mask: np.ndarray) -> Self:
        """Return the metrics for the texts selected by ``mask``, reusing any that are already cached."""
        if mask.all():
            return self
        subset = type(self)(self.texts.filter(mask))
        vars(subset).update(
            {
                name: cached[mask]
                for name, cached in vars(self).items()
                if type(cached) is np.ndarray
            }
        )
        return subset

    @cached_property
    def _packed(self) -> PackedStrings:
        return PackedStrings.of(self.texts)

    @cached_property
    def _words(self) -> Spans:
        return self._packed.words()

    def _count(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``byte_mask`` in each text, ignoring UTF-8 continuation bytes."""
        positions = np.flatnonzero(byte_mask.view(bool))
        char_starts = positions[(self._packed.data[positions] & 0xC0) != 0x80]
        return np.diff(np.searchsorted(char_starts, self._packed.bounds))

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self._words.bounds)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Total length of all words, in code points."""
        n_whitespace = self.n_bytes - segment_sums(
            self._words.ends - self._words.starts, self._words.bounds
        )
        return pc.utf8_length(self.texts).to_numpy() - n_whitespace

    @cached_property
    def n_bytes(self) -> np.ndarray:
        return np.diff(self._packed.bounds)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._count(self._packed.classes(SYMBOLS.__contains__))

    @cached_property
    def n_capitals(self) -> np.ndarray:
        return self._count(self._packed.classes(str.isupper))

    @cached_property
    def n_lettered_words(self) -> np.ndarray:
        """Number of words with at least one alphabetic character."""
        has_letter = np.maximum.reduceat(
            self._packed.classes(str.isalpha), self._words.starts
        )
        return segment_sums(has_letter, self._words.bounds)

    @cached_property
    def _duplicate_lines(self) -> np.ndarray:
        counts = np.zeros((len(self.texts), 2), np.int64)
        for row, text in zip(counts, self.texts.cast(pa.large_binary()).to_pylist()):
            lines = [line for line in text.split(b"\n") if line and not line.isspace()]
            if len(distinct := set(lines)) < len(lines):
                row[:] = len(lines) - len(distinct), sum(map(len, lines)) - sum(
                    map(len, distinct)
                )
        return counts

    @property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        return self._duplicate_lines[:, 0]

    @property
    def dup_line_bytes(self) -> np.ndarray:
        return self._duplicate_lines[:, 1]

    @cached_property
    def n_echoed_words(self) -> np.ndarray:
        """Number of words that repeat the immediately preceding word."""
        hashes = self._words.hashes()
        offsets = self._words.bounds
        equals_previous = np.append(hashes == np.roll(hashes, 1), False)
        equals_previous[offsets] = False
        return segment_sums(equals_previous, offsets)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by repeated n-grams of ``REPEAT_WINDOW`` words, including first occurrences."""
        offsets = self._words.bounds
        ngram_hashes, starts = window_hashes(
            self._words.hashes(), offsets, REPEAT_WINDOW
        )
        ngram_hashes += (
            offsets_to_parent_indices(offsets)[starts].astype(np.uint64)
            * HASH_MULTIPLIER
        )
        sorted_hashes = np.sort(ngram_hashes)
        duplicate_hashes = pa.array(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        )
        starts = starts[
            pc.is_in(ngram_hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
        ]
        newly_covered = np.minimum(
            np.diff(starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW
        )
        return segment_sums(newly_covered, np.searchsorted(starts, offsets))
