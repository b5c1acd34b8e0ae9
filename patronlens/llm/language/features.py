"""Word tokenization and features for language identification: character n-grams, affixes and a lexicon."""

import unicodedata
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronlens.llm.batches import (
    HASH_MULTIPLIER,
    PackedStrings,
    Spans,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

SLOT_BITS = 18

_MAX_NGRAM_LENGTH = 3
_MIN_LEXICON_COUNT = 3
_LEXICON_CONFIDENCE_THRESHOLDS = (0.6, 0.9)
_MARK, _LETTER = 1, 2

# Features are hashed to slots in the weight table. Slot 0 is reserved for absent features and is never updated.
_ABSENT_SLOT = 0
_GRAM, _PREFIX, _SUFFIX, _WORD, _LEXICON = range(1, 6)


def find_word_spans(texts: PackedStrings) -> Spans:
    """Return the word spans in ``texts``: runs of letters and combining marks that contain at least one letter."""
    classes = texts.classes(
        lambda char: (
            _LETTER
            if char.isalpha()
            else _MARK * (unicodedata.category(char)[0] == "M")
        )
    )
    runs = texts.runs(classes > 0)
    if not (classes == _MARK).any():
        return runs
    has_letter = np.maximum.reduceat(classes, runs.starts) == _LETTER
    starts = runs.starts[has_letter]
    return Spans(
        runs.data, starts, runs.ends[has_letter], np.searchsorted(starts, texts.bounds)
    )


@dataclass(frozen=True)
class Lexicon:
    """Maps each frequent word to the language in which it is most common and a confidence bucket."""

    hashes: np.ndarray
    entries: np.ndarray

    @classmethod
    def learn(cls, words: pa.Array, labels: np.ndarray) -> Self:
        hashes, word_ids, counts = np.unique(
            Spans.whole(words).hashes(), return_inverse=True, return_counts=True
        )
        is_frequent = counts >= _MIN_LEXICON_COUNT
        token_mask = is_frequent[word_ids]
        frequencies = np.zeros((is_frequent.sum(), labels.max() + 1))
        indices = (np.cumsum(is_frequent)[word_ids[token_mask]] - 1, labels[token_mask])
        np.add.at(frequencies, indices, 1 / np.bincount(labels)[labels[token_mask]])
        buckets = np.searchsorted(
            _LEXICON_CONFIDENCE_THRESHOLDS,
            frequencies.max(axis=1) / frequencies.sum(axis=1),
        )
        return cls(
            hashes[is_frequent],
            (
                1
                + frequencies.argmax(axis=1) * (len(_LEXICON_CONFIDENCE_THRESHOLDS) + 1)
                + buckets
            ).astype(np.uint64),
        )

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the lexicon entry for each word hash, or 0 for out-of-vocabulary words."""
        indices = pc.index_in(hashes, pa.array(self.hashes)).fill_null(len(self.hashes))
        return np.append(self.entries, np.uint64(0))[indices.to_numpy()]


class Features:
    """Hashed feature slots for a batch of lowercase words: one row per n-gram length and per word-level feature."""

    def __init__(self, words: pa.Array, lexicon: Lexicon):
        code_points = PackedStrings.of(words).code_points().astype(np.uint64)
        offsets = lengths_to_offsets(pc.utf8_length(words))
        self._starts = offsets[:-1]
        ends = offsets[1:]
        self._owners = offsets_to_parent_indices(offsets)
        remaining_chars = ends[self._owners] - np.arange(len(code_points))
        hashes = Spans.whole(words).hashes()
        self._by_letter = []
        self._by_word = [
            _hash_to_slots(hashes, _WORD),
            _hash_to_slots(lexicon.look_up(hashes), _LEXICON),
        ]
        ngram_hashes = np.zeros_like(code_points)
        for n in range(1, _MAX_NGRAM_LENGTH + 1):
            ngram_hashes = (
                ngram_hashes + np.roll(code_points, 1 - n)
            ) * HASH_MULTIPLIER
            is_long_enough = ends - self._starts >= n
            self._by_letter.append(
                _hash_to_slots(ngram_hashes, _GRAM) * (remaining_chars >= n)
            )
            self._by_word.append(
                _hash_to_slots(ngram_hashes[self._starts], _PREFIX) * is_long_enough
            )
            self._by_word.append(
                _hash_to_slots(ngram_hashes[np.maximum(ends - n, 0)], _SUFFIX)
                * is_long_enough
            )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum each word's feature weights into an ``(n_labels, n_words)`` array. ``weights`` has one row per slot."""
        ngram_scores = sum(weights.take(slots, axis=0) for slots in self._by_letter)
        word_scores = sum(weights.take(slots, axis=0) for slots in self._by_word)
        return np.ascontiguousarray(
            (np.add.reduceat(ngram_scores, self._starts) + word_scores).T
        )

    def gradient(self, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the active slots and, per slot and label, the sum of ``errors`` over the words with that feature."""
        slots = np.concatenate([*self._by_letter, *self._by_word])
        word_range = np.arange(len(self._starts))
        word_ids = np.concatenate(
            [self._owners] * len(self._by_letter) + [word_range] * len(self._by_word)
        )
        is_present = slots != _ABSENT_SLOT
        encoded = pa.array(slots[is_present]).dictionary_encode()
        codes, word_ids = encoded.indices.to_numpy(), word_ids[is_present]
        return encoded.dictionary.to_numpy(), np.stack(
            [np.bincount(codes, row[word_ids]) for row in errors], axis=1
        )


def _hash_to_slots(values: np.ndarray, feature_type: int) -> np.ndarray:
    return (
        ((values ^ np.uint64(feature_type << 32)) * HASH_MULTIPLIER) >> (64 - SLOT_BITS)
    ).view(np.int64)
