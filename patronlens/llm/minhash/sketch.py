"""Shingle sets, MinHash signatures (Broder, 1997), and pairwise comparison within batches of bounded size."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronlens.llm.batches import (
    HASH_MULTIPLIER,
    PackedStrings,
    lengths_to_offsets,
    make_list_array,
    splitmix64,
    make_struct_array,
    segment_sums,
    window_hashes,
)

BANDED_SKETCH_SCHEMA = "n_shingles long, set_key binary, bands array<long>"
FULL_SKETCH_SCHEMA = "n_shingles long, signature binary, shingles array<long>"


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and kernels for near-duplicate detection.

    A text's shingle set holds the 64-bit hashes of its distinct n-grams of ``shingle_words`` words, after ASCII
    lowercasing. A shorter text has one shingle, and a text without words has none. Two texts match if the Jaccard
    similarity of their sets is at least ``threshold``. Each band has ``band_rows`` MinHash values, and the number of
    bands is chosen so that a pair exactly at the threshold is missed with probability at most ``miss_rate``. The
    signature prefilter adds the same false negative risk again.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.band_rows) < 1 or not (
            0 < self.threshold < 1 and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "Sizes must be at least 1, and threshold and miss_rate between 0 and 1."
            )

    @cached_property
    def n_bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.band_rows))
        )

    @cached_property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_rows

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold are not lost to rounding errors."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def min_agreement(self) -> int:
        """The required number of equal MinHash values. A pair at the threshold has fewer with probability below ``miss_rate``."""
        binomial_pmf = np.ones(1)
        for _ in range(self.n_hashes):
            binomial_pmf = np.convolve(
                binomial_pmf, [1 - self.threshold, self.threshold]
            )
        return int(np.searchsorted(np.cumsum(binomial_pmf), self.miss_rate))

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted shingle set of each text, as a flat array of values and an array of offsets."""
        words = PackedStrings.of(pc.ascii_lower(texts)).words()
        word_counts = np.diff(words.bounds)
        padding = np.where(
            word_counts > 0, np.maximum(self.shingle_words - word_counts, 0), 0
        )
        padded_hashes = np.insert(
            words.hashes(), np.repeat(words.bounds[1:], padding), 0
        )
        word_offsets = lengths_to_offsets(word_counts + padding)
        shingles, window_starts = window_hashes(
            padded_hashes, word_offsets, self.shingle_words
        )
        offsets = np.searchsorted(window_starts, word_offsets)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        distinct_indices = np.flatnonzero(is_first[:-1])
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the MinHash matrix, with one row per hash function ``(a * x + b) mod 2**32`` and one column per set."""
        multipliers, increments = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, self.n_hashes), dtype=np.uint32
        )
        keys = (shingles >> 32).astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((self.n_hashes, len(offsets) - 1), np.uint64)
        hashes = np.empty_like(keys)
        for row, multiplier, increment in zip(min_hashes, multipliers | 1, increments):
            np.add(np.multiply(keys, multiplier, out=hashes), increment, out=hashes)
            row[non_empty] = np.minimum.reduceat(hashes, offsets[non_empty])
        return min_hashes

    def banded(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, a 128-bit fingerprint of its shingle set, and one LSH bucket per band."""
        shingles, offsets = self.shingle_sets(texts)
        buckets = np.arange(self.n_bands, dtype=np.uint64)[:, None]
        for rows in self.minima(shingles, offsets).reshape(
            self.band_rows, self.n_bands, -1
        ):
            buckets = splitmix64(buckets * HASH_MULTIPLIER + rows)
        checksums = [
            segment_sums(values, offsets, np.uint64)
            for values in (shingles, splitmix64(shingles))
        ]
        bands = make_list_array(
            buckets.T.ravel().view(np.int64), np.arange(len(offsets)) * self.n_bands
        )
        return make_struct_array(
            n_shingles=np.diff(offsets),
            set_key=_rows_as_bytes(np.stack(checksums, axis=1)),
            bands=bands,
        )

    def in_full(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, a signature with one byte per MinHash value, and its full shingle set."""
        shingles, offsets = self.shingle_sets(texts)
        signature = _rows_as_bytes(
            splitmix64(self.minima(shingles, offsets)).astype(np.uint8).T
        )
        shingle_sets = make_list_array(shingles.view(np.int64), offsets)
        return make_struct_array(
            n_shingles=np.diff(offsets), signature=signature, shingles=shingle_sets
        )

    def merge_labels(
        self, labels: np.ndarray, signatures: pa.Array, shingle_sets: pa.ListArray
    ) -> np.ndarray:
        """Assign each connected component of matching texts its smallest label.

        Texts that already share a label are not compared, so a cluster of near duplicates costs about one comparison
        per text. Pairs that pass the signature prefilter are verified by exact Jaccard similarity on their full sets.
        """
        labels = labels.copy()
        signature_matrix = PackedStrings.of(signatures).data.reshape(len(labels), -1)
        sizes = pc.list_value_length(shingle_sets).to_numpy().astype(np.int64)
        encoded = shingle_sets.flatten().dictionary_encode()
        shingle_sets = make_list_array(encoded.indices, lengths_to_offsets(sizes))
        in_current_set = np.zeros(len(encoded.dictionary), bool)
        for i in range(len(labels) - 1):
            candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            candidates = candidates[
                (signature_matrix[candidates] == signature_matrix[i]).sum(axis=1)
                >= self.min_agreement
            ]
            if not len(candidates):
                continue
            current_set = shingle_sets[i].values.to_numpy()
            in_current_set[current_set] = True
            intersection = segment_sums(
                in_current_set[shingle_sets.take(candidates).flatten().to_numpy()],
                lengths_to_offsets(sizes[candidates]),
            )
            in_current_set[current_set] = False
            union = sizes[i] + sizes[candidates] - intersection
            matches = candidates[
                intersection * self.ratio.denominator >= union * self.ratio.numerator
            ]
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[i])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels


def _rows_as_bytes(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())
