"""Tokenization, prefix stemming and a size-bounded Bloom filter that lets tasks skip irrelevant terms."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.llm.batches import PackedStrings, Spans, offsets_to_parent_indices

STEM_CHARS = 3
STEM_SUFFIX = "*"

_MAX_FILTER_BLOCKS = 1 << 21


def stem_terms(terms: pa.Array) -> pa.Array:
    """Truncate each term to ``STEM_CHARS`` characters and append ``STEM_SUFFIX``, which never occurs in a term."""
    return pc.utf8_replace_slice(terms, STEM_CHARS, 1 << 31, STEM_SUFFIX)


class Terms:
    """The lowercased alphanumeric tokens of a batch of texts. ``ids`` are indices into ``distinct``."""

    def __init__(self, texts: pa.Array):
        self.packed = PackedStrings.of(texts)
        self.spans = self.packed.runs(self.packed.classes(str.isalnum).view(bool))
        raw_tokens = self.spans.to_arrow().dictionary_encode()
        lowercased = pc.utf8_lower(raw_tokens.dictionary).dictionary_encode()
        self.distinct = lowercased.dictionary.cast(pa.string())
        self.ids = lowercased.indices.take(raw_tokens.indices).to_numpy()

    def occurrences(self, term_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token position and text index of each occurrence of the distinct terms in ``term_mask``."""
        positions = np.flatnonzero(term_mask[self.ids])
        return positions, np.searchsorted(self.spans.bounds, positions, "right") - 1

    def once_per_text(
        self, labels: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Deduplicate labels within each text, given one label per distinct term.

        Return the distinct labels, the label IDs of all texts concatenated, and each text's offsets into those IDs.
        """
        encoded = labels.dictionary_encode()
        vocab_size = max(len(encoded.dictionary), 1)
        pairs = pc.unique(
            offsets_to_parent_indices(self.spans.bounds) * vocab_size
            + encoded.indices.to_numpy()[self.ids]
        )
        text_indices, ids = np.divmod(pairs.to_numpy(), vocab_size)
        return (
            encoded.dictionary,
            ids,
            np.searchsorted(text_indices, np.arange(len(self.spans.bounds))),
        )


@dataclass(frozen=True)
class TermBloomFilter:
    """A blocked Bloom filter of at most 16 MB. It has no false negatives; false positives increase as it fills up."""

    blocks: np.ndarray

    @classmethod
    def of(cls, terms: DataFrame, expected_count: int) -> Self:
        """Build a filter from the ``term`` column, sized for about ``expected_count`` values.

        Only the filter's blocks are collected to the driver.
        """
        num_blocks = min(max(expected_count, 1), _MAX_FILTER_BLOCKS)

        def compute_probes(values: pa.Array) -> pa.Array:
            block_indices, bitmasks = _compute_bloom_probes(values, num_blocks)
            return pa.StructArray.from_arrays(
                [block_indices, bitmasks.view(np.int64)], ["place", "bits"]
            )

        probes = terms.select(
            F.arrow_udf(compute_probes, "place long, bits long")("term").alias("probe")
        )
        nonzero_blocks = (
            probes.groupBy("probe.place")
            .agg(F.bit_or("probe.bits").alias("bits"))
            .toArrow()
        )
        blocks = np.zeros(num_blocks, np.int64)
        blocks[nonzero_blocks["place"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
        return cls(blocks.view(np.uint64))

    def passes(self, terms: pa.Array) -> np.ndarray:
        block_indices, bitmasks = _compute_bloom_probes(terms, len(self.blocks))
        return (self.blocks[block_indices] & bitmasks) == bitmasks


def _compute_bloom_probes(
    terms: pa.Array, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's block index and the bitmask of its four probes within that block."""
    hashes = Spans.whole(terms).hashes()
    bitmasks = np.bitwise_or.reduce(
        [np.uint64(1) << ((hashes >> shift) & 63) for shift in (0, 6, 12, 18)]
    )
    return (hashes >> 24).view(np.int64) % num_blocks, bitmasks
