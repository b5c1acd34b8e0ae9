"""Executor-side text processing: size-bounded batches, with words and hashes stored as flat NumPy arrays.

Nested lists are stored as a flat array plus *offsets*: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
The classes below expose these offsets as ``bounds``.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from patronlens.llm.columns import normalize_text

SLICE_BYTES = 1 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_LONG_SPAN_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about 8 MB, unless the session already sets a limit.

    Spark's default suits short rows. The JVM and the Python worker each hold several off-heap copies of a batch.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "8000000")


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``limit`` bytes. A slice may exceed it by less than the size of its first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    slice_starts = np.flatnonzero(np.diff(end_offsets // limit, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``limit`` bytes of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], limit)
    )


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str = "text",
    limit: int = SLICE_BYTES,
) -> Column:
    """Run ``kernel`` as an Arrow UDF, passing it complete, non-null texts in slices of about ``limit`` bytes."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, limit):
                yield kernel(texts[row_slice])
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, result_type)(normalize_text(text))


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | pa.Array) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each list. Empty lists sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every n-gram of ``size`` words that does not cross a text boundary."""
    ngram_hashes = hashes.copy()
    within_text = np.ones(len(hashes), bool)
    for step in range(1, size):
        ngram_hashes *= HASH_MULTIPLIER
        ngram_hashes[:-step] += hashes[step:]
        within_text[offsets[offsets >= step] - step] = False
    starts = np.flatnonzero(within_text)
    return splitmix64(ngram_hashes[starts]), starts


@dataclass(frozen=True)
class PackedStrings:
    """Strings stored as one contiguous UTF-8 buffer plus offsets."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Self:
        """Create a view of an Arrow array, which must not contain nulls."""
        if not len(strings):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        binary = strings.cast(pa.large_binary())
        _, offsets_buffer, data = binary.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.LargeStringArray:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_string(), len(self.bounds) - 1, buffers)

    def classes(self, classify: Callable[[str], int]) -> np.ndarray:
        """Label each byte with the class of its character. ``classify`` must return a value that fits in a byte."""
        ascii_table = bytes(classify(chr(code)) for code in range(128)).ljust(
            256, b"\0"
        )
        classes = np.frombuffer(bytearray(self.data).translate(ascii_table), np.uint8)
        non_ascii = np.flatnonzero(self.data >= 0x80)
        if len(non_ascii):
            code_points = PackedStrings(
                self.data[non_ascii], lengths_to_offsets([len(non_ascii)])
            ).code_points()
            table = np.bincount(code_points)
            distinct_code_points = np.flatnonzero(table)
            table[distinct_code_points] = [
                classify(chr(code)) for code in distinct_code_points
            ]
            classes[non_ascii] = np.repeat(
                table[code_points], 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
            )
        return classes

    def code_points(self) -> np.ndarray:
        return np.frombuffer(str(self.data, "utf-8").encode("utf-32-le"), "<u4")

    def code_point_offsets(
        self, positions: np.ndarray, string_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions to code point offsets within the strings at ``string_indices``."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        starts = self.bounds[string_indices]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuations, positions)
                - np.searchsorted(continuations, starts)
            )
        )

    def runs(self, mask: np.ndarray) -> "Spans":
        """Return the maximal runs of bytes where ``mask`` is true. Runs never cross a string boundary."""
        padded = np.concatenate([[False], mask, [False]])
        is_break = ~(padded[:-1] & padded[1:])
        is_break[self.bounds] = True
        starts = np.flatnonzero(padded[1:] & is_break)
        return Spans(
            self.data,
            starts,
            np.flatnonzero(padded[:-1] & is_break),
            np.searchsorted(starts, self.bounds),
        )

    def words(self) -> "Spans":
        """Split the strings into words on ASCII whitespace."""
        return self.runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )


@dataclass(frozen=True)
class Spans:
    """Byte ranges within packed texts, such as words. ``bounds`` holds the offsets that group the spans by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def whole(cls, strings: pa.Array) -> Self:
        """Create one span covering each string."""
        packed = PackedStrings.of(strings)
        return cls(
            packed.data,
            packed.bounds[:-1],
            packed.bounds[1:],
            np.arange(len(packed.bounds)),
        )

    def to_arrow(self) -> pa.LargeStringArray:
        offsets = np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        return (
            PackedStrings(self.data, offsets)
            .to_arrow()
            .take(np.arange(0, 2 * len(self.starts), 2))
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading eight bytes at a time. Long spans fall back to BLAKE2b."""
        lengths = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        hashes = lengths.astype(np.uint64) * HASH_MULTIPLIER
        active_spans = np.arange(len(lengths))
        for offset in range(0, _LONG_SPAN_BYTES, 8):
            remaining = lengths[active_spans] - offset
            chunks = (
                uint64_view[self.starts[active_spans] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[active_spans] = splitmix64(hashes[active_spans] ^ chunks)
            active_spans = active_spans[remaining > 8]
        for span in active_spans:
            content = self.data[self.starts[span] : self.ends[span]]
            hashes[span] = int.from_bytes(
                hashlib.blake2b(content, digest_size=8).digest()
            )
        return hashes
