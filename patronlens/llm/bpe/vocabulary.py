"""A byte-level BPE vocabulary (Sennrich et al., 2016; Radford et al., 2019) with exact merging and decoding."""

import heapq
import json
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import Any, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from patronlens.llm.batches import PackedStrings, lengths_to_offsets, make_list_array

SHORT_WORD_BYTES = 48

_REMOVED_TOKEN = -1


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes and merge rules. By rank, ``pairs`` holds each id pair packed into an int64 and ``merged`` its result."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    added: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` if it has unsupported settings that affect the ids."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        token_to_id = spec["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        added_tokens = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {id_: content for content, id_ in added_tokens.items()}
        id_to_bytes |= {
            id_: bytes(map(char_to_byte.get, token))
            for token, id_ in token_to_id.items()
            if id_ not in id_to_bytes
        }
        return cls(
            pa.array(
                [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)],
                pa.large_binary(),
            ),
            np.array([token_to_id[char] for char in alphabet]),
            np.array(
                [
                    token_to_id[left] << 32 | token_to_id[right]
                    for left, right in merges
                ],
                np.int64,
            ),
            np.array([token_to_id[left + right] for left, right in merges], np.int64),
            added_tokens,
        )

    @cached_property
    def _rank_index(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word to token ids by applying BPE merges, lowest rank first and leftmost on a tie."""
        words = words.cast(pa.large_binary())
        is_added = pc.is_in(
            words, pa.array(list(self.added), pa.large_binary())
        ).to_numpy(zero_copy_only=False)
        use_scalar = is_added | (pc.binary_length(words).to_numpy() > SHORT_WORD_BYTES)
        scalar_ids = pa.array(
            [self._merge_one(word) for word in words.filter(use_scalar).to_pylist()],
            pa.list_(pa.int32()),
        )
        return interleave(
            use_scalar,
            scalar_ids,
            self._merge_together(PackedStrings.of(words.filter(~use_scalar))),
        )

    def _merge_together(self, words: PackedStrings) -> pa.ListArray:
        """Run vectorized BPE, one merge per word per iteration. Symbols form linked lists with a shared sentinel."""
        sentinel = len(words.data)
        word_starts = words.bounds[:-1]
        no_rank = len(self.pairs)
        symbols = np.append(self.byte_ids[words.data], _REMOVED_TOKEN)
        next_pos = np.arange(1, sentinel + 2)
        prev_pos = np.arange(-1, sentinel)
        next_pos[words.bounds[1:] - 1] = prev_pos[word_starts] = next_pos[sentinel] = (
            sentinel
        )
        candidates = np.empty(sentinel + 1, np.int64)

        def update_candidates(positions: np.ndarray) -> None:
            ranks = self._rank_index.get_indexer(
                symbols[positions] << 32 | symbols[next_pos[positions]]
            )
            candidates[positions] = (
                np.where(ranks < 0, no_rank, ranks) << 32 | positions
            )

        update_candidates(np.arange(sentinel + 1))
        while len(
            best := (min_per_word := np.minimum.reduceat(candidates, word_starts))[
                min_per_word >> 32 < no_rank
            ]
        ):
            positions = best & 0xFFFFFFFF
            right_pos = next_pos[positions]
            symbols[positions], symbols[right_pos], candidates[right_pos] = (
                self.merged[best >> 32],
                _REMOVED_TOKEN,
                no_rank << 32,
            )
            next_pos[positions] = next_pos[right_pos]
            prev_pos[next_pos[positions]] = positions
            update_candidates(np.concatenate([positions, prev_pos[positions]]))
        remaining = np.flatnonzero(symbols != _REMOVED_TOKEN)
        return make_list_array(
            symbols[remaining].astype(np.int32),
            np.searchsorted(remaining, words.bounds),
        )

    def _merge_one(self, word: bytes) -> list[int]:
        """Encode a single word, using a heap of merge candidates to avoid quadratic time on very long words."""
        if word in self.added:
            return [self.added[word]]
        symbols = [*self.byte_ids[list(word)].tolist(), _REMOVED_TOKEN]
        next_pos = [*range(1, len(symbols)), len(word)]
        prev_pos = list(range(-1, len(word)))

        def rank_at(pos: int) -> int | None:
            return self._rank_of.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        candidates = sorted(
            (rank, pos)
            for pos in range(len(word))
            if (rank := rank_at(pos)) is not None
        )
        while candidates:
            rank, pos = heapq.heappop(candidates)
            if rank_at(pos) != rank:
                continue
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = int(self.merged[rank]), _REMOVED_TOKEN
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := rank_at(changed_pos)) is not None:
                    heapq.heappush(candidates, (rank, changed_pos))
        return [symbol for symbol in symbols if symbol != _REMOVED_TOKEN]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(_REMOVED_TOKEN).to_numpy()
        valid_indices = np.flatnonzero((ids >= 0) & (ids < len(self.tokens)))
        tokens = PackedStrings.of(self.tokens.take(ids[valid_indices]))
        offsets = tokens.bounds[
            np.searchsorted(
                valid_indices,
                lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0)),
            )
        ]
        return pa.array(
            [
                str(tokens.data[start:end], "utf-8", "replace")
                for start, end in pairwise(offsets)
            ],
            pa.string(),
        )


def interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Recombine two arrays that were split by ``mask``, restoring the original order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary file character: itself if printable, else the next code point from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(0x100)
    ]


def _is_plain_byte_bpe(spec: dict[str, Any]) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token.get(name)
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )
