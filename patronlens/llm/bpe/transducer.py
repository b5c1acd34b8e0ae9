"""A memory-mapped minimal acyclic transducer from words to token ids (Mihov and Maurel, 2000).

Each arc consumes a byte and emits the next ids common to all words reachable through it. Emitting outputs as early as
possible makes states that accept the same suffixes with the same ids identical, so they are deduplicated: words share
suffixes as well as prefixes.

The file is a sequence of little-endian 32-bit integers: the arc count and the start state; the sorted arc keys,
``state * 257 + label``; the target states; the output offsets; and the output ids.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from patronlens.llm.batches import PackedStrings, lengths_to_offsets, make_list_array

_END_OF_WORD = 256
_NUM_LABELS = 257
_INT_DTYPE = np.dtype("<i4")

_Entry = tuple[tuple[int, ...], tuple[int, ...]]


def compile_transducer(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile a lexicon of short words into a serialized transducer."""
    states: dict[tuple, int] = {}

    def build_state(entries: list[_Entry], depth: int, n_emitted: int) -> int:
        """Return the state for ``entries``, which share ``depth`` leading labels and ``n_emitted`` emitted ids."""
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            child_entries = list(group)
            common_ids = (
                commonprefix([ids for _, ids in child_entries])
                if len(child_entries) > 1
                else child_entries[0][1]
            )
            target = build_state(
                [] if label == _END_OF_WORD else child_entries,
                depth + 1,
                len(common_ids),
            )
            arcs.append((label, target, common_ids[n_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    start = build_state(
        sorted(((*word, _END_OF_WORD), tuple(ids)) for word, ids in lexicon.items()),
        0,
        0,
    )
    keys = [
        state * _NUM_LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [output for arcs in states for _, _, output in arcs]
    offsets = lengths_to_offsets([len(output) for output in outputs]).tolist()
    ids = [id_ for output in outputs for id_ in output]
    return np.array(
        [len(keys), start, *keys, *targets, *offsets, *ids], _INT_DTYPE
    ).tobytes()


class Transducer:
    """A compiled transducer, memory-mapped read-only so that all workers on a host share one copy."""

    def __init__(self, path: str):
        content = np.asarray(np.memmap(path, _INT_DTYPE, "r"))
        self.n_arcs, self._start = content[:2].tolist()
        self._keys, self._targets, offsets, ids = np.split(
            content[2:], np.arange(1, 4) * self.n_arcs + [0, 0, 1]
        )
        self._outputs = make_list_array(ids, offsets)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words found in the lexicon, and their ids. Traversal is vectorized across words."""
        packed = PackedStrings.of(words)
        labels = np.insert(
            packed.data.astype(_INT_DTYPE), packed.bounds[1:], _END_OF_WORD
        )
        lengths = np.diff(packed.bounds) + 1
        offsets = lengths_to_offsets(lengths)
        matched_arcs = np.full(len(labels), -1)
        positions = offsets[:-1] if self.n_arcs else offsets[:0]
        states = np.full(len(positions), self._start, _INT_DTYPE)
        while len(positions):
            keys = states * _NUM_LABELS + labels[positions]
            arcs = np.minimum(np.searchsorted(self._keys, keys), self.n_arcs - 1)
            has_arc = self._keys[arcs] == keys
            matched_arcs[positions[has_arc]] = arcs[has_arc]
            is_active = has_arc & (labels[positions] != _END_OF_WORD)
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]
        accepted = matched_arcs[offsets[1:] - 1] >= 0
        outputs = self._outputs.take(matched_arcs[np.repeat(accepted, lengths)])
        return accepted, make_list_array(
            outputs.flatten(),
            outputs.offsets.to_numpy()[lengths_to_offsets(lengths[accepted])],
        )
