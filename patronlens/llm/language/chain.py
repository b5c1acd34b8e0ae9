"""Forward-backward inference in a linear-chain conditional random field (Lafferty et al., 2001).

All sequences in a batch are concatenated, and ``is_start`` marks the first word of each. The recursion cannot be
vectorized along a sequence, so the words are split into equal-sized chunks that are processed in parallel. Each chunk
starts from a uniform message and is rerun from the previous chunk's last message until convergence. This matches a
single pass over each full sequence, at the same cost per word for one very long text as for many short ones.
"""

from functools import cached_property

import numpy as np

_CHUNK_WORDS = 64
_TOLERANCE = 1e-6

# Clip each word's log-odds against a label to this value to avoid float32 underflow.
_MAX_LOG_ODDS = 30.0


class ChainPosterior:
    """Posterior distribution over label sequences, given emission and transition scores."""

    def __init__(
        self,
        emission_scores: np.ndarray,
        transition_scores: np.ndarray,
        is_start: np.ndarray,
    ):
        """``emission_scores`` has shape ``(n_labels, n_words)``."""
        self._opens = is_start
        self._transitions = np.exp(transition_scores - transition_scores.max()).astype(
            emission_scores.dtype
        )
        self._evidence = np.exp(
            np.maximum(emission_scores - emission_scores.max(axis=0), -_MAX_LOG_ODDS)
        )
        is_end = np.roll(is_start, -1)
        self._from_left = _forward_messages(
            self._evidence, self._transitions.T, is_start
        )
        self._from_right = _forward_messages(
            self._evidence[:, ::-1], self._transitions, is_end[::-1]
        )[:, ::-1]

    @cached_property
    def marginals(self) -> np.ndarray:
        """The marginal probability of each label at each word."""
        return _normalize(self._from_left * self._evidence * self._from_right)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        next_idx = np.flatnonzero(~self._opens)
        forward = _normalize(self._from_left * self._evidence)[:, next_idx - 1]
        backward = (self._evidence * self._from_right)[:, next_idx]
        return self._transitions * (
            forward
            @ (backward / (self._from_left[:, next_idx] * backward).sum(axis=0)).T
        )


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)


def _forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each word from the preceding words of its sequence."""
    n_labels, n_words = emissions.shape
    n_chunks = -(-n_words // _CHUNK_WORDS)
    padding = n_chunks * _CHUNK_WORDS - n_words
    padded = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1).reshape(
        n_labels, n_chunks, _CHUNK_WORDS
    )
    emissions = np.ascontiguousarray(padded.transpose(2, 0, 1))
    is_start = (
        np.pad(is_start, (0, padding), constant_values=True)
        .reshape(n_chunks, _CHUNK_WORDS)
        .T
    )
    messages = np.empty_like(emissions)

    message = np.ones((n_labels, n_chunks), emissions.dtype)
    for iteration in range(n_chunks * _CHUNK_WORDS):
        sweep, position = divmod(iteration, _CHUNK_WORDS)
        if position == 0:
            message = np.roll(message, 1, axis=1)
        message[:, is_start[position]] = 1
        if sweep and np.allclose(message, messages[position], rtol=_TOLERANCE, atol=0):
            break
        messages[position] = message
        message = transitions @ _normalize(message * emissions[position])
    return messages.transpose(1, 2, 0).reshape(n_labels, n_chunks * _CHUNK_WORDS)[
        :, :n_words
    ]
