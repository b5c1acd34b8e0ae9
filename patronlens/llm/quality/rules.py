"""Standard quality rules. Each rule maps the metrics for a batch of texts to a boolean mask of rejected texts."""

from collections.abc import Callable, Mapping

import numpy as np

from patronlens.llm.quality.measures import TextMetrics

Rules = Mapping[str, Callable[[TextMetrics], np.ndarray]]

# Baseline filters that apply to any corpus.
BASE_RULES: Rules = {
    "too_short": lambda metrics: metrics.n_words < 20,
    "repetitive": lambda metrics: 100 * metrics.n_repeat_words > 30 * metrics.n_words,
}

# Filters that distinguish prose from tables, markup and spam. Most thresholds come from Rae et al. (2021).
PROSE_RULES: Rules = {
    "symbols": lambda metrics: 10 * metrics.n_symbols > metrics.n_words,
    "few_lettered_words": lambda metrics: 100 * metrics.n_lettered_words
    < 80 * metrics.n_words,
    "odd_word_length": lambda metrics: (metrics.word_chars < 3 * metrics.n_words)
    | (metrics.word_chars > 10 * metrics.n_words),
    "capitals": lambda metrics: 2 * metrics.n_capitals > metrics.word_chars,
    "stuttering": lambda metrics: 100 * metrics.n_echoed_words > 30 * metrics.n_words,
    "duplicate_lines": lambda metrics: 100 * metrics.dup_line_bytes
    > 30 * metrics.n_bytes,
}

STANDARD_RULES: Rules = {**BASE_RULES, **PROSE_RULES}
