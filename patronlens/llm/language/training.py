"""Train the conditional random field (CRF) on a bounded sample of documents with document-level labels only."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.llm.batches import (
    PackedStrings,
    Spans,
    lengths_to_offsets,
    make_list_array,
    offsets_to_parent_indices,
    apply_text_kernel,
)
from patronlens.llm.columns import sampling_hash
from patronlens.llm.frames import bounded_sample
from patronlens.llm.language.chain import ChainPosterior
from patronlens.llm.language.features import (
    SLOT_BITS,
    Features,
    Lexicon,
    find_word_spans,
)

MAX_LANGUAGES = 256

_MAX_WORD_CHARS = 64
_MEAN_RUN_WORDS = 8
_RUNS_PER_SEQUENCE = 4
_RUNS_PER_STEP = 512
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and the number of training steps.

    The sample has at most ``documents`` distinct texts, stratified about evenly by language so that rare languages are
    learned too. Each text contributes at most ``words_per_document`` consecutive words, starting at a random offset.
    """

    documents: int = 2000
    words_per_document: int = 150
    steps: int = 100
    seed: int = 0

    def sample(self, docs: DataFrame) -> tuple[list[str], pa.Array, np.ndarray]:
        """Return the sorted languages, the sampled words ordered by language, and each word's language index."""
        labelled = docs.select(F.col("lang").cast("string"), "text").filter(
            F.col("lang").isNotNull()
        )
        text_hash = sampling_hash(self.seed, "text")
        counts = dict(
            labelled.groupBy("lang")
            .agg(F.count_distinct(text_hash))
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(counts) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
        docs_per_lang = self.documents / max(len(counts), 1)
        map_args = [
            F.lit(arg)
            for lang, count in counts.items()
            for arg in (lang, docs_per_lang / count)
        ]
        fraction = F.create_map(*map_args).cast("map<string, double>")[F.col("lang")]
        sampled = bounded_sample(labelled, text_hash, fraction, self.documents)
        passages = sampled.select(
            "lang", apply_text_kernel(self._passages, "array<string>").alias("words")
        ).toArrow()
        passages = passages.filter(
            pc.greater(pc.list_value_length(passages["words"]), 0)
        ).sort_by("lang")
        langs = passages["lang"].combine_chunks().dictionary_encode()
        words = passages["words"].combine_chunks()
        labels = np.repeat(
            langs.indices.to_numpy(), pc.list_value_length(words).to_numpy()
        )
        return langs.dictionary.to_pylist(), words.flatten(), labels

    def _passages(self, texts: pa.Array) -> pa.ListArray:
        word_spans = find_word_spans(PackedStrings.of(texts))
        word_counts = np.diff(word_spans.bounds)
        lengths = np.minimum(word_counts, self.words_per_document)
        starts = (Spans.whole(texts).hashes() >> 1).view(np.int64) % (
            word_counts - lengths + 1
        )
        words = word_spans.to_arrow().take(
            _concat_ranges(word_spans.bounds[:-1] + starts, lengths)
        )
        words = pc.utf8_lower(pc.utf8_slice_codeunits(words, 0, _MAX_WORD_CHARS))
        return make_list_array(words.cast(pa.string()), lengths_to_offsets(lengths))

    def fit(
        self, words: pa.Array, labels: np.ndarray, lexicon: Lexicon
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit feature weights and transition scores by maximizing the conditional likelihood with AdaGrad.

        Each step concatenates runs of words from random languages into synthetic code-switched sequences, which
        provides word-level ground truth labels.
        """
        rng = np.random.default_rng(self.seed)
        n_labels = labels.max() + 1
        weights = _AdaGradParameters((1 << SLOT_BITS, n_labels))
        transitions = _AdaGradParameters((n_labels, n_labels))
        for _ in range(self.steps):
            word_indices, is_start = _sample_code_switched_sequences(
                np.bincount(labels), rng
            )
            one_hot = np.eye(n_labels, dtype=np.float32)[:, labels[word_indices]]
            features = Features(words.take(word_indices), lexicon)
            posterior = ChainPosterior(
                features.scores(weights.values), transitions.values, is_start
            )
            non_starts = np.flatnonzero(~is_start)
            weights.ascend(*features.gradient(one_hot - posterior.marginals))
            transitions.ascend(
                slice(None),
                one_hot[:, non_starts - 1] @ one_hot[:, non_starts].T
                - posterior.expected_transitions(),
            )
        return weights.values, transitions.values


class _AdaGradParameters:
    def __init__(self, shape: tuple[int, int]):
        self.values = np.zeros(shape, np.float32)
        self._squares = np.ones(shape, np.float32)

    def ascend(self, rows: np.ndarray | slice, gradient: np.ndarray) -> None:
        self._squares[rows] += gradient**2
        self.values[rows] += _LEARNING_RATE * gradient / np.sqrt(self._squares[rows])


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _sample_code_switched_sequences(
    word_counts: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word indices of random code-switched sequences, and a mask marking the start of each sequence."""
    lang_weights = np.sqrt(word_counts)
    run_langs = rng.choice(
        len(word_counts), _RUNS_PER_STEP, p=lang_weights / lang_weights.sum()
    )
    run_lengths = rng.geometric(1 / _MEAN_RUN_WORDS, _RUNS_PER_STEP)
    run_offsets = lengths_to_offsets(run_lengths)
    word_langs = run_langs[offsets_to_parent_indices(run_offsets)]
    word_indices = (
        lengths_to_offsets(word_counts)[word_langs]
        + _concat_ranges(rng.integers(word_counts[run_langs]), run_lengths)
        % word_counts[word_langs]
    )
    is_start = np.zeros(len(word_indices), bool)
    is_start[run_offsets[:-1:_RUNS_PER_SEQUENCE]] = True
    return word_indices, is_start
