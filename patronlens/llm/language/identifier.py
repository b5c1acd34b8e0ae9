"""Document-level language identification and segmentation of code-switched documents."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.functions.sql import unique_column_name
from patronlens.llm.batches import (
    PackedStrings,
    Spans,
    make_list_array,
    offsets_to_parent_indices,
    apply_text_kernel,
    make_struct_array,
    segment_sums,
)
from patronlens.llm.language.chain import ChainPosterior
from patronlens.llm.language.features import Features, Lexicon, find_word_spans
from patronlens.llm.language.training import TrainingConfig

UNDETERMINED = "und"

# A task's working memory scales with the slice size in bytes times the number of languages.
_SLICE_BYTES_BUDGET = 4 << 20


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted CRF that assigns each word a probability per language, taking neighbouring words into account.

    Predictions depend only on the input text. Null texts and texts without letters get ``und`` with a score of 0, as
    does every text if there was no training data. Ties are broken by language name in ascending order.
    """

    languages: tuple[str, ...]
    lexicon: Lexicon | None = None
    weights: np.ndarray | None = None
    transitions: np.ndarray | None = None

    @classmethod
    def fit(cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()) -> Self:
        """Train on the ``text`` and ``lang`` columns of a bounded sample of the rows with a non-null ``lang``."""
        languages, words, labels = config.sample(docs)
        if not languages:
            return cls(())
        lexicon = Lexicon.learn(words, labels)
        return cls(tuple(languages), lexicon, *config.fit(words, labels, lexicon))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the language with the largest expected share of letters, and that share as ``score``."""
        temp_col = unique_column_name("language", docs.columns)
        identified = docs.withColumn(
            temp_col,
            self._column(self._main_languages, "lang_pred string, score double"),
        )
        return identified.withColumns(
            {name: F.col(temp_col)[name] for name in ("lang_pred", "score")}
        ).drop(temp_col)

    def keep(
        self,
        docs: DataFrame,
        min_score: float = 0.65,
        languages: Collection[str] | None = None,
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` (default: all trained) that score at least ``min_score``."""
        allowed_languages = pa.array(
            list(self.languages if languages is None else languages), pa.string()
        )

        def passes_filter(texts: pa.Array) -> pa.Array:
            language, score = self._main_languages(texts).flatten()
            return pc.and_(
                pc.is_in(language, allowed_languages),
                pc.greater_equal(score, min_score),
            )

        return docs.filter(self._column(passes_filter, "boolean"))

    def segment(self, docs: DataFrame) -> DataFrame:
        """Add ``segments``: the ``lang, start, end`` of each monolingual run of words, with offsets in code points."""
        segments = self._column(
            self._segments, "array<struct<lang: string, start: long, end: long>>"
        )
        return docs.withColumn("segments", segments)

    def _column(
        self, kernel: Callable[[pa.Array], pa.Array], result_type: str
    ) -> Column:
        return apply_text_kernel(
            kernel,
            result_type,
            limit=_SLICE_BYTES_BUDGET // max(len(self.languages), 4),
        )

    def _names(self, labels: np.ndarray) -> pa.Array:
        return pa.array([*self.languages, UNDETERMINED]).take(labels)

    def _label_words(
        self, texts: PackedStrings
    ) -> tuple[Spans, np.ndarray, np.ndarray]:
        """Return word spans, word lengths and one row of marginals per language. Each distinct word is scored once."""
        words = (
            find_word_spans(texts)
            if self.languages
            else texts.runs(np.zeros(len(texts.data), bool))
        )
        if not len(words.starts):
            return words, np.zeros(0), np.zeros((1, 0))
        encoded = words.to_arrow().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        scores = Features(pc.utf8_lower(encoded.dictionary), self.lexicon).scores(
            self.weights
        )
        is_start = np.zeros(len(word_ids) + 1, bool)
        is_start[words.bounds] = True
        posterior = ChainPosterior(
            scores.take(word_ids, axis=1), self.transitions, is_start[:-1]
        )
        return (
            words,
            pc.utf8_length(encoded.dictionary).to_numpy()[word_ids],
            posterior.marginals,
        )

    def _main_languages(self, texts: pa.Array) -> pa.StructArray:
        words, lengths, marginals = self._label_words(PackedStrings.of(texts))
        letter_counts = np.stack(
            [segment_sums(row * lengths, words.bounds, float) for row in marginals]
        )
        totals = letter_counts.sum(axis=0)
        labels = np.where(totals > 0, letter_counts.argmax(axis=0), len(self.languages))
        return make_struct_array(
            lang_pred=self._names(labels),
            score=(letter_counts.max(axis=0) / np.maximum(totals, 0.5)).round(4),
        )

    def _segments(self, texts: pa.Array) -> pa.ListArray:
        packed = PackedStrings.of(texts)
        words, _, marginals = self._label_words(packed)
        labels = marginals.argmax(axis=0)
        text_indices = offsets_to_parent_indices(words.bounds)
        first_word_indices = np.flatnonzero(
            np.diff(labels, prepend=-1) | np.diff(text_indices, prepend=-1)
        )
        last_word_indices = np.append(first_word_indices, len(labels))[1:] - 1
        segments = make_struct_array(
            lang=self._names(labels[first_word_indices]),
            start=packed.code_point_offsets(
                words.starts[first_word_indices], text_indices[first_word_indices]
            ),
            end=packed.code_point_offsets(
                words.ends[last_word_indices], text_indices[first_word_indices]
            ),
        )
        return make_list_array(
            segments, np.searchsorted(first_word_indices, words.bounds)
        )
