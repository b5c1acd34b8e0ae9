"""Encode documents to token ids and decode them back to text."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.execution import make_unique_path, materialize
from patronlens.functions.sql import unique_column_name
from patronlens.llm.batches import (
    make_list_array,
    apply_text_kernel,
    split_batches,
    make_struct_array,
)
from patronlens.llm.bpe.splitting import WordSplitter
from patronlens.llm.bpe.transducer import Transducer, compile_transducer
from patronlens.llm.bpe.vocabulary import SHORT_WORD_BYTES, Vocabulary, interleave
from patronlens.llm.columns import normalize_text
from patronlens.sources.files import Files

# Each slice emits one row per distinct word, so larger slices produce fewer rows.
_WORD_COUNT_SLICE_BYTES = 2 << 20


def default_tokenizer_file() -> str:
    """Return the path of the 50,000-token byte-level vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            "Name a tokenizer file, or set TOKENIZER_DIR to the folder of byte_bpe_50k.json."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@dataclass(frozen=True)
class BpeCodec:
    """BPE codec that matches the ``tokenizers`` library run without added special tokens, truncation or padding.

    The most frequent words in a corpus are compiled with their ids into a transducer that every executor memory-maps.
    Other words fall back to exact BPE merging, so the lexicon only affects speed and a codec works on any text. A
    special token's string is encoded as that token wherever it appears. Null text is treated as empty and has no ids.
    """

    vocabulary: Vocabulary
    splitter: WordSplitter
    lexicon_file: str

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        tokenizer_file: str | None = None,
        lexicon_words: int = 100_000,
    ) -> Self:
        """Count the words in ``docs`` and compile up to ``lexicon_words`` of the most frequent repeated ones.

        ``tokenizer_file`` is read on the driver. The codec is valid for the lifetime of the Spark application.
        """
        spark = docs.sparkSession
        vocabulary = Vocabulary.load(tokenizer_file or default_tokenizer_file())
        splitter = WordSplitter(vocabulary.added)
        counts = word_counts(docs, splitter).filter(
            f"occurrences > 1 AND octet_length(word) <= {SHORT_WORD_BYTES}"
        )
        words = (
            _filter_most_frequent(materialize(counts), lexicon_words)
            .toArrow()["word"]
            .combine_chunks()
            .cast(pa.binary())
        )
        path = make_unique_path(spark, "lexicon")
        Files(spark).create(
            path,
            compile_transducer(
                dict(zip(words.to_pylist(), vocabulary.merge(words).to_pylist()))
            ),
        )
        Files(spark).remove_on_exit(path)
        spark.sparkContext.addFile(Files(spark).qualified(path))
        return cls(vocabulary, splitter, path.rpartition("/")[2])

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add an ``ids`` column with the token ids of the full ``text``."""
        return docs.withColumn("ids", apply_text_kernel(self._encode, "array<int>"))

    def decode(self, docs: DataFrame) -> DataFrame:
        """Add a ``decoded`` column with the text of ``ids``, including special tokens. See :meth:`Vocabulary.decode`."""

        def decode(ids: pa.Array) -> pa.Array:
            return self.vocabulary.decode(ids)

        return docs.withColumn("decoded", F.arrow_udf(decode, "string")("ids"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Apply :meth:`encode` and then :meth:`decode` in a single Python UDF."""

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = self._encode(texts)
            return make_struct_array(ids=ids, decoded=self.vocabulary.decode(ids))

        result_col = unique_column_name("round_trip", docs.columns)
        result_df = docs.withColumn(
            result_col,
            apply_text_kernel(encode_and_decode, "ids array<int>, decoded string"),
        )
        return result_df.withColumns(
            {name: F.col(result_col)[name] for name in ("ids", "decoded")}
        ).drop(result_col)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        words, offsets = self.splitter.split(texts)
        dict_encoded = words.dictionary_encode()
        in_lexicon, lexicon_ids = Transducer(SparkFiles.get(self.lexicon_file)).look_up(
            dict_encoded.dictionary
        )
        fallback_ids = self.vocabulary.merge(
            dict_encoded.dictionary.filter(~in_lexicon)
        )
        ids = interleave(in_lexicon, lexicon_ids, fallback_ids).take(
            dict_encoded.indices
        )
        return make_list_array(ids.flatten(), ids.offsets.to_numpy()[offsets])


def word_counts(docs: DataFrame, splitter: WordSplitter) -> DataFrame:
    """Count the ``occurrences`` of each ``word``. Tasks pre-aggregate instead of emitting one row per occurrence."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _WORD_COUNT_SLICE_BYTES):
            words, counts = splitter.split(batch["text"])[0].value_counts().flatten()
            yield pa.record_batch(
                {"word": words.cast(pa.string()), "occurrences": counts}
            )

    partial_counts = docs.select(normalize_text().alias("text")).mapInArrow(
        count_words, "word string, occurrences long"
    )
    return partial_counts.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))


def _filter_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Keep the words above the lowest frequency cutoff that leaves at most ``limit`` words.

    A top-k sort would send ``limit`` words from every task to a single one. A histogram of counts is much smaller.
    """
    histogram = (
        counts.groupBy("occurrences")
        .count()
        .orderBy(F.desc("occurrences"))
        .limit(limit + 1)
        .collect()
    )
    running_totals = accumulate(n_words for _, n_words in histogram)
    cutoff = next(
        (
            occurrences
            for (occurrences, _), total in zip(histogram, running_totals)
            if total > limit
        ),
        0,
    )
    return counts.filter(F.col("occurrences") > cutoff)
