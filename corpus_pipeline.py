"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the session, the previous stage's output, and the data directory. All but the last return the
columns of ``documents``. Every stage accepts null and duplicate ids, null labels and sources, and an empty table;
handling of null and empty texts is documented per stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.execution import materialize
from patronlens.llm.batches import limit_arrow_batches
from patronlens.llm.bpe.codec import BpeCodec
from patronlens.llm.jobs import SOURCE_WEIGHTS
from patronlens.llm.language.identifier import LanguageIdentifier
from patronlens.llm.lines.dedup import drop_common_lines
from patronlens.llm.minhash.dedup import drop_near_duplicates
from patronlens.llm.minhash.sketch import MinHash
from patronlens.llm.mixing import mix_sources
from patronlens.llm.tables import DOCUMENTS_SCHEMA, read_documents


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or score below 0.65 for every labelled language."""
    limit_arrow_batches(spark)
    return LanguageIdentifier.fit(docs).keep(
        docs.select(*DOCUMENTS_SCHEMA), min_score=0.65
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and update ``n_chars``. Null text becomes empty."""
    cleaned_df = drop_common_lines(docs, min_documents=10)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENTS_SCHEMA
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with MinHash on five-word shingles at a similarity threshold of 0.8.

    Keeps the first document of each near-duplicate group, and all documents that contain no words.
    """
    limit_arrow_batches(spark)
    return drop_near_duplicates(
        docs.select(*DOCUMENTS_SCHEMA), MinHash(shingle_words=5, threshold=0.8)
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to three epochs) so that word counts per source match the source weights."""
    return mix_sources(
        docs.select(*DOCUMENTS_SCHEMA), SOURCE_WEIGHTS, budget=1.0, max_epochs=3
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ``ids`` and ``n_tokens``. ``text`` is replaced by the decoded ids, so null becomes empty."""
    limit_arrow_batches(spark)
    encoded_df = BpeCodec.compile(docs).round_trip(docs.select(*DOCUMENTS_SCHEMA))
    return encoded_df.withColumns(
        {"text": F.col("decoded"), "n_tokens": F.size("ids").cast("long")}
    ).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", balance_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
