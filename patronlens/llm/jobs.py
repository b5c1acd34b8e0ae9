"""Jobs that apply one corpus operator to a data directory and return per-document or per-page results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.execution import materialize
from patronlens.llm.batches import limit_arrow_batches
from patronlens.llm.bpe.codec import BpeCodec
from patronlens.llm.html.content import extract_main_text
from patronlens.llm.language.identifier import LanguageIdentifier
from patronlens.llm.lines.dedup import drop_common_lines
from patronlens.llm.minhash.dedup import near_duplicate_groups
from patronlens.llm.minhash.sketch import MinHash
from patronlens.llm.mixing import SourceMix
from patronlens.llm.privacy.identifiers import IDENTIFIER_KINDS
from patronlens.llm.privacy.sanitising import mark_personal_data
from patronlens.llm.quality.cascade import RuleCascade
from patronlens.llm.quality.rules import BASE_RULES
from patronlens.llm.simhash.fingerprints import as_hex, fingerprint_texts
from patronlens.llm.simhash.search import cluster_fingerprints
from patronlens.llm.tables import read_documents, read_pages
from patronlens.llm.warc.reader import read_warc, resolve_revisits
from patronlens.llm.warc.writer import PAGE_ID_FIELD, write_warc
from patronlens.sources.exports import JobOutput

# Mixing weights, assigned cyclically to the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir, "doc_id", "text")


def document_fingerprints(
    spark: SparkSession, data_dir: str, *, radius: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint, its neighbour count within ``radius``, and its cluster."""
    fingerprints = materialize(fingerprint_texts(_read_texts(spark, data_dir)))
    return cluster_fingerprints(fingerprints, radius).withColumn(
        "fingerprint", as_hex(F.col("fingerprint"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main content as plain text, with its length in code points."""
    pages = extract_main_text(read_pages(spark, data_dir))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(
    spark: SparkSession, data_dir: str, *, budget: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Return the word count that a weighted source mix takes from each document, with its source's size and target."""
    docs = read_documents(spark, data_dir, "doc_id", "text", "source")
    return SourceMix.plan(docs, SOURCE_WEIGHTS, [budget], max_epochs).accounts(budget)


def page_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the pages as WARC files, read them back, and return a summary of each record.

    Sizes and digests are computed from the payloads read back; a revisit record uses the payload of its response.
    """
    with JobOutput(spark, output_dir).versions("warc").publish() as warc_dir:
        write_warc(read_pages(spark, data_dir), warc_dir)
    page_id = F.col("fields")[PAGE_ID_FIELD.lower()].cast("long")
    response_cols = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
        "response_id": page_id,
    }
    records = read_warc(spark, warc_dir).withColumns(
        {"page_id": page_id, **response_cols}
    )
    records = materialize(
        records.select(
            "page_id", "record_type", "record_id", "refers_to", *response_cols
        )
    )
    refers_to = "if(record_type = 'revisit', response_id, NULL) AS refers_to"
    return resolve_revisits(records, *response_cols).selectExpr(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a digest of their spans, and all spans to redact."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return mark_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ],
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def common_line_removal(
    spark: SparkSession, data_dir: str, *, min_documents: int = 10
) -> DataFrame:
    """Return each document's line count, the number of common lines dropped, and a digest of the remaining text."""
    docs = drop_common_lines(_read_texts(spark, data_dir), min_documents)
    return docs.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training for evaluation."""
    docs = read_documents(spark, data_dir, "doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.expr("crc32(string(doc_id)) % 4 <=> 2"))
    identifier = LanguageIdentifier.fit(docs.filter("NOT held_out"))
    return identifier.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 3,
    threshold: float = 0.85,
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is retained as the group's representative."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), MinHash(shingle_words, threshold)
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and of the decoded text."""
    limit_arrow_batches(spark)
    docs = _read_texts(spark, data_dir)
    tokenized = BpeCodec.compile(docs, tokenizer_file).round_trip(docs)
    return tokenized.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it fails a base rule, and whether it passes all standard rules."""
    docs = _read_texts(spark, data_dir)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = RuleCascade.calibrate(docs).judge(docs, count_cols)
    base_failed = F.greatest(*[rule(evaluated) for rule in BASE_RULES.values()])
    return evaluated.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept"
    )
