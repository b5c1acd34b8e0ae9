"""Estimate how much a term discloses about a protected entity from corpus statistics (Sánchez and Batet, 2016).

The information content of an entity is ``IC = -log P(entity)``, and its pointwise mutual information with a term is
``PMI = log(P(entity | term) / P(entity))``. The term's *disclosure* score is the ratio ``PMI / IC``: 1 for a term that
occurs only in documents with the entity, and 0 or less for one that is not positively associated with it.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.execution import materialize, materialize_with_metrics
from patronlens.llm.batches import (
    PackedStrings,
    Spans,
    make_list_array,
    split_batches,
    segment_sums,
)
from patronlens.llm.privacy.identifiers import (
    PREFILTER_CHARS,
    Span,
    normalize_entity,
    find_identifiers,
)
from patronlens.llm.privacy.terms import Terms, stem_terms
from patronlens.operators.joins import Lookup, lookup_join

PROTECTED_KIND = "protected"

_COMMON_SHARE = 2.0**-20
_MENTIONS_SCHEMA = (
    "text_key binary, entity string, spans array<struct<kind: string, start: long, end: long>>, "
    "context long, terms array<string>, stems array<string>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class PrivacyPolicy:
    """Protected entities and the thresholds for redacting terms that disclose them.

    Every detected identifier is a protected entity, as is each ``protected`` word or phrase (case-insensitive).
    A term co-occurs with an entity if a document contains both, at any distance. It is disclosive if its score is at
    least ``max_disclosure``, and is then redacted from the documents that mention the entity. It is redacted from all
    documents if it co-occurs in at least ``min_support`` distinct contexts. A context is a document's set of terms.
    Duplicate contexts count once; otherwise the rare words of a heavily duplicated page would be redacted from
    unrelated documents.
    """

    protected: tuple[str, ...] = ()
    max_disclosure: float = 0.95
    min_support: int = 2

    def spans_in(self, text: str) -> list[Span]:
        spans = list(find_identifiers(text))
        if phrase_pattern := "|".join(
            map(re.escape, sorted(filter(None, self.protected), key=len, reverse=True))
        ):
            matches = re.finditer(
                rf"(?<!\w)(?:{phrase_pattern})(?!\w)", text, re.IGNORECASE
            )
            spans += [Span(PROTECTED_KIND, *match.span()) for match in matches]
        return spans


def find_mentions(texts: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return a materialized DataFrame with one row per input row (``text_key, text``) and ``entity`` it mentions.

    Each row has the entity's ``spans`` and a ``context`` hash. The text's ``terms`` and ``stems`` are populated only
    on the row of its first entity.
    """

    def prefilter_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        packed = PackedStrings.of(batch["text"])
        hit_offsets = np.flatnonzero(
            packed.classes(PREFILTER_CHARS.__contains__).view(bool)
        )
        return (
            batch
            if policy.protected
            else batch.filter(np.diff(np.searchsorted(hit_offsets, packed.bounds)) > 0)
        )

    def extract_mentions(row_index: int, text: str) -> Iterator[tuple]:
        spans_by_entity = defaultdict(list)
        for span in policy.spans_in(text):
            spans_by_entity[normalize_entity(text, span)].append(span)
        return ((row_index, entity, spans) for entity, spans in spans_by_entity.items())

    def build_context_columns(
        texts: pa.Array, text_indices: np.ndarray
    ) -> dict[str, pa.Array | np.ndarray]:
        terms = Terms(texts)
        vocabulary, term_ids, term_offsets = terms.once_per_text(terms.distinct)
        stems, stem_ids, stem_offsets = terms.once_per_text(stem_terms(terms.distinct))
        first_mention_indices = pa.array(
            text_indices, mask=np.diff(text_indices, prepend=-1) == 0
        )
        return {
            "context": segment_sums(
                Spans.whole(vocabulary).hashes().view(np.int64)[term_ids], term_offsets
            )[text_indices],
            "terms": make_list_array(vocabulary.take(term_ids), term_offsets).take(
                first_mention_indices
            ),
            "stems": make_list_array(stems.take(stem_ids), stem_offsets).take(
                first_mention_indices
            ),
        }

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(prefilter_batch, split_batches(batches)):
            if mentions := [
                mention
                for row in enumerate(batch["text"].to_pylist())
                for mention in extract_mentions(*row)
            ]:
                row_indices, entities, spans = map(list, zip(*mentions))
                matched_rows, text_indices = np.unique(row_indices, return_inverse=True)
                keys = batch["text_key"].take(row_indices)
                columns = {
                    "text_key": keys,
                    "entity": entities,
                    "spans": pa.array(spans, _SPANS_ARROW_TYPE),
                }
                yield pa.record_batch(
                    columns
                    | build_context_columns(
                        batch["text"].take(matched_rows), text_indices
                    )
                )

    return materialize(
        texts.select("text_key", "text").mapInArrow(process_batches, _MENTIONS_SCHEMA)
    )


def find_co_occurrences(
    texts: DataFrame, mentions: DataFrame, least: float = -math.inf
) -> DataFrame:
    """Return one row per ``entity``, distinct text that mentions it, and ``term`` or stem in that text.

    A term is pruned only if its document frequency is too high to reach a disclosure score of ``least``, even if it
    occurred in all of the entity's documents. Entities that occur in exactly the same texts have identical scores, so
    only the first in sort order is kept. This avoids a cross product between a long list of addresses and its words.
    """
    entity_texts = materialize(
        mentions.groupBy("entity", "text_key", "context").agg(
            F.count("*").alias("copies")
        )
    )
    entities = entity_texts.groupBy("entity").agg(
        F.sum("copies").alias("rows"),
        F.count_distinct("context").alias("contexts"),
        F.array(
            *[F.bit_xor(F.xxhash64(F.lit(seed), "text_key")) for seed in range(2)]
        ).alias("texts_hash"),
    )
    entities = entities.groupBy("texts_hash", "rows", "contexts").agg(
        F.min("entity").alias("entity")
    )

    # A score of ``least`` requires P(entity | term) >= 2 ** ((least - 1) * IC). The 0.5 allows for rounding error.
    information = -F.log2(F.col("contexts") / max(texts.count(), 1))
    max_doc_freq = (
        F.col("rows")
        + F.col("contexts") * (F.pow(2.0, (1 - least) * information) - 1)
        + 0.5
    )
    entities = entities.select(
        "entity", information.alias("information"), max_doc_freq.alias("most_documents")
    )
    entity_lookup = Lookup.of(entities, most="coalesce(max(most_documents), 0)")

    terms = mentions.filter(F.col("terms").isNotNull()).select(
        "text_key", F.concat("terms", "stems").alias("terms")
    )
    terms = terms.dropDuplicates(["text_key"]).select(
        "text_key", F.explode("terms").alias("term")
    )
    rare_terms = _join_document_frequencies(
        terms, _compute_document_frequencies(texts), entity_lookup.measured["most"]
    )
    pairs = rare_terms.join(
        entity_lookup.join(entity_texts, ["entity"]), "text_key"
    ).filter("documents <= most_documents")
    return pairs.drop("most_documents")


def compute_disclosure_scores(pairs: DataFrame) -> DataFrame:
    """Return ``entity, term, support, pmi, disclosure`` for each entity-term pair from :func:`find_co_occurrences`."""
    pair_counts = pairs.groupBy("entity", "term", "information", "documents").agg(
        F.sum("copies").alias("together"), F.count_distinct("context").alias("support")
    )
    pmi = F.log2(F.expr("support / (support + documents - together)")) + F.col(
        "information"
    )
    return pair_counts.select(
        "entity",
        "term",
        "support",
        pmi.alias("pmi"),
        F.try_divide(pmi, "information").alias("disclosure"),
    )


def _join_document_frequencies(
    terms: DataFrame, doc_freqs: DataFrame, max_doc_freq: float
) -> DataFrame:
    """Add each ``term``'s document frequency as ``documents`` and drop rows where it exceeds ``max_doc_freq``.

    A few common terms account for most rows. They are looked up first, so that only the remaining rows are joined
    against the full vocabulary.
    """
    doc_freqs, metrics = materialize_with_metrics(
        doc_freqs, total="coalesce(sum(documents), 0)"
    )
    is_common = F.col("documents") > metrics["total"] * _COMMON_SHARE
    within_limit = F.col("documents") <= max_doc_freq
    terms = lookup_join(terms, doc_freqs.filter(is_common), ["term"], "left")
    terms = materialize(terms.filter(within_limit | F.isnull("documents")))
    unmatched = terms.filter(F.isnull("documents")).drop("documents")
    return terms.filter(within_limit).unionByName(
        unmatched.join(
            doc_freqs.filter(within_limit & ~is_common).hint("merge"), "term"
        )
    )


def _compute_document_frequencies(texts: DataFrame) -> DataFrame:
    """Count the ``documents`` that contain each ``term`` and stem in the corpus."""

    def count_documents(terms: Terms, labels: pa.Array) -> pa.RecordBatch:
        vocabulary, ids, _ = terms.once_per_text(labels)
        return pa.record_batch({"term": vocabulary, "documents": np.bincount(ids)})

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            terms = Terms(batch["text"])
            yield count_documents(terms, terms.distinct)
            yield count_documents(terms, stem_terms(terms.distinct))

    partial_counts = texts.select("text").mapInArrow(
        process_batches, "term string, documents long"
    )
    return partial_counts.groupBy("term").agg(F.sum("documents").alias("documents"))
