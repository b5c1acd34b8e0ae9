"""Detect and redact identifiers, protected phrases and the terms that disclose them.

Spans depend only on a row's text and the corpus, not on its ID, so null and duplicate IDs are safe. Null text is
treated as empty. Each row counts as one document in the corpus statistics.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.execution import materialize
from patronlens.llm.batches import split_batches
from patronlens.llm.columns import digest, normalize_text
from patronlens.llm.frames import join_lookup
from patronlens.llm.privacy.disclosure import (
    PROTECTED_KIND,
    PrivacyPolicy,
    find_co_occurrences,
    compute_disclosure_scores,
    find_mentions,
)
from patronlens.llm.privacy.identifiers import IDENTIFIER_KINDS
from patronlens.llm.privacy.terms import STEM_CHARS, STEM_SUFFIX, TermBloomFilter, Terms
from patronlens.operators.joins import Lookup, lookup_join

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_KIND_ORDER = (*IDENTIFIER_KINDS, PROTECTED_KIND, TERM_KIND)
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, replacement: string>>"


def mark_personal_data(
    docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Add ``spans``, the ``kind, start, end, replacement`` of each range to redact, ordered by kind and then start.

    The kinds are ``email``, ``ip``, ``card``, ``phone``, ``protected`` and ``term``. A disclosive term is marked
    according to the :class:`PrivacyPolicy`, unless other spans already cover it. It is replaced by its stem, such as
    ``joh*``, or by the redaction placeholder if the stem is also disclosive or contains the whole term. Offsets are in
    code points, and the end is exclusive.
    """
    texts = docs.select(_text_key().alias("text_key"), normalize_text().alias("text"))
    mentions = find_mentions(texts, policy)
    entity_spans = mentions.select("text_key", F.inline("spans"))
    entity_spans = entity_spans.withColumn(
        "replacement", F.format_string("[%s]", F.upper("kind"))
    )
    spans = entity_spans.unionByName(
        _find_term_spans(
            texts, *_find_disclosive_terms(texts, mentions, policy), policy
        )
    ).distinct()

    kind_rank = F.array_position(F.array(*map(F.lit, _KIND_ORDER)), F.col("kind"))
    ranked_span = F.struct(
        kind_rank, F.struct("kind", "start", "end", "replacement").alias("span")
    )
    spans_by_text = spans.groupBy("text_key").agg(
        F.sort_array(F.collect_list(ranked_span)).span.alias("spans")
    )
    return join_lookup(
        docs,
        _text_key(),
        spans_by_text,
        lambda match: {"spans": F.coalesce(match.spans, F.array().cast(_SPANS_TYPE))},
    )


def sanitise(docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()) -> DataFrame:
    """Redact the spans from :func:`mark_personal_data` in ``text``.

    Overlapping spans are merged and use the replacement of the first.
    """

    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        has_spans = pc.greater(pc.list_value_length(spans), 0)
        redacted = map(
            _replace_spans,
            texts.filter(has_spans).to_pylist(),
            spans.filter(has_spans).to_pylist(),
        )
        return pc.replace_with_mask(texts, has_spans, pa.array(redacted, texts.type))

    return mark_personal_data(docs, policy).withColumn(
        "text", F.arrow_udf(redact, "string")(normalize_text(), "spans")
    )


def _text_key() -> Column:
    return F.unhex(digest(normalize_text()))


def _find_disclosive_terms(
    texts: DataFrame, mentions: DataFrame, policy: PrivacyPolicy
) -> tuple[Lookup, DataFrame]:
    """Find the disclosive terms and stems, and where to redact them.

    Return a lookup of each ``term`` with an ``everywhere`` flag for corpus-wide redaction, and the ``text_key, term``
    pairs for terms that are redacted only in specific texts.
    """
    pairs = materialize(find_co_occurrences(texts, mentions, policy.max_disclosure))
    disclosive = compute_disclosure_scores(pairs).filter(
        F.col("disclosure") >= policy.max_disclosure
    )
    is_global = F.col("support") >= policy.min_support
    disclosive = materialize(
        disclosive.select("entity", "term", is_global.alias("everywhere"))
    )
    term_lookup = Lookup.of(
        disclosive.groupBy("term").agg(F.bool_or("everywhere").alias("everywhere")),
        terms="count(*)",
    )
    local_terms = lookup_join(
        pairs, disclosive.filter("NOT everywhere"), ["entity", "term"], "left_semi"
    )
    return term_lookup, materialize(local_terms.select("text_key", "term").distinct())


def _find_term_spans(
    texts: DataFrame, term_lookup: Lookup, local_terms: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    """Return the term spans to redact. Tasks emit candidates using a Bloom filter, and joins remove false positives.

    Duplicate texts produce identical candidates, which salting cannot spread out, so the candidates are deduplicated
    before the joins.
    """
    bloom_filter = TermBloomFilter.of(term_lookup.table, term_lookup.measured["terms"])

    def build_entity_mask(text: str) -> bytearray:
        mask = bytearray(len(text))
        for _, start, end in policy.spans_in(text):
            mask[start:end] = b"\1" * (end - start)
        return mask

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            terms = Terms(batch["text"])
            positions, text_indices = terms.occurrences(
                bloom_filter.passes(terms.distinct)
            )
            starts = terms.packed.code_point_offsets(
                terms.spans.starts[positions], text_indices
            )
            ends = terms.packed.code_point_offsets(
                terms.spans.ends[positions], text_indices
            )
            masks = {
                i: build_entity_mask(batch["text"][i].as_py())
                for i in set(text_indices.tolist())
            }
            is_uncovered = pa.array(
                [
                    0 in masks[i][start:end]
                    for i, start, end in zip(text_indices, starts, ends)
                ],
                pa.bool_(),
            )
            columns = {
                "text_key": batch["text_key"].take(text_indices),
                "term": terms.distinct.take(terms.ids[positions]),
            }
            yield pa.record_batch({**columns, "start": starts, "end": ends}).filter(
                is_uncovered
            )

    def flag_disclosive(df: DataFrame) -> DataFrame:
        df = df.join(
            local_terms.withColumn("here", F.lit(True)), ["text_key", "term"], "left"
        )
        df = term_lookup.join(df, ["term"], "left")
        return df.withColumn(
            "reveals", F.coalesce("here", "everywhere", F.lit(False))
        ).drop("here", "everywhere")

    candidates = materialize(
        texts.mapInArrow(
            find_candidates, "text_key binary, term string, start long, end long"
        ).distinct()
    )
    stem = F.concat(F.substring("term", 1, STEM_CHARS), F.lit(STEM_SUFFIX))
    stems = (
        flag_disclosive(candidates)
        .filter("reveals")
        .withColumns({"hides": F.length("term") > STEM_CHARS, "term": stem})
    )
    replacement = (
        F.when(F.expr("hides AND NOT reveals"), F.col("term"))
        .otherwise(REDACTION_PLACEHOLDER)
        .alias("replacement")
    )
    return flag_disclosive(stems).select(
        "text_key", F.lit(TERM_KIND).alias("kind"), "start", "end", replacement
    )


def _replace_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], span["replacement"]]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
