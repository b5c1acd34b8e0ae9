"""64-bit SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.functions.sql import quoted
from patronlens.llm.columns import normalize_text

FINGERPRINT_BITS = 64

_MAX_TERM_LENGTH = 0xF
_INDEX_BITS = 31


def fingerprint_texts(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return each row's ``keys`` and the SimHash ``fingerprint`` of its full ``text`` as a long.

    Terms are the distinct lowercased words. Each term adds its weight to the bits that are set in its hash and
    subtracts it from the others, and a fingerprint bit is set if its sum is positive. The weight is the term's length,
    capped at 15, times ``1 + floor(log2(occurrences))``. This keeps short, frequent words from making all long texts
    similar, and it needs no corpus statistics, so fingerprints are comparable across batches.

    Weights are aggregated map-side, so only one row per document is shuffled. A text that is null or has no words
    gets fingerprint 0. Keys may be null or duplicated, and duplicate rows are preserved.
    """
    text = normalize_text()
    row_key = F.struct(
        F.struct(*map(quoted, keys)).alias("keys"), F.xxhash64(text).alias("text_hash")
    )
    weighted_terms = _group_term_runs(docs, row_key, text).selectExpr(
        "row",
        "place",
        "xxhash64(key) AS hash",
        f"coalesce((key & {_MAX_TERM_LENGTH}) * magnitude, 0) AS weight",
    )
    set_bit_weights = [
        f"sum(weight & shiftright(shiftleft(hash, {FINGERPRINT_BITS - 1 - bit}), {FINGERPRINT_BITS - 1}))"
        for bit in range(FINGERPRINT_BITS)
    ]
    bit_exprs = [
        f"IF(2 * {bit_weight} > sum(weight), shiftleft(1L, {bit}), 0L)"
        for bit, bit_weight in enumerate(set_bit_weights)
    ]
    fingerprints = weighted_terms.groupBy("row").agg(
        F.expr(
            f"aggregate(array({', '.join(bit_exprs)}), 0L, (bits, bit) -> bits | bit) AS fingerprint"
        ),
        F.expr("count_if(coalesce(place, 0) = 0) AS copies"),
    )
    return fingerprints.withColumn(
        "copy", F.expr("explode(sequence(1, copies))")
    ).select("row.keys.*", "fingerprint")


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 hex digits."""
    return F.format_string("%016x", fingerprint)


def _group_term_runs(docs: DataFrame, row_key: Column, text: Column) -> DataFrame:
    """Sort each text's words by a ``key`` that packs their hash and length, and return one row per run of equal keys.

    ``place`` is the run's start index, and ``magnitude`` is ``1 + floor(log2(run length))``. Probing the 2nd, 4th,
    8th ... element computes this in generated code, whereas Spark would interpret a lambda that searches for the end
    of the run.

    Splitting on single spaces is much faster than matching words with a regex. The resulting empty tokens have zero
    weight and ensure that even an empty text has a run.
    """

    def encode_term_key(word: Column) -> Column:
        return (
            F.xxhash64(word)
            .bitwiseAND(~_MAX_TERM_LENGTH)
            .bitwiseOR(F.least(F.length(word), F.lit(_MAX_TERM_LENGTH)))
        )

    words = F.split(F.regexp_replace(F.lower(text), r"[\x09-\x0D]", " "), " ")
    sorted_terms = docs.select(
        row_key.alias("row"),
        F.sort_array(F.transform(words, encode_term_key)).alias("terms"),
    )
    exploded = sorted_terms.select(
        "*", F.posexplode_outer("terms").alias("place", "key")
    )
    when_clauses = [
        f"WHEN NOT key <=> get(terms, place + {2**bits - 1}) THEN {bits}"
        for bits in range(1, _INDEX_BITS)
    ]
    run_starts = exploded.filter("NOT key <=> get(terms, place - 1)")
    return run_starts.selectExpr(
        "row",
        "place",
        "key",
        f"CASE {' '.join(when_clauses)} ELSE {_INDEX_BITS} END AS magnitude",
    )
