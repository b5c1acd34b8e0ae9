"""Native column expressions for text, evaluated in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SAMPLING_HASH_BITS = 60


def normalize_text(text: Column | str = "text") -> Column:
    """Normalize operator input: null becomes an empty string, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only. ``lower`` is much faster, but is only equivalent for ASCII text."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def digest(text: Column) -> Column:
    """Return the first 128 bits of a text's SHA-256 as hex, enough to make collisions negligible in any corpus."""
    return F.substring(F.sha2(text, 256), 1, 32)


def sampling_hash(seed: int, *cols: Column | str) -> Column:
    """Return a seeded hash in ``[0, 2 ** SAMPLING_HASH_BITS)`` that is deterministic across runs and retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 64 - SAMPLING_HASH_BITS)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if lambdas inside ``func`` reference it."""
    return F.transform(F.array(value), lambda x: func(x))[0]
