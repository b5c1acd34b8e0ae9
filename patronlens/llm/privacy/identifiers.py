"""Regex-based detection of PII: email addresses, IPv4 addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A range within a text. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_valid_ipv4(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_valid_card_number(match: str) -> bool:
    """Check that the match has 16 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(match)
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        16 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


# Regex and validator for each identifier kind. To keep matching linear on long character runs, the email pattern
# consumes a run even if no domain follows, and the IP pattern matches only at the start of a run of digits.
_IDENTIFIER_PATTERNS: dict[str, tuple[str, Callable[[str], bool]]] = {
    "email": (
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda match: "@" in match,
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_valid_ipv4),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
}

IDENTIFIER_KINDS = tuple(_IDENTIFIER_PATTERNS)

# Every identifier contains at least one of these characters.
PREFILTER_CHARS = "@0123456789"


def find_identifiers(text: str) -> Iterator[Span]:
    """Yield the identifier spans in a text, ordered by kind and then by position.

    Within a kind, matches are leftmost and non-overlapping. A match that fails validation is dropped, and its
    substrings are not retried. Spans of different kinds may overlap.
    """
    for kind, (pattern, is_valid) in _IDENTIFIER_PATTERNS.items():
        if kind != "email" or "@" in text:
            yield from (
                Span(kind, *match.span())
                for match in re.finditer(pattern, text)
                if is_valid(match[0])
            )


def normalize_entity(text: str, span: Span) -> str:
    """Return the canonical ``kind:value`` key for a span, ignoring case and separators in card and phone numbers."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"
