"""Regex patterns for common PII formats, and format-independent validation checks."""

import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# Optional trailing groups let a pattern consume a long invalid run instead of retrying inside it.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?"),
    "ip": re.compile(r"[0-9][0-9]*(\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+([0-9][ ().0-9-]+[0-9])"),
}
_NUMBER_PATTERN = re.compile("[0-9]+")
_EMAIL_LIKE_PATTERN = re.compile(r"\w.*(@|\Wat\W).*\w(\.|\W+dot\W+)\w", re.IGNORECASE)


class Span(NamedTuple):
    """A range of code points in a text, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start, then by kind in `KINDS` order, then by end."""
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost, non-overlapping matches, except those that fail validation."""
    spans = [
        Span(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if match[1] and (kind == "email" or is_plausible(kind, match[0]))
    ]
    return sort_spans(spans)


def is_plausible(kind: str, value: str) -> bool:
    """Return whether a value, in any format, has the structure, length and checksum of its kind."""
    if kind == "email":
        return len(value) <= 320 and bool(_EMAIL_LIKE_PATTERN.match(value))
    numbers = _NUMBER_PATTERN.findall(value)
    if kind == "ip":
        return len(numbers) == 4 and all(
            int(n.lstrip("0")[:4] or 0) <= 255 for n in numbers
        )
    digits = "".join(numbers)
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
    return 10 <= len(digits) <= 15


def luhn_sum(digits: str) -> int:
    """Return the Luhn sum, which is a multiple of ten for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2])) + sum(doubled)
