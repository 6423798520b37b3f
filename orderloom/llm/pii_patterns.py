"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A PII mention from ``start`` to ``end`` (exclusive), as code point offsets."""

    start: int
    end: int
    kind: str


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


# Maps each kind to its prefilter characters (a match needs at least one), regex and validator.
# (*SKIP) does not affect the matches. It avoids retrying a long failed run from every offset.
_RULES = {
    "email": (
        "@",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
    ),
    "ip": ("0123456789", r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", _is_ip),
    "card": ("0123456789", r"[0-9](?:[ -]?[0-9]++)+", _is_card),
    "phone": ("+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}
_PATTERNS = {kind: regex.compile(pattern) for kind, (_, pattern, _) in _RULES.items()}

KINDS = tuple(_RULES)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation.

    Matches that fail validation are not retried.
    """
    return [
        Span(*match.span(), kind)
        for kind, (prefilter_chars, _, is_valid) in _RULES.items()
        if any(character in text for character in prefilter_chars)
        for match in _PATTERNS[kind].finditer(text)
        if is_valid(match[0])
    ]
