"""Detect email addresses, IP addresses, card numbers and phone numbers in text, in linear time."""

import re
from collections.abc import Callable
from typing import NamedTuple

# Matches every text that contains an identifier, in both the Spark and Python regex dialects.
IDENTIFIER_PREFILTER_PATTERN = r"[@+0-9](?:(?<=@)[A-Za-z0-9-]|(?<=\+)[0-9]|\.[0-9]++\.[0-9]++\.[0-9]|(?:[ -]?[0-9]){11})"


class Span(NamedTuple):
    """An identifier's kind and its code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The email pattern also consumes words without a domain, to avoid rescanning a long word from every character.
_DETECTORS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda match: "@" in match,
    ),
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
IDENTIFIER_KINDS = tuple(_DETECTORS)


def find_identifiers(text: str) -> list[Span]:
    """Return the validated leftmost matches of each kind, sorted by start and then kind. Different kinds may overlap."""
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _DETECTORS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)
