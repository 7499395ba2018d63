"""Regex-based detection of email addresses, IP addresses, card numbers and phone numbers.

Each kind is matched independently, using leftmost non-overlapping matches. A match that fails
validation is discarded, and its substrings are not retried. All searches run in linear time.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A labeled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC_RUN_PATTERN = re.compile(r"[0-9+][ ().0-9+-]{6,}")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return all matches, sorted by start offset and then by ``PATTERN_KINDS`` order."""
    spans = list(_find_emails(text))
    numeric_rules = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for run in _NUMERIC_RUN_PATTERN.finditer(text):
        for kind, pattern, is_valid in numeric_rules:
            matches = pattern.finditer(text, *run.span())
            spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans. Scanning back from each ``@`` avoids trying every start in a long word."""
    min_start = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        min_start = match.start()
        if start < match.start():
            yield Span("email", start, min_start := match.end())


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
