"""Regex detection of base spans, which always count as personal data, and candidate spans for the model to classify.

Offsets are in code points, and end offsets are exclusive. Every pattern runs in linear time on any input.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A character range in a text and the kind of data it may contain."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = extract_digits(match)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


# Pattern and validator for each base kind. To avoid rescanning, the email pattern also consumes character runs
# without a domain, and the IP pattern only matches from the start of a run of digits.
_BASE_DETECTORS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        lambda match: "@" in match,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9]++)+"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
BASE_KINDS = tuple(_BASE_DETECTORS)

_DIGIT_PATTERN = re.compile("[0-9]")
_NAME_PATTERN = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}"
# One named group per candidate kind. If several match at the same offset, the first alternative takes precedence.
_NUMERIC_CANDIDATE_PATTERN = re.compile(
    rf"""(?<![\w.+-])(?:
      (?P<national_id> [0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}} )
    | (?P<local_phone> (?:\([0-9]{{2,4}}\)[ ]?|[0-9]{{2,4}}[ .-]) [0-9]{{3,4}} [ .-] [0-9]{{4}} )
    | (?P<birth_date> [0-9]{{1,4}} [./-] [0-9]{{1,2}} [./-] [0-9]{{2,4}} )
    | (?P<iban> [A-Z]{{2}}[0-9]{{2}} (?:[ ]?[A-Z0-9]{{4}}){{2,7}} (?:[ ]?[0-9]{{1,3}})? )
    | (?P<address> [0-9]{{1,5}} (?:[ ]{_NAME_PATTERN}){{2,3}} )
    | (?P<account_number> [0-9]{{4}}(?:[ -][0-9]{{4}}){{3}} | [0-9]{{6,19}} )
    )(?![\w-])""",
    re.VERBOSE,
)
_GENERAL_CANDIDATE_PATTERNS = (
    re.compile(
        r"""[=:] ?["']?(?P<secret>[\w+!@#$%^&*-][\w/+!@#$%^&*-]{5,}+)""", re.ASCII
    ),
    re.compile(r"(?P<secret>[A-Za-z0-9_-]{20,})"),
    re.compile(rf"(?=(?P<person>{_NAME_PATTERN} {_NAME_PATTERN})\b)\b"),
)
_SPELLED_AT_PATTERN = re.compile(r"[\[(]at[\])]")
_SPELLED_EMAIL_PATTERN = re.compile(
    r"\b(?P<spelled_email>[\w.-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}){1,5})"
)


def find_base_spans(text: str) -> list[Span]:
    """Find emails, IPv4 addresses, card numbers and international phone numbers, ordered by start and then kind.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is discarded entirely.
    """
    has_digits = _DIGIT_PATTERN.search(text) is not None
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _BASE_DETECTORS.items()
        if ("@" in text if kind == "email" else has_digits)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate spans for credentials and non-base kinds of personal data. Spans may overlap or repeat."""
    patterns = list(_GENERAL_CANDIDATE_PATTERNS)
    if _DIGIT_PATTERN.search(text):
        patterns.append(_NUMERIC_CANDIDATE_PATTERN)
    if _SPELLED_AT_PATTERN.search(text):
        patterns.append(_SPELLED_EMAIL_PATTERN)
    for pattern in patterns:
        for match in pattern.finditer(text):
            yield Span(match.lastgroup, *match.span(match.lastgroup))
