"""Weak supervision labeling functions. Each applies one heuristic and votes 1 (PII), -1 (not PII) or 0 (abstain)."""

from __future__ import annotations

import re
from typing import NamedTuple

from holdfast.llm.personal_data.gazetteers import (
    CARD_PREFIXES,
    CUES,
    GIVEN_NAMES,
    NON_PII_CUES,
    KEY_PREFIXES,
    MAIL_DOMAINS,
    NAME_STOPWORDS,
    STREET_WORDS,
    SURNAMES,
    UNITS,
)
from holdfast.llm.personal_data.spans import (
    BASE_KINDS,
    Span,
    extract_digits,
    passes_luhn,
)

_CONTEXT_CHARS, _CUE_WORDS = 48, 3
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")

# Patterns for typical PII values and common false positives, keyed by kind.
_TYPICAL_PATTERNS = {
    "national_id": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
    "local_phone": re.compile(r"\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}([.-])\d{3}\1\d{4}"),
    "spelled_email": re.compile(r".+[A-Za-z]{2}"),
    "secret": re.compile(r"A[KS]IA[A-Z0-9]{16}|(?=.*\d)(?=.*[a-z])(?=.*[A-Z]).{16,}"),
}
_FALSE_POSITIVE_PATTERNS = {
    "secret": re.compile(r"\D+|[\d/-]+"),
    "person": re.compile(r"(\w+) \1"),
    "account_number": re.compile(r"\d*0000|(\d)\1+"),
}


class Mention(NamedTuple):
    """Labeler input: a span's kind, its text, and a short context window on either side."""

    kind: str
    value: str
    before: str
    after: str

    @classmethod
    def of(cls, text: str, span: Span) -> Mention:
        """Create a mention from a span of `text`."""
        before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
        return cls(
            span.kind,
            text[span.start : span.end],
            before,
            text[span.end : span.end + _CONTEXT_CHARS],
        )


def extract_lowercase_words(text: str) -> list[str]:
    """Return all contiguous letter sequences in `text`, lowercased."""
    return _LETTERS_PATTERN.findall(text.lower())


def by_form(mention: Mention) -> int:
    """Vote by matching the value against typical and false-positive patterns. `BASE_KINDS` always get a vote of 1."""
    typical = _TYPICAL_PATTERNS.get(mention.kind)
    false_positive = _FALSE_POSITIVE_PATTERNS.get(mention.kind)
    if mention.kind in BASE_KINDS or (typical and typical.fullmatch(mention.value)):
        return 1
    return -1 if false_positive and false_positive.fullmatch(mention.value) else 0


def by_check_digits(mention: Mention) -> int:
    """Vote by validating the checksum: Luhn for card-length numbers and mod-97 for IBANs."""
    if mention.kind == "iban":
        iban = mention.value.replace(" ", "")
        return (
            1
            if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
            else -1
        )
    if (
        mention.kind in ("card", "account_number")
        and len(digits := extract_digits(mention.value)) >= 14
    ):
        return 1 if passes_luhn(digits) else -1
    return 0


def by_gazetteer(mention: Mention) -> int:
    """Vote by looking up the value in lists of names, street words, email domains and known prefixes."""
    words = extract_lowercase_words(mention.value)
    match mention.kind:
        case "person":
            return (
                -1
                if NAME_STOPWORDS.intersection(words)
                else int(words[0] in GIVEN_NAMES or words[-1] in SURNAMES)
            )
        case "address":
            return 1 if STREET_WORDS.intersection(words) else -1
        case "email" | "spelled_email":
            return int(not MAIL_DOMAINS.isdisjoint(words[-1:]))
        case "secret":
            return int(mention.value.startswith(KEY_PREFIXES))
        case "card":
            return int(mention.value.startswith(CARD_PREFIXES))
    return 0


def by_cue(mention: Mention) -> int:
    """Vote by the nearest cue in the few preceding words: 1 if it indicates this kind, -1 if it indicates non-PII."""
    window_size = 1 if mention.kind == "person" else _CUE_WORDS
    for word in reversed(extract_lowercase_words(mention.before)[-window_size:]):
        if word in CUES[mention.kind]:
            return 1
        if word in NON_PII_CUES:
            return -1
    return 0


def by_sequel(mention: Mention) -> int:
    """Vote -1 if the next word implies a quantity (a unit) or a non-person name (a capitalized name stopword)."""
    next_words = (
        extract_lowercase_words(mention.after)[:1]
        if mention.after.startswith(" ")
        else []
    )
    if mention.kind == "person":
        return -int(
            mention.after[1:2].isupper() and not NAME_STOPWORDS.isdisjoint(next_words)
        )
    return -int(not UNITS.isdisjoint(next_words))


LABELERS = (by_form, by_check_digits, by_gazetteer, by_cue, by_sequel)


def votes_on(mention: Mention) -> tuple[int, ...]:
    """Return each labeler's vote on the mention, in `LABELERS` order."""
    return tuple(labeler(mention) for labeler in LABELERS)
