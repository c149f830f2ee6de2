"""Regex detection of definite and candidate PII spans. Every pattern runs in time linear in the text length."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban")

# Every pattern requires a prefilter match and none spans multiple lines, so non-matching lines can be skipped.
_PREFILTER = re.compile(r"[0-9@:\[({]")
_SPELLED_OUT_PREFILTER = re.compile(" (?:at|dot) ", re.I)

# Standard formats. A run of email address characters is consumed even without an @ to avoid rescanning it.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"
_LOOSE_PATTERNS = (
    (
        "email",
        re.compile(
            rf"(?<![\w.%+-])[\w.%+-]++(?:{_DOT}\w++)?{_AT}[\w-]++(?:{_DOT}[\w-]++){{0,4}}",
            re.I,
        ),
    ),
    (
        "ip",
        re.compile(r"(?<![\w:])[0-9a-f]{0,4}(?::[0-9a-f]{0,4}){2,7}(?![\w:])", re.I),
    ),
    (
        "ip",
        re.compile(
            rf"(?<![0-9])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])", re.I
        ),
    ),
    (
        "iban",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    ),
)
_DIGIT_GROUP = re.compile(r"\([0-9]++\)|\+?[0-9]++")
_DIGIT_GROUP_SEQUENCE = re.compile(
    rf"(?:{_DIGIT_GROUP.pattern})(?: ?[./–-]? ?(?:{_DIGIT_GROUP.pattern}))*+"
)
# Allowed digit counts and maximum number of digit groups for each kind of numeric PII.
_NUMBER_SHAPES = {
    "card": (range(13, 20), 5),
    "phone": (range(7, 16), 6),
    "ssn": (range(9, 10), 3),
}
_MAX_DIGIT_GROUPS = max(max_groups for _, max_groups in _NUMBER_SHAPES.values())


class Span(NamedTuple):
    """A code point range ``[start, end)`` of type ``PII_KINDS[kind]``. Spans sort by start, then by kind."""

    start: int
    kind: int
    end: int


def lines_with_clues(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, line)`` for each line that passes a PII prefilter."""
    offset = 0
    for line in text.split("\n"):
        if _PREFILTER.search(line) or _SPELLED_OUT_PREFILTER.search(line):
            yield offset, line
        offset += len(line) + 1


def find_certain_spans(line: str) -> list[Span]:
    """Find standard-format emails, IPv4 addresses, card numbers and international phone numbers.

    These matches are always treated as PII.
    """
    matches_by_kind = {
        "email": (
            [match for match in _EMAIL.finditer(line) if match[1]]
            if "@" in line
            else []
        ),
        "ip": [
            match
            for match in _IP.finditer(line)
            if all(map(is_octet, match[0].split(".")))
        ],
        "card": [
            match
            for match in _CARD.finditer(line)
            if _is_card(extract_digits(match[0]))
        ],
        "phone": [
            match
            for match in _PHONE.finditer(line)
            if 9 <= len(extract_digits(match[0])) <= 15
        ],
    }
    return [
        _make_span(kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]


def find_candidate_spans(line: str) -> list[Span]:
    """Find possible PII in local, obfuscated or mistyped formats. Spans may overlap, and most are false positives."""
    spans = [
        _make_span(kind, *match.span())
        for kind, pattern in _LOOSE_PATTERNS
        for match in pattern.finditer(line)
    ]
    for sequence in _DIGIT_GROUP_SEQUENCE.finditer(line):
        groups = list(_DIGIT_GROUP.finditer(line, *sequence.span()))
        for index, first_group in enumerate(groups):
            n_digits = 0
            for n_groups, last_group in enumerate(
                groups[index : index + _MAX_DIGIT_GROUPS], 1
            ):
                n_digits += len(last_group[0].strip("+()"))
                matching_kinds = (
                    kind
                    for kind, (lengths, max_groups) in _NUMBER_SHAPES.items()
                    if n_digits in lengths and n_groups <= max_groups
                )
                spans += [
                    _make_span(kind, first_group.start(), last_group.end())
                    for kind in matching_kinds
                ]
    return spans


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return re.sub("[^0-9]", "", text)


def is_octet(digits: str) -> bool:
    """Return whether the digits form a valid IPv4 octet (at most 255)."""
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or 0) <= 255


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_card(digits: str) -> bool:
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _make_span(kind: str, start: int, end: int) -> Span:
    return Span(start, PII_KINDS.index(kind), end)
