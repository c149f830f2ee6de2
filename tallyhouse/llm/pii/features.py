"""Feature extraction for the PII classifier: encodes a candidate span's format and context as small integers."""

from __future__ import annotations

import ipaddress
import re

from tallyhouse.llm.pii.boosting import LEVELS
from tallyhouse.llm.pii.candidates import PII_KINDS, Span, is_octet, passes_luhn

CONTEXT_CHARS = 40

# Context keywords for each PII kind, in English, French, German and Spanish.
CONTEXT_KEYWORDS = {
    "email": "contact correo courriel email kontakt mail reach write".split(),
    "ip": "address client host ip ipv6 login server servidor serveur".split(),
    "card": "amex card carte credit karte kreditkarte mastercard tarjeta visa".split(),
    "phone": "appelez call cell fax handy llame mobile móvil phone tel telefon telephone teléfono tél".split(),
    "ssn": "security social ssn taxpayer".split(),
    "iban": "account bank compte cuenta iban konto transfer".split(),
}
# Keywords that suggest a number is not PII.
NON_PII_KEYWORDS = (
    "amount build code commit date doi ean id invoice isbn item order pages part price ref serial sku ticket time "
    "timestamp total tracking version"
).split()
# Common top-level domains in email addresses.
TOP_LEVEL_DOMAINS = "co com de edu es eu fr gov info io net org uk".split()

_KIND_BY_KEYWORD = {
    word: kind for kind, words in CONTEXT_KEYWORDS.items() for word in words
} | dict.fromkeys(NON_PII_KEYWORDS, "other")
_WORD = re.compile(r"[^\W_]+")
_NUMBER = re.compile("[0-9]+")
_YEAR = re.compile("(?:19|20)[0-9][0-9]")
_NUMBER_CONTINUATION = re.compile(r"[ ().,:/–-]{0,3}[0-9]")


def features(line: str, span: Span) -> list[int]:
    """Return the feature vector for a span of ``line``, with each value clipped to below :data:`LEVELS`."""
    kind = PII_KINDS[span.kind]
    text = line[span.start : span.end]
    before = line[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = line[span.end : span.end + CONTEXT_CHARS]
    values = [
        span.kind,
        *_extract_format_features(kind, text),
        *_extract_boundary_features(before[::-1]),
        *_extract_boundary_features(after),
        *_extract_keyword_features(kind, before, after),
    ]
    return [min(int(value), LEVELS - 1) for value in values]


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces. A valid IBAN gives 1."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _extract_format_features(kind: str, text: str) -> list[int]:
    digit_groups = _NUMBER.findall(text)
    group_lengths = [len(group) for group in digit_groups] or [0]
    return [
        len(text),
        sum(group_lengths),
        len(digit_groups),
        *(group_lengths + [0, 0])[:3],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        int(digit_groups[0][0]) if digit_groups else 10,
        *map(text.count, " -./:(+@["),
        text.lower().count("dot"),
        any(map(_YEAR.fullmatch, digit_groups)),
        _is_well_formed(kind, text, digit_groups),
    ]


def _is_well_formed(kind: str, text: str, digit_groups: list[str]) -> bool:
    digits = "".join(digit_groups)
    match kind:
        case "email":
            return re.split(r"\W+", text.lower())[-1] in TOP_LEVEL_DOMAINS
        case "ip":
            return _is_ipv6(text) if ":" in text else all(map(is_octet, digit_groups))
        case "card":
            return passes_luhn(digits)
        case "ssn":
            return "000" < digits[:3] < "900" and digits[3:5] != "00"
        case "iban":
            return iban_remainder(text.replace(" ", "")) == 1
    return len(digits) >= 9


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


def _extract_boundary_features(context: str) -> list[int]:
    """Flag whether the span touches a word, touches a currency or quantity symbol, or is part of a longer number.

    ``context`` is read outward from the span, so the left context must be reversed.
    """
    return [
        context[:1].isalnum(),
        context[:1] in tuple("$€£%#"),
        bool(_NUMBER_CONTINUATION.match(context)),
    ]


def _extract_keyword_features(kind: str, before: str, after: str) -> list[int]:
    """Return keyword proximity features.

    These are the distances in words to the nearest preceding keyword for this kind and for any other kind, and
    whether a keyword for this kind appears in the next two words.
    """
    preceding_kinds = [
        _KIND_BY_KEYWORD.get(word) for word in reversed(_WORD.findall(before.lower()))
    ]
    return [
        next(
            (
                distance
                for distance, word_kind in enumerate(preceding_kinds)
                if word_kind == kind
            ),
            LEVELS,
        ),
        next(
            (
                distance
                for distance, word_kind in enumerate(preceding_kinds)
                if word_kind not in (None, kind)
            ),
            LEVELS,
        ),
        kind in map(_KIND_BY_KEYWORD.get, _WORD.findall(after.lower())[:2]),
    ]
