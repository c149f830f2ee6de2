"""Synthetic training data for the default classifier: labelled sentences with random PII or hard negatives."""

from __future__ import annotations

import re
from collections.abc import Iterator
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits

from tallyhouse.llm.pii.candidates import PII_KINDS, Span, extract_digits, passes_luhn
from tallyhouse.llm.pii.features import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    TOP_LEVEL_DOMAINS,
    iban_remainder,
)

# Template placeholders: # is a digit, N a digit from 2 to 9, X a hexadecimal digit, L an uppercase letter, W a word,
# T a top-level domain, B a number up to 255 and Y a year.
UNAMBIGUOUS_TEMPLATES = {
    "email": "W [at] W [dot] T|W(at)W.T|W.W[at]W[.]T|W at W dot T|W dot W at W dot T|W @ W.T|W.Wé@W.T|W {at} W.W.T",
    "ip": "2XXX:XXX:XXXX:XXXX:XXX:XXXX:XX:XXXX|2XXX:XXX::XXXX:XXX|2XXX:XXXX:XXXX::X|"
    "fe80::XXXX:XX:XXXX:XXXX|B[.]B[.]B[.]B",
    "card": "4###.####.####.####|5### - #### - #### - ####|4### #### #### ####|5###-####-####-####|37## ###### #####",
    "phone": "(N##) N##-####|N##-N##-####|N##.N##.####|1-N##-N##-####|0N ## ## ## ##|0N.##.##.##.##|0N# #### ####|"
    "0N## / #######|(0N##) ######|+N# (0)N## ######|+1 (N##) N##-####|00N# N## ### ####",
    "ssn": "4##-N#-####|1##-N#-####|5##-N#-####",
    "iban": "LL## #### #### #### #### ##|LL## LLLL #### #### #### ##|LL####################|LL## #### #### ####",
}
# These formats count as PII only when preceded by a context keyword.
AMBIGUOUS_TEMPLATES = {
    "email": "W at W.T|W.W at W.T",
    "card": "4###############|5###############",
    "phone": "N##N######|N## N## ####|N##-####|0N#########|N## ### ###|N## ## ## ##|0N# #######",
    "ssn": "4##N#####|2## N# ####",
}
NON_PII_TEMPLATES = (
    "Y-0N-1#|1#.0N.Y|0N/2#/Y|Y-0N-2# 1#:2#:3#|1#:3#:0#|Y-Y|Y – Y|Y Y Y|"
    "#.#.##|##.#.#####.####|N##.N##.N##.N##|1#########|"
    "1############|$N######|N ### ###|N.###.###|N#.###.###.###|N.#######|N#.###### N.######|978-#-###-#####-#|"
    "978##########|#-###-#####-#|#####-####|LL-######-##|## ## ### # ## ###|# # # # # # # # #|### ### ### ### ### ###|"
    "#### #### #### #### #### ####|XXXXXXXX-XXXX-XXXX-XXXX-XXXXXXXXXXXX|XXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXX|"
    "W=XXXXXXXXXXXXXXXXXX|#########XXXXW|WXX##########|LL##LLLL########|LLLL##LL#######LLL|10.####/#######|W at W|"
    "W at W.W|W at #.##|W @W|W@#.#.#|W @ #.##|W@W|a::b|::|XX:XX:XX|####-####|########|################"
)

_PLACEHOLDER_CHOICES = {
    "#": digits,
    "N": digits[2:],
    "X": digits + "abcdef",
    "L": ascii_uppercase,
    "T": TOP_LEVEL_DOMAINS,
    "B": range(256),
    "Y": range(1900, 2040),
}


def generate_labelled_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield synthetic sentences with their PII spans. About half are negative examples with no spans."""
    rng = Random(seed)
    for _ in range(count):
        kind, value, keyword = (
            _sample_pii(rng) if rng.random() < 0.5 else _sample_non_pii(rng)
        )
        separator = rng.choice(
            [
                " ",
                " ",
                " ",
                ": ",
                " is ",
                " (",
                ' "',
                "=",
                f" {_fill_template('#.', rng)} ",
            ]
        )
        prefix = (f"{_words(rng)} {keyword}".rstrip() + separator).lstrip()
        suffix = rng.choice(
            ["", " ", " ", ". ", ", ", ") ", '" ', f" {_fill_template('1#/N#', rng)} "]
        )
        spans = (
            [Span(len(prefix), PII_KINDS.index(kind), len(prefix) + len(value))]
            if kind
            else []
        )
        yield prefix + value + suffix + (_words(rng) if suffix else ""), spans


def _sample_pii(rng: Random) -> tuple[str, str, str]:
    is_unambiguous = rng.random() < 0.7
    kind, template = _sample_template(
        UNAMBIGUOUS_TEMPLATES if is_unambiguous else AMBIGUOUS_TEMPLATES, rng
    )
    keyword = (
        rng.choice(CONTEXT_KEYWORDS[kind])
        if not is_unambiguous or rng.random() < 0.5
        else ""
    )
    value = _fill_template(template, rng)
    if kind == "iban":
        compact = value.replace(" ", "")
        value = f"{value[:2]}{98 - iban_remainder(compact[:2] + '00' + compact[4:]):02}{value[4:]}"
    elif kind == "card" and (not keyword or rng.random() < 0.7):
        value = next(
            value[:-1] + digit
            for digit in digits
            if passes_luhn(extract_digits(value[:-1] + digit))
        )
    return kind, value, keyword


def _sample_non_pii(rng: Random) -> tuple[None, str, str]:
    draw = rng.random()
    keyword = rng.choice(["", rng.choice(NON_PII_KEYWORDS)])
    if draw < 0.25:
        return (
            None,
            _fill_template(_sample_template(AMBIGUOUS_TEMPLATES, rng)[1], rng),
            keyword,
        )
    if draw < 0.35:
        keyword = rng.choice(CONTEXT_KEYWORDS[rng.choice(PII_KINDS)])
    return None, _fill_template(rng.choice(NON_PII_TEMPLATES.split("|")), rng), keyword


def _sample_template(templates: dict[str, str], rng: Random) -> tuple[str, str]:
    return rng.choice(
        [
            (kind, template)
            for kind, variants in templates.items()
            for template in variants.split("|")
        ]
    )


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        if placeholder[0] == "W":
            return "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
        return str(rng.choice(_PLACEHOLDER_CHOICES[placeholder[0]]))

    return re.sub("[#NXLWTBY]", fill_placeholder, template)


def _words(rng: Random) -> str:
    return _fill_template(" ".join("W" * rng.randint(0, 6)), rng)
