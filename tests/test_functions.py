"""Unit tests for the column expressions. All names, addresses and malformed values are synthetic."""

import math
import random
import re
from datetime import date

import regex
from pyspark.sql.functions import col

from tallyhouse.functions.amounts import parse_amount
from tallyhouse.functions.dates import parse_date, year_month
from tallyhouse.functions.emails import email_domain, is_valid_email
from tallyhouse.functions.names import name_words, strip_name_annotations
from tallyhouse.functions.status import parse_status
from tallyhouse.functions.text import WHITE_SPACE, is_missing, strip
from tests.compare import collect_rows
from tests.datasets import HARD_SPACE, WIDE_SPACE, create_dataframe


def assert_maps(spark, function, expected):
    input_df = create_dataframe(spark, [(text,) for text in expected], "text string")
    assert (
        dict(
            collect_rows(input_df.select("text", function(col("text")).alias("result")))
        )
        == expected
    )


def test_parse_date_supports_three_formats(spark):
    expected = {
        **dict.fromkeys(
            ["2024-01-15", "15/01/2024", "01-15-2024", "2024-1-15", "15/1/2024"],
            date(2024, 1, 15),
        ),
        "03/04/2024": date(2024, 4, 3),
        "03-04-2024": date(2024, 3, 4),
        "29/2/2024": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "invalid-date",
                None,
                "",
                "29/2/2023",
                "25-12-2022",
                "1/2/24",
                "0000-01-01",
                "2024-01",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-01-15\n",
                " 2024-01-15",
                "2024-01-15T10:00",
                "+2024-01-15",
                "２０２４-01-15",
            ]
        ),
    }
    assert_maps(spark, parse_date, expected)


def test_parse_date_matches_python_reference(spark):
    def parse_in_python(text):
        year = "(?P<year>[0-9]{4})"
        month = "(?P<month>[0-9]{1,2})"
        day = "(?P<day>[0-9]{1,2})"
        for pattern in (
            f"{year}-{month}-{day}",
            f"{day}/{month}/{year}",
            f"{month}-{day}-{year}",
        ):
            if match := re.fullmatch(pattern, text):
                try:
                    return date(
                        **{
                            name: int(value)
                            for name, value in match.groupdict().items()
                        }
                    )
                except ValueError:
                    return None
        return None

    numbers = [
        "",
        "0",
        "2",
        "02",
        "10",
        "13",
        "29",
        "31",
        "002",
        "0000",
        "0001",
        "1582",
        "1900",
        "2000",
        "20000",
    ]
    separators = ["--", "//", "-/", ".."]
    texts = [
        f"{a}{s}{b}{t}{c}"
        for a in numbers
        for b in numbers
        for c in numbers
        for s, t in separators
    ]
    assert_maps(spark, parse_date, {text: parse_in_python(text) for text in texts})


def test_year_month_is_zero_padded(spark):
    assert_maps(
        spark,
        lambda text: year_month(parse_date(text)),
        {"5/3/0987": "0987-03", "junk": None},
    )


def test_parse_amount_matches_python_reference(spark):
    def parse_in_python(text):
        is_number = re.fullmatch(
            r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII
        )
        return float(text) if is_number and math.isfinite(float(text)) else None

    rng = random.Random(3)
    texts = [
        "".join(rng.choices("0019..eE+- \t\v,dfx", k=rng.randint(0, 6)))
        for _ in range(5000)
    ]
    texts += [
        "1e3",
        "5.",
        ".5",
        "1,000",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "0x1p3",
        "１２",
        f"5{HARD_SPACE}",
        "\x015",
    ]
    assert_maps(spark, parse_amount, {text: parse_in_python(text) for text in texts})


def test_parse_status_normalizes_synonyms(spark):
    expected = {
        **dict.fromkeys(
            ["completed", "Complete", "DONE", f"{WIDE_SPACE}done\t"], "completed"
        ),
        **dict.fromkeys(["pending", "PENDING", "In Progress", "waiting"], "pending"),
        **dict.fromkeys(["cancelled", "Canceled", "cancel"], "cancelled"),
        **dict.fromkeys(["REFUNDED", "refund", "money back"], "refunded"),
        **dict.fromkeys([None, "", "NaN", "gibberish", "in  progress", "done."]),
    }
    assert_maps(spark, parse_status, expected)


def test_parse_status_with_custom_synonyms(spark):
    assert_maps(
        spark,
        lambda text: parse_status(text, {"completed": ["paid"]}),
        {" Paid": "completed", "done": None},
    )


def test_valid_email_requires_at_sign_and_dot(spark):
    invalid = ["userexample.com", "user@examplecom", None, "", "   "]
    assert_maps(
        spark,
        is_valid_email,
        {
            "user@example.com": True,
            "first.last@": True,
            **dict.fromkeys(invalid, False),
        },
    )


def test_email_domains(spark):
    assert_maps(
        spark,
        email_domain,
        {"a@b@c.example": "c.example", "a.b@": None, "a.b": None, None: None},
    )


def test_missing_markers_require_exact_match(spark):
    missing, present = [None, "", "NA", "#N/A N/A", "-1.#QNAN"], [
        " ",
        "NONE",
        " NA",
        "na",
        "#N/A N/A ",
    ]
    assert_maps(
        spark,
        is_missing,
        {**dict.fromkeys(missing, True), **dict.fromkeys(present, False)},
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    assert WHITE_SPACE == "".join(
        regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x10000))))
    )
    non_whitespace = "\N{ZERO WIDTH SPACE}a"
    assert_maps(
        spark,
        strip,
        {
            f"{WHITE_SPACE}a \tb{WHITE_SPACE}": "a \tb",
            WHITE_SPACE: "",
            non_whitespace: non_whitespace,
        },
    )


def test_name_variants_normalize_to_same_tokens(spark):
    variants = [
        "Irène Borisova",
        "IRE\N{COMBINING GRAVE ACCENT}NE  Borisova 🛒",
        "Ирене Борисова",
    ]
    variants += [
        'Dr. Irene "Rina" Borisova',
        "Irene Borisova\nc/o reception",
        "Irene Borisova \\ accounts",
    ]
    assert_maps(
        spark,
        lambda name: name_words(strip_name_annotations(name)),
        dict.fromkeys(variants, ["irene", "borisova"]),
    )
    assert_maps(spark, name_words, {"Anna\nSmith": ["anna", "smith"]})
