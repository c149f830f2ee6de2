"""Tests for CSV input validation, column resolution by name and lossless round trips. Malformed files are synthetic."""

import csv
import gzip
import random
import re
import uuid
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse.schemas import DAY, FLAG, NUMBER, TEXT, make_schema
from tallyhouse.session import defaults
from tallyhouse.sources import csv_files
from tallyhouse.sources.csv_files import (
    EmptyInputError,
    MissingColumnsError,
    read_csv,
    write_csv,
)
from tests.compare import assert_same_rows, get_physical_plan
from tests.datasets import create_dataframe

PAIR_SCHEMA = make_schema(a=TEXT, b=TEXT)
EDGE_CASE_TOKENS = [
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "#",
    "'",
    "é",
    "🛒",
    "x",
    "NA",
    "\0",
    "\N{BYTE ORDER MARK}",
]


def generate_edge_case_rows(count):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(EDGE_CASE_TOKENS, k=rng.randint(0, 5))) or None
        for _ in range(2 * count)
    ]
    return [*zip(texts[::2], texts[1::2]), ('a "long", text\n' * 2000, None)]


def test_round_trip_preserves_special_characters(spark, tmp_path):
    rows = generate_edge_case_rows(3000)
    write_csv(create_dataframe(spark, rows, PAIR_SCHEMA), str(tmp_path / "t"))
    assert_same_rows(read_csv(spark, str(tmp_path / "t"), PAIR_SCHEMA), rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_special_characters_from_stdlib_csv_writer(spark, tmp_path, line_end):
    rows = generate_edge_case_rows(3000)
    with open(tmp_path / "t.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_ALL).writerows(
            [PAIR_SCHEMA.names, *rows]
        )
    assert_same_rows(read_csv(spark, str(tmp_path / "t.csv"), PAIR_SCHEMA), rows)


def test_round_trip_preserves_types(spark, tmp_path):
    schema = make_schema(amount=NUMBER, day=DAY, flag=FLAG)
    rows = [
        (0.1 + 0.2, date(1, 1, 1), True),
        (-1e300, date(9999, 12, 31), False),
        (None, None, None),
    ]
    write_csv(create_dataframe(spark, rows, schema), str(tmp_path / "t"))
    assert set(read_csv(spark, str(tmp_path / "t"), schema).collect()) == set(rows)


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two [copy].csv").write_bytes(b'extra,"b",a\r\nx,4,3\r\n')
    (tmp_path / "three.csv.gz").write_bytes(gzip.compress(b"\nb,a\n6,5"))
    (tmp_path / "nothing.csv").write_text("")
    assert_same_rows(
        read_csv(spark, str(tmp_path), PAIR_SCHEMA),
        [("1", "2"), ("3", "4"), ("5", "6")],
    )


def test_short_records_are_padded_and_blank_lines_skipped(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b,c\n1\n\n  \n,2\n")
    assert_same_rows(
        read_csv(spark, str(tmp_path), PAIR_SCHEMA), [("1", None), (None, "2")]
    )


def test_long_quoted_field_in_short_record_is_not_parsed_as_extra_fields(
    spark, tmp_path
):
    note = "comma, break\n" * 1000
    (tmp_path / "t.csv").write_text(f'a,b\n\n\n"{note}"\n1,2\n')
    assert_same_rows(
        read_csv(spark, str(tmp_path), PAIR_SCHEMA), [(note, None), ("1", "2")]
    )


def test_record_with_extra_fields_fails(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b\n1,2\n1,204,50\n")
    with pytest.raises(SparkRuntimeException, match="more fields than the header"):
        read_csv(spark, str(tmp_path), PAIR_SCHEMA).select("a").collect()


@pytest.mark.parametrize(
    ("content", "error", "message"),
    [
        (None, FileNotFoundError, "does not exist"),
        ("", EmptyInputError, "is empty"),
        (" \n\n", EmptyInputError, "is empty"),
        ("a,b\n", EmptyInputError, "only a header"),
        (" \na,b", EmptyInputError, "only a header"),
        ("a,B\n1,2\n", MissingColumnsError, "lacks the columns b"),
    ],
)
def test_invalid_inputs_raise_specific_errors(spark, tmp_path, content, error, message):
    if content is not None:
        (tmp_path / "t.csv").write_text(content)
    with pytest.raises(error, match=message):
        read_csv(spark, str(tmp_path / "t.csv"), PAIR_SCHEMA)


@pytest.fixture(params=["whole", "shared"])
def either_reader(request, spark, monkeypatch):
    """Read files either whole or in splits and batches so small that many start inside quoted fields."""
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    if request.param == "shared":
        monkeypatch.setattr(csv_files, "SHARED_FILE_BYTES", 0)
    with defaults(spark, small_split_conf if request.param == "shared" else {}):
        yield request.param


def test_irregular_file_yields_same_rows_for_whole_and_split_reads(
    spark, tmp_path, either_reader
):
    rng = random.Random(9)
    rows = [*generate_edge_case_rows(400), *[("two\nlines", "1")] * 30]
    text = "\N{BYTE ORDER MARK}" + "\n  \r\n" * 5 + "a,b"
    for row in rows:
        fields = ['"' + (value or "").replace('"', '""') + '"' for value in row]
        text += rng.choice(["\n", "\r\n", "\r", "\n \n"]) + ",".join(fields)
    text += '\n"Bob" Smith,5" nail' * 4 + "\n\N{BYTE ORDER MARK}x,2024-01-15\r" * 4
    (tmp_path / "t.csv").write_bytes(text.encode())
    loaded_df = read_csv(spark, str(tmp_path / "t.csv"), PAIR_SCHEMA)
    assert (loaded_df.rdd.getNumPartitions() > 1) == (either_reader == "shared")
    assert_same_rows(
        loaded_df,
        rows + [("Bob Smith", '5" nail'), ("\N{BYTE ORDER MARK}x", "2024-01-15")] * 4,
    )


def test_unclosed_quote_fails(spark, tmp_path, either_reader):
    (tmp_path / "t.csv").write_bytes(b'a,b\r1,2\r3,"4' + b"\r5,6" * 10)
    with pytest.raises(SparkRuntimeException, match="never closed"):
        read_csv(spark, str(tmp_path), PAIR_SCHEMA).collect()


def test_reads_very_long_header(spark, tmp_path):
    (tmp_path / "t.csv").write_text('"' + "long,\n" * 30_000 + '",b,a\nx,2,1')
    assert_same_rows(read_csv(spark, str(tmp_path), PAIR_SCHEMA), [("1", "2")])


def test_part_files_without_success_marker_are_rejected_as_incomplete(spark, tmp_path):
    (tmp_path / f"part-00000-{uuid.uuid4()}-c000.csv").write_text("a,b\n1,2\n")
    with pytest.raises(csv_files.IncompleteInputError):
        read_csv(spark, str(tmp_path), PAIR_SCHEMA)


@pytest.mark.parametrize("seed", range(3))
def test_bulk_parsing_of_large_table_matches_default_parser(
    spark, tmp_path, monkeypatch, seed
):
    rng = random.Random(seed)

    def generate_field():
        text = "".join(
            rng.choices(
                [*EDGE_CASE_TOKENS, "a longer stretch of plain text" * seed],
                k=rng.randint(0, 5),
            )
        )
        unquoted = re.sub(r'^[",\r\n]+|[,\r\n]', "", text)
        return rng.choice(
            [unquoted, '"' + text.replace('"', '""') + '"' + rng.choice(["", unquoted])]
        )

    for name, header in [
        ("one.csv", '\N{BYTE ORDER MARK}"b",c,a\n'),
        ("two.csv", " \r\n\nb,c,a\r"),
    ]:
        records = [
            ",".join(generate_field() for _ in range(rng.randint(0, 3)))
            for _ in range(3000)
        ]
        text = header + "".join(
            record + rng.choice(["\n", "\r\n", "\r"]) for record in records
        )
        (tmp_path / name).write_bytes(text.encode() + b"not UTF-8,,\xe9t\xe9")
    expected = read_csv(spark, str(tmp_path), PAIR_SCHEMA).collect()
    monkeypatch.setattr(
        csv_files,
        "SHARED_FILE_BYTES",
        max(file.stat().st_size for file in tmp_path.iterdir()),
    )
    bulk_df = read_csv(spark, str(tmp_path), PAIR_SCHEMA)
    assert "regexp_extract" not in get_physical_plan(bulk_df)
    assert_same_rows(bulk_df, expected)


def test_record_with_extra_fields_fails_even_when_filtered_out(
    spark, tmp_path, either_reader
):
    (tmp_path / "t.csv").write_text("a,b\n1,2\n3\n1,204,50\n")
    with pytest.raises(
        SparkRuntimeException, match="more fields than the header: 1,204,50"
    ):
        read_csv(spark, str(tmp_path), PAIR_SCHEMA).filter("a = '3'").count()
