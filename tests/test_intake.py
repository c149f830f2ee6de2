"""Tests for order file ingestion against a character-by-character reference parser. Corrupted files are synthetic."""

import random

import pytest

from tallyhouse.functions.text import MISSING_MARKERS
from tallyhouse.intake import queries
from tallyhouse.intake.loader import OrderFileLoader
from tallyhouse.schemas import ORDER_FILES, RAW_ORDERS
from tests.compare import assert_same_rows, run_sql
from tests.datasets import create_dataframe, write_tables
from tests.stops import stopped_before_commit_of

HEADER = ",".join(RAW_ORDERS.names)
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_records(text):
    """Parse CSV text into a list of values per record, or return None if a quote is unclosed."""
    records = []
    fields = [""]
    line = ""
    state = "start"
    for char in text.removeprefix(BOM) + "\n":
        line += char
        if char == '"' and state != "plain":
            fields[-1] += char if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif state == "quoted" or char not in ",\r\n":
            fields[-1] += char
            state = "quoted" if state == "quoted" else "plain"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        else:
            records += [fields] if line.strip(" \t\r\n") else []
            fields, line, state = [""], "", "start"
    return None if state == "quoted" else records


def classify_file(text):
    """Return the file's validation outcome, column count and parsed orders."""
    if text is None:
        return "missing", None, []
    records = read_records(text)
    if records is None or any(len(record) > len(records[0]) for record in records):
        return "malformed", None, []
    if len(records) < 2:
        return ["empty", "header_only"][len(records)], None, []
    header, *body = records
    if not set(RAW_ORDERS.names) <= set(header):
        return "bad_header", None, []
    orders = [
        [(record + [""] * len(header))[header.index(name)] for name in RAW_ORDERS.names]
        for record in body
    ]
    return (
        "ok",
        len(header),
        [
            [None if value in MISSING_MARKERS else value for value in order]
            for order in orders
        ],
    )


def build_expected_ledger(files):
    first_id_by_content = {}
    for file_id, _, text in sorted(files):
        outcome, _, orders = classify_file(text)
        rows_loaded = sum(order[:2] != [None, None] for order in orders)
        if outcome != "ok":
            yield file_id, "rejected", None, 0, 0
        elif first_id_by_content.setdefault(text, file_id) < file_id:
            yield file_id, "resent", first_id_by_content[text], 0, 0
        else:
            yield file_id, "loaded", None, rows_loaded, len(orders) - rows_loaded


def generate_corrupted_files():
    rng = random.Random(9)
    headers = ["", HEADER, f'{BOM}"status",{HEADER}', f" \t\r\n{HEADER},x"]
    headers += [f"{BOM}{BOM}{HEADER}", f"{BOM}\n{HEADER} "]
    tokens = [
        ",",
        ",",
        '"',
        '""',
        '"a,\n"',
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "NA",
        "é",
        "\f",
        "\x85",
        "\x00",
        BOM,
    ]
    texts = [
        rng.choice(headers)
        + rng.choice(["", "\n", "\r"])
        + "".join(rng.choices(tokens, k=rng.randint(0, 12)))
        for _ in range(4000)
    ]
    large_texts = [
        f'{HEADER}\n1,2,"' + 'a""\n' * 100_000 + suffix for suffix in ('"', "")
    ]
    large_texts += [HEADER + "\n" * 100_000 + "1,2\n" * 20_000 + " \n" * 100_000]
    return [
        (file_id, "orders.csv", text)
        for file_id, text in enumerate(
            [*texts, *large_texts, None, BOM, *texts[:50]], -5
        )
    ]


@pytest.fixture(scope="module", params=["corrupted", "sample"])
def delivered(request, sample_dir, tmp_path_factory):
    is_sample = request.param == "sample"
    folder = (
        sample_dir
        if is_sample
        else write_tables(
            tmp_path_factory.mktemp("files"), order_files=generate_corrupted_files()
        )
    )
    return folder, run_sql(folder, "FROM order_files")[1]


def test_file_audit_matches_reference(spark, delivered):
    folder, files = delivered
    classified_files = [
        (file_id, name, *classify_file(text)) for file_id, name, text in files
    ]
    expected = [
        (*file_info, len(orders) or None, num_columns)
        for *file_info, num_columns, orders in classified_files
    ]
    assert_same_rows(queries.csv_file_audit(spark, folder), expected)


def test_csv_scan_matches_reference(spark, delivered):
    folder, files = delivered
    expected = [
        (file_id, record_no, *order)
        for file_id, _, text in files
        for record_no, order in enumerate(classify_file(text)[2], 1)
    ]
    assert_same_rows(queries.csv_scan_checked(spark, folder), expected)


def test_load_ledger_matches_reference(spark, delivered):
    folder, files = delivered
    assert_same_rows(
        queries.incremental_file_load(spark, folder), build_expected_ledger(files)
    )


def test_files_are_loaded_exactly_once_across_failures_and_reruns(spark, tmp_path):
    texts = [
        f"{HEADER}\nO1\nO1\n,,Wok",
        None,
        f"{HEADER}\nO2",
        f"{HEADER}\nO1\nO1\n,,Wok",
    ]
    files = [(file_id, "orders.csv", text) for file_id, text in enumerate(texts)]
    folder = str(tmp_path / "loaded")
    OrderFileLoader(spark, folder).load(create_dataframe(spark, files[:2], ORDER_FILES))
    with stopped_before_commit_of("loaded"):
        OrderFileLoader(spark, folder).load(create_dataframe(spark, files, ORDER_FILES))
    loader = OrderFileLoader(spark, folder)
    assert loader.orders().count() == 2
    for _ in range(2):
        loader.load(create_dataframe(spark, files, ORDER_FILES))
    assert_same_rows(
        loader.ledger().drop("outcome", "digest"), build_expected_ledger(files)
    )
    assert_same_rows(
        loader.orders().select("file_id", "order_id"), [(0, "O1"), (0, "O1"), (2, "O2")]
    )
