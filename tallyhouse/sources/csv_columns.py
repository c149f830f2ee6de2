"""Vectorized CSV parsing with Arrow, which is several times faster on large inputs than per-record regex matching."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.csv_text import CLOSED_QUOTES, FIRST_RECORD

UNCLOSED_QUOTE = "A quoted field is never closed."
TOO_MANY_FIELDS = "A record has more fields than the header: "


def split_columns(
    splits: DataFrame, num_columns: int, column_indices: Sequence[int]
) -> DataFrame:
    """Parse and unquote the fields at ``column_indices`` as ``field_<index>``. Malformed splits yield a ``fault`` row.

    Each split has a ``text`` column of complete records and a ``has_header`` flag. The header must have at least two
    columns (``num_columns``), since whitespace-only lines are distinguished from records by their field count.
    """
    names = [f"field_{index}" for index in range(num_columns)]
    selected_names = [names[index] for index in column_indices]
    schema = pa.schema([(name, pa.string()) for name in [*selected_names, "fault"]])
    # Arrow can miss a delimiter that closely follows a NUL, so replace NULs with a placeholder while parsing.
    nul_placeholder = f"<{uuid.uuid4().hex}>"

    # Spark serializes nested functions by value, so executors do not need this package installed.
    def read_records(text: str) -> tuple[pa.Table, list[csv.InvalidRow]]:
        invalid_rows = []
        content = f"\n{text}\n".replace("\0", nul_placeholder).encode()

        def collect_invalid_row(row: csv.InvalidRow) -> str:
            if row.text.strip(" \t"):
                invalid_rows.append(row)
            return "skip"

        valid_rows = csv.read_csv(
            pa.BufferReader(content),
            csv.ReadOptions(
                column_names=names, use_threads=False, block_size=len(content)
            ),
            csv.ParseOptions(
                newlines_in_values=True, invalid_row_handler=collect_invalid_row
            ),
            csv.ConvertOptions(
                column_types=dict.fromkeys(selected_names, pa.string()),
                include_columns=selected_names,
            ),
        )
        return valid_rows, invalid_rows

    def parse_split(text: str, has_header: bool) -> pa.Table:
        if not re.fullmatch(CLOSED_QUOTES, text):
            return pa.Table.from_pylist([{"fault": UNCLOSED_QUOTE}], schema)
        header = re.match(FIRST_RECORD, text) if has_header else None
        records, invalid_rows = read_records(text[header.end() :] if header else text)
        if long_row := next(
            (row.text for row in invalid_rows if row.actual_columns > num_columns), None
        ):
            return pa.Table.from_pylist(
                [{"fault": TOO_MANY_FIELDS + long_row.replace(nul_placeholder, "\0")}],
                schema,
            )
        if invalid_rows:
            padded, _ = read_records(
                "\n".join(
                    row.text + "," * (num_columns - row.actual_columns)
                    for row in invalid_rows
                )
            )
            records = pa.concat_tables([records, padded])
        columns = records.columns
        if "\0" in text:
            columns = [
                pc.replace_substring(column, nul_placeholder, "\0")
                for column in columns
            ]
        return pa.table([*columns, pa.nulls(len(records), pa.string())], schema=schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, has_header in zip(
                batch["text"], batch["has_header"].to_pylist()
            ):
                yield from parse_split(
                    content.as_py().decode("utf-8-sig", errors="replace"), has_header
                ).to_batches()

    binary_splits = splits.select(col("text").cast("binary"), "has_header")
    return binary_splits.mapInArrow(
        parse_batches, ", ".join(f"{name} string" for name in schema.names)
    )
