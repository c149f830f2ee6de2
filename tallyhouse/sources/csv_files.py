"""Read and write CSV tables with a header, stored as a single file or a folder of files."""

from __future__ import annotations

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    lit,
    nullif,
    posexplode,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.csv_text import (
    parse_first_record,
    quotes_are_closed,
    split_fields,
    split_records,
    unquote,
)
from tallyhouse.operators.reshape import create_empty_df, union_all
from tallyhouse.sources.compression import GZIP_OPTIONS
from tallyhouse.sources.csv_columns import (
    TOO_MANY_FIELDS,
    UNCLOSED_QUOTE,
    split_columns,
)
from tallyhouse.sources.csv_pieces import read_file_splits, read_whole_files
from tallyhouse.sources.filesystem import (
    FileInfo,
    exists,
    list_files,
    read_head,
    write_marker,
)

# Files above this size, and compressed files, are split across tasks. The resulting rows are the same either way.
SHARED_FILE_BYTES = 16 * 1024**2

# Keeps output files of typical sales records below that size, so readers can skip record boundary detection.
RECORDS_PER_FILE = 150_000

# Quotes in a quoted field are escaped by doubling. No other character is special, including backslash and NUL.
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_INITIAL_READ_BYTES = 16 * 1024
_COMPRESSED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_SPARK_PART_FILE = re.compile(r"part-\d+-(?P<write_id>[0-9a-f-]{36})")
_SUCCESS_MARKER = "_SUCCESS"
_BLANK_BYTES = " \t\r\n\N{BYTE ORDER MARK}".encode()


class InputError(ValueError):
    """The input exists but cannot be used."""


class IncompleteInputError(InputError):
    """The input is still being written, or the write was interrupted."""


class EmptyInputError(InputError):
    """The input contains no records."""


class MissingColumnsError(InputError):
    """The input header is missing required columns."""


class _HeaderInfo(NamedTuple):
    names: tuple[str, ...]
    usual_line_end: str
    has_records: bool


def read_csv(
    spark: SparkSession, path: str, schema: StructType, allow_empty: bool = False
) -> DataFrame:
    """Read the columns in ``schema``, resolving them by name against each file's header (its first record).

    Records end at any mix of LF, CRLF or CR outside quotes; a byte order mark and blank lines are skipped. Only empty
    fields are read as null, and text is preserved exactly, including quoted line breaks. Short records are padded with
    nulls. An unclosed quote or a record with more fields than the header fails the job that reads it.

    Raises ``FileNotFoundError`` or an :class:`InputError`. ``allow_empty`` suppresses :class:`EmptyInputError`.
    """
    exports = _list_files_with_headers(spark, path)
    groups = defaultdict(list)
    for header, files in exports:
        if missing_columns := [
            name for name in schema.names if name not in header.names
        ]:
            raise MissingColumnsError(
                f"{files[0].path} lacks the columns {', '.join(missing_columns)}."
            )
        for file in files:
            should_split = file.size > SHARED_FILE_BYTES or file.name.lower().endswith(
                _COMPRESSED_EXTENSIONS
            )
            groups[
                header.names, header.usual_line_end if should_split else None
            ].append(file)

    dfs = [
        _read_files(spark, files, names, line_end, schema)
        for (names, line_end), files in groups.items()
    ]
    df = union_all(dfs) if dfs else create_empty_df(spark, schema)
    if (
        not allow_empty
        and not any(header.has_records for header, _ in exports)
        and df.isEmpty()
    ):
        raise EmptyInputError(
            f"{path} holds only a header." if dfs else f"{path} is empty."
        )
    return df


def column_names(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Return the column names from the widest header among the table's files."""
    return max(
        (header.names for header, _ in _list_files_with_headers(spark, path)),
        key=len,
        default=(),
    )


def write_csv(
    rows: DataFrame, path: str, mode: str = "overwrite", compressed: bool = False
) -> None:
    """Write a folder of CSV files with headers, ISO dates and nulls as empty fields, gzipped if ``compressed``."""
    rows.write.mode(mode).options(**(GZIP_OPTIONS if compressed else {})).option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).csv(
        path,
        header=True,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_QUOTE_OPTIONS,
    )
    if not exists(rows.sparkSession, f"{path}/{_SUCCESS_MARKER}"):
        write_marker(rows.sparkSession, f"{path}/{_SUCCESS_MARKER}")


def _list_files_with_headers(
    spark: SparkSession, path: str
) -> list[tuple[_HeaderInfo, list[FileInfo]]]:
    """List non-blank files with their headers. Part files from one Spark write share a header, which is read once."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist.")
    exports, has_part_files = defaultdict(list), False
    for file in list_files(spark, path):
        part_match = _SPARK_PART_FILE.match(file.name)
        has_part_files |= bool(part_match) and not path.endswith(file.name)
        exports[
            part_match["write_id"] if part_match and file.size else file.name
        ].append(file)
    if exists(spark, f"{path}/_temporary") or (
        has_part_files and not exists(spark, f"{path}/{_SUCCESS_MARKER}")
    ):
        raise IncompleteInputError(f"{path} has not been written completely.")
    with ThreadPoolExecutor() as pool:
        headers = pool.map(
            lambda files: _read_header(spark, files[0]), exports.values()
        )
        return [
            (header, files)
            for header, files in zip(headers, exports.values())
            if header
        ]


def _read_header(
    spark: SparkSession, file: FileInfo, size: int = _INITIAL_READ_BYTES
) -> _HeaderInfo | None:
    """Read a file's header, increasing the read size until the whole header fits."""
    head = read_head(spark, file.path, size)
    names, rest = parse_first_record(head.decode("utf-8-sig", errors="replace")) or (
        (),
        "",
    )
    if not rest and len(head) == size:
        return _read_header(spark, file, size * 8)
    line_end = "\r" if head.count(b"\r") > 2 * head.count(b"\n") else "\n"
    return (
        _HeaderInfo(tuple(names), line_end, bool(rest.strip(" \t\r\n")))
        if head.strip(_BLANK_BYTES)
        else None
    )


def _read_files(
    spark: SparkSession,
    files: list[FileInfo],
    names: tuple[str, ...],
    line_end: str | None,
    schema: StructType,
) -> DataFrame:
    """Read files that share a header. Small tables, such as reports, are parsed natively to avoid Python worker startup."""
    paths = [_escape_wildcards(file.path) for file in files]
    indices = [names.index(name) for name in schema.names]
    splits = (
        read_file_splits(spark, paths, line_end)
        if line_end
        else read_whole_files(spark, paths)
    )
    is_large = (
        line_end is not None or sum(file.size for file in files) > SHARED_FILE_BYTES
    )
    parse = _parse_vectorized if is_large and len(names) > 1 else _parse_native
    values = [nullif(col("values")[index], lit("")) for index in range(len(schema))]
    typed_columns = [
        value.try_cast(field.dataType).alias(field.name)
        for value, field in zip(values, schema)
    ]
    return parse(splits, len(names), indices).select(*typed_columns)


def _parse_vectorized(pieces: DataFrame, width: int, places: list[int]) -> DataFrame:
    selected_fields = array(*[f"field_{index}" for index in places])
    values = when(col("fault").isNull(), selected_fields).otherwise(
        raise_error(col("fault"))
    )
    return split_columns(pieces, width, places).select(
        _evaluate_once(values).alias("values")
    )


def _parse_native(pieces: DataFrame, width: int, places: list[int]) -> DataFrame:
    text = col("text")
    record = col("record")
    fields = col("fields")
    quotes_closed = ~text.contains('"') | quotes_are_closed(text)
    records = when(quotes_closed, split_records(text)).otherwise(
        raise_error(UNCLOSED_QUOTE)
    )
    width_error = raise_error(concat(lit(TOO_MANY_FIELDS), record))
    selected_fields = array(*[unquote(get(fields, index)) for index in places])
    return (
        pieces.select("has_header", posexplode(records).alias("place", "record"))
        .filter(col("place") >= col("has_header").cast("int"))
        .withColumn("fields", _evaluate_once(split_fields(record)))
        .select(
            _evaluate_once(
                when(F.size(fields) <= width, selected_fields).otherwise(width_error)
            ).alias("values")
        )
    )


def _evaluate_once(value: Column) -> Column:
    """Force ``value`` to be evaluated exactly once per row, regardless of downstream projections and filters."""
    return explode(array(value))


def _escape_wildcards(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
