"""Tests for splitting a large table into CSV part files."""

from tallyhouse.schemas import TEXT, make_schema
from tallyhouse.sources.csv_files import SHARED_FILE_BYTES, read_csv, write_csv


def test_large_table_is_written_as_part_files_readable_without_staging(spark, tmp_path):
    df = spark.range(250_000, numPartitions=1).selectExpr(
        "string(id) AS a", "repeat('x', 70) AS b"
    )
    write_csv(df, str(tmp_path))
    sizes = [part.stat().st_size for part in tmp_path.glob("part-*")]
    assert max(sizes) < SHARED_FILE_BYTES < sum(sizes)
    loaded_df = read_csv(spark, str(tmp_path), make_schema(a=TEXT, b=TEXT))
    assert all(file.endswith(".csv") for file in loaded_df.inputFiles())
    assert tuple(loaded_df.selectExpr("count(b)", "sum(bigint(a))").first()) == (
        250_000,
        sum(range(250_000)),
    )
