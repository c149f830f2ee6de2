"""Tests for exporting tables as JSON Lines."""

import gzip
import json

from tallyhouse.plans.exports import export_json
from tests.compare import assert_same_rows


def test_compressed_export_is_valid_gzip_and_reduces_size(spark, tmp_path):
    orders_df = spark.range(5000, numPartitions=1).selectExpr(
        "string(id) AS order_id", "double(NULL) AS amount"
    )
    exported_df = export_json(
        spark, {"orders": orders_df}, str(tmp_path), compressed=True
    )
    (part,) = tmp_path.glob("orders/part-*")
    text = gzip.decompress(part.read_bytes()).decode()
    assert part.stat().st_size < len(text) / 4
    assert [*map(json.loads, text.splitlines())] == [
        {"order_id": str(key), "amount": None} for key in range(5000)
    ]
    assert_same_rows(
        exported_df,
        [("orders", str(key), line) for key, line in enumerate(text.splitlines())],
    )
