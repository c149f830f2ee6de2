"""Tests for the cleaning rules against hand-computed results. All names and addresses are synthetic."""

from datetime import date

from tallyhouse.cleaning.customers import clean_customers
from tallyhouse.cleaning.medians import Medians, fill_amounts, compute_medians
from tallyhouse.cleaning.orders import clean_orders, typed_orders
from tallyhouse.quality.counters import profile_nulls
from tallyhouse.schemas import RAW_CUSTOMERS, RAW_ORDERS
from tests.compare import assert_same_rows, get_physical_plan
from tests.datasets import HARD_SPACE, create_dataframe


def create_orders_with_amounts(spark, amounts):
    return create_dataframe(
        spark,
        [("O", "C", product, amount, None, "cancel") for product, amount in amounts],
        RAW_ORDERS,
    )


def test_deduplication_keeps_entire_record_with_latest_signup(spark):
    records = [
        ("C1", "Old", "old@host.example", "North", "31/01/2023"),
        ("C1", f"\tNew{HARD_SPACE}", None, "  ", "02-01-2024"),
        ("C1", "Undated", "u@host.example", "South", "junk"),
        (" C1", " NA ", " First.Last@ ", "south", None),
    ]
    assert_same_rows(
        clean_customers(create_dataframe(spark, records, RAW_CUSTOMERS)),
        [
            ("C1", "New", None, "Unknown", date(2024, 2, 1), False),
            (" C1", "NA", "first.last@", "south", None, True),
        ],
    )


def test_deduplication_is_order_independent_for_ties_and_missing_ids(spark):
    records = [
        (None, None, None, "A", None),
        ("", "bo", None, "B", None),
        ("N/A", "Cy", " NAN", "C", None),
    ]
    for ordering in (records, records[::-1]):
        assert_same_rows(
            clean_customers(create_dataframe(spark, ordering, RAW_CUSTOMERS)),
            [(None, "Cy", None, "C", None, False)],
        )


def test_only_orders_missing_both_ids_are_dropped_and_excluded_from_medians(spark):
    orders = [
        ("O1", None, "4"),
        ("NA", "C1", None),
        ("NA", "C1", None),
        ("", "null", "1000"),
    ]
    raw_df = create_dataframe(
        spark,
        [
            (order_id, customer_id, "X", amount, None, None)
            for order_id, customer_id, amount in orders
        ],
        RAW_ORDERS,
    )
    assert_same_rows(
        clean_orders(raw_df).select("order_id", "amount"),
        [("O1", 4.0), (None, 4.0), (None, 4.0)],
    )


def test_overall_median_includes_imputed_amounts(spark, either_size):
    raw_df = create_orders_with_amounts(
        spark,
        [
            ("X", "10"),
            ("X", "20"),
            ("X", None),
            ("X", "oops"),
            ("Y", "100"),
            ("Z", None),
        ],
    )
    expected = [
        ("X", 10.0),
        ("X", 20.0),
        ("X", 15.0),
        ("X", 15.0),
        ("Y", 100.0),
        ("Z", 15.0),
    ]
    assert_same_rows(clean_orders(raw_df).select("product", "amount"), expected)


def test_order_with_null_product_retains_amount_only_with_keep_ungrouped(spark):
    orders_df = typed_orders(
        create_orders_with_amounts(spark, [("X", "10"), (None, "999")])
    )
    medians = compute_medians(orders_df)
    assert_same_rows(
        fill_amounts(orders_df, medians).select("amount"), [(10.0,), (10.0,)]
    )
    assert_same_rows(
        fill_amounts(orders_df, medians, keep_ungrouped=True).select("amount"),
        [(10.0,), (999.0,)],
    )


def test_saved_medians_impute_new_orders_without_shuffle(spark, tmp_path):
    compute_medians(
        typed_orders(
            create_orders_with_amounts(spark, [("X", "1"), ("X", "2"), ("Y", "7")])
        )
    ).save(str(tmp_path / "medians"))
    new_orders_df = create_orders_with_amounts(
        spark, [("X", None), ("X", "500"), ("New", None)]
    )
    imputed_df = clean_orders(
        new_orders_df, Medians.load(spark, str(tmp_path / "medians"))
    )
    assert_same_rows(
        imputed_df.select("product", "amount"), [("X", 1.5), ("X", 500.0), ("New", 2.0)]
    )
    assert "hashpartitioning" not in get_physical_plan(imputed_df)


def test_null_profile_reports_null_for_dropped_column(spark):
    raw_df = create_dataframe(
        spark, [("NA", "x"), ("y", None)], "kept string, dropped string"
    )
    assert_same_rows(
        profile_nulls(raw_df, raw_df.select("kept")),
        [("kept", 1, 0), ("dropped", 1, None)],
    )
