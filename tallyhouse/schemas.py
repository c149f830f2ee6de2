"""Schemas for the raw inputs, the cleaned tables and the four standard reports."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = DoubleType()
COUNT = LongType()
FLAG = BooleanType()
DAY, MOMENT = DateType(), TimestampNTZType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema with the given columns in order, all nullable."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def _make_change_feed_schema(record_schema: StructType) -> StructType:
    return StructType(
        make_schema(update_id=COUNT, changed_at=MOMENT, received_at=MOMENT).fields
        + record_schema.fields
    )


RAW_CUSTOMERS = make_schema(
    customer_id=TEXT, name=TEXT, email=TEXT, region=TEXT, signup_date=TEXT
)
RAW_ORDERS = make_schema(
    order_id=TEXT,
    customer_id=TEXT,
    product=TEXT,
    amount=TEXT,
    order_date=TEXT,
    status=TEXT,
)
PRODUCTS = make_schema(
    product_id=TEXT, product_name=TEXT, category=TEXT, unit_price=NUMBER
)
CUSTOMER_UPDATES = _make_change_feed_schema(RAW_CUSTOMERS)
ORDER_UPDATES = _make_change_feed_schema(RAW_ORDERS)
ORDER_FILES = make_schema(file_id=COUNT, file_name=TEXT, csv_text=TEXT)
REPORT_REQUESTS = make_schema(
    request_id=COUNT,
    report_name=TEXT,
    start_month=TEXT,
    end_month=TEXT,
    search_term=TEXT,
)

CLEAN_CUSTOMERS = make_schema(
    customer_id=TEXT,
    name=TEXT,
    email=TEXT,
    region=TEXT,
    signup_date=DAY,
    is_valid_email=FLAG,
)
CLEAN_ORDERS = make_schema(
    order_id=TEXT,
    customer_id=TEXT,
    product=TEXT,
    amount=NUMBER,
    order_date=DAY,
    status=TEXT,
    order_year_month=TEXT,
)
CLEAN_ORDER_UPDATES = _make_change_feed_schema(CLEAN_ORDERS)

REPORTS = {
    "monthly_revenue": make_schema(order_year_month=TEXT, total_revenue=NUMBER),
    "top_customers": make_schema(
        customer_id=TEXT, name=TEXT, region=TEXT, total_spend=NUMBER, churned=FLAG
    ),
    "category_performance": make_schema(
        category=TEXT, total_revenue=NUMBER, avg_order_value=NUMBER, num_orders=COUNT
    ),
    "regional_analysis": make_schema(
        region=TEXT,
        num_customers=COUNT,
        num_orders=COUNT,
        total_revenue=NUMBER,
        avg_revenue_per_customer=NUMBER,
    ),
}
