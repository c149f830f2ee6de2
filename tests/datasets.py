"""Small sales datasets for tests. All people, addresses and corrupted values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import schemas

TABLE_SCHEMAS = {
    "orders_raw": schemas.RAW_ORDERS,
    "customers_raw": schemas.RAW_CUSTOMERS,
    "products": schemas.PRODUCTS,
    "order_updates": schemas.ORDER_UPDATES,
    "customer_updates": schemas.CUSTOMER_UPDATES,
    "order_files": schemas.ORDER_FILES,
    "report_requests": schemas.REPORT_REQUESTS,
    "web_orders": schemas.RAW_ORDERS,
}

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
HARD_SPACE = "\N{NO-BREAK SPACE}"
MISSING_VALUES = [None, "", "NA", "nan", "#N/A N/A", "-1.#QNAN"]
FEED_START = datetime(2026, 3, 1)


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every table as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def create_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers for each action."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def _to_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_dirty_skewed_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate varied dirty data with many ties, skewed toward one customer, product, email, order ID and row."""
    rng = random.Random(seed)
    customer_ids = [f"C{i:02}" for i in range(60)] + [
        " C01",
        "c01",
        "C\n9",
        "🛒",
        "ｚ",
        "#7",
    ]
    names = [
        "Ann Lee",
        "ANN LEE",
        "Zoë Ray",
        "Zoe\N{COMBINING DIAERESIS} Ray",
        'Bo "Jr", \\ Ltd\r\nc/o',
    ]
    names += ["Иван", " NA ", "100%"]
    product_names = [
        "Wok",
        'Pan, 12"',
        "Mug",
        "Tent",
        "Rope",
        "Lamp ",
        "Señor\nHat",
        "🛒 Cart",
        "x" * 3000,
    ]

    def sample_value(
        common_values: Sequence, edge_cases: Sequence = (), hot_value: object = None
    ) -> object:
        draw = rng.random()
        if hot_value is not None and draw < 1 / 3:
            return hot_value
        return rng.choice(
            [*MISSING_VALUES, *edge_cases] if draw > 0.88 else common_values
        )

    def make_date_string(start_date: date, num_days: int) -> str:
        day = start_date + timedelta(rng.randrange(0, num_days, 3))
        valid_dates = [
            day.isoformat(),
            f"{day.day}/{day.month}/{day.year}",
            f"{day:%m-%d-%Y}",
        ]
        invalid_dates = [
            f"{day}\n",
            f" {day}",
            f"{day} 10:00",
            "31/02/2024",
            "25-12-2023",
            "0000-01-01",
            "1/2/24",
        ]
        return sample_value(valid_dates, invalid_dates)

    def make_customer() -> tuple:
        emails = [f"user{i}@host{i % 3}.example" for i in range(150)]
        edge_case_emails = [
            " NAN ",
            " ",
            "first.last@",
            "a@b",
            "a@b@c.d",
            " USER1@HOST1.EXAMPLE",
        ]
        edge_case_regions = [
            "north",
            f"North{HARD_SPACE}",
            " nan ",
            " NA ",
            "Unknown",
            "  ",
            'a,"b"\n\\c',
        ]
        return (
            sample_value(customer_ids[5:], hot_value="C07"),
            sample_value(names, [" ", f"{WIDE_SPACE}Ann Lee\t", "y" * 3000]),
            sample_value(emails, edge_case_emails, hot_value="till@shop.example"),
            sample_value(["North", "South", "Île"], edge_case_regions),
            make_date_string(date(2023, 11, 1), 90),
        )

    def make_order() -> tuple:
        amounts = ["10", "10.00", "20.5", "0.25", "-7.25", "0", "35.125"]
        edge_case_amounts = [" 5.\t", "\v.5", "1e3", "25E-2", "+8"]
        edge_case_amounts += [
            "1,000",
            "1d",
            "0x1p3",
            "inf",
            "1e999",
            "-0",
            f"5{HARD_SPACE}",
        ]
        statuses = [
            "completed",
            "DONE",
            f"{WIDE_SPACE}Complete ",
            "done",
            "Waiting",
            "canceled",
            "Money Back",
        ]
        product = sample_value(
            product_names,
            ["wok", " Wok", "Wook", "Unpriced", "Delisted"],
            hot_value="Wok",
        )
        return (
            sample_value([f"O{i}" for i in range(500)], [" O1", "o1"], hot_value="O7"),
            sample_value(customer_ids, hot_value="C07"),
            product,
            None if product == "Unpriced" else sample_value(amounts, edge_case_amounts),
            make_date_string(date(2023, 12, 1), 800),
            sample_value(statuses, ["in  progress"]),
        )

    def make_change_feed(records: list[tuple]) -> list[tuple]:
        delays = [
            timedelta(seconds=seconds)
            for seconds in (1.5, -0.5, 48 * 3600, 48 * 3600 + 1e-6)
        ]
        updates = []
        for update_id, record in zip(
            rng.sample(range(-50, 5000), len(records)), records
        ):
            changed_at = FEED_START + timedelta(
                days=rng.randrange(0, 45), hours=rng.choice([0, 0, 2.5])
            )
            updates.append(
                (
                    update_id,
                    changed_at,
                    changed_at + rng.choice([*delays, timedelta(days=70)]),
                    *record,
                )
            )
        return updates + rng.sample(updates, 20) + updates[:1] * (len(updates) // 2)

    date_bounds = [
        None,
        "",
        "2024",
        "2024-03",
        "2024-03-15",
        "2025-06",
        "null",
        " 2024-05",
    ]
    search_terms = [None, "", " ", "ANN", f"{HARD_SPACE}n l\t", "nn lee", "ann leek"]
    search_terms += ["ë", "NA", "%", "_", ".*", "\\", "ИВ", "y" * 500]
    reports = [
        *schemas.REPORTS,
        "monthly_revenue",
        "top_customers",
        "Top_Customers",
        None,
    ]
    return {
        "customers_raw": [make_customer() for _ in range(160)]
        + [("C08", "Copy", None, "South", None)] * 80,
        "orders_raw": [make_order() for _ in range(1200)]
        + [("O8", "C08", "Mug", "4", "2024-02-29", "done")] * 600,
        "products": [
            *[
                (f"P{index}", name, ["Home", "Camp"][index % 2], 9.5)
                for index, name in enumerate(product_names)
            ],
            *[
                ("P0", "Wok", "Home", 9.5),
                ("P9", "Wok", "home ", float("nan")),
                ("NA", "Wok", "N/A", 0.0),
            ],
            *[
                ("P10", None, "Loose", None),
                ("P11", "NULL", "Home", float("inf")),
                ("P12", "Unsold", "Camp", -1.0),
            ],
        ],
        "order_updates": make_change_feed([make_order() for _ in range(500)]),
        "customer_updates": make_change_feed(
            [make_customer() for _ in range(150)]
            + [("C99", "New", None, "West", None)] * 2
        ),
        "order_files": [
            (1, "a.csv", ",".join(schemas.RAW_ORDERS.names) + "\nO1,C01,Wok"),
            (2, "a.csv", None),
        ],
        "report_requests": [
            (
                request_id,
                rng.choice(reports),
                rng.choice(date_bounds),
                rng.choice(date_bounds),
                rng.choice(search_terms),
            )
            for request_id in range(300)
        ],
    }


def make_invalid_value_tables() -> dict[str, list[tuple]]:
    """Build non-empty tables with no parseable amounts or dates, no customer names and no valid emails."""
    order = ("O1", "C1", "Wok", "free", "soon", "done")
    customer = ("C1", None, "none", None, "long ago")
    return {
        "orders_raw": [
            order,
            order,
            ("O2", None, None, None, None, "done"),
            (None,) * 6,
        ],
        "customers_raw": [customer, (None,) * 5],
        "products": [("P1", "Wok", "Home", None), (None,) * 4],
        "order_updates": [
            (1, FEED_START, FEED_START, *order),
            (2, FEED_START, FEED_START, *(None,) * 6),
        ],
        "customer_updates": [(1, FEED_START, FEED_START, *(None,) * 5)],
        "order_files": [(1, "a.csv", None)],
        "report_requests": [
            (request_id, name, None, None, "a")
            for request_id, name in enumerate(schemas.REPORTS)
        ],
    }


def make_extreme_value_tables() -> dict[str, list[tuple]]:
    """Build tables with the min and max dates, a date in the Gregorian cutover gap, and huge and tiny amounts."""
    dates = ["0001-01-01", "10/10/1582", "12-31-1969", "2024-02-29", "9999-12-31"]
    amounts = ["1e150", "1e-150", "-3", "123456789012345678901234", "0.1"]
    orders = [
        (f"O{n % 7}", f"C{n % 3}", "Wok", amounts[n % 5], dates[n % 5], "done")
        for n in range(10)
    ]
    customers = [
        (f"C{n}", "Ann", f"{n}@host.example", "North", day)
        for n, day in enumerate(dates)
    ]
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        FEED_START,
        datetime(2200, 1, 1),
    ]
    return {
        "orders_raw": orders,
        "customers_raw": customers,
        "products": [("P1", "Wok", "Home", 1e-100)],
        "order_updates": [
            (n, timestamps[n % 3], timestamps[n // 3 % 3], *order[:3], "5", *order[4:])
            for n, order in enumerate(orders)
        ],
        "customer_updates": [
            (n, timestamps[n], timestamps[0], "C1", "Ann", None, f"R{n}", dates[n])
            for n in range(3)
        ],
        "report_requests": [(1, "monthly_revenue", "0001-01", "9999", None)],
    }
