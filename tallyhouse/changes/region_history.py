"""Customer region history (SCD Type 2) and point-in-time revenue attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import IntegerType

from tallyhouse.cleaning.customers import clean_records
from tallyhouse.cleaning.orders import purchases
from tallyhouse.functions.amounts import sum_or_zero
from tallyhouse.functions.dates import year_month
from tallyhouse.operators.lookup import build_key_lookup
from tallyhouse.operators.ordering import (
    RANGE_ID_COLUMN,
    first_per_group,
    assign_range_ids,
)
from tallyhouse.operators.reshape import union_all
from tallyhouse.schemas import COUNT, MOMENT, TEXT, make_schema
from tallyhouse.sources.batch_tables import BucketedLog, UpsertTable

STATE_SCHEMA = make_schema(
    customer_id=TEXT, region=TEXT, changed_at=MOMENT, update_id=COUNT
)
PERIOD_SCHEMA = make_schema(
    customer_id=TEXT,
    version=IntegerType(),
    region=TEXT,
    valid_from=MOMENT,
    valid_to=MOMENT,
)


class RegionHistory:
    """An SCD Type 2 table of region validity periods per customer.

    Every reported state is retained, even a no-op, because a late-arriving update may fall between it and the
    previous state. A merge recomputes periods only for the customers in its batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._states = BucketedLog(spark, f"{path}/states", STATE_SCHEMA, "customer_id")
        self._periods = UpsertTable(
            spark, f"{path}/periods", PERIOD_SCHEMA, "customer_id"
        )

    def initialize(self, customers: DataFrame) -> None:
        """Initialize the history from clean customers, giving each region a period with an unbounded start."""
        self._states.replace(0, _get_initial_states(customers))
        self._periods.replace(0, _build_initial_periods(self._states.read()))

    def merge(self, updates: DataFrame) -> None:
        """Merge a batch of the customer feed. Batches may arrive out of order or be replayed."""
        states = _get_update_states(updates)
        self._states.add_next(states)
        self._periods.add_next(
            _periods(self._states.read(only=build_key_lookup(states, "customer_id")))
        )

    def read(self) -> DataFrame:
        """Read the periods. The first has a null ``valid_from``; ``valid_to`` is exclusive, and null if current."""
        return self._periods.read()


def build_region_periods(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute, in a single batch, the periods that :class:`RegionHistory` would hold after merging all ``updates``."""
    initial_states = _get_initial_states(customers)
    update_states = _get_update_states(updates)
    updated_keys = build_key_lookup(update_states, "customer_id")
    updated_periods = _periods(
        updated_keys.matching(initial_states).unionByName(update_states)
    )
    return updated_periods.unionByName(
        _build_initial_periods(updated_keys.not_matching(initial_states))
    )


def compute_revenue_by_historical_region(
    orders: DataFrame, periods: DataFrame
) -> DataFrame:
    """Aggregate monthly revenue by the customer's region as of the end of the order date.

    ``moved_revenue`` is the portion from customers now in a different region. Purchases and periods are each reduced
    to one row per customer and day, then unioned for an as-of join, so a purchase never matches multiple periods.
    """
    start_date = col("valid_from").cast("date")
    end_date = col("valid_to").cast("date")
    crosses_day_boundary = coalesce(start_date < end_date, lit(True))
    region_changes = periods.filter(crosses_day_boundary).select(
        "customer_id", start_date.alias("day"), "region"
    )
    daily_purchases = (
        purchases(orders)
        .groupBy("customer_id", col("order_date").alias("day"))
        .agg(count("*").alias("orders"), sum_or_zero("amount").alias("revenue"))
    )
    is_purchase = col("orders").isNotNull()
    customer_window = Window.partitionBy("customer_id").orderBy("day", is_purchase)
    running_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_region = last("region", ignorenulls=True)
    return (
        union_all([region_changes, daily_purchases])
        .withColumns(
            {
                "region": latest_region.over(running_window),
                "region_now": latest_region.over(full_window),
            }
        )
        .filter(is_purchase & col("region").isNotNull())
        .groupBy("region", year_month(col("day")).alias("order_year_month"))
        .agg(
            F.sum("orders").alias("num_orders"),
            F.sum("revenue").alias("total_revenue"),
            sum_or_zero("revenue", col("region") != col("region_now")).alias(
                "moved_revenue"
            ),
        )
    )


def _get_initial_states(customers: DataFrame) -> DataFrame:
    null_version_columns = {
        "changed_at": lit(None).cast(MOMENT),
        "update_id": lit(None).cast(COUNT),
    }
    return (
        customers.dropna(subset="customer_id")
        .withColumns(null_version_columns)
        .select(*STATE_SCHEMA.names)
    )


def _get_update_states(updates: DataFrame) -> DataFrame:
    return (
        clean_records(updates).dropna(subset="customer_id").select(*STATE_SCHEMA.names)
    )


def _build_initial_periods(initial_states: DataFrame) -> DataFrame:
    unbounded = lit(None).cast(MOMENT)
    periods = initial_states.withColumns(
        {"version": lit(1), "valid_from": unbounded, "valid_to": unbounded}
    )
    return periods.select(*PERIOD_SCHEMA.names)


def _periods(states: DataFrame) -> DataFrame:
    """Collapse consecutive states with the same region into versioned validity periods.

    To handle skew, a frequently updated customer is split across several ranges of the sort order. Changes are
    detected within each range, and one summary row per range supplies context from preceding and following ranges.
    """
    changed_at = col("changed_at")
    region = col("region")
    keys = ["customer_id", RANGE_ID_COLUMN]
    deduplicated = first_per_group(
        states, ["customer_id", "changed_at"], [desc("update_id")]
    )
    range_window = Window.partitionBy(*keys).orderBy(changed_at)
    # is_move is null for a customer's first state in a range, and must be resolved from the previous range.
    flagged = assign_range_ids(deduplicated, ["customer_id"], [changed_at]).withColumn(
        "is_move", region != lag(region).over(range_window)
    )
    range_summaries = flagged.groupBy(*keys).agg(
        F.min(struct(changed_at, region)).alias("first"),
        F.max(struct(changed_at, region))["region"].alias("last_region"),
        count_if("is_move").alias("inner_moves"),
        F.min(when(col("is_move"), changed_at)).alias("first_inner_move"),
    )

    customer_window = Window.partitionBy("customer_id").orderBy(RANGE_ID_COLUMN)
    opens_period = col("opens_period")
    num_new_periods = col("inner_moves") + opens_period.cast("int")
    first_period_start = when(opens_period, col("first.changed_at")).otherwise(
        col("first_inner_move")
    )
    range_context = range_summaries.withColumn(
        "opens_period",
        ~col("first.region").eqNullSafe(lag("last_region").over(customer_window)),
    ).select(
        *keys,
        opens_period,
        (F.sum(num_new_periods).over(customer_window) - num_new_periods).alias(
            "periods_before"
        ),
        F.min(first_period_start)
        .over(customer_window.rowsBetween(1, Window.unboundedFollowing))
        .alias("next_opening"),
    )
    return (
        flagged.join(range_context, keys)
        .filter(coalesce("is_move", opens_period))
        .select(
            "customer_id",
            (col("periods_before") + row_number().over(range_window))
            .cast("int")
            .alias("version"),
            region,
            changed_at.alias("valid_from"),
            coalesce(lead(changed_at).over(range_window), "next_opening").alias(
                "valid_to"
            ),
        )
    )
