"""The two customer reports, updated incrementally from a stream of raw orders.

Each micro-batch is first aggregated by customer. Only the customers in that batch are then looked up, in tables
bucketed by customer ID, and merged into the previous report.
"""

from __future__ import annotations

from abc import ABC

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.cleaning.medians import Medians
from tallyhouse.cleaning.orders import clean_orders, completed
from tallyhouse.functions.amounts import round_money
from tallyhouse.operators.lookup import Lookup, build_key_lookup
from tallyhouse.operators.reshape import union_all
from tallyhouse.reports import standard
from tallyhouse.reports.churn_rule import churn_cutoff, flag_churned
from tallyhouse.reports.enrich import with_customer_details
from tallyhouse.reports.totals import compute_totals_by
from tallyhouse.schemas import DAY, NUMBER, RAW_ORDERS, REPORTS, TEXT, make_schema
from tallyhouse.sources.batch_tables import BatchTable, BucketedLog, UpsertTable
from tallyhouse.sources.scratch import cached
from tallyhouse.streaming.job import StreamingJob, update_running_max

CUSTOMER_DETAILS_SCHEMA = make_schema(customer_id=TEXT, name=TEXT, region=TEXT)
CUSTOMER_SPEND_SCHEMA = make_schema(
    customer_id=TEXT,
    name=TEXT,
    region=TEXT,
    total_spend=NUMBER,
    last_completed_date=DAY,
)


class LiveCustomerReport(StreamingJob, ABC):
    """Base class for reports over a raw order stream, using static cleaned customers, products and medians."""

    source_schema = RAW_ORDERS
    report_name: str

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: DataFrame,
        products: DataFrame,
        medians: Medians,
    ):
        super().__init__(spark, folder)
        self.customers = customers
        self.products = products
        self.medians = medians
        self.report = BatchTable(spark, f"{folder}/report", REPORTS[self.report_name])
        self._details = BucketedLog(
            spark, f"{folder}/customers", CUSTOMER_DETAILS_SCHEMA, "customer_id"
        )

    def read(self) -> DataFrame:
        return self.report.read()

    def details_of(self, customer_keys: Lookup) -> DataFrame:
        """Look up the given customers' names and regions in the full snapshot written by the first batch."""
        self._details.replace(0, self.customers)
        return self._details.read(only=customer_keys)


class LiveRegionalAnalysis(LiveCustomerReport):
    """Maintains the regional report. A log of previously seen buyer IDs keeps the distinct buyer count exact."""

    report_name = "regional_analysis"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: DataFrame,
        products: DataFrame,
        medians: Medians,
    ):
        super().__init__(spark, folder, customers, products, medians)
        self.buyers = BucketedLog(
            spark, f"{folder}/buyers", make_schema(customer_id=TEXT), "customer_id"
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        totals = compute_totals_by(
            "customer_id",
            completed(clean_orders(batch_df, self.medians)),
            self.products,
        )
        return totals.select("customer_id", "numbered_sales", "revenue")

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        customer_keys = build_key_lookup(batch_df, "customer_id")
        returning_buyers = self.buyers.read(
            before=batch_number, only=customer_keys
        ).withColumn("is_returning", lit(True))
        buyers = with_customer_details(
            batch_df.join(returning_buyers, "customer_id", "left"),
            self.details_of(customer_keys),
        )
        is_new = col("is_returning").isNull() & col("customer_id").isNotNull()
        with cached(buyers.dropna(subset="region")) as buyers_with_region:
            self.buyers.add(batch_number, buyers_with_region.filter(is_new))
            metrics = union_all(
                [
                    self.report.read(before=batch_number),
                    standard.compute_regional_metrics(buyers_with_region, is_new),
                ]
            )
            self.report.replace(batch_number, standard.merge_regional_metrics(metrics))


class LiveTopCustomers(LiveCustomerReport):
    """Maintains the top customers report, with a churn cutoff based on the latest order date seen.

    Only the previous top customers and the customers in the batch need to be ranked. The full spend table is
    rescanned only when negative amounts have reduced a top customer's spend.
    """

    report_name = "top_customers"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: DataFrame,
        products: DataFrame,
        medians: Medians,
    ):
        super().__init__(spark, folder, customers, products, medians)
        self.latest_date = BatchTable(
            spark, f"{folder}/latest_date", make_schema(last_order_date=DAY)
        )
        self.spend = UpsertTable(
            spark, f"{folder}/spend", CUSTOMER_SPEND_SCHEMA, "customer_id"
        )
        self.leaders = BatchTable(spark, f"{folder}/leaders", CUSTOMER_SPEND_SCHEMA)

    def condense(self, batch_df: DataFrame) -> DataFrame:
        totals = compute_totals_by(
            "customer_id", clean_orders(batch_df, self.medians), self.products
        )
        return totals.select(
            "customer_id", "sales", "revenue", "last_order_date", "last_completed_date"
        )

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        update_running_max(self.latest_date, batch_number, batch_df)
        customer_keys = build_key_lookup(batch_df, "customer_id")
        leaders = self.leaders.read(before=batch_number)
        batch_spend = standard.customer_spend(
            batch_df, self.details_of(customer_keys)
        ).select(*CUSTOMER_SPEND_SCHEMA.names)
        spend = (
            self.spend.read(before=batch_number, only=customer_keys)
            .union(batch_spend)
            .groupBy(*CUSTOMER_DETAILS_SCHEMA.names)
        )
        with cached(
            spend.agg(F.sum("total_spend"), F.max("last_completed_date")).toDF(
                *CUSTOMER_SPEND_SCHEMA.names
            )
        ) as updated_spend:
            self.spend.add(batch_number, updated_spend)
            if _any_leader_spend_decreased(leaders, updated_spend):
                candidates = self.spend.read()
            else:
                candidates = customer_keys.not_matching(leaders).unionByName(
                    updated_spend
                )
            self.leaders.replace(batch_number, standard.get_top_spenders(candidates))
        cutoff = churn_cutoff(self.latest_date.read(), "last_order_date")
        self.report.replace(batch_number, flag_churned(self.leaders.read(), cutoff))


def _any_leader_spend_decreased(leaders: DataFrame, updated_spend: DataFrame) -> bool:
    previous_spend = leaders.select(
        "customer_id", round_money("total_spend").alias("spend_before")
    )
    return (
        not updated_spend.join(previous_spend, "customer_id")
        .filter(round_money("total_spend") < col("spend_before"))
        .isEmpty()
    )
