"""Streaming jobs over inserted order documents: the live dashboard and repeat customers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    isnotnull,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from orderloom.functions.text import null_safe_key
from orderloom.operators.totals import add_to_totals
from orderloom.plans import dashboard
from orderloom.schemas import LONG, TEXT, TIME, record
from orderloom.sources.tables import stream_table
from orderloom.sources.versioned import Batch
from orderloom.sources.workspace import save
from orderloom.streaming.base import StreamJob


class LiveDashboard(StreamJob):
    """Incrementally update all five KPIs by adding each micro-batch to the running totals.

    Only the repeat rate needs additional state: the order count per account.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self._accounts = self.keyed_table("accounts", record(account=TEXT, orders=LONG))
        self._totals = self.table("totals", dashboard.TOTALS_SCHEMA)
        self._report = self.table("report", dashboard.REPORT_SCHEMA)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return dashboard.select_dashboard_fields(*streams)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        batch_counts = save(
            batch_df.groupBy(null_safe_key("customer.id").alias("account")).count()
        )
        accounts = batch_counts.join(
            self._accounts.read(batch_counts), "account", "left"
        )
        old_count = coalesce("orders", lit(0))
        new_count = old_count + col("count")

        account_deltas = dashboard.account_total_deltas(accounts, old_count, new_count)
        deltas = dashboard.order_totals(batch_df).unionByName(account_deltas)
        # Update the totals first, because they depend on the account state before this batch.
        add_to_totals(self._totals, deltas, ["kpi", "dimension"], batch)
        self._accounts.upsert(accounts.withColumn("orders", new_count), batch)
        self._report.replace(dashboard.report(self._totals.read()), batch)

    def read(self) -> DataFrame:
        return self._report.read()


class RepeatCustomers(StreamJob):
    """Track accounts with two or more orders, and when the second order was placed.

    State per account is bounded to its order count and its two earliest orders. Late-arriving
    orders are merged into those two by purchase timestamp.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        earliest_type = ArrayType(record(purchase_timestamp=TIME, _id=TEXT))
        self._accounts = self.keyed_table(
            "accounts",
            record(customer_id=TEXT, orders_count=LONG, earliest=earliest_type),
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        (documents,) = streams
        valid_orders = documents.filter(
            isnotnull("customer.id") & isnotnull("order.purchase_timestamp")
        )
        return valid_orders.select(
            col("customer.id").alias("customer_id"),
            struct("order.purchase_timestamp", "_id").alias("purchase"),
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        # Spark applies the per-account top-2 limit before the shuffle, avoiding hot-key skew.
        row_number = F.row_number().over(
            Window.partitionBy("customer_id").orderBy("purchase")
        )
        earliest_orders = batch_df.withColumn("place", row_number).filter(
            col("place") <= 2
        )
        batch_counts = save(
            batch_df.groupBy("customer_id").agg(count("*").alias("orders_count"))
        )
        partial_states = (
            earliest_orders.select("customer_id", array("purchase").alias("earliest"))
            .unionByName(batch_counts, allowMissingColumns=True)
            .unionByName(self._accounts.read(batch_counts))
        )
        merged = partial_states.groupBy("customer_id").agg(
            F.sum("orders_count").alias("orders_count"),
            F.slice(sort_array(flatten(collect_list("earliest"))), 1, 2).alias(
                "earliest"
            ),
        )
        self._accounts.upsert(merged, batch)

    def read(self) -> DataFrame:
        first = col("earliest")[0]
        second = col("earliest")[1]
        return (
            self._accounts.read()
            .filter(col("orders_count") >= 2)
            .select(
                "customer_id",
                "orders_count",
                first["purchase_timestamp"].alias("first_purchase"),
                second["_id"].alias("second_order_id"),
                second["purchase_timestamp"].alias("second_purchase"),
            )
        )


def stream_kpi_dashboard_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the dashboard incrementally, without rescanning all stored orders."""
    return LiveDashboard(spark, output_dir).catch_up(
        stream_table(spark, data_dir, "stored_orders")
    )


def stream_repeat_customers_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect accounts that have placed a second order."""
    return RepeatCustomers(spark, output_dir).catch_up(
        stream_table(spark, data_dir, "stored_orders")
    )
