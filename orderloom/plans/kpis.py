"""Standalone queries for the five KPIs. ``orderloom.plans.dashboard`` computes them together.

All order statuses are included, even canceled; filter the documents first to exclude any.
Revenue is price plus freight and ignores payments.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc

from orderloom.functions.documents import delay_seconds, item_rows, explode_payments
from orderloom.functions.money import percent, sum_as_amount
from orderloom.functions.times import DAY, mean_duration
from orderloom.sources.tables import read_orders

TOP_LIMIT = 10


def revenue_by_category(orders: DataFrame, limit: int = TOP_LIMIT) -> DataFrame:
    """Return the top categories by revenue, with their item counts."""
    totals = (
        item_rows(orders, fields=["product_category"])
        .groupBy("product_category")
        .agg(
            sum_as_amount("revenue_cents").alias("total_revenue"),
            count("*").alias("items_count"),
        )
    )
    return _top_by_revenue(totals, "product_category", limit)


def revenue_by_state(orders: DataFrame, limit: int = TOP_LIMIT) -> DataFrame:
    """Return the top customer states by revenue."""
    totals = (
        item_rows(orders, "customer.state")
        .groupBy("state")
        .agg(sum_as_amount("revenue_cents").alias("total_revenue"))
    )
    return _top_by_revenue(totals, "state", limit)


def avg_delivery_delay(orders: DataFrame) -> DataFrame:
    """Compute the mean delay in days against the estimated date; early deliveries offset late ones.

    Returns no rows if no order has both dates.
    """
    delays = orders.select(delay_seconds())
    return delays.agg(mean_duration("delay_seconds", DAY).alias("avg_delay")).dropna()


def repeat_customer_rate(orders: DataFrame, key: str = "id") -> DataFrame:
    """Compute the percentage of customers with two or more orders; empty input yields no rows.

    ``key`` is the customer field to group by: ``id`` for accounts, ``unique_id`` for individuals.
    Orders with a null key count as one customer.
    """
    order_counts = orders.groupBy(f"customer.{key}").count()
    rate = percent(count_if(col("count") >= 2), count("*"))
    return order_counts.agg(rate.alias("repeat_customer_rate_pct")).dropna()


def payment_mix(orders: DataFrame) -> DataFrame:
    """Compute the count, total value and percentage of all payments for each payment type."""
    # The unpartitioned window runs after aggregation, so it sees only one row per payment type.
    return (
        explode_payments(orders)
        .groupBy("payment_type")
        .agg(
            count("*").alias("count"), sum_as_amount("value_cents").alias("total_value")
        )
        .withColumn(
            "percentage", percent("count", F.sum("count").over(Window.partitionBy()))
        )
        .orderBy(desc("count"), asc_nulls_last("payment_type"))
    )


def all_kpis(orders: DataFrame, limit: int = TOP_LIMIT) -> dict[str, DataFrame]:
    """Return the KPI DataFrames keyed by name. Each reads only the columns it needs."""
    return {
        "revenue_by_category": revenue_by_category(orders, limit),
        "revenue_by_state": revenue_by_state(orders, limit),
        "avg_delivery_delay": avg_delivery_delay(orders),
        "repeat_customer_rate": repeat_customer_rate(orders),
        "payment_mix": payment_mix(orders),
    }


def validate_limit(limit: int) -> int:
    """Return the top-N ``limit``, raising ``ValueError`` if it is less than 1."""
    if limit < 1:
        raise ValueError(f"limit must be at least 1, not {limit}")
    return limit


def _top_by_revenue(totals: DataFrame, key: str, limit: int) -> DataFrame:
    ranked = totals.orderBy(desc("total_revenue"), asc_nulls_last(key))
    return ranked.limit(validate_limit(limit))


def revenue_by_category_job(
    spark: SparkSession, data_dir: str, limit: int = TOP_LIMIT
) -> DataFrame:
    """Rank product categories by revenue, including freight."""
    return revenue_by_category(read_orders(spark, data_dir), limit)


def revenue_by_state_job(
    spark: SparkSession, data_dir: str, limit: int = TOP_LIMIT
) -> DataFrame:
    """Rank customer states by revenue, including freight."""
    return revenue_by_state(read_orders(spark, data_dir), limit)


def avg_delivery_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the average delay relative to the estimated delivery date."""
    return avg_delivery_delay(read_orders(spark, data_dir))


def repeat_customer_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of customer accounts with two or more orders."""
    return repeat_customer_rate(read_orders(spark, data_dir))


def payment_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payment types by payment count and total value."""
    return payment_mix(read_orders(spark, data_dir))
