"""Dashboard report of all five KPIs, reading each required column of the store once.

Every KPI is derived from *totals*, a ``count`` and an ``amount`` per ``kpi`` and ``dimension``:
items or payments and their value in cents, deliveries and their delay in seconds, or accounts and
the number with repeat orders. Totals are additive, so the streaming dashboard maintains the same
ones incrementally.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    lit,
    posexplode_outer,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from orderloom.functions.documents import (
    delay_seconds,
    select_item_fields,
    select_payment_fields,
)
from orderloom.functions.money import (
    cents,
    cents_to_amount,
    percent,
    revenue_cents,
    total,
)
from orderloom.functions.times import DAY
from orderloom.plans.kpis import TOP_LIMIT, validate_limit
from orderloom.schemas import AMOUNT, LONG, TEXT, record
from orderloom.sources.tables import read_orders

TOTALS_SCHEMA = record(kpi=TEXT, dimension=TEXT, count=LONG, amount=DecimalType(28, 6))
REPORT_SCHEMA = record(kpi=TEXT, dimension=TEXT, metric=TEXT, value=AMOUNT)

_RANKINGS = ("revenue_by_category", "revenue_by_state")
_ITEM_FIELDS = ("product_category", "price", "freight_value")
_PAYMENT_FIELDS = ("payment_type", "payment_value")


def kpi_dashboard(orders: DataFrame, limit: int = TOP_LIMIT) -> DataFrame:
    """Return the KPIs in long format: one ``value`` per ``kpi``, ``dimension`` and ``metric``."""
    order_counts = orders.groupBy("customer.id").count()
    repeat_totals = account_total_deltas(
        order_counts, before=lit(0), after=col("count")
    )
    return report(order_totals(orders).unionByName(repeat_totals), limit)


def select_dashboard_fields(orders: DataFrame) -> DataFrame:
    """Select only the fields the dashboard reads, for cases where Spark cannot prune columns."""
    return orders.select(
        struct("order.delivered_customer_date", "order.estimated_delivery_date").alias(
            "order"
        ),
        struct("customer.id", "customer.state").alias("customer"),
        select_item_fields(*_ITEM_FIELDS).alias("items"),
        select_payment_fields(*_PAYMENT_FIELDS).alias("payments"),
    )


def order_totals(orders: DataFrame) -> DataFrame:
    """Compute partial totals for revenue, delivery delay and payments.

    The item and payment arrays are zipped before exploding, so a document's n-th row holds its
    n-th item and n-th payment, where present. This aggregates both in one pass and avoids a
    cross product.
    """
    projected = orders.select(
        "customer.state",
        delay_seconds(),
        array_size("items.price").alias("item_count"),
        array_size("payments.payment_value").alias("payment_count"),
        arrays_zip(
            *(f"items.{name}" for name in _ITEM_FIELDS),
            *(f"payments.{name}" for name in _PAYMENT_FIELDS),
        ).alias("lines"),
    )
    exploded = projected.select("*", posexplode_outer("lines").alias("index", "line"))

    index = coalesce("index", lit(0))
    item_count = count_if(index < col("item_count"))
    payment_count = count_if(index < col("payment_count"))
    revenue = F.sum(revenue_cents("line.price", "line.freight_value"))
    delay = when(index == 0, col("delay_seconds"))
    category = col("line.product_category")
    payment_type = col("line.payment_type")
    partial_totals = array(
        _total_struct("revenue_by_category", category, item_count, revenue),
        _total_struct("revenue_by_state", col("state"), item_count, revenue),
        _total_struct("avg_delivery_delay", lit(None), F.count(delay), F.sum(delay)),
        _total_struct(
            "payment_mix",
            payment_type,
            payment_count,
            F.sum(cents("line.payment_value")),
        ),
    )
    grouped = exploded.groupBy("state", category, payment_type).agg(
        partial_totals.alias("parts")
    )
    return grouped.select(inline("parts"))


def account_total_deltas(
    accounts: DataFrame, before: Column, after: Column
) -> DataFrame:
    """Compute deltas to the repeat rate totals as order counts go from ``before`` to ``after``."""
    new_accounts = count_if(before == 0)
    new_repeat_accounts = count_if((before < 2) & (after >= 2))
    delta = _total_struct(
        "repeat_customer_rate", lit(None), new_accounts, new_repeat_accounts
    )
    return accounts.agg(delta.alias("gain")).select("gain.*")


def report(totals: DataFrame, limit: int = TOP_LIMIT) -> DataFrame:
    """Build the dashboard rows from partially or fully aggregated totals."""
    count = col("count")
    amount = col("amount").cast("double")
    kpi_window = Window.partitionBy("kpi")
    rank_window = kpi_window.orderBy(desc("amount"), asc_nulls_last("dimension"))
    ranked_totals = (
        totals.groupBy("kpi", "dimension")
        .agg(F.sum("count").alias("count"), total("amount").alias("amount"))
        .filter(count > 0)
        .withColumns(
            {
                "rank": row_number().over(rank_window),
                "overall": F.sum(count).over(kpi_window),
            }
        )
        .filter(~col("kpi").isin(*_RANKINGS) | (col("rank") <= validate_limit(limit)))
    )
    metrics = [
        ("revenue_by_category", "total_revenue", cents_to_amount(amount)),
        ("revenue_by_category", "items_count", count),
        ("revenue_by_state", "total_revenue", cents_to_amount(amount)),
        ("avg_delivery_delay", "avg_delay", amount / DAY / count),
        ("repeat_customer_rate", "repeat_customer_rate_pct", percent(amount, count)),
        ("payment_mix", "count", count),
        ("payment_mix", "total_value", cents_to_amount(amount)),
        ("payment_mix", "percentage", percent(count, "overall")),
    ]
    metric_structs = (
        struct(lit(kpi), lit(metric), value.cast("double"))
        for kpi, metric, value in metrics
    )
    metric_rows = ranked_totals.select(
        "*", inline(array(*metric_structs)).alias("owner", "metric", "value")
    )
    return metric_rows.filter(col("owner") == col("kpi")).select(*REPORT_SCHEMA.names)


def _total_struct(kpi: str, dimension: Column, count: Column, amount: Column) -> Column:
    return struct(lit(kpi), dimension, count, amount).cast(TOTALS_SCHEMA)


def kpi_dashboard_job(
    spark: SparkSession, data_dir: str, limit: int = TOP_LIMIT
) -> DataFrame:
    """Report all five KPIs in a single long-format table."""
    return kpi_dashboard(read_orders(spark, data_dir), limit)
