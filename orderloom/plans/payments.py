"""Payment reports: payment method mix, installment schedules and allocation by product category."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    array_join,
    array_size,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline_outer,
    isnotnull,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from orderloom.functions.documents import (
    select_item_fields,
    order_cents,
    select_payment_fields,
    explode_payments,
    purchase_month,
    sum_cents,
)
from orderloom.functions.money import (
    cents_to_amount,
    percent,
    revenue_cents,
    total,
    sum_as_amount,
)
from orderloom.schemas import UNKNOWN_CATEGORY
from orderloom.sources.tables import read_orders

_TERMS = ("payment_type", "payment_installments")


def payment_mix_by_state_month(orders: DataFrame) -> DataFrame:
    """Compute each payment type's share of payments per state and month, by count and by value."""
    totals = (
        explode_payments(orders, "customer.state", purchase_month(), fields=_TERMS)
        .groupBy("state", "purchase_month", "payment_type")
        .agg(
            count("*").alias("payments_count"),
            total("value_cents").alias("cents"),
            avg("payment_installments").alias("avg_installments"),
        )
    )
    state_month_window = Window.partitionBy("state", "purchase_month")
    return totals.select(
        "state",
        "purchase_month",
        "payment_type",
        "payments_count",
        cents_to_amount("cents").alias("total_value"),
        percent(
            "payments_count", F.sum("payments_count").over(state_month_window)
        ).alias("count_pct"),
        percent("cents", F.sum("cents").over(state_month_window)).alias("value_pct"),
        "avg_installments",
    )


def payment_combinations(orders: DataFrame) -> DataFrame:
    """Compute the frequency and total value of each combination of payment types used in an order."""
    payment_types = col("payments.payment_type")
    combinations = orders.select(
        array_join(sort_array(array_distinct(payment_types)), "+").alias("combination"),
        array_size(payment_types).alias("payments"),
        sum_cents("payments.payment_value").alias("cents"),
    )
    total_orders = F.sum(count("*")).over(Window.partitionBy())
    return combinations.groupBy("combination").agg(
        count("*").alias("orders_count"),
        percent(count("*"), total_orders).alias("orders_pct"),
        F.sum("payments").alias("payments_count"),
        sum_as_amount("cents").alias("total_value"),
    )


def installment_schedule(orders: DataFrame) -> DataFrame:
    """Compute amounts due per month and payment type, in equal installments from the purchase month on.

    Payments with the same terms are aggregated first, so only the totals are exploded into months.
    """
    dated_orders = orders.filter(isnotnull("order.purchase_timestamp"))
    installment_count = greatest("payment_installments", lit(1)).alias("parts")
    totals_by_terms = (
        explode_payments(dated_orders, purchase_month(), fields=_TERMS)
        .groupBy("purchase_month", "payment_type", installment_count)
        .agg(
            count("value_cents").alias("payments"), F.sum("value_cents").alias("cents")
        )
        .filter(col("payments") > 0)
    )
    installments = totals_by_terms.withColumn(
        "offset", explode(sequence(lit(0), col("parts") - 1))
    )
    installment_cents = col("cents") / col("parts")
    due_month = add_months("purchase_month", "offset").alias("due_month")
    return installments.groupBy(due_month, "payment_type").agg(
        F.sum("payments").alias("installments"),
        sum_as_amount(installment_cents).alias("amount_due"),
        sum_as_amount(when(col("offset") > 0, installment_cents)).alias(
            "deferred_amount"
        ),
    )


def category_payment_allocation(orders: DataFrame) -> DataFrame:
    """Allocate each payment across its order's categories, in proportion to their revenue.

    If an order's revenue is not positive, its payments are allocated entirely to a null category.
    Each order's payments are summed by type first, to avoid an items-by-payments fan-out.
    """
    payments = select_payment_fields("payment_type", "payment_value")

    def sum_payments_of_type(payment_type: Column) -> Column:
        matching_payments = F.filter(
            payments, lambda payment: payment["payment_type"].eqNullSafe(payment_type)
        )
        paid_cents = sum_cents(matching_payments["payment_value"])
        return struct(
            payment_type.alias("payment_type"), paid_cents.alias("paid_cents")
        )

    per_order = orders.select(
        order_cents(),
        select_item_fields("product_category", "price", "freight_value").alias("lines"),
        transform(array_distinct("payments.payment_type"), sum_payments_of_type).alias(
            "paid"
        ),
    )
    has_positive_revenue = col("order_cents") > 0
    allocatable_items = when(has_positive_revenue, col("lines"))
    # With a non-outer inline, Spark would infer a filter that computes the per-type sums twice more.
    exploded = per_order.select("order_cents", "lines", inline_outer("paid")).select(
        "order_cents", "payment_type", "paid_cents", inline_outer(allocatable_items)
    )
    category = when(
        has_positive_revenue, coalesce("product_category", lit(UNKNOWN_CATEGORY))
    )
    revenue_share = when(
        has_positive_revenue, revenue_cents() / col("order_cents")
    ).otherwise(1)
    return (
        exploded.filter(isnotnull("paid_cents"))
        .groupBy(category.alias("product_category"), "payment_type")
        .agg(sum_as_amount(col("paid_cents") * revenue_share).alias("allocated_value"))
    )


def payment_mix_by_state_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payment method mix by state and month."""
    return payment_mix_by_state_month(read_orders(spark, data_dir))


def payment_combinations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how customers combine payment methods in a single order."""
    return payment_combinations(read_orders(spark, data_dir))


def installment_schedule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project monthly cash inflows from installment payments."""
    return installment_schedule(read_orders(spark, data_dir))


def category_payment_allocation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment value by product category and payment method."""
    return category_payment_allocation(read_orders(spark, data_dir))
