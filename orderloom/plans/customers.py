"""Customer analytics: retention, segmentation and identity resolution.

An *account* is a ``customer.id``. A *person* is a ``customer.unique_id`` and may have several
accounts. Orders can be heavily skewed toward one person, such as the guest checkout, so no job
here shuffles all of a person's orders to a single task.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    month,
    struct,
    to_date,
    when,
    year,
)

from orderloom.functions.documents import delay_seconds, order_cents, unnest
from orderloom.functions.money import cents_to_amount, percent, sum_as_amount
from orderloom.functions.text import most_frequent
from orderloom.functions.times import DAY, day_literal, days_between, month_start
from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup_join
from orderloom.operators.quantiles import exact_quantiles
from orderloom.operators.windows import sliced_window, cumulative_frame
from orderloom.schemas import UNKNOWN_CATEGORY
from orderloom.sources.tables import read_orders, read_typed
from orderloom.sources.workspace import checkpoint, save


def filter_dated_person_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a non-null person ID and purchase timestamp."""
    return orders.filter(
        isnotnull("customer.unique_id") & isnotnull("order.purchase_timestamp")
    )


def purchases(orders: DataFrame) -> DataFrame:
    """``_id``, ``unique_id``, ``purchase_timestamp`` and ``order_cents`` of those documents."""
    return filter_dated_person_orders(orders).select(
        "_id", "customer.unique_id", "order.purchase_timestamp", order_cents()
    )


def repeat_rate_by_person(orders: DataFrame) -> DataFrame:
    """Compute the repeat rate by person. Orders with a null person ID count as one customer."""
    person_counts = (
        orders.groupBy("customer.unique_id", "customer.id")
        .count()
        .groupBy("unique_id")
        .agg(F.sum("count").alias("orders"), count("id").alias("accounts"))
    )
    return _repeat_summary(person_counts)


def _repeat_summary(customer_counts: DataFrame) -> DataFrame:
    repeat_count = count_if(col("orders") >= 2)
    return customer_counts.agg(
        count("*").alias("total_customers"),
        repeat_count.alias("repeat_customers"),
        percent(repeat_count, count("*")).alias("repeat_customer_rate_pct"),
        count_if(col("accounts") >= 2).alias("multi_account_customers"),
    ).filter(col("total_customers") > 0)


def customer_lifetime_summary(orders: DataFrame) -> DataFrame:
    """Summarize each person's orders, accounts, dates, spend, latest state and top category."""
    identified_orders = orders.filter(isnotnull("customer.unique_id"))
    account_stats = (
        identified_orders.select(
            "_id", "customer.*", "order.purchase_timestamp", order_cents()
        )
        .groupBy("unique_id", "id")
        .agg(
            count("*").alias("orders"),
            F.min("purchase_timestamp").alias("first_purchase"),
            F.max(struct("purchase_timestamp", "_id", "state")).alias("latest"),
            F.sum("order_cents").alias("cents"),
        )
    )
    profiles = account_stats.groupBy("unique_id").agg(
        F.sum("orders").alias("orders_count"),
        count("id").alias("accounts"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("latest")["purchase_timestamp"].alias("last_purchase"),
        sum_as_amount("cents").alias("total_revenue"),
        F.max("latest")["state"].alias("last_state"),
    )
    top_categories = (
        unnest(identified_orders, "items", ["product_category"], "customer.unique_id")
        .filter(col("product_category") != UNKNOWN_CATEGORY)
        .groupBy("unique_id", "product_category")
        .count()
        .groupBy("unique_id")
        .agg(most_frequent("product_category", "count").alias("top_category"))
    )
    return profiles.join(top_categories, "unique_id", "left")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    active_months = (
        purchases(orders)
        .groupBy("unique_id", month_start("purchase_timestamp").alias("month"))
        .agg(F.sum("order_cents").alias("cents"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("unique_id"))
        )
    )

    def to_month_index(date_col: str) -> Column:
        return year(date_col) * 12 + month(date_col)

    months_since = (to_month_index("month") - to_month_index("cohort_month")).alias(
        "months_since"
    )
    activity = active_months.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"),
        sum_as_amount("cents").alias("total_revenue"),
    )
    # Every customer is active in their first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        percent("active_customers", cohort_size).alias("retention_pct"),
        "total_revenue",
    )


def rfm_profiles(orders: DataFrame) -> DataFrame:
    """Compute each person's days since last purchase, order count and total spend."""
    person_stats = checkpoint(
        purchases(orders)
        .groupBy("unique_id")
        .agg(
            to_date(F.max("purchase_timestamp")).alias("last_day"),
            count("*").alias("frequency"),
            sum_as_amount("order_cents").alias("monetary"),
        )
    )
    as_of_date = day_literal(person_stats.agg(F.max("last_day")).first()[0])
    recency = datediff(as_of_date, "last_day").alias("recency_days")
    return person_stats.select("unique_id", recency, "frequency", "monetary")


def customer_rfm_scores(orders: DataFrame, levels: int = 5) -> DataFrame:
    """Score each person from 1 to ``levels`` on recency, frequency and spend; ties share a score.

    With five levels, a score increases by one for each fifth of the population that is strictly
    worse. This equals the number of quintile thresholds exceeded, so no global ranking is needed.
    """
    profiles = rfm_profiles(orders)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    values = profiles.select(
        *(metric.cast("double").alias(name) for name, metric in metrics.items())
    )
    quantiles = {f"step_{level}": Fraction(level, levels) for level in range(1, levels)}
    thresholds = exact_quantiles(
        values.unpivot([], None, "score", "merit"), ["score"], "merit", quantiles
    )

    scores = dict.fromkeys(metrics, lit(1))
    for row in thresholds.collect():
        exceeded_flags = (
            (metrics[row["score"]] > row[name]).cast("int") for name in quantiles
        )
        scores[row["score"]] = sum(exceeded_flags, lit(1))
    return profiles.withColumns(scores)


def customer_order_sequence(orders: DataFrame) -> DataFrame:
    """Number each person's orders and add days since the previous order and cumulative spend."""
    sequenced = sliced_window(
        save(purchases(orders)).withColumn("one", lit(1)),
        group=["unique_id"],
        order=["purchase_timestamp", "_id"],
        summed=["one", "order_cents"],
        columns=lambda window: {
            "order_no": F.sum("one").over(cumulative_frame(window)),
            "previous_purchase": lag("purchase_timestamp").over(window),
            "cents_to_date": F.sum("order_cents").over(cumulative_frame(window)),
        },
    )
    gap_days = days_between(col("previous_purchase"), col("purchase_timestamp"))
    return sequenced.select(
        "_id",
        "unique_id",
        "order_no",
        gap_days.alias("days_since_previous"),
        cents_to_amount("order_cents").alias("order_revenue"),
        cents_to_amount("cents_to_date").alias("revenue_to_date"),
    )


def late_delivery_repeat_rate(orders: DataFrame, very_late_days: int = 7) -> DataFrame:
    """Compute the repeat rate, segmented by the delivery delay of each person's first order."""
    first_order = F.min(struct("order.purchase_timestamp", "_id", delay_seconds()))
    person_stats = (
        filter_dated_person_orders(orders)
        .groupBy("customer.unique_id")
        .agg(
            first_order["delay_seconds"].alias("delay"),
            (count("*") >= 2).alias("came_back"),
        )
    )
    first_delivery = (
        when(isnull("delay"), "unknown")
        .when(col("delay") <= 0, "on_time")
        .when(col("delay") <= very_late_days * DAY, "late")
        .otherwise("very_late")
    )
    return person_stats.groupBy(first_delivery.alias("first_delivery")).agg(
        count("*").alias("customers"),
        count_if("came_back").alias("repeat_customers"),
        percent(count_if("came_back"), count("*")).alias("repeat_pct"),
    )


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by shared person IDs.

    Each account gets its group's minimum account ID as ``group_id``, along with the number of
    accounts and person IDs in the group.
    """
    edges = customers.filter(isnotnull("customer_id")).select(
        col("customer_id").alias("node"), col("customer_unique_id").alias("label")
    )
    account_components, person_components = connected_components(edges)
    groups = (
        account_components.unionByName(person_components, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            F.min("node").alias("group_id"),
            count("node").alias("accounts"),
            greatest(count("label"), lit(1)).alias("person_ids"),
        )
    )
    return lookup_join(account_components, groups, "component").select(
        col("node").alias("customer_id"),
        coalesce("group_id", "node").alias("group_id"),
        coalesce("accounts", lit(1)).alias("accounts"),
        coalesce("person_ids", lit(0)).alias("person_ids"),
    )


def repeat_rate_by_identity(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the repeat rate, treating each identity group as one customer.

    Links come from both the customer export and the stored documents, which retain person IDs
    that are no longer in the export. Orders without an account are excluded.
    """
    id_cols = ("customer_id", "customer_unique_id")
    order_counts = save(
        orders.filter(isnotnull("customer.id"))
        .groupBy("customer.id", "customer.unique_id")
        .count()
        .toDF(*id_cols, "orders")
    )
    groups = customer_identity_groups(
        order_counts.select(*id_cols).unionByName(customers.select(*id_cols))
    )
    group_counts = (
        order_counts.groupBy("customer_id")
        .agg(F.sum("orders").alias("orders"))
        .join(groups, "customer_id")
        .groupBy("group_id")
        .agg(F.sum("orders").alias("orders"), count("*").alias("accounts"))
    )
    return _repeat_summary(group_counts)


def repeat_rate_by_person_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the repeat rate, counting orders across all of a person's accounts."""
    return repeat_rate_by_person(read_orders(spark, data_dir))


def customer_lifetime_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each person's lifetime purchase history."""
    return customer_lifetime_summary(read_orders(spark, data_dir))


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer retention by monthly acquisition cohort."""
    return cohort_retention(read_orders(spark, data_dir))


def customer_rfm_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers on recency, frequency and monetary value for campaign targeting."""
    return customer_rfm_scores(read_orders(spark, data_dir))


def customer_order_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order's sequence number, days since the previous order and cumulative spend."""
    return customer_order_sequence(read_orders(spark, data_dir))


def late_delivery_repeat_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repeat rates after on-time and late first deliveries."""
    return late_delivery_repeat_rate(read_orders(spark, data_dir))


def customer_identity_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify accounts that belong to the same customer."""
    return customer_identity_groups(read_typed(spark, data_dir, "raw_customers"))


def repeat_rate_by_identity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the repeat rate after merging linked accounts."""
    customers = read_typed(spark, data_dir, "raw_customers")
    return repeat_rate_by_identity(read_orders(spark, data_dir), customers)
