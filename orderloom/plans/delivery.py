"""Order fulfillment and delivery delay metrics."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    product,
    sequence,
    stack,
    struct,
    to_date,
    when,
)

from orderloom.functions.documents import (
    delay_seconds,
    explode_items_with_flags,
    purchase_month,
)
from orderloom.functions.money import percent, sum_as_amount
from orderloom.functions.times import (
    DAY,
    HOUR,
    seconds_to_units,
    mean_duration,
    seconds_between,
)
from orderloom.operators.joins import find_hot_keys, null_safe_isin, null_safe_join
from orderloom.operators.quantiles import exact_quantiles
from orderloom.operators.windows import sliced_window, cumulative_frame
from orderloom.sources.tables import read_orders, read_typed
from orderloom.sources.workspace import checkpoint, save

ABANDONED_STATUSES = ("canceled", "unavailable")


def _filter_with_delivery_dates(orders: DataFrame) -> DataFrame:
    return orders.filter(
        isnotnull("order.delivered_customer_date")
        & isnotnull("order.estimated_delivery_date")
    )


def _get_deliverable_orders(orders: DataFrame) -> DataFrame:
    """Return the customer state and dates of non-abandoned orders with a purchase timestamp."""
    is_abandoned = null_safe_isin("order.status", ABANDONED_STATUSES)
    return orders.filter(isnotnull("order.purchase_timestamp") & ~is_abandoned).select(
        "customer.state",
        to_date("order.purchase_timestamp").alias("bought"),
        to_date("order.delivered_customer_date").alias("delivered"),
        to_date("order.estimated_delivery_date").alias("estimated"),
    )


def delivery_delay_by_state(orders: DataFrame) -> DataFrame:
    """Compute the mean, exact median and p90 delay and the late delivery rate per state."""
    delays = _filter_with_delivery_dates(orders).select(
        "customer.state", delay_seconds()
    )
    delay = col("delay_seconds")
    delay_stats = delays.groupBy("state").agg(
        count("*").alias("deliveries"),
        mean_duration(delay, DAY).alias("avg_delay"),
        percent(count_if(delay > 0), count("*")).alias("late_pct"),
        mean_duration(when(delay > 0, delay), DAY).alias("avg_late_days"),
    )
    probabilities = {"median_delay": Fraction(1, 2), "p90_delay": Fraction(9, 10)}
    delay_days = delays.select("state", seconds_to_units(delay, DAY).alias("days"))
    quantiles = exact_quantiles(delay_days, ["state"], "days", probabilities)
    return null_safe_join(delay_stats, quantiles, ["state"]).select(
        "state", "deliveries", "avg_delay", *probabilities, "late_pct", "avg_late_days"
    )


def delivery_delay_by_category(orders: DataFrame) -> DataFrame:
    """Compute delay and late revenue per category, counting each order once per category."""
    items = explode_items_with_flags(
        _filter_with_delivery_dates(orders),
        delay_seconds(),
        fields=["product_category"],
    )
    is_counted = col("counts_group")
    is_late = col("delay_seconds") > 0
    return items.groupBy("product_category").agg(
        count_if(is_counted).alias("deliveries"),
        mean_duration(when(is_counted, col("delay_seconds")), DAY).alias("avg_delay"),
        percent(count_if(is_counted & is_late), count_if(is_counted)).alias("late_pct"),
        sum_as_amount(when(is_late, col("revenue_cents"))).alias("late_revenue"),
    )


def order_stage_funnel(orders: DataFrame) -> DataFrame:
    """Compute order counts per stage and mean time between stages for each purchase month.

    Stages are derived from timestamps only. An order drops out of the funnel at its first missing
    or out-of-order timestamp.
    """
    dated_orders = orders.filter(isnotnull("order.purchase_timestamp"))
    order_times = dated_orders.select(purchase_month(), "order.*")
    purchased_at = col("purchase_timestamp")
    approved_at = col("approved_at")
    delivered_at = col("delivered_customer_date")
    is_approved = approved_at >= purchased_at
    is_delivered = is_approved & (delivered_at >= approved_at)
    approval_seconds = when(is_approved, seconds_between(purchased_at, approved_at))
    transit_seconds = when(is_delivered, seconds_between(approved_at, delivered_at))
    return order_times.groupBy("purchase_month").agg(
        count("*").alias("purchased"),
        count_if(is_approved).alias("approved"),
        count_if(is_delivered).alias("delivered"),
        count_if(is_delivered & (delivered_at <= col("estimated_delivery_date"))).alias(
            "on_time"
        ),
        mean_duration(approval_seconds, HOUR).alias("avg_approval_hours"),
        mean_duration(transit_seconds, DAY).alias("avg_transit_days"),
    )


def open_order_backlog(orders: DataFrame) -> DataFrame:
    """Count open and overdue orders per state and day, up to the last purchase date.

    To avoid exploding each order into one row per open day, it emits +1 when it opens or becomes
    overdue and -1 when it is delivered. The backlog is the running sum of the daily deltas.
    """
    order_dates = _get_deliverable_orders(orders)
    purchase_date = col("bought")
    delivery_date = col("delivered")
    overdue_from = when(
        isnotnull("estimated"), greatest(purchase_date, date_add("estimated", 1))
    )

    def flag_undelivered_on(day: Column) -> Column:
        return (
            day.isNotNull() & (delivery_date.isNull() | (day < delivery_date))
        ).cast("int")

    open_delta = flag_undelivered_on(purchase_date)
    overdue_delta = flag_undelivered_on(overdue_from)
    zero = lit(0)
    events = stack(
        lit(3),
        *(purchase_date, lit(1), open_delta, zero),
        *(overdue_from, zero, zero, overdue_delta),
        *(delivery_date, zero, -open_delta, -overdue_delta),
    )
    counter_cols = ("purchases", "opened", "overdue")
    daily_deltas = checkpoint(
        order_dates.select("state", events.alias("day", *counter_cols))
        .filter(isnotnull("day"))
        .groupBy("state", "day")
        .agg(*(F.sum(name).alias(name) for name in counter_cols))
    )

    last_purchase_date = (
        daily_deltas.filter(col("purchases") > 0).agg(F.max("day")).scalar()
    )
    state_window = Window.partitionBy("state").orderBy("day")
    backlog = daily_deltas.select(
        "state",
        "day",
        least(date_sub(lead("day").over(state_window), 1), last_purchase_date).alias(
            "until"
        ),
        F.sum("opened").over(cumulative_frame(state_window)).alias("open_orders"),
        F.sum("overdue").over(cumulative_frame(state_window)).alias("overdue_orders"),
    )
    return backlog.filter(
        (col("open_orders") > 0) & (col("day") <= col("until"))
    ).select(
        "state",
        explode(sequence("day", "until")).alias("day"),
        "open_orders",
        "overdue_orders",
    )


def delivery_curve(orders: DataFrame) -> DataFrame:
    """Estimate the percentage of orders delivered within N calendar days, per state.

    Averaging completed deliveries is biased low because the slowest orders are still in transit.
    This uses the Kaplan-Meier estimator as of the last purchase date: orders not delivered by then
    are right-censored and stay in the risk set (``waiting``) for as long as they were observed.
    Returns one row per state and duration with at least one delivery. Excludes orders delivered
    before their purchase date, and ``delivered`` orders with no delivery date (unknown duration).
    """
    is_delivered = col("order.status").eqNullSafe("delivered")
    is_delivered_without_date = is_delivered & isnull("order.delivered_customer_date")
    order_dates = _get_deliverable_orders(orders.filter(~is_delivered_without_date))
    as_of_date = order_dates.agg(F.max("bought")).scalar()
    valid_orders = order_dates.filter(
        isnull("delivered") | (col("delivered") >= col("bought"))
    )
    observations = valid_orders.select(
        "state",
        datediff(least("delivered", as_of_date), "bought").alias("days"),
        (col("delivered") <= as_of_date).alias("arrived"),
    )
    state_window = Window.partitionBy("state").orderBy("days")
    at_risk_window = cumulative_frame(Window.partitionBy("state").orderBy(desc("days")))
    risk_table = observations.groupBy("state", "days").agg(
        F.sum(count("*")).over(at_risk_window).alias("waiting"),
        count_if("arrived").alias("delivered"),
    )
    survival = product(1 - col("delivered") / col("waiting")).over(
        cumulative_frame(state_window)
    )
    return risk_table.filter(col("delivered") > 0).withColumn(
        "delivered_pct", (1 - survival) * 100
    )


def order_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from the change feed, merging consecutive equal statuses."""
    changes = updates.filter(isnotnull("order_id")).select(
        "order_id", "changed_at", "update_id", col("order_status").alias("status")
    )
    sort_cols = ["changed_at", "update_id"]

    def flag_period_starts(window: WindowSpec) -> dict[str, Column]:
        status = struct("status")
        return {
            "starts": (~lag(status).over(window).eqNullSafe(status)).cast("int"),
            "next_change": lead("changed_at").over(window),
        }

    def number_periods(window: WindowSpec) -> dict[str, Column]:
        return {"period_no": F.sum("starts").over(cumulative_frame(window)).cast("int")}

    # Sliced windows are more expensive, so use them only for hot keys.
    hot_keys = find_hot_keys(changes, "order_id")
    is_hot = col("order_id").isin(hot_keys)
    window = Window.partitionBy("order_id").orderBy(*sort_cols)
    numbered = changes.filter(~is_hot).distinct()
    numbered = numbered.withColumns(flag_period_starts(window)).withColumns(
        number_periods(window)
    )
    if hot_keys:
        hot_rows = checkpoint(changes.filter(is_hot).distinct())
        hot_rows = checkpoint(
            sliced_window(hot_rows, ["order_id"], sort_cols, flag_period_starts)
        )
        hot_rows = sliced_window(
            hot_rows, ["order_id"], sort_cols, number_periods, summed=["starts"]
        )
        numbered = numbered.unionByName(hot_rows)

    has_ended = count("next_change") == count("*")
    periods = numbered.groupBy("order_id", "period_no", "status").agg(
        F.min("changed_at").alias("valid_from"),
        when(has_ended, F.max("next_change")).alias("valid_to"),
        count("*").alias("changes"),
    )
    duration_seconds = seconds_between(col("valid_from"), col("valid_to"))
    return periods.withColumn("hours", seconds_to_units(duration_seconds, HOUR))


def delivery_delay_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report typical and tail delivery delays by customer state."""
    return delivery_delay_by_state(read_orders(spark, data_dir))


def delivery_delay_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery delays and revenue from late orders by product category."""
    return delivery_delay_by_category(read_orders(spark, data_dir))


def order_stage_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report funnel drop-off and stage durations by purchase month."""
    return order_stage_funnel(read_orders(spark, data_dir))


def open_order_backlog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the historical daily backlog of undelivered orders."""
    return open_order_backlog(read_orders(spark, data_dir))


def delivery_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delivery time distribution, accounting for undelivered orders."""
    return delivery_curve(read_orders(spark, data_dir))


def order_status_history_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table of how long each order spent in each status."""
    return save(
        order_status_history(read_typed(spark, data_dir, "order_updates")), output
    )
