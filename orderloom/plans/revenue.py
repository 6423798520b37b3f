"""Revenue aggregations by location, time, category and product.

Window functions here run over aggregates per month, day, state or category, whose cardinality does
not grow with order volume. Product cardinality does, so products are ranked with a partial top-k
or a sliced window.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    isnotnull,
    lag,
    lit,
    row_number,
    sequence,
    stack,
    to_date,
    try_divide,
    when,
)

from orderloom.functions.documents import (
    delay_seconds,
    item_rows,
    explode_items_with_flags,
    order_cents,
    purchase_month,
    sum_cents,
    unnest,
)
from orderloom.functions.money import (
    cents,
    cents_to_amount,
    percent,
    total,
    sum_as_amount,
)
from orderloom.functions.text import most_frequent, spelling_key
from orderloom.functions.times import DAY, day_literal, seconds_to_units
from orderloom.operators.joins import null_safe_join
from orderloom.operators.windows import sliced_window, cumulative_frame, unbounded_frame
from orderloom.sources.tables import read_orders
from orderloom.sources.workspace import checkpoint


def state_scorecard(orders: DataFrame) -> DataFrame:
    """Return order count, revenue, delay, repeat rate and top payment type per customer state."""
    top_payment_types = (
        unnest(orders, "payments", ["payment_type"], "customer.state")
        .groupBy("state", "payment_type")
        .count()
        .groupBy("state")
        .agg(most_frequent("payment_type", "count").alias("top_payment_type"))
    )
    state_kpis = _kpis_by(
        orders.withColumn("state", col("customer.state")), "state"
    ).select(
        "state",
        "orders_count",
        cents_to_amount("cents").alias("total_revenue"),
        "avg_delay",
        "repeat_customer_rate_pct",
    )
    return null_safe_join(state_kpis, top_payment_types, ["state"])


def monthly_kpis(orders: DataFrame) -> DataFrame:
    """Return monthly orders, customers, revenue, growth over the prior calendar month and delay."""
    kpis = _kpis_by(
        orders.withColumn("purchase_month", purchase_month()), "purchase_month"
    )
    window = Window.orderBy("purchase_month")
    is_consecutive = add_months(lag("purchase_month").over(window), 1) == col(
        "purchase_month"
    )
    prev_cents = when(is_consecutive, lag("cents").over(window))
    return kpis.select(
        "purchase_month",
        "orders_count",
        "customers",
        cents_to_amount("cents").alias("total_revenue"),
        (cents_to_amount("cents") / col("orders_count")).alias("avg_order_value"),
        percent(col("cents") - prev_cents, prev_cents).alias("growth_pct"),
        "avg_delay",
    )


def _kpis_by(orders: DataFrame, key: str) -> DataFrame:
    """Compute order and account KPIs per ``key`` in one scan by pre-aggregating per account."""
    account_totals = (
        orders.select(key, "customer.id", order_cents(), delay_seconds())
        .groupBy(key, "id")
        .agg(
            count("*").alias("orders"),
            F.sum("order_cents").alias("cents"),
            F.sum("delay_seconds").alias("delay_seconds"),
            count("delay_seconds").alias("deliveries"),
        )
    )
    return account_totals.groupBy(key).agg(
        F.sum("orders").alias("orders_count"),
        count("id").alias("customers"),
        F.sum("cents").alias("cents"),
        try_divide(
            seconds_to_units(F.sum("delay_seconds"), DAY), F.sum("deliveries")
        ).alias("avg_delay"),
        percent(count_if(col("orders") >= 2), count("*")).alias(
            "repeat_customer_rate_pct"
        ),
    )


def revenue_by_status(orders: DataFrame) -> DataFrame:
    """Break down dashboard revenue and the amount paid by order status.

    The KPIs include every status, so this shows how much of them comes from canceled orders.
    """
    paid_cents = sum_cents("payments.payment_value").alias("paid_cents")
    grand_total = F.sum(F.sum("order_cents")).over(Window.partitionBy())
    return (
        orders.select("order.status", order_cents(), paid_cents)
        .groupBy("status")
        .agg(
            count("*").alias("orders_count"),
            sum_as_amount("order_cents").alias("total_revenue"),
            percent(F.sum("order_cents"), grand_total).alias("revenue_pct"),
            sum_as_amount("paid_cents").alias("total_paid"),
        )
    )


def revenue_change_effects(orders: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month revenue change into four additive effects.

    For products sold in both months, ``volume_effect`` is the change in units times the prior
    month's revenue per unit, and ``price_effect`` is the remainder. ``gained_revenue`` comes from
    products with no sales in the prior month, and ``lost_revenue`` is the negated prior revenue of
    products with none in the current month. Items with a null product ID cannot be matched, so
    they count as gained in one month and lost in the next. Items with null revenue are excluded.
    The output covers the second through the last month of the data.
    """
    dated_orders = orders.filter(isnotnull("order.purchase_timestamp"))
    first_month, last_month = dated_orders.agg(
        F.min(purchase_month()), F.max(purchase_month())
    ).first()
    product_keys = ["product_category", "product_id"]
    sales = item_rows(dated_orders, purchase_month(), fields=product_keys).filter(
        isnotnull("revenue_cents")
    )

    # Emit each sale for its own month and as the next month's baseline to avoid a self-join.
    month = col("purchase_month")
    amount = col("revenue_cents")
    one = lit(1)
    zero = lit(0)
    stacked_months = stack(
        lit(2),
        *(month, one, amount, zero, zero.cast("long")),
        *(add_months(month, 1), zero, zero.cast("long"), one, amount),
    )
    measures = ("units", "cents", "units_before", "cents_before")
    product_totals = (
        sales.select(*product_keys, stacked_months.alias("purchase_month", *measures))
        .groupBy("purchase_month", *product_keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )

    units, revenue, prev_units, prev_revenue = map(col, measures)
    in_both_months = isnotnull("product_id") & (units > 0) & (prev_units > 0)
    volume_effect = when(
        in_both_months, (units - prev_units) * try_divide(prev_revenue, prev_units)
    )
    effects = product_totals.groupBy("purchase_month", "product_category").agg(
        sum_as_amount(revenue - prev_revenue).alias("revenue_change"),
        sum_as_amount(volume_effect).alias("volume_effect"),
        sum_as_amount(revenue - prev_revenue - volume_effect).alias("price_effect"),
        sum_as_amount(when(~in_both_months, revenue)).alias("gained_revenue"),
        sum_as_amount(when(~in_both_months, -prev_revenue)).alias("lost_revenue"),
    )
    return effects.filter(
        (month > day_literal(first_month)) & (month <= day_literal(last_month))
    )


def revenue_cube(orders: DataFrame) -> DataFrame:
    """Build a cube of items, exact order counts, revenue and freight by month, state and category.

    Pre-aggregating at the finest grain avoids expanding every item into eight grouping sets.
    """
    flag_to_column = {
        "by_month": "purchase_month",
        "by_state": "state",
        "by_category": "product_category",
    }
    base_totals = (
        explode_items_with_flags(
            orders, purchase_month(), "customer.state", fields=["product_category"]
        )
        .groupBy(*flag_to_column.values())
        .agg(
            count("*").alias("items"),
            count_if("counts_order").alias("orders"),
            count_if("counts_group").alias("category_orders"),
            F.sum("revenue_cents").alias("revenue_cents"),
            F.sum(cents("freight_value")).alias("freight_cents"),
        )
    )
    grouping_flags = {
        flag: grouping(column) == 0 for flag, column in flag_to_column.items()
    }
    orders_count = when(
        grouping_flags["by_category"], F.sum("category_orders")
    ).otherwise(F.sum("orders"))
    cube = base_totals.cube(*flag_to_column.values()).agg(
        *(value.alias(flag) for flag, value in grouping_flags.items()),
        F.sum("items").alias("items_count"),
        orders_count.alias("orders_count"),
        sum_as_amount("revenue_cents").alias("total_revenue"),
        sum_as_amount("freight_cents").alias("total_freight"),
    )
    return cube.select(
        *flag_to_column, *(name for name in cube.columns if name not in flag_to_column)
    )


def top_categories_per_state(orders: DataFrame, limit: int = 3) -> DataFrame:
    """Return each state's top categories by revenue, with their share of the state's revenue."""
    totals = (
        item_rows(orders, "customer.state", fields=["product_category"])
        .groupBy("state", "product_category")
        .agg(total("revenue_cents").alias("cents"))
    )
    state_window = Window.partitionBy("state")
    rank_window = state_window.orderBy(
        desc("cents"), asc_nulls_last("product_category")
    )
    return totals.select(
        "state",
        row_number().over(rank_window).alias("rank"),
        "product_category",
        cents_to_amount("cents").alias("total_revenue"),
        percent("cents", F.sum("cents").over(state_window)).alias("share_pct"),
    ).filter(col("rank") <= limit)


def top_products_per_category(orders: DataFrame, limit: int = 10) -> DataFrame:
    """Return each category's top products by revenue, with exact unit, order and buyer counts."""
    product_keys = ["product_category", "product_id"]
    buyer_totals = (
        explode_items_with_flags(orders, "customer.unique_id", fields=product_keys)
        .filter(isnotnull("product_id"))
        .groupBy(*product_keys, "unique_id")
        .agg(
            F.sum("revenue_cents").alias("cents"),
            count("*").alias("items"),
            count_if("counts_group").alias("orders"),
        )
    )
    totals = buyer_totals.groupBy(*product_keys).agg(
        sum_as_amount("cents").alias("total_revenue"),
        F.sum("items").alias("items_count"),
        F.sum("orders").alias("orders_count"),
        count("unique_id").alias("buyers"),
    )
    rank_window = Window.partitionBy("product_category").orderBy(
        desc("total_revenue"), "product_id"
    )
    return totals.select(
        "product_category",
        row_number().over(rank_window).alias("rank"),
        *totals.columns[1:],
    ).filter(col("rank") <= limit)


def revenue_by_city(orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by normalized city name, showing its most frequent spelling."""
    spelling_totals = (
        orders.select("customer.state", "customer.city", order_cents())
        .groupBy("state", "city")
        .agg(count("*").alias("orders"), F.sum("order_cents").alias("cents"))
        .withColumn("city_key", spelling_key(col("city")))
    )
    return spelling_totals.groupBy("state", "city_key").agg(
        most_frequent("city", "orders").alias("city"),
        count("city").alias("spellings"),
        F.sum("orders").alias("orders_count"),
        sum_as_amount("cents").alias("total_revenue"),
    )


def daily_category_cents(orders: DataFrame) -> DataFrame:
    """Sum revenue in ``cents`` for each ``product_category`` and purchase ``day`` with items."""
    dated_orders = orders.filter(isnotnull("order.purchase_timestamp"))
    day = to_date("order.purchase_timestamp").alias("day")
    return (
        item_rows(dated_orders, day, fields=["product_category"])
        .groupBy("product_category", "day")
        .agg(total("revenue_cents").alias("cents"))
    )


def daily_revenue_trend(orders: DataFrame) -> DataFrame:
    """Return daily revenue per category with a 7-day moving average and a running total.

    Missing days are zero-filled across the full date range of the data.
    """
    sales = checkpoint(daily_category_cents(orders))
    date_spine = sales.agg(sequence(F.min("day"), F.max("day"))).scalar()
    zero_rows = (
        sales.select("product_category")
        .distinct()
        .select(
            "product_category", explode(date_spine).alias("day"), lit(0).alias("cents")
        )
    )
    series = (
        sales.unionByName(zero_rows)
        .groupBy("product_category", "day")
        .agg(total("cents").alias("cents"))
    )
    window = Window.partitionBy("product_category").orderBy("day")
    return series.select(
        "product_category",
        "day",
        cents_to_amount("cents").alias("revenue"),
        cents_to_amount(avg("cents").over(window.rowsBetween(-6, 0))).alias("mean_7d"),
        cents_to_amount(F.sum("cents").over(cumulative_frame(window))).alias(
            "running_revenue"
        ),
    )


def product_abc_classes(
    orders: DataFrame, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign each an ABC class.

    The class depends on the cumulative revenue share of the higher-ranked products.
    """
    products = (
        item_rows(orders, fields=["product_id"])
        .filter(isnotnull("product_id"))
        .groupBy("product_id")
        .agg(F.sum("revenue_cents").alias("cents"))
        .filter(col("cents") > 0)
    )
    ranked = sliced_window(
        checkpoint(products).withColumns({"descending": -col("cents"), "one": lit(1)}),
        group=[],
        order=["descending", "product_id"],
        summed=["one", "cents"],
        columns=lambda window: {
            "rank": F.sum("one").over(cumulative_frame(window)),
            "reached": F.sum("cents").over(cumulative_frame(window)),
            "overall": F.sum("cents").over(unbounded_frame(window)),
        },
    )
    preceding_x100 = (col("reached") - col("cents")).cast("decimal(19,0)") * 100
    grand_total = col("overall").cast("decimal(19,0)")
    abc_class = when(preceding_x100 < grand_total * a_pct, "A").when(
        preceding_x100 < grand_total * b_pct, "B"
    )
    return ranked.select(
        "product_id",
        cents_to_amount("cents").alias("total_revenue"),
        "rank",
        percent("reached", "overall").alias("cumulative_pct"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def state_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the main KPIs across states."""
    return state_scorecard(read_orders(spark, data_dir))


def monthly_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the main KPIs by month."""
    return monthly_kpis(read_orders(spark, data_dir))


def revenue_by_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by order status to show how much comes from undelivered orders."""
    return revenue_by_status(read_orders(spark, data_dir))


def revenue_change_effects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute month-over-month revenue changes to volume, price and product assortment."""
    return revenue_change_effects(read_orders(spark, data_dir))


def revenue_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute all subtotals for drill-downs by month, state and category."""
    return revenue_cube(read_orders(spark, data_dir))


def top_categories_per_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top categories by revenue in each state."""
    return top_categories_per_state(read_orders(spark, data_dir))


def top_products_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top products by revenue in each category."""
    return top_products_per_category(read_orders(spark, data_dir))


def revenue_by_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by city, merging spelling variants of each name."""
    return revenue_by_city(read_orders(spark, data_dir))


def daily_revenue_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily revenue series per category for charting."""
    return daily_revenue_trend(read_orders(spark, data_dir))


def product_abc_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ABC analysis to separate the highest-revenue products from the long tail."""
    return product_abc_classes(read_orders(spark, data_dir))
