"""Forecast daily revenue per category.

A single category's daily revenue is mostly noise, so the forecast combines three more stable
components: the recent shop-wide level, weekday seasonality and the category's revenue share.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from orderloom.functions.money import cents_to_amount, total
from orderloom.functions.times import day_literal
from orderloom.operators.joins import null_safe_join
from orderloom.plans.revenue import daily_category_cents
from orderloom.sources.tables import read_orders
from orderloom.sources.workspace import checkpoint

START = "2023-10-02"

_LEVEL_DAYS = 28
_SHARE_HALF_LIFE_WEEKS = 13


def forecast_category_revenue(
    orders: DataFrame, start: str, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual daily revenue per category for ``horizon_days`` from ``start``.

    The forecast uses only orders purchased before ``start`` and covers every category in them.
    """
    first_day = day_literal(start)
    last_day = date_add(first_day, horizon_days - 1)
    sales = checkpoint(daily_category_cents(orders).filter(col("day") <= last_day))

    age_days = datediff(first_day, "day")
    revenue = greatest("cents", lit(0))
    decay = F.pow(0.5, floor((age_days - 1) / 7) / _SHARE_HALF_LIFE_WEEKS)
    history = sales.filter(age_days > 0).withColumn("weighted", revenue * decay)

    level = total(when(age_days <= _LEVEL_DAYS, revenue)) / least(
        F.max(age_days), lit(_LEVEL_DAYS)
    )
    by_weekday = (
        total(when(F.weekday("day") == weekday, col("weighted")))
        for weekday in range(7)
    )
    shop_stats = history.agg(
        struct(
            level.alias("level"),
            total("weighted").alias("weighted"),
            array(*by_weekday).alias("by_weekday"),
        )
    ).scalar()

    grid = (
        history.groupBy("product_category")
        .agg(F.sum("weighted").alias("weighted"))
        .withColumn("shop", shop_stats)
        .withColumn("day", explode(sequence(first_day, last_day)))
    )
    category_share = try_divide("weighted", "shop.weighted")
    weekday_factor = 7 * try_divide(
        get("shop.by_weekday", F.weekday("day")), "shop.weighted"
    )
    forecast_cents = col("shop.level") * weekday_factor * category_share
    return (
        null_safe_join(grid, sales, ["product_category", "day"])
        .select(
            "product_category",
            "day",
            cents_to_amount("cents").alias("actual_revenue"),
            cents_to_amount(forecast_cents).alias("forecast_revenue"),
        )
        .fillna(0.0)
    )


def category_revenue_forecast_job(
    spark: SparkSession, data_dir: str, start: str = START
) -> DataFrame:
    """Forecast four weeks of category revenue from ``start``, with actuals for comparison."""
    return forecast_category_revenue(read_orders(spark, data_dir), start)
