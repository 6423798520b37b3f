"""Approximate metrics with known error, based on fixed-size sketches and weighted sampling."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    get,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from orderloom.functions.documents import (
    delay_seconds,
    order_cents,
    purchase_month,
    unnest,
    nullify_non_finite_amounts,
)
from orderloom.functions.money import cents_to_amount
from orderloom.functions.times import DAY, seconds_to_units
from orderloom.operators.quantiles import ceil_share
from orderloom.operators.sampling import stratified_sample
from orderloom.plans.customers import filter_dated_person_orders
from orderloom.sources.tables import read_orders, read_typed
from orderloom.sources.workspace import save

PERCENTILES = (10, 50, 90, 99)

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# The relative rank error is at most 1 / 2,000.
_QUANTILE_ACCURACY = 2_000
# Sketches from the scan tasks are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of distinct buyers for each category and month."""
    # Hash the id because the sketch ignores empty strings, which are valid ids.
    buyer_hash = xxhash64("customer.unique_id").alias("person")
    valid_orders = filter_dated_person_orders(orders)
    purchases = unnest(
        valid_orders, "items", ["product_category"], purchase_month(), buyer_hash
    )
    sketch = hll_sketch_agg("person", _HLL_LOG_REGISTERS).alias("sketch")
    return purchases.groupBy("product_category", "purchase_month").agg(sketch)


def approx_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers by category-month, category, month and overall."""
    levels = lit(["category_month", "category", "month", "all"])
    estimates = sketches.cube("product_category", "purchase_month").agg(
        get(levels, grouping_id().cast("int")).alias("level"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
    )
    return estimates.select("level", "product_category", "purchase_month", "buyers")


def approx_kpi_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate monthly percentiles of order value and of delivery delay in days."""
    measures = orders.select(
        purchase_month(),
        cents_to_amount(order_cents()).alias("order_value"),
        seconds_to_units(delay_seconds(), DAY).alias("delay"),
    ).unpivot("purchase_month", None, "measure", "value")
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    summaries = measures.groupBy("purchase_month", "measure").agg(
        F.count("value").alias("n"),
        percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias("estimate"),
    )
    estimates = arrays_zip(lit(list(PERCENTILES)).alias("percentile"), "estimate")
    return summaries.select("purchase_month", "measure", "n", inline(estimates)).select(
        "purchase_month", "measure", "percentile", "n", "estimate"
    )


def approx_best_sellers(
    items: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find products with at least ``min_share`` of all units via a one-pass frequent-items sketch.

    Products up to ``tolerance`` below ``min_share`` may also be returned: the threshold is the
    midpoint of that range, and a sketch tracking ``n`` products has an error below ``3 / n`` of
    all units.
    """
    max_tracked = math.ceil(6 / tolerance)
    top_k = math.ceil(1 / (min_share - tolerance))
    sold_items = items.filter(isnotnull("product_id")).select(
        "product_id", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
    )
    partial_sketches = sold_items.groupBy("merge_group").agg(
        F.count("*").alias("units"),
        expr(f"approx_top_k_accumulate(product_id, {max_tracked})").alias("sketch"),
    )
    # Group by a constant so empty input yields no rows; a global aggregate would still yield one.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("units").alias("all_units"),
        expr("approx_top_k_combine(sketch)").alias("sketch"),
    )
    return (
        merged.select(
            "all_units", inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(col("count") >= (min_share - tolerance / 2) * col("all_units"))
        .select(col("item").alias("product_id"), col("count").alias("units"))
    )


def stratified_order_sample(
    orders: DataFrame,
    fraction: Fraction = Fraction(1, 20),
    min_orders: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Sample ``fraction`` of each state's documents (at least ``min_orders``) with a ``weight``."""
    sampled = stratified_sample(
        orders,
        stratum="customer.state",
        key="_id",
        size=lambda count: greatest(ceil_share(count, fraction), lit(min_orders)),
        seed=seed,
    )
    return nullify_non_finite_amounts(sampled)


def approx_distinct_buyers_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save mergeable buyer sketches and estimate distinct buyers by category and month."""
    return approx_distinct_buyers(
        save(buyer_sketches(read_orders(spark, data_dir)), output)
    )


def approx_kpi_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly order value and delivery delay percentiles in one pass."""
    return approx_kpi_quantiles(read_orders(spark, data_dir))


def approx_best_sellers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an export's best-selling products without counting every product."""
    return approx_best_sellers(read_typed(spark, data_dir, "raw_order_items"))


def stratified_order_sample_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a small weighted sample of the order store in which every state is represented."""
    sampled = save(stratified_order_sample(read_orders(spark, data_dir)), output)
    return sampled.select("_id", "customer.state", "order.status", "weight")
