"""Market basket analysis. A basket is the set of products or categories in one order."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_max,
    array_size,
    col,
    count,
    isnotnull,
    lit,
    sort_array,
    try_divide,
)

from orderloom.operators.cooccurrence import (
    Cooccurrence,
    explode_members,
    drop_rare_members,
)
from orderloom.operators.joins import lookup_join
from orderloom.operators.pagerank import basket_pagerank
from orderloom.schemas import UNKNOWN_CATEGORY
from orderloom.sources.tables import read_orders
from orderloom.sources.workspace import save, save_result


def product_baskets(orders: DataFrame) -> DataFrame:
    """Return a ``basket`` ID and sorted, distinct ``members`` for each order with products."""
    members = sort_array(array_distinct(array_compact("items.product_id")))
    orders_with_products = orders.filter(isnotnull(array_max("items.product_id")))
    return orders_with_products.select(
        col("_id").alias("basket"), members.alias("members")
    )


def products_bought_together(orders: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    return save_result(orders.sparkSession, lambda: _frequent_pairs(orders, min_orders))


def _frequent_pairs(orders: DataFrame, min_orders: int) -> DataFrame:
    baskets = save(product_baskets(orders))
    # Prune products in fewer than min_orders orders: they cannot be part of a frequent pair.
    product_counts = explode_members(baskets).groupBy("member").count()
    product_counts = save(product_counts.filter(col("count") >= min_orders))
    pairs = save(
        Cooccurrence(drop_rare_members(baskets, product_counts)).frequent_pairs(
            min_orders
        )
    )

    pairs_with_counts = pairs
    for side in "ab":
        side_counts = product_counts.toDF(side, f"orders_{side}")
        pairs_with_counts = lookup_join(
            pairs_with_counts, side_counts, side, sample_from=pairs
        )
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    basket_count = baskets.agg(count("*")).scalar()
    return pairs_with_counts.select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        col("together").alias("orders_together"),
        "orders_a",
        "orders_b",
        (col("together").cast("double") * basket_count / lift_denominator).alias(
            "lift"
        ),
    )


def frequent_category_sets(
    orders: DataFrame, min_orders: int = 5, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Return itemsets of known categories that meet both ``min_orders`` and ``min_support``."""
    return save_result(
        orders.sparkSession, lambda: _frequent_sets(orders, min_orders, min_support)
    )


def _frequent_sets(
    orders: DataFrame, min_orders: int, min_support: Fraction
) -> DataFrame:
    excluded = array(lit(UNKNOWN_CATEGORY), lit(None))
    categories = orders.select(
        array_except("items.product_category", excluded).alias("items")
    )
    baskets = save(categories.filter(array_size("items") > 0))
    basket_count = baskets.count()
    min_count = max(min_orders, math.ceil(basket_count * min_support))

    # FP-growth rounds its count threshold up, so subtract 0.5 to get exactly min_count.
    support = min(1.0, (min_count - 0.5) / max(basket_count, 1))
    itemsets = FPGrowth(minSupport=support).fit(baskets).freqItemsets
    return itemsets.filter(col("freq") >= min_count).select(
        sort_array("items").alias("categories"),
        array_size("items").alias("set_size"),
        col("freq").alias("orders_count"),
        try_divide("freq", lit(basket_count)).alias("support"),
    )


def product_copurchase_rank(orders: DataFrame) -> DataFrame:
    """Return each product's neighbor count and PageRank in the co-purchase graph."""
    return save_result(orders.sparkSession, lambda: _compute_pagerank(orders))


def _compute_pagerank(orders: DataFrame) -> DataFrame:
    baskets = save(product_baskets(orders))
    neighbor_counts = Cooccurrence(baskets).neighbor_counts()
    ranked = basket_pagerank(baskets).join(
        neighbor_counts.hint("merge"), "member", "left"
    )
    return ranked.select(
        col("member").alias("product_id"), "neighbors", "score"
    ).fillna({"neighbors": 0})


def products_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently co-purchased product pairs for cross-selling."""
    return products_bought_together(read_orders(spark, data_dir))


def frequent_category_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent category itemsets for bundling."""
    return frequent_category_sets(read_orders(spark, data_dir))


def product_copurchase_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by centrality in the co-purchase graph."""
    return product_copurchase_rank(read_orders(spark, data_dir))
