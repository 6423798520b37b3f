"""Recommend products to each customer based on category affinity and product popularity.

A product's score is proportional to the probability that the customer buys it next: the category
probability (their own purchases smoothed with the global distribution) times its category share.

To avoid a cross join of customers and products, products are ranked by popularity within each
``shelf``: one ranking per category and one overall. If a customer owns ``n`` products in a ranking,
the best ``k`` others are among its first ``n + k``, so those candidates give the exact top ``k``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    row_number,
    sequence,
    when,
)

from orderloom.functions.documents import unnest
from orderloom.functions.text import null_safe_key
from orderloom.functions.times import time_literal
from orderloom.operators.joins import lookup_join
from orderloom.operators.windows import sliced_window, cumulative_frame, unbounded_frame
from orderloom.plans.customers import filter_dated_person_orders
from orderloom.schemas import UNKNOWN_CATEGORY
from orderloom.sources.tables import read_orders
from orderloom.sources.workspace import new_folder, save, scratch_space

CUTOFF = "2023-10-01"

_ALL_CATEGORIES = "*"
_RANK_BLOCK_SIZE = 1_000


def recommend_products(
    history: DataFrame, top_k: int = 5, smoothing: float = 5.0
) -> DataFrame:
    """Return the ``top_k`` products each customer has not yet purchased, with their ``rank``.

    The global prior has the same weight as ``smoothing`` products purchased by the customer.
    """
    items = unnest(
        history, "items", ["product_id", "product_category"], "customer.unique_id"
    )
    purchases = save(
        items.filter(isnotnull("unique_id") & isnotnull("product_id"))
        .groupBy("unique_id", "product_id")
        .agg(F.min(nullif("product_category", lit(UNKNOWN_CATEGORY))).alias("category"))
    )
    category_keys = array(null_safe_key(F.min("category")), lit(_ALL_CATEGORIES))
    popularity = save(
        purchases.groupBy("product_id")
        .agg(category_keys.alias("shelves"), count("*").alias("buyers"))
        .select("product_id", explode("shelves").alias("shelf"), "buyers")
    )
    affinities = save(
        lookup_join(purchases, popularity, "product_id")
        .groupBy("unique_id", "shelf")
        .agg(count("*").alias("owned"))
    )

    candidate_pool = lookup_join(
        _generate_candidate_ranks(affinities, top_k),
        _rank_by_category(popularity),
        "place",
        "inner",
    )
    total_purchases = purchases.agg(count("*")).scalar()
    affinity_score = when(
        col("shelf") != _ALL_CATEGORIES, col("owned") * col("share")
    ).otherwise(0)
    score = affinity_score + smoothing * col("buyers") / total_purchases
    candidates = (
        candidate_pool.select("unique_id", "product_id", score.alias("score"))
        .unionByName(
            purchases.select("unique_id", "product_id"), allowMissingColumns=True
        )
        .groupBy("unique_id", "product_id")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("is_owned"))
        .filter(~col("is_owned"))
    )
    rank_window = Window.partitionBy("unique_id").orderBy(desc("score"), "product_id")
    return candidates.select(
        "unique_id", row_number().over(rank_window).alias("rank"), "product_id", "score"
    ).filter(col("rank") <= top_k)


def _rank_by_category(popularity: DataFrame) -> DataFrame:
    """Rank products per ``shelf``, returning the ``place`` join key and ``share`` of buyers."""
    ranked = sliced_window(
        popularity.withColumns({"descending": -col("buyers"), "one": lit(1)}),
        group=["shelf"],
        order=["descending", "product_id"],
        summed=["one", "buyers"],
        columns=lambda window: {
            "position": F.sum("one").over(cumulative_frame(window)),
            "share": col("buyers") / F.sum("buyers").over(unbounded_frame(window)),
        },
    )
    rank_key = concat_ws(" ", "position", "shelf").alias("place")
    return save(ranked.select(rank_key, "product_id", "buyers", "share"))


def _generate_candidate_ranks(affinities: DataFrame, top_k: int) -> DataFrame:
    """Generate ``place`` join keys for the first ``owned + top_k`` ranks per customer and ``shelf``.

    Ranks are exploded in blocks, so the rows for a customer who owns most of the catalog
    are distributed across many tasks.
    """
    max_rank = col("owned") + top_k
    block_starts = sequence(lit(1), max_rank, lit(_RANK_BLOCK_SIZE))
    blocks = affinities.withColumn("first", explode(block_starts))
    block_ranks = sequence(
        "first", least(max_rank, col("first") + _RANK_BLOCK_SIZE - 1)
    )
    ranks = blocks.repartition("unique_id", "first").withColumn(
        "position", explode(block_ranks)
    )
    return ranks.withColumn("place", concat_ws(" ", "position", "shelf"))


def product_recommendations_job(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, output: str | None = None
) -> DataFrame:
    """Write five recommendations per customer, based on purchases before ``cutoff``."""
    orders = filter_dated_person_orders(read_orders(spark, data_dir))
    history = orders.filter(col("order.purchase_timestamp") < time_literal(cutoff))
    path = output or new_folder(spark, "recommendations")
    with scratch_space(spark):
        return save(recommend_products(history), path)
