"""Predict missing product categories from product descriptions and weights.

The model is multinomial naive Bayes, stored as tables. Words that occur in the most categories are
broadcast, since joining them would produce a row per listing, word and category. The remaining
words are joined, so every word of every description is used regardless of vocabulary size.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    create_map,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    ln,
    log1p,
    lower,
    map_from_entries,
    map_keys,
    map_values,
    pandas_udf,
    posexplode,
    regexp_extract_all,
    right,
    struct,
    when,
    xxhash64,
)

from orderloom.operators.joins import lookup_join
from orderloom.plans.documents import current_categories
from orderloom.sources.tables import read_typed
from orderloom.sources.workspace import new_folder, save, save_result

# Products whose id ends in one of these are held out of training to evaluate accuracy.
HELD_OUT_SUFFIXES = ("0", "1", "2")

# Maximum number of (word, category) counts to broadcast.
MAX_BROADCAST_USES = 500_000

_LISTING_KEYS = ["product_id", "listing"]


class CategoryModel(NamedTuple):
    """Naive Bayes count tables: word counts by category, and listing and word totals per category."""

    words: DataFrame
    categories: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryModel":
        return cls(*(spark.read.parquet(f"{path}/{table}") for table in cls._fields))


def build_product_listings(products: DataFrame) -> DataFrame:
    """Tokenize each distinct listing into ``words`` and add the product's ``known_category``.

    The tokens are all words of the description plus one for the log-scale weight bucket.
    """
    listings = (
        products.where(isnotnull("product_id")).drop("product_category_name").distinct()
    )
    words = regexp_extract_all(
        lower("product_description"), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    weight_token = concat_ws(":", lit("#weight"), floor(ln("product_weight_g")))
    return lookup_join(listings, current_categories(products), "product_id").select(
        "product_id",
        col("current_category").alias("known_category"),
        xxhash64("product_description", "product_weight_g").alias("listing"),
        array_append(coalesce(words, array()), weight_token).alias("words"),
    )


def fit_categories(listings: DataFrame, path: str | None = None) -> CategoryModel:
    """Count the words in labeled listings and save the model to a new directory."""
    path = path or new_folder(listings.sparkSession, "model")
    labeled = listings.select(col("known_category").alias("category"), "words").dropna()
    grouped = labeled.select("category", explode("words").alias("word")).groupBy(
        "word", "category"
    )
    word_counts = (
        grouped.count().groupBy("word").agg(collect_list(struct("category", "count")))
    )
    category_totals = labeled.groupBy("category").agg(
        count("*"), F.sum(array_size("words"))
    )
    return CategoryModel(
        save(word_counts.toDF("word", "uses"), f"{path}/words"),
        save(
            category_totals.toDF("category", "listings", "words"), f"{path}/categories"
        ),
    )


def predict_categories(
    model: CategoryModel,
    listings: DataFrame,
    max_broadcast_uses: int = MAX_BROADCAST_USES,
) -> DataFrame:
    """Return one ``predicted_category`` per product, from its highest-confidence listing.

    ``max_broadcast_uses`` only controls whether a word's counts are broadcast or joined.
    """
    fanout = array_size("uses")
    vocab_size = num_entries = max_rare_fanout = 0
    for num_categories, num_words in sorted(
        model.words.groupBy(fanout).count().collect(), reverse=True
    ):
        vocab_size = vocab_size + num_words
        num_entries = num_entries + num_words * num_categories
        if num_entries > max_broadcast_uses:
            max_rare_fanout = max(max_rare_fanout, num_categories)
    common = model.words.where(fanout > max_rare_fanout)
    rare = model.words.where(fanout <= max_rare_fanout)

    if max_rare_fanout:
        with_weights = listings.join(
            _aggregate_rare_words(listings, common, rare), _LISTING_KEYS, "left"
        )
    else:
        with_weights = listings.withColumns(
            {"weights": lit(None), "rare_words": lit(0)}
        )
    weights = coalesce("weights", create_map()).cast("map<string,double>")
    classify = _make_classifier(model.categories, common, vocab_size)
    rare_word_count = coalesce("rare_words", lit(0))
    prediction = classify(
        "words", map_keys(weights), map_values(weights), rare_word_count
    )
    by_product = with_weights.withColumn("choice", prediction).groupBy(
        "product_id", "known_category"
    )
    return by_product.agg(F.min("choice").category.alias("predicted_category"))


def _aggregate_rare_words(
    listings: DataFrame, common: DataFrame, rare: DataFrame
) -> DataFrame:
    """Return the ``rare_words`` count and per-category ``weights`` for listings with rare words."""
    words = listings.select(*_LISTING_KEYS, explode("words").alias("word"))
    words = words.join(broadcast(common.select("word")), "word", "left_anti")
    word_counts = words.groupBy(*_LISTING_KEYS, "word").agg(count("*").alias("times"))
    # Repartition by listing before exploding to avoid shuffling the per-category rows.
    joined = lookup_join(word_counts, rare, "word", "inner", words).repartition(
        *_LISTING_KEYS
    )
    exploded = joined.select(
        *_LISTING_KEYS, "times", posexplode("uses").alias("index", "use")
    )
    by_category = exploded.groupBy(*_LISTING_KEYS, "use.category").agg(
        F.sum(col("times") * log1p("use.count")).alias("weight"),
        F.sum(when(col("index") == 0, col("times")).otherwise(0)).alias("rare_words"),
    )
    return by_category.groupBy(*_LISTING_KEYS).agg(
        map_from_entries(collect_list(struct("category", "weight"))).alias("weights"),
        F.sum("rare_words").alias("rare_words"),
    )


def _make_classifier(
    categories: DataFrame, common: DataFrame, vocab_size: int
) -> Callable[..., Column]:
    """Build a UDF that classifies a listing from its words and rare-word aggregates.

    The UDF returns the best ``category`` and its ``doubt``, the inverse posterior probability.
    """
    category_rows = sorted(categories.collect(), reverse=True)
    labels = [row.category for row in category_rows]
    label_to_index = {label: index for index, label in enumerate(labels)}
    log_prior = np.log([row.listings for row in category_rows])
    log_denominator = np.log([row.words + vocab_size for row in category_rows])
    word_slices, label_indices, counts = {}, [], []
    for word, word_labels, word_counts in common.select(
        "word", "uses.category", "uses.count"
    ).collect():
        word_slices[word] = slice(
            len(label_indices), len(label_indices) + len(word_labels)
        )
        label_indices += map(label_to_index.get, word_labels)
        counts += word_counts
    broadcast_weights = common.sparkSession.sparkContext.broadcast(
        (word_slices, np.array(label_indices), np.log1p(counts))
    )

    def classify(
        words, rare_categories, rare_weights, known_word_count
    ) -> tuple[float, str | None]:
        if not labels:
            return 0.0, None
        weight_sums = np.zeros(len(labels))
        weight_sums[[label_to_index[label] for label in rare_categories]] = rare_weights
        word_slices, label_indices, weights = broadcast_weights.value
        for word_slice in filter(None, map(word_slices.get, words)):
            weight_sums[label_indices[word_slice]] += weights[word_slice]
            known_word_count += 1
        # Round so that floating-point summation order does not affect tie-breaking.
        scores = np.round(
            log_prior + weight_sums - known_word_count * log_denominator, 6
        )
        odds = np.exp(np.sort(scores)[::-1] - scores.max())
        return odds.cumsum()[-1], labels[scores.argmax()]

    @pandas_udf("doubt double, category string")
    def classify_batch(*columns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(classify, *columns), columns=["doubt", "category"])

    return classify_batch


def unknown_category_fill_job(
    spark: SparkSession,
    data_dir: str,
    held_out_suffixes: Sequence[str] = HELD_OUT_SUFFIXES,
    output: str | None = None,
) -> DataFrame:
    """Predict categories for uncategorized products, and for held-out ones to evaluate accuracy."""

    def fit_and_predict() -> DataFrame:
        listings = save(
            build_product_listings(read_typed(spark, data_dir, "raw_products"))
        )
        is_held_out = right("product_id", lit(1)).isin(*held_out_suffixes)
        model = fit_categories(listings.where(~is_held_out), output)
        return predict_categories(
            model, listings.where(is_held_out | isnull("known_category"))
        )

    return save_result(spark, fit_and_predict)
