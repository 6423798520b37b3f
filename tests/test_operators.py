"""Test generic operators against brute-force results on inputs with hot keys, ties and nulls."""

import itertools
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, lpad, nullif, spark_partition_id

from orderloom.operators.components import connected_components
from orderloom.operators.cooccurrence import Cooccurrence
from orderloom.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    lookup_join,
    many_to_many_join,
    repartition_if_small,
)
from orderloom.operators.pagerank import basket_pagerank
from orderloom.operators.quantiles import exact_quantiles
from orderloom.operators.windows import sliced_window, cumulative_frame, unbounded_frame
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.shops import frame


def generate_skewed_rows(count: int = 3000) -> list[tuple]:
    rng = random.Random(1)
    keys = (rng.choice(["hot", None, f"k{rng.randrange(200)}"]) for _ in range(count))
    return [
        (key, rng.choice([7, rng.randint(-500, 500)]), n) for n, key in enumerate(keys)
    ]


def skewed_df(spark):
    return frame(spark, "key string, value long, n long", generate_skewed_rows())


def get_largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def uncoalesced(strained):
    strained.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield strained
    strained.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_hot_keys_include_null(strained):
    assert set(find_hot_keys(skewed_df(strained), "key", min_rows=300)) == {"hot", None}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(strained, how):
    lookup_rows = [
        ("hot", 1),
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        ("k1", 4),
        ("unused", 5),
    ]
    facts = skewed_df(strained)
    lookup = frame(strained, "key string, detail int", lookup_rows)
    assert_same_rows(
        lookup_join(facts, lookup, "key", how), facts.join(lookup, "key", how)
    )


def test_join_with_hot_keys_on_either_side_matches_plain_join(strained):
    keys = ["hot"] * 25 + ["k1"] * 25 + ["unused"] * 25 + [None] * 25 + ["k2"]
    right_rows = [(key, i % 2) for i, key in enumerate(keys)]
    left = skewed_df(strained)
    right = frame(strained, "key string, detail int", right_rows)
    assert_same_rows(
        many_to_many_join(left, right, "key"), left.join(right, "key", "left")
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(uncoalesced):
    facts = uncoalesced.range(0, 4000, 1, 40).selectExpr("id div 4000 AS key")
    lookup = uncoalesced.range(100).toDF("key")
    assert get_largest_task_share(facts.join(lookup, "key", "left")) == 1
    assert get_largest_task_share(lookup_join(facts, lookup, "key")) < 0.35


def test_underestimated_lookup_does_not_fall_back_to_unsalted_shuffle_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    # Spark assumes short strings, so this table is far larger than its size estimate.
    lookup = session.range(2000).select(
        lpad(col("id").cast("string"), 300, "0").alias("key")
    )
    lookup = lookup.distinct()
    assert fits_broadcast(lookup)

    facts = session.range(100_000).selectExpr("string(id div 100000) AS key")
    counts_df = lookup_join(facts, lookup, "key", "left_anti").groupBy("key").count()
    assert to_sorted_rows(counts_df) == [("0", 100_000)]
    executed_plan = counts_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "SortMergeJoin" not in executed_plan and "ShuffledHashJoin" not in executed_plan
    )


@pytest.mark.parametrize("group", [["key"], []])
def test_sliced_window_matches_plain_window_and_splits_skewed_groups(
    uncoalesced, group
):
    def build_window_columns(window):
        return {
            "running": F.sum("amount").over(cumulative_frame(window)),
            "overall": F.sum("amount").over(unbounded_frame(window)),
            "before": lag("label").over(window),
            "after": lead("value").over(window),
        }

    df = skewed_df(uncoalesced).withColumns(
        {"amount": nullif(col("n") % 5, lit(0)), "label": nullif(col("n") % 3, lit(0))}
    )
    actual = sliced_window(
        df, group, ["value", "n"], build_window_columns, summed=["amount"]
    )
    expected = df.withColumns(
        build_window_columns(Window.partitionBy(*group).orderBy("value", "n"))
    )
    assert_same_rows(actual, expected)
    assert get_largest_task_share(actual) < 0.3


def test_exact_quantiles_use_nearest_rank(strained):
    quantiles = {"low": Fraction(1, 100), "median": Fraction(1, 2), "most": Fraction(1)}
    values_by_key = defaultdict(list)
    for key, value, n in generate_skewed_rows():
        values_by_key[key].append(value * 1000 + n % 4)
    expected = {
        key: (
            len(values),
            *(
                sorted(values)[math.ceil(len(values) * q) - 1]
                for q in quantiles.values()
            ),
        )
        for key, values in values_by_key.items()
    }
    rows = [
        (key, value)
        for key, values in values_by_key.items()
        for value in [*values, None]
    ]
    df = frame(strained, "key string, value long", rows)
    actual = exact_quantiles(df, ["key"], "value", quantiles)
    assert {row[0]: row[1:] for row in to_sorted_rows(actual)} == expected


def test_connected_components_handle_long_chains_and_hubs_across_batches(strained):
    chain = [
        (f"chain{n:04}", f"link{n + step:04}") for n in range(300) for step in (0, 1)
    ]
    hub_node = [("hub", f"spoke{n}") for n in range(200)] + [("hub rim", "spoke7")]
    hub_label = [(f"crowd{n}", "shared") for n in range(200)]
    name_collisions = [("shared", "chain0001"), ("shared", "chain0001")]
    subgraphs = [chain, hub_node, hub_label, name_collisions]

    edges = frame(
        strained,
        "node string, label string",
        [edge for subgraph in subgraphs for edge in subgraph],
    )
    actual = defaultdict(list)
    for node, component in to_sorted_rows(connected_components(edges).nodes):
        actual[component].append(node)
    expected = (sorted({node for node, _ in subgraph}) for subgraph in subgraphs)
    assert sorted(map(sorted, actual.values())) == sorted(expected)


def generate_random_baskets() -> list[list[str]]:
    rng = random.Random(2)
    products = [f"p{n}" for n in range(90)]
    sizes = [rng.choice([1, 2, 3, 4]) for _ in range(200)] + [5, 6, 30, 30, 40, 50]
    baskets = [
        {*rng.sample(products, size), *rng.choice([[], ["hot"]])} for size in sizes
    ]
    disconnected = [
        {"alone"},
        {"x", "y"},
        {"y", "z"},
        *[{"t1", "t2", "t3", "t4", "t5"}] * 3,
    ]
    return [sorted(basket) for basket in baskets + disconnected]


def create_baskets_df(spark, baskets):
    rows = [(str(basket_id), basket) for basket_id, basket in enumerate(baskets)]
    return frame(spark, "basket string, members array<string>", rows)


def count_pairs(baskets) -> Counter:
    return Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )


def test_cooccurrence_counts_small_and_large_baskets_exactly(strained):
    baskets = generate_random_baskets()
    pair_counts = count_pairs(baskets)
    cooccurrence = Cooccurrence(create_baskets_df(strained, baskets), small_basket=4)
    expected_pairs = [
        (*pair, count) for pair, count in pair_counts.items() if count >= 3
    ]
    assert sorted(to_sorted_rows(cooccurrence.frequent_pairs(3))) == sorted(
        expected_pairs
    )
    assert dict(to_sorted_rows(cooccurrence.neighbor_counts())) == Counter(
        itertools.chain(*pair_counts)
    )


def test_cooccurrence_avoids_pair_explosion_for_large_baskets(spark):
    members = [f"p{n:06}" for n in range(90_000)]
    baskets = [members[:60_000], members[30_000:], members[40_000:40_002]]
    cooccurrence = Cooccurrence(create_baskets_df(spark, baskets))
    assert to_sorted_rows(cooccurrence.frequent_pairs(3)) == [("p040000", "p040001", 3)]
    degree_distribution = cooccurrence.neighbor_counts().groupBy("neighbors").count()
    assert dict(to_sorted_rows(degree_distribution)) == {59_999: 60_000, 89_999: 30_000}


def test_pagerank_matches_dense_matrix_reference_within_tolerance(strained):
    baskets = generate_random_baskets()
    index = {
        member: n for n, member in enumerate(sorted(set(itertools.chain(*baskets))))
    }
    weights = np.zeros((len(index), len(index)))
    for (src, dst), count in count_pairs(baskets).items():
        weights[index[src], index[dst]] = weights[index[dst], index[src]] = count
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * weights / weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(index)
    stationary_distribution = np.linalg.matrix_power(transition_matrix, 512)[0]

    scores = dict(to_sorted_rows(basket_pagerank(create_baskets_df(strained, baskets))))
    assert scores == pytest.approx(dict(zip(index, stationary_distribution)), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_repartitions_only_tables_too_small_to_use_all_cores(spark):
    small_df = spark.range(1_000, numPartitions=1)
    large_df = spark.range(10**12)
    rows = (
        repartition_if_small(small_df, "id")
        .select("id", spark_partition_id().alias("task"))
        .collect()
    )
    assert sorted(row.id for row in rows) == list(range(1_000))
    assert len({row.task for row in rows}) == spark.sparkContext.defaultParallelism
    assert repartition_if_small(large_df, "id") is large_df
