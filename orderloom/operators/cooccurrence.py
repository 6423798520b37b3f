"""Exact co-occurrence counts without enumerating all member pairs of large baskets.

Baskets of at most ``MAX_SMALL_BASKET_SIZE`` members are paired directly, which bounds the pairs per
member. Members of larger baskets are grouped into *cells*: equivalence classes of members that occur
in exactly the same large baskets. Overlaps are counted between cells, so a large basket's cost
depends on its cell count (one, if it overlaps no other large basket) rather than its size squared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_xor,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    stack,
    when,
    xxhash64,
)

from orderloom.operators.joins import fan_out_join, fits_broadcast, lookup_join
from orderloom.sources.workspace import save

MAX_SMALL_BASKET_SIZE = 64


class Cooccurrence:
    """Pair statistics for ``baskets``, each a unique ``basket`` id and sorted, distinct ``members``.

    The constructor eagerly computes the cells of the large baskets and the overlaps between them.
    """

    def __init__(self, baskets: DataFrame, small_basket: int = MAX_SMALL_BASKET_SIZE):
        is_small = array_size("members") <= small_basket
        self._small = baskets.filter(is_small)
        large_basket_members = explode_members(baskets.filter(~is_small))

        # A cell id is a 128-bit fingerprint of its set of large baskets.
        hash_parts = (
            F.hex(bit_xor(xxhash64(lit(seed), "basket"))) for seed in range(2)
        )
        self._cells = save(
            large_basket_members.groupBy("member").agg(
                concat_ws("-", *hash_parts).alias("cell")
            )
        )

        representatives = self._cells.groupBy("cell").agg(
            F.min("member").alias("member"), count("*").alias("size")
        )
        basket_cells = save(
            lookup_join(large_basket_members, representatives, "member", "inner").drop(
                "member"
            )
        )
        basket_cells = basket_cells.select("basket", "cell", "size")
        join_sides = (
            basket_cells.toDF("basket", f"cell_{side}", f"size_{side}") for side in "ab"
        )
        cell_pairs = fan_out_join(*join_sides, "basket").filter(
            col("cell_a") <= col("cell_b")
        )
        overlaps = cell_pairs.groupBy("cell_a", "cell_b", "size_a", "size_b")
        self._overlaps = save(overlaps.agg(count("*").alias("in_large")))

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return pairs ``a`` < ``b`` whose basket count ``together`` is at least ``min_baskets``."""
        small_basket_pairs = self._small_pairs().select(
            "a", "b", (col("in_small") + col("in_large")).alias("together")
        )
        # Expand a cell pair only if all of its member pairs meet the threshold.
        expanded = self._overlaps.filter(col("in_large") >= min_baskets)
        for side in "ab":
            expanded = fan_out_join(expanded, self._cells_as(side), f"cell_{side}")
        frequent_in_large = expanded.filter(col("a") != col("b")).select(
            least("a", "b"), greatest("a", "b"), "in_large"
        )
        return (
            small_basket_pairs.filter(col("together") >= min_baskets)
            .union(frequent_in_large)
            .groupBy("a", "b")
            .agg(F.max("together").alias("together"))
        )

    def neighbor_counts(self) -> DataFrame:
        """Count the ``neighbors`` each ``member`` shares a basket with, omitting isolated members."""
        only_in_small = self._small_pairs().filter(col("in_large") == 0)
        small_basket_neighbors = only_in_small.select(
            explode(array("a", "b")).alias("member"), lit(1).alias("neighbors")
        )
        # Subtract one from a cell's self-overlap so a member is not counted as its own neighbor.
        reverse_size = when(col("cell_a") == col("cell_b"), -1).otherwise(col("size_a"))
        bidirectional = stack(lit(2), "cell_a", "size_b", "cell_b", reverse_size).alias(
            "cell", "size"
        )
        neighbor_sizes = self._overlaps.select(bidirectional)
        cell_neighbors = neighbor_sizes.groupBy("cell").agg(
            F.sum("size").alias("neighbors")
        )
        large_basket_neighbors = lookup_join(
            self._cells, cell_neighbors, "cell", "inner"
        ).drop("cell")
        return (
            small_basket_neighbors.unionByName(large_basket_neighbors)
            .groupBy("member")
            .agg(F.sum("neighbors").alias("neighbors"))
        )

    def _cells_as(self, side: str) -> DataFrame:
        return self._cells.withColumnsRenamed({"member": side, "cell": f"cell_{side}"})

    def _small_pairs(self) -> DataFrame:
        """Return pairs ``a`` < ``b`` from small baskets with ``in_small`` and ``in_large`` counts."""
        later_members = F.slice("members", col("index") + 2, array_size("members"))
        exploded = self._small.select(
            "members", posexplode("members").alias("index", "a")
        )
        exploded = exploded.select("a", explode(later_members).alias("b"))
        pair_counts = exploded.groupBy("a", "b").agg(count("*").alias("in_small"))
        if not (fits_broadcast(self._cells) and fits_broadcast(self._overlaps)):
            # Materialize so that hot-key sampling in the joins below does not recompute all pairs.
            pair_counts = save(pair_counts)
        pairs = pair_counts
        for side in "ab":
            pairs = lookup_join(
                pairs, self._cells_as(side), side, sample_from=pair_counts
            )
        key_orderings = (
            concat(f"cell_{x}", lit("/"), f"cell_{y}") for x, y in ("ab", "ba")
        )
        cell_pair_key = least(*key_orderings).alias("cells")
        return lookup_join(
            pairs.select("a", "b", "in_small", cell_pair_key),
            self._overlaps.select(cell_pair_key, "in_large"),
            "cells",
        ).fillna({"in_large": 0})


def drop_rare_members(baskets: DataFrame, frequent_members: DataFrame) -> DataFrame:
    """Filter large baskets to the ``member`` values in ``frequent_members``; keep small ones as is."""
    is_small = array_size("members") <= MAX_SMALL_BASKET_SIZE
    matched = lookup_join(
        explode_members(baskets.filter(~is_small)),
        frequent_members,
        "member",
        "left_semi",
    )
    pruned = matched.groupBy("basket").agg(
        sort_array(collect_list("member")).alias("members")
    )
    return baskets.filter(is_small).unionByName(save(pruned))


def explode_members(baskets: DataFrame) -> DataFrame:
    """Return one row per ``basket`` and ``member``."""
    return baskets.select("basket", explode("members").alias("member"))
