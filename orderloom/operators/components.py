"""Connected components by iterative graph contraction."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from orderloom.operators.joins import lookup_join
from orderloom.sources.workspace import save, save_result


class Components(NamedTuple):
    """The ``component`` of every ``node``, and of every ``label`` connected to another label.

    Any other label forms its own component, with the label as its id. A node without labels has
    no component.
    """

    nodes: DataFrame
    tied_labels: DataFrame


def connected_components(node_labels: DataFrame) -> Components:
    """Group nodes that are transitively connected through shared labels.

    ``node_labels`` has the columns ``node`` and ``label``. Each node is assigned its minimum label.
    Only nodes with multiple labels connect labels, so only they take part in the graph search.
    """
    min_label = F.min("label")
    max_label = F.max("label")
    nodes = save(
        node_labels.groupBy("node").agg(
            min_label.alias("least"), (min_label < max_label).alias("ties")
        )
    )
    edges = lookup_join(
        node_labels, nodes.filter("ties").select("node", "least"), "node", "inner"
    )
    label_components = find_component_roots(edges.select("label", "least")).toDF(
        "label", "component"
    )
    resolved = lookup_join(
        nodes.withColumnRenamed("least", "label"), label_components, "label"
    )
    component = coalesce("component", "label").alias("component")
    return Components(resolved.select("node", component), label_components)


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` that has a neighbor to the ``root`` node that identifies its component.

    ``edges`` has two columns of the same type. Direction, duplicates, self-loops and nulls are
    ignored.
    """
    return save_result(edges.sparkSession, lambda: _contract_graph(edges, depth=0))


def _contract_graph(edges: DataFrame, depth: int) -> DataFrame:
    """Merge each node into the lowest-hash node of its neighborhood, then recurse on the result.

    Ordering by hash shrinks the graph by a constant factor at each ``depth``, whereas ordering by
    id would shorten a sorted chain by one node. A hub's edges are aggregated before the shuffle.
    """

    def node_hash(column: str) -> Column:
        return xxhash64(lit(depth), column)

    valid_edges = edges.toDF("one", "other").filter(col("one") != col("other"))
    canonical_edges = valid_edges.select(
        least("one", "other"), greatest("one", "other")
    )
    edges = save(canonical_edges.toDF("one", "other").distinct())
    if edges.isEmpty():
        return edges.toDF("node", "root").limit(0)

    bidirectional = stack(lit(2), "one", "other", "other", "one").alias(
        "node", "neighbour"
    )
    min_hash_neighbor = min_by("neighbour", node_hash("neighbour")).alias("neighbour")
    parent = when(node_hash("neighbour") < node_hash("node"), col("neighbour"))
    parent_candidates = (
        edges.select(bidirectional).groupBy("node").agg(min_hash_neighbor)
    )
    parents = save(
        parent_candidates.select("node", coalesce(parent, "node").alias("parent"))
    )

    contracted = edges
    for endpoint in edges.columns:
        contracted = lookup_join(
            contracted,
            parents.toDF(endpoint, f"{endpoint}_parent"),
            endpoint,
            "inner",
            edges,
        )
    roots = _contract_graph(contracted.select("one_parent", "other_parent"), depth + 1)
    resolved = lookup_join(parents, roots.withColumnRenamed("node", "parent"), "parent")
    resolved = resolved.select("node", coalesce("root", "parent").alias("root"))
    return save(resolved) if depth else resolved
