"""PageRank on the member co-occurrence graph, with edges weighted by the number of shared baskets.

Edges are never materialized. The sum of a member's incoming messages is the sum of its basket
totals minus its own contributions, so each iteration is linear in the total basket size.

With edge weights ``W`` and degrees ``D``, the scores are proportional to ``D u``, where
``(D - damping * W) u = 1``. The graph is undirected, which makes that system symmetric and
positive definite. Conjugate gradients (Hestenes and Stiefel, 1952) solve it in about half the
iterations of the power method; the variant of Chronopoulos and Gear (1989) needs one write per
iteration.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
)

from orderloom.operators.cooccurrence import explode_members
from orderloom.operators.joins import repeated_join
from orderloom.sources.workspace import save, save_result


def basket_pagerank(
    baskets: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    max_iterations: int = 200,
) -> DataFrame:
    """Return the PageRank ``score`` of each ``member``. Scores sum to 1.

    Every score is within relative ``tolerance`` of its exact value: if no residual exceeds ``e``,
    the relative error of each unknown, and of their sum, is at most ``e``.
    """
    max_residual = tolerance / (2 + tolerance)

    def compute_scores() -> DataFrame:
        basket_size = array_size("members")
        degrees = save(
            baskets.select(
                explode("members").alias("member"), (basket_size - 1).alias("others")
            )
            .groupBy("member")
            .agg(greatest(F.sum("others"), lit(1)).cast("double").alias("degree"))
        )
        indexed_baskets = baskets.filter(basket_size > 1).withColumn(
            "basket", monotonically_increasing_id()
        )
        memberships = save(explode_members(indexed_baskets))
        with repeated_join(memberships, "member") as join_baskets:
            visits = _solve_visits(
                degrees, join_baskets, damping, max_residual, max_iterations
            )
        score = col("visits") / visits.agg(F.sum("visits")).scalar()
        return visits.select("member", score.alias("score"))

    return save_result(baskets.sparkSession, compute_scores)


def _solve_visits(
    degrees: DataFrame,
    join_baskets: Callable[[DataFrame], DataFrame],
    damping: float,
    max_residual: float,
    max_iterations: int,
) -> DataFrame:
    """Solve for each member's ``visits`` (``D u``) until no residual exceeds ``max_residual``."""
    initial_values = {"solution": 0.0, "residual": 1.0, "direction": 0.0, "effect": 0.0}
    state = degrees.withColumns(
        {name: lit(value) for name, value in initial_values.items()}
    )

    residual = col("residual")
    degree = col("degree")
    precond_residual = residual / degree
    precond_matvec = residual - damping * col("received")
    prev_norm = alpha = None
    for _ in range(max_iterations):
        received = _aggregate_messages(
            join_baskets(state.select("member", precond_residual.alias("sent")))
        )
        state = save(
            state.join(received.hint("merge"), "member", "left").fillna(
                {"received": 0.0}
            )
        )
        norm, curvature, largest_residual = state.agg(
            F.sum(precond_residual * residual),
            F.sum(precond_residual * precond_matvec),
            F.max(F.abs(residual)),
        ).first()
        if largest_residual is None or largest_residual <= max_residual:
            return state.select("member", (degree * col("solution")).alias("visits"))

        beta = norm / prev_norm if prev_norm else 0.0
        alpha = norm / (curvature - beta * norm / alpha) if alpha else norm / curvature
        prev_norm = norm
        direction = precond_residual + beta * col("direction")
        direction_matvec = precond_matvec + beta * col("effect")
        state = state.select(
            "member",
            "degree",
            (col("solution") + alpha * direction).alias("solution"),
            (residual - alpha * direction_matvec).alias("residual"),
            direction.alias("direction"),
            direction_matvec.alias("effect"),
        )
    raise RuntimeError(f"PageRank did not converge in {max_iterations} passes")


def _aggregate_messages(messages: DataFrame) -> DataFrame:
    """Sum the ``sent`` values of each member's neighbors, once per shared basket."""
    # Each window partition is one basket, which already fit in a single input row.
    neighbor_sum = F.sum("sent").over(Window.partitionBy("basket")) - col("sent")
    return (
        messages.withColumn("received", neighbor_sum)
        .groupBy("member")
        .agg(F.sum("received").alias("received"))
    )
