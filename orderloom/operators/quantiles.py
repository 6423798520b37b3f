"""Exact quantiles per group, without sorting or collecting a group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    floor,
    isnotnull,
    lit,
    log1p,
    posexplode,
    signum,
    when,
)

from orderloom.operators.joins import null_safe_join
from orderloom.operators.windows import cumulative_frame

# Buckets are 0.4% wide, so a group of 64-bit values has at most about 22,000 of them.
_BUCKETS_PER_LOG_UNIT = 256


def ceil_share(count: Column, fraction: Fraction) -> Column:
    """Compute ``ceil(count * fraction)`` using integer arithmetic."""
    scaled = count * fraction.numerator + (fraction.denominator - 1)
    return call_function("div", scaled, lit(fraction.denominator))


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return one row per group with its non-null count ``n`` and one column per quantile.

    Quantile ``q`` is the ``ceil(n * q)``-th smallest value (nearest rank, no interpolation).
    Counts per distinct value are aggregated into a log-scale histogram. Its cumulative counts
    locate the bucket containing each target rank, and only that bucket's distinct values are sorted.
    """
    bucket = (
        signum(value_col) * floor(log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT)
    ).cast("int")
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .count()
        .withColumn("band", bucket)
    )

    group_window = Window.partitionBy(*group_cols)
    histogram = (
        counts.groupBy(*group_cols, "band")
        .agg(F.sum("count").alias("inside"))
        .withColumn("n", F.sum("inside").over(group_window))
        .withColumn(
            "below",
            F.sum("inside").over(cumulative_frame(group_window.orderBy("band")))
            - col("inside"),
        )
    )
    ranks = array(*(ceil_share(col("n"), quantile) for quantile in quantiles.values()))
    target_buckets = (
        histogram.select("*", posexplode(ranks).alias("share", "rank"))
        .withColumn("rank", col("rank") - col("below"))
        .filter(col("rank").between(1, col("inside")))
        .select(*group_cols, "band", "n", "share", "rank")
    )

    bucket_window = cumulative_frame(
        Window.partitionBy(*group_cols, "share").orderBy(value_col)
    )
    candidates = (
        null_safe_join(counts, target_buckets, [*group_cols, "band"], "inner")
        .withColumn("reached", F.sum("count").over(bucket_window))
        .filter(col("reached") >= col("rank"))
    )
    return candidates.groupBy(*group_cols).agg(
        F.max("n").alias("n"),
        *(
            F.min(when(col("share") == index, col(value_col))).alias(name)
            for index, name in enumerate(quantiles)
        ),
    )
