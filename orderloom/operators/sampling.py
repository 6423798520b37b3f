"""Deterministic stratified sampling with an exact sample size per stratum."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    row_number,
    shiftright,
    try_divide,
    xxhash64,
)

from orderloom.functions.text import null_safe_key
from orderloom.operators.joins import lookup_join, get_shuffle_partitions
from orderloom.operators.windows import cumulative_frame
from orderloom.sources.workspace import save

_BUCKETS_PER_TASK = 32
_MAX_BUCKET_BITS = 18


def stratified_sample(
    df: DataFrame,
    stratum: str,
    key: str,
    size: Callable[[Column], Column],
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``size(n)`` of each stratum's ``n`` rows and add ``weight`` (``n`` / size).

    Selects the rows with the lowest hashes of the unique ``key``, so row order does not matter.
    A histogram of the hashes' leading bits locates the cutoff bucket that completes each stratum's
    sample. Higher buckets are filtered out in the scan, and no task sorts more than one bucket
    at a time.
    """
    key_hash = xxhash64(lit(seed), key)
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    bucket = shiftright(key_hash, 64 - min(num_buckets.bit_length(), _MAX_BUCKET_BITS))
    bucketed = df.withColumns({"_stratum": null_safe_key(stratum), "_band": bucket})

    stratum_window = Window.partitionBy("_stratum")
    n = F.sum("count").over(stratum_window)
    sample_size = least(size(n), n)
    rows_before = F.sum("count").over(
        cumulative_frame(stratum_window.orderBy("_band"))
    ) - col("count")
    cutoff_buckets = (
        bucketed.groupBy("_stratum", "_band")
        .count()
        .withColumns(
            {"_places": sample_size - rows_before, "weight": try_divide(n, sample_size)}
        )
        .filter(col("_places").between(1, col("count")))
        .select("_stratum", col("_band").alias("_last_band"), "_places", "weight")
    )

    rank_in_bucket = row_number().over(
        Window.partitionBy("_stratum", "_band").orderBy(key_hash, key)
    )
    return (
        lookup_join(bucketed, save(cutoff_buckets), "_stratum", "inner")
        .filter(col("_band") <= col("_last_band"))
        .withColumn("_place", rank_in_bucket)
        .filter((col("_band") < col("_last_band")) | (col("_place") <= col("_places")))
        .select(*df.columns, "weight")
    )
