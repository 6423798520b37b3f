"""Skew-aware joins for data where one key, such as a guest account or a best seller, dominates."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from orderloom.sources.workspace import save

HOT_KEY_ROWS_SETTING = "spark.orderloom.hotKeyRows"

# Maximum number of keys in an IN filter, which is pushed down to the file statistics.
_MAX_LISTED_KEYS = 1_000
# The Bloom filter's false positive rate is about 1%, and rises once it reaches its maximum size.
_KEYS_PER_BLOOM_ROW = 5
_MAX_SIEVE_ROWS = 2**20
_SAMPLED_ROWS_PER_HOT_KEY = 50
_SALTS_PER_TASK = 4
_SALT_COLUMN = "_salt"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether the frame's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(frame) <= threshold


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for ``frame``, based on its file sizes."""
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_if_small(frame: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` ahead of expensive per-row work if a scan may leave cores idle.

    A DataFrame with at least one full file split per core is not shuffled.
    """
    spark = frame.sparkSession
    cores = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return (
        frame.repartition(cores, key)
        if estimate_size_bytes(frame) < cores * split_bytes
        else frame
    )


def find_hot_keys(frame: DataFrame, key: str, min_rows: int | None = None) -> list:
    """Sample ``frame`` for values of ``key``, including null, with about ``min_rows`` or more rows.

    The list only affects how work is distributed, never the results. Its size limit is high
    enough that a key beyond the limit holds at most a quarter of one task's share of the rows.
    """
    return find_hot_keys_by_column(frame, [key], min_rows)[key]


def find_hot_keys_by_column(
    frame: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> dict[str, list]:
    """Like ``find_hot_keys``, but for several columns of the same type in a single pass."""
    min_rows = min_rows or _hot_key_threshold(frame.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    sampled = frame.select(*keys).sample(fraction, seed=0)
    counts = sampled.select(posexplode(array(*keys))).groupBy("pos", "col").count()
    hot_counts = counts.filter(col("count") >= min_rows * fraction).orderBy(
        desc("count")
    )
    top_counts = hot_counts.limit(
        len(keys) * max(_MAX_LISTED_KEYS, _salt_count(frame.sparkSession))
    )
    hot_keys = {key: [] for key in keys}
    for position, value, _ in top_counts.collect():
        hot_keys[keys[position]].append(value)
    return hot_keys


def prefilter_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prefilter ``table`` without a shuffle, keeping at least the rows whose ``key`` is in ``batch``.

    Uses predicate pushdown for a very small batch, or a semi join if the keys can be broadcast.
    For a larger batch or a small table, the table is returned unfiltered.
    """
    if fits_broadcast(table):
        return table
    keys = batch.select(key).dropna()
    key_rows = keys.limit(_MAX_LISTED_KEYS + 1).collect()
    if len(key_rows) <= _MAX_LISTED_KEYS:
        return save(table.filter(col(key).isin({row[key] for row in key_rows})))
    return (
        table.join(broadcast(keys), key, "left_semi") if fits_broadcast(keys) else table
    )


def prefilter_with_bloom(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Like ``prefilter_by_keys``, but use a Bloom filter for a saved batch too large to broadcast."""
    filtered = prefilter_by_keys(table, batch, key)
    return (
        split_by_bloom_filter(table, batch, key)[0]
        if filtered is table and not fits_broadcast(table)
        else filtered
    )


def split_by_bloom_filter(
    table: DataFrame, batch: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into rows whose ``keys`` may occur in a saved ``batch`` and all other rows.

    The table is not shuffled. It is checked against a Bloom filter of the batch: a broadcast table
    of bounded size, in which each key sets four bits of one row.
    """
    num_buckets = min(batch.count() // _KEYS_PER_BLOOM_ROW + 1, _MAX_SIEVE_ROWS)
    key_hash = xxhash64(*keys)
    bucket = pmod(shiftright(key_hash, 24), lit(num_buckets))
    mask = lit(0)
    for shift in range(0, 24, 6):
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    bloom_filter = broadcast(
        batch.groupBy(bucket.alias("_row")).agg(bit_or(mask).alias("_bits"))
    )
    might_match = (bucket == col("_row")) & (col("_bits").bitwiseAND(mask) == mask)
    return table.join(bloom_filter, might_match, "left_semi"), table.join(
        bloom_filter, might_match, "left_anti"
    )


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, hot: Sequence, how: str = "left"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting ``hot`` keys to spread them across all tasks.

    Only the lookup rows for those keys are replicated, once per salt value.
    """
    if not hot:
        return facts.join(lookup, key, how)
    salted_lookup = _add_salt(lookup.filter(isnotnull(key)), key, repeated=hot)
    return (
        _add_salt(facts, key, dealt=hot)
        .join(salted_lookup, [key, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


@contextmanager
def repeated_join(
    facts: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable salted inner join function that shuffles the saved ``facts`` only once.

    Lookups are never broadcast, however small, since each would have to pass through the driver.
    """
    hot_keys = find_hot_keys(facts, key)
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    # Spark drops a constant salt from the join keys, which would force another shuffle of the facts.
    join_keys = [key, _SALT_COLUMN] if hot_keys else [key]
    salted_facts = _add_salt(facts, key, dealt=hot_keys).repartition(
        num_partitions, *join_keys
    )
    salted_facts = salted_facts.sortWithinPartitions(*join_keys).persist()

    def join(lookup: DataFrame) -> DataFrame:
        return salted_facts.join(
            _add_salt(lookup, key, repeated=hot_keys).hint("merge"), join_keys
        ).drop(_SALT_COLUMN)

    try:
        yield join
    finally:
        salted_facts.unpersist()


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup table of any size that has few rows per key.

    A lookup within the broadcast threshold gets an explicit hint, since Spark could otherwise fall
    back to an unsalted shuffle. Above the threshold, the facts' hot keys are salted. Pass a cheaper
    DataFrame with the same keys as ``sample_from`` to sample hot keys from it instead.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), key, how)
    hot_keys = find_hot_keys(facts if sample_from is None else sample_from, key)
    return salted_join(facts, lookup, key, hot_keys, how)


def sparse_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run a left or anti ``lookup_join`` on saved tables without shuffling most unmatched facts."""
    if fits_broadcast(lookup):
        return lookup_join(facts, lookup, key, how)
    candidates, unmatched = split_by_bloom_filter(facts, lookup, key)
    return lookup_join(candidates, lookup, key, how).unionByName(
        unmatched, allowMissingColumns=True
    )


def summary_join(facts: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Left join facts to a summary just grouped by ``key``, which salting would shuffle again.

    Facts with hot keys are not shuffled; they get their single summary row from a broadcast join.
    """
    if fits_broadcast(summary):
        return lookup_join(facts, summary, key)
    hot_keys = find_hot_keys(facts, key)
    if not hot_keys:
        return facts.join(summary, key, "left")
    is_hot = null_safe_isin(key, hot_keys)
    hot_joined = facts.filter(is_hot).join(
        broadcast(summary.filter(is_hot)), key, "left"
    )
    return facts.filter(~is_hot).join(summary, key, "left").unionByName(hot_joined)


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, hot_left: Sequence | None = None
) -> DataFrame:
    """Left join with possible skew on either side, salting each key on the side where it is hot."""
    if fits_broadcast(right):
        return left.join(broadcast(right), key, "left")
    right = right.filter(isnotnull(key))
    hot_left = find_hot_keys(left, key) if hot_left is None else hot_left
    hot_right = [value for value in find_hot_keys(right, key) if value not in hot_left]
    if not hot_right:
        return salted_join(left, right, key, hot_left)
    joined = _add_salt(left, key, dealt=hot_left, repeated=hot_right).join(
        _add_salt(right, key, dealt=hot_right, repeated=hot_left).withColumn(
            "_found", lit(True)
        ),
        [key, _SALT_COLUMN],
        "left",
    )
    # Keys that are hot on the right always match, so drop unmatched rows from empty salt buckets.
    return joined.filter(col("_found") | ~null_safe_isin(key, hot_right)).drop(
        _SALT_COLUMN, "_found"
    )


def fan_out_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run an inner join whose output far exceeds its input, balancing the output across tasks."""
    spark = left.sparkSession
    repartitioned = left.repartition(get_shuffle_partitions(spark), *left.columns)
    if fits_broadcast(right):
        return repartitioned.join(broadcast(right), key)
    hot_keys = find_hot_keys(left, key, max(1_000, _salt_count(spark)))
    return salted_join(repartitioned, right, key, hot_keys, "inner")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run an inner or left join on grouping keys, treating nulls as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def null_safe_isin(key: str, values: Sequence) -> Column:
    """Check whether ``key`` is in ``values``, which may include null. The result is never null."""
    non_null_values = [value for value in values if value is not None]
    return when(isnull(key), None in values).otherwise(col(key).isin(non_null_values))


def _salt_count(spark: SparkSession) -> int:
    return _SALTS_PER_TASK * get_shuffle_partitions(spark)


def _hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is salted, by default well above the replication factor."""
    default = max(10_000, 10 * _salt_count(spark))
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(default)))


def _add_salt(
    frame: DataFrame, key: str, dealt: Sequence = (), repeated: Sequence = ()
) -> DataFrame:
    """Add a salt column: hashed for ``dealt`` keys, one row per salt for ``repeated`` keys, else 0.

    The salt does not depend on row order, so a retried task sends each row to the same partition.
    The hash includes the partition id to separate exact duplicates.
    """
    num_salts = _salt_count(frame.sparkSession)
    salt = lit(0)
    if dealt:
        hashed_salt = pmod(F.hash(spark_partition_id(), *frame.columns), lit(num_salts))
        salt = when(null_safe_isin(key, dealt), hashed_salt).otherwise(0)
    salted = frame.withColumn(_SALT_COLUMN, salt)
    if repeated:
        max_salt = when(null_safe_isin(key, repeated), num_salts - 1).otherwise(
            col(_SALT_COLUMN)
        )
        salted = salted.withColumn(
            _SALT_COLUMN, explode(sequence(_SALT_COLUMN, max_salt))
        )
    return salted
