"""Exact deduplication with heavy-hitter skew handling, using only DataFrame operations.

A Misra-Gries summary finds candidate frequent digests. An exact count verifies them and selects
the id to keep for each. The result is broadcast, so duplicates of a frequent text are resolved
without a shuffle. Only the remaining digests are shuffled, and none of them accounts for more
than a ``support`` fraction of the rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    regexp_replace,
    row_number,
    sha2,
    struct,
)

from orderloom.llm.corpus import materialize, sanitize_text

# The summary has 1 / SUPPORT counters, which bounds both broadcasts. This is the minimum support
# that Spark accepts.
SUPPORT = 1e-4

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def text_digest(text: Column | str = "text") -> Column:
    """Return the SHA-256 hex digest of a text after collapsing whitespace runs to one space."""
    return sha2(
        regexp_replace(sanitize_text(text), _IRREGULAR_WHITESPACE_PATTERN, " "), 256
    )


def group_exact_duplicates(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``digest`` for each input row.

    ``keep_id`` is the smallest id in the row's duplicate group, and is null only if every id in
    the group is null. Null and empty texts form one group, which excludes whitespace-only texts.
    Duplicate rows are each counted. Other columns are ignored, and empty input gives empty output.
    """
    digests = _compute_digests(docs)
    joined = digests.join(
        broadcast(find_frequent_groups(digests, support)), "digest", "left"
    )
    window = Window.partitionBy("digest")
    infrequent = joined.filter(isnull("group_size")).withColumns(
        {"keep_id": F.min("doc_id").over(window), "group_size": count("*").over(window)}
    )
    groups = joined.filter(isnotnull("group_size")).unionByName(infrequent)
    return groups.select("doc_id", "keep_id", "group_size", "digest")


def drop_exact_duplicates(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Deduplicate by text, keeping exactly one full row with the smallest id per group."""
    frequent_groups = find_frequent_groups(_compute_digests(docs), support)
    rows = docs.select(text_digest().alias("digest"), struct("*").alias("row"))
    is_candidate = isnull("group_size") | col("keep_id").eqNullSafe(col("row.doc_id"))
    candidates = rows.join(broadcast(frequent_groups), "digest", "left").filter(
        is_candidate
    )
    window = Window.partitionBy("digest").orderBy(
        asc_nulls_last("row.doc_id"), "row.text"
    )
    ranked = candidates.withColumn("rank", row_number().over(window))
    return ranked.filter(col("rank") == 1).select("row.*")


def find_frequent_groups(digests: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Return ``digest``, ``keep_id`` and ``group_size`` for duplicate groups above ``support``."""
    # freqItems maintains Misra-Gries counters in each task and then merges them.
    summary = digests.freqItems(["digest"], support)
    candidates = summary.select(explode("digest_freqItems").alias("digest"))
    group_counts = (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    return materialize(
        group_counts.filter(col("group_size") > max(1, support * digests.count()))
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    return materialize(docs.select("doc_id", text_digest().alias("digest")))
