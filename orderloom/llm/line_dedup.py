"""Corpus-wide line deduplication by a deletion-neighbourhood join, using only DataFrame operations.

Two lines are within k edits only if deleting at most k characters from each can make them equal.
These deletion variants are hashed into join keys, and each candidate pair is verified by edit
distance. Because a line has one variant per character, two lossless pruning steps run first:
exact deduplication, and blocking to skip lines that share no segment with any other line.
"""

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_min,
    array_position,
    bit_xor,
    coalesce,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    lead,
    left,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    reverse,
    right,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from orderloom.llm.corpus import (
    select_keyed_rows,
    select_keyed_texts,
    materialize,
    sanitize_text,
)
from orderloom.operators.joins import lookup_join, get_shuffle_partitions
from orderloom.sources.workspace import save_result

MAX_EDITS = 1

# Variants are hashed in chunks of this size, so the cost per variant is independent of line length.
_CHUNK_CHARS = 32


def dedup_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Remove each line that is within ``max_edits`` character edits of any earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then by position in the text. The
    earlier line may be in the same document, and may itself be removed. Blank lines are always
    kept. A line of n characters has about ``n ** max_edits`` variants.

    Returns, for each input row, the original ``row``, the deduplicated ``text``, ``n_lines``, and
    the number of exact (``n_exact``) and near (``n_near``) duplicates removed. A null text stays
    null and, like an empty text, counts as one blank line. Rows with the same id and text are
    treated as one document and get the same result. Other columns are preserved in ``row``, and
    empty input gives empty output.
    """
    line_results = save_result(
        docs.sparkSession,
        lambda: _select_lines_to_keep(select_keyed_texts(docs), max_edits),
    )
    kept_lines = _apply_to_lines(
        "row.text", lambda lines: transform("kept", lambda n: lines[n])
    )
    return (
        select_keyed_rows(docs)
        .join(line_results, "doc")
        .select(
            "row",
            when(isnotnull("row.text"), array_join(kept_lines, "\n")).alias("text"),
            "n_lines",
            (F.col("n_lines") - F.size("kept") - F.col("n_near")).alias("n_exact"),
            "n_near",
        )
    )


def find_near_duplicate_lines(
    lines: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Return the ``rank`` of each distinct ``line`` within ``max_edits`` of one with a lower rank.

    Each line is compared only with the earliest lines for each of its keys, which avoids an
    all-pairs comparison within a key.
    """
    lines, num_partitions = lines.select("rank", "line"), get_shuffle_partitions(
        lines.sparkSession
    )
    keys = _build_variant_keys(lines.repartition(num_partitions, "rank"), max_edits)
    ranks = [
        F.min(when(F.col("deleted") <= n, F.col("rank"))) for n in range(max_edits + 1)
    ]
    groups = keys.groupBy("key").agg(
        array(*ranks).alias("earliest"), F.max("rank").alias("last")
    )
    shared_keys = materialize(
        groups.filter(array_min("earliest") < F.col("last")).drop("last")
    )
    joined = lookup_join(keys, shared_keys, "key", "inner")
    pairs = joined.select("rank", get("earliest", "allowed").alias("earlier"))
    pairs = materialize(pairs.filter(F.col("earlier") < F.col("rank")).distinct())
    candidates = lookup_join(pairs, lines.toDF("earlier", "other"), "earlier", "inner")
    return (
        _verify_pairs(candidates.join(lines, "rank"), max_edits)
        .select("rank")
        .distinct()
    )


def _select_lines_to_keep(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return ``n_lines``, the sorted ``kept`` line numbers and ``n_near`` for each ``doc``."""
    line = F.col("line")
    lines = materialize(
        texts.select(
            "doc", posexplode(split("text", "\n")).alias("number", "line")
        ).select(
            "doc",
            "number",
            when(line.rlike(r"\S"), unhex(sha2(line, 256)).substr(1, 16)).alias(
                "digest"
            ),
            _blocking_keys(line, max_edits).alias("parts"),
        )
    )
    first = F.min(struct("doc", "number", "parts")).alias("first")
    deduped = materialize(
        lines.dropna(subset="digest").groupBy("digest").agg(first).select("first.*")
    )

    flags = lines.select("doc", "number", isnull("digest").alias("stays"))
    flags = flags.union(deduped.select("doc", "number", lit(True)))
    flags = flags.withColumn("near", lit(False))
    if max_edits:
        candidates = _find_candidate_lines(texts, deduped)
        near_dups = candidates.join(
            find_near_duplicate_lines(candidates, max_edits), "rank", "left_semi"
        )
        flags = flags.union(near_dups.select("doc", "number", lit(False), lit(True)))
    keep, drop = (
        collect_set(when(F.col(flag), F.col("number"))) for flag in ("stays", "near")
    )
    return flags.groupBy("doc").agg(
        (F.max("number").cast("long") + 1).alias("n_lines"),
        sort_array(array_except(keep, drop)).alias("kept"),
        count_if("near").alias("n_near"),
    )


def _blocking_keys(line: Column, max_edits: int) -> Column:
    """Build blocking keys such that any two lines within ``max_edits`` share at least one.

    If the shorter line is split into ``max_edits + 1`` segments, at least one is unedited by the
    pigeonhole principle. An unedited first segment is a prefix of both lines, a last segment is a
    suffix of both, and any other segment appears near its original position.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    keys = []
    for length_diff in range(max_edits + 1):
        shorter_length = length(line) - length_diff
        size = floor(shorter_length / (max_edits + 1)).cast("int")
        segments = [(0, left(line, size)), (max_edits, right(line, size))]
        for index in range(1, max_edits):
            starts = (index * size + 1 + shift for shift in range(-index, index + 1))
            segments += [(index, substr(line, start, size)) for start in starts]
        keys += [xxhash64(shorter_length, lit(index), text) for index, text in segments]
    return array(*keys)


def _find_candidate_lines(texts: DataFrame, deduped: DataFrame) -> DataFrame:
    """Return the text and corpus-order ``rank`` of distinct lines that share a blocking key."""
    keys = deduped.select("doc", "number", explode("parts").alias("part"))
    shared_keys = materialize(
        keys.groupBy("part").count().filter(F.col("count") > 1).select("part")
    )
    positions = lookup_join(keys, shared_keys, "part", "left_semi")
    line_nums = materialize(
        positions.groupBy("doc").agg(collect_set("number").alias("numbers"))
    )

    def extract(lines: Column) -> Column:
        return transform(
            "numbers", lambda n: struct(n.alias("number"), lines[n].alias("line"))
        )

    candidates = materialize(
        texts.join(line_nums, "doc").select(
            "doc", inline(_apply_to_lines("text", extract))
        )
    )
    ordered = candidates.distinct().orderBy("doc", "number")
    return materialize(ordered.withColumn("rank", monotonically_increasing_id()))


def _build_variant_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Build a join ``key`` for each variant and each subset of its gaps (deletion positions).

    Deleting from both lines at the same gap is a substitution and counts as one edit. So for a
    given key, another line matches if its ``deleted`` count is at most this line's ``allowed``.
    """
    gap_cols = [f"gap_{level}" for level in range(max_edits)]
    n_deleted = sum(isnotnull(gap_col).cast("int") for gap_col in gap_cols)
    key_structs = [
        struct(
            xxhash64("variant", *shared_gaps).alias("key"),
            (max_edits - n_deleted + n_shared).alias("allowed"),
            (isnotnull(shared_gaps[-1]) if shared_gaps else lit(True)).alias("exists"),
        )
        for n_shared in range(max_edits + 1)
        for shared_gaps in combinations(gap_cols, n_shared)
    ]
    variants = _hash_deletion_variants(lines, gap_cols)
    keys = variants.select(
        "rank", n_deleted.alias("deleted"), inline(array(*key_structs))
    )
    return keys.filter(F.col("exists")).drop("exists")


def _hash_deletion_variants(lines: DataFrame, gap_cols: list[str]) -> DataFrame:
    """Return each ``variant`` hash and its sorted deletion positions, with null for unused gaps.

    A text's hash is the XOR of its (index, chunk) hashes. The last deletion leaves earlier chunks
    unchanged and shifts later ones by one character, so only its own chunk needs rehashing.
    """
    prev_gap = lit(1)
    for gap_col in gap_cols[:-1]:
        size = length("line")
        positions = coalesce(when(prev_gap <= size, sequence(prev_gap, size)), array())
        lines = lines.withColumn(
            gap_col, explode(array_append(positions, lit(None).cast("int")))
        )
        lines = lines.withColumn(
            "line", coalesce(_delete_char("line", gap_col), "line")
        )
        prev_gap = F.col(gap_col)

    def hash_chunk(text: Column) -> Column:
        return when(text != "", xxhash64("index", text)).otherwise(0)

    key_cols = ["rank", *gap_cols[:-1]]
    window = Window.partitionBy(*key_cols).orderBy("index")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chunks = lines.select(
        *key_cols, posexplode_outer(_split_chunks("line")).alias("index", "chunk")
    )
    extended_chunk = concat(
        "chunk", lead("chunk", default="").over(window).substr(1, 1)
    )
    chunks = chunks.fillna({"index": 0, "chunk": ""}).withColumn("wide", extended_chunk)
    chunk_hash = hash_chunk(F.col("chunk"))
    shifted_hash = hash_chunk(_delete_char("wide", 1))
    prefix = bit_xor(chunk_hash).over(window).bitwiseXOR(chunk_hash)
    suffix = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(bit_xor(shifted_hash).over(window))
    )
    chunks = chunks.withColumns(
        {
            "intact": bit_xor(chunk_hash).over(full_window),
            "around": prefix.bitwiseXOR(suffix),
        }
    )

    # Offset 0 means no deletion and is generated only for the first chunk.
    offsets = sequence((F.col("index") > 0).cast("int"), length("chunk"))
    is_deletion = F.col("offset") > 0
    pos = F.col("index") * _CHUNK_CHARS + F.col("offset")
    variant_hash = F.col("around").bitwiseXOR(
        hash_chunk(_delete_char("wide", "offset"))
    )
    return (
        chunks.withColumn("offset", explode(offsets))
        .filter(~is_deletion | (pos >= prev_gap))
        .select(
            *key_cols,
            when(is_deletion, pos).alias(gap_cols[-1]),
            when(is_deletion, variant_hash).otherwise(F.col("intact")).alias("variant"),
        )
    )


def _verify_pairs(pairs: DataFrame, max_edits: int) -> DataFrame:
    """Keep the pairs whose ``line`` and ``other`` are within ``max_edits`` of each other.

    Common prefix and suffix chunks are trimmed first to speed up the edit distance computation.
    """
    chunks_equal = zip_with(
        _split_chunks("line"), _split_chunks("other"), lambda a, b: a.eqNullSafe(b)
    )
    start = (
        array_position(array_append(chunks_equal, False), False) - 1
    ) * _CHUNK_CHARS + 1
    trim_and_reverse = {
        col: reverse(substr(col, start.cast("int"))) for col in ("line", "other")
    }
    trimmed = pairs.withColumns(trim_and_reverse).withColumns(trim_and_reverse)
    return trimmed.filter(levenshtein("line", "other", max_edits) >= 0)


def _split_chunks(text_col: str) -> Column:
    return regexp_extract_all(text_col, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)


def _delete_char(text_col: str, pos: str | int) -> Column:
    return overlay(text_col, lit(""), pos, 1)


def _apply_to_lines(text_col: str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to a text's lines, splitting only once even if it reads them in a lambda."""
    return transform(
        array(split(sanitize_text(text_col), "\n")), lambda lines: func(lines)
    )[0]
