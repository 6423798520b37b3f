"""SimHash near-duplicate detection using a meet-in-the-middle search over Hamming balls.

Two fingerprints are within a given Hamming distance exactly when their half-radius balls overlap.
Each distinct fingerprint is exploded into the bit-flipped variants in its ball, and fingerprints
that share a variant become candidate pairs.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    from_json,
    lit,
    when,
    xxhash64,
)

from orderloom.llm.batches import sizes_to_offsets, concat_ranges, make_text_udf
from orderloom.llm.corpus import (
    select_keyed_rows,
    select_keyed_texts,
    materialize,
    sanitize_text,
)
from orderloom.operators.components import find_component_roots
from orderloom.operators.joins import lookup_join, get_shuffle_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's 64-bit SimHash as a long, by majority vote over XXH64 shingle hashes.

    Text is ASCII-lowercased and split on whitespace. A text shorter than ``shingle_words`` forms a
    single shingle, and a text with no words has fingerprint 0. Tied bits resolve to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    simhash_udf = make_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "long"
    )
    return simhash_udf(sanitize_text(text))


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified (``fingerprint``, ``other``) edges within Hamming distance ``max_distance``.

    Fingerprints are deduplicated first, which bounds each variant's bucket by the ball size.
    Instead of emitting all pairs, each bucket is linked to its smallest fingerprint within
    ``max_distance // 2`` of the variant. This still connects all near-duplicates.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_bits in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), num_bits)
    ]
    masks_col = from_json(
        lit(str(np.uint64(flip_masks).view(np.int64).tolist())), "array<long>"
    )
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    simhash = col("fingerprint")
    # Spark would size partitions by the input, but the explode multiplies the row count.
    distinct = (
        fingerprints.select(simhash)
        .distinct()
        .repartition(num_partitions, xxhash64(simhash))
    )
    exploded = distinct.select(simhash, explode(masks_col).alias("flip"))
    variants = exploded.select(
        simhash, simhash.bitwiseXOR(col("flip")).alias("variant")
    )
    anchor = when(
        _hamming_distance("fingerprint", "variant") <= max_distance // 2, simhash
    )
    candidates = variants.select(
        simhash, F.min(anchor).over(Window.partitionBy("variant")).alias("other")
    )
    return candidates.filter(
        _hamming_distance("fingerprint", "other").between(1, max_distance)
    ).distinct()


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest ID).

    Grouping is transitive. Null, empty and blank texts all have fingerprint 0 and form one group.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return groups.select(
        "doc.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the smallest ID in each group, dropping exact duplicates of it too."""
    canonical_docs = _assign_groups(docs, shingle_words, max_distance).filter(
        col("doc") == col("first")
    )
    canonical_rows = select_keyed_rows(docs).join(
        canonical_docs.select("doc").hint("merge"), "doc", "left_semi"
    )
    return canonical_rows.dropDuplicates(["doc"]).select("row.*")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each ``doc`` with its ``fingerprint`` and its group's canonical doc as ``first``."""
    simhash = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(select_keyed_texts(docs).select("doc", simhash))
    roots = find_component_roots(
        find_near_duplicate_pairs(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    root = coalesce("root", "fingerprint")
    members = materialize(
        lookup_join(fingerprints, roots, "fingerprint").withColumn("root", root)
    )
    groups = members.groupBy("root").agg(
        F.min("doc").alias("first"), count("*").alias("size")
    )
    duplicate_groups = materialize(groups.filter(col("size") > 1).drop("size"))
    return lookup_join(members, duplicate_groups, "root").withColumn(
        "first", coalesce("first", "doc")
    )


def _hamming_distance(left_col: str, right_col: str) -> Column:
    return bit_count(col(left_col).bitwiseXOR(col(right_col)))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, shingle_counts = _hash_shingles(texts, shingle_words)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order and the number of shingles per text."""
    tokenized = [
        text.lower().split() for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    offsets = sizes_to_offsets([len(words) for words in tokenized])
    data = b" ".join([b"", *(b" ".join(words) for words in tokenized if words), b""])
    space_positions = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_starts = concat_ranges(offsets[:-1], shingle_counts)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, np.repeat(offsets[1:], shingle_counts)
    )
    hash_fn = xxhash.xxh64_intdigest
    spans = zip(
        (space_positions[shingle_starts] + 1).tolist(),
        space_positions[shingle_ends].tolist(),
    )
    return (
        np.array([hash_fn(data[start:end], _SEED) for start, end in spans], "<u8"),
        shingle_counts,
    )
