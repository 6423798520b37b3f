"""Benchmark decontamination with a distributed positional inverted index.

The index is partitioned by document: each segment covers a few megabytes of text and has its own
posting list per term, so frequent terms never become hot keys. Phrases are matched within a segment
by shifting each term's posting list by its offset and intersecting the lists, rarest term first.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from orderloom.llm.batches import (
    MEGABYTE,
    PUNCTUATION,
    joined,
    to_list_array,
    sizes_to_offsets,
    slice_by_size,
    concat_ranges,
    split_words,
    make_text_udf,
    slice_texts,
)
from orderloom.llm.corpus import (
    document_key,
    select_keyed_texts,
    materialize,
    sanitize_text,
)
from orderloom.sources.workspace import save_result

WINDOW_WORDS = 10
SLOP = 2
SEGMENT_BYTES = 8 * MEGABYTE

# Approximate number of n-grams per batch sent to the segments. Each batch scans the index once.
WINDOWS_PER_PASS = 200_000

_CANDIDATE_BATCH_SIZE = 200_000
_POSITION_DTYPE = np.dtype("<u4")
_POSITION_BITS = 32
_NO_POSITION = 1 << 31
_NO_TERM = -1


class InvertedIndex(NamedTuple):
    """A materialized index. Rows with a ``term`` are posting lists; the rest describe documents."""

    table: DataFrame

    def postings(self) -> DataFrame:
        """Return the word ``positions`` per ``segment`` and ``term``, packed as 32-bit integers."""
        return self.table.filter(isnotnull("term")).select(
            "segment", "term", "positions"
        )

    def documents(self) -> DataFrame:
        """Return ``segment``, ``doc`` key, ``first`` position and ``n_words`` per indexed row."""
        return self.table.filter(isnotnull("first")).select(
            "segment", "doc", "first", "n_words"
        )


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> InvertedIndex:
    """Index all words without a shuffle and save the result, by default to the shared workspace.

    Words are sequences of letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"], segment_bytes):
                yield from _build_segment(batch[row_slice]).to_batches()

    texts = select_keyed_texts(docs).withColumn("row", monotonically_increasing_id())
    schema = StructType.fromDDL(
        "term string, positions binary, first long, n_words long"
    )
    schema = schema.add("doc", texts.schema["doc"].dataType.toNullable()).add(
        "segment", "long"
    )
    return InvertedIndex(materialize(texts.mapInArrow(index_partition, schema), path))


def find_matches(
    index: InvertedIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
    windows_per_pass: int = WINDOWS_PER_PASS,
) -> DataFrame:
    """Find benchmark n-gram matches, returning ``doc``, ``item_id``, ``start``, ``end``, ``gaps``.

    N-grams are sliding windows of ``window_words`` words over an item's ``text``. Shorter items
    are used whole, and items with null text or no words are skipped. An n-gram matches where its
    words appear in order with at most ``slop`` intervening words, counted in ``gaps``. Zero gaps
    means an exact phrase match. ``start`` and the exclusive ``end`` are zero-based word offsets.
    Item IDs are returned as strings.
    """
    if window_words < 1 or slop < 0:
        raise ValueError(
            "a window needs at least one word, and the slop must not be negative"
        )
    words = make_text_udf(_split_word_lists, "array<string>")(sanitize_text())
    items = benchmark.select(col("item_id").cast("string"), words.alias("words"))
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, window_words))
    ngrams_df = items.select("item_id", explode(ngrams).alias("words")).filter(
        size("words") > 0
    )
    ngrams_df = materialize(ngrams_df.distinct())

    batch_count = max(1, math.ceil(ngrams_df.count() / windows_per_pass))
    batch_id = pmod(xxhash64("item_id", "words"), lit(batch_count))
    batches = (ngrams_df.filter(batch_id == i).toArrow() for i in range(batch_count))
    return reduce(
        DataFrame.union,
        (materialize(_search_index(index, batch, slop)) for batch in batches),
    )


def measure_contamination(index: InvertedIndex, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``n_hit`` (words in exact matches) per indexed row.

    ``items`` lists the sorted IDs of exact matches, and ``near_items`` those that only match with
    gaps. Items with null IDs count toward ``n_hit`` but are not listed. Null text has no words.
    Duplicate rows each get the same result, and an empty index returns no rows.
    """
    is_exact = col("gaps") == 0
    preceding_window = (
        Window.partitionBy("doc")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_max_end = F.max(when(is_exact, col("end"))).over(preceding_window)
    new_hit_count = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    exact_item_ids = collect_set(when(is_exact, col("item_id")))
    match_stats_df = (
        matches.withColumn("fresh", when(is_exact, new_hit_count))
        .groupBy("doc")
        .agg(
            F.sum("fresh").alias("n_hit"),
            sort_array(exact_item_ids).alias("items"),
            sort_array(array_except(collect_set("item_id"), exact_item_ids)).alias(
                "near_items"
            ),
        )
    )
    return (
        index.documents()
        .join(match_stats_df, "doc", "left")
        .select(
            "doc.doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            *(coalesce(name, array()).alias(name) for name in ("items", "near_items")),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return the rows that match no benchmark n-gram, preserving all columns and duplicates."""

    def find_contaminated_keys() -> DataFrame:
        matches = find_matches(build_index(docs), benchmark, window_words, slop)
        return matches.select("doc").distinct()

    contaminated_keys = save_result(docs.sparkSession, find_contaminated_keys)
    return docs.join(
        contaminated_keys, document_key(docs) == contaminated_keys["doc"], "left_anti"
    )


def _split_word_lists(texts: pa.Array) -> pa.Array:
    words = split_words(texts, PUNCTUATION)
    return to_list_array(words.bounds, words.strings().cast(pa.string()))


def _build_segment(batch: pa.RecordBatch) -> pa.Table:
    """Build a segment's posting lists and document rows. Its first row ID is the segment ID."""
    words = split_words(batch["text"], PUNCTUATION)
    encoded = words.strings().dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids))).astype(
        _POSITION_DTYPE
    )
    offsets = (
        sizes_to_offsets(np.bincount(term_ids)) * _POSITION_DTYPE.itemsize
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(positions)]
    postings = {
        "term": encoded.dictionary.cast(pa.string()),
        "positions": pa.Array.from_buffers(
            pa.binary(), len(encoded.dictionary), buffers
        ),
    }
    documents = {
        "first": words.bounds[:-1],
        "n_words": words.counts(),
        "doc": batch["doc"],
    }
    rows = pa.concat_tables(
        [pa.table(postings), pa.table(documents)], promote_options="default"
    )
    return rows.append_column("segment", pa.repeat(batch["row"][0], len(rows)))


def _search_index(index: InvertedIndex, ngram_batch: pa.Table, slop: int) -> DataFrame:
    """Search the index for a batch of n-grams, shuffling only the posting lists of their terms."""
    item_ids, words = (
        ngram_batch[name].combine_chunks() for name in ("item_id", "words")
    )
    encoded = words.flatten().dictionary_encode()
    ngram_lengths = pc.list_value_length(words).to_numpy()
    ngrams = np.full((len(ngram_batch), ngram_lengths.max(initial=1)), _NO_TERM)
    ngrams[np.arange(ngrams.shape[1]) < ngram_lengths[:, None]] = (
        encoded.indices.to_numpy()
    )
    term_count = len(encoded.dictionary)

    def search_segment(documents: pa.Table, postings: pa.Table) -> pa.Table:
        ngram_idx, start, end = _find_occurrences(
            _Postings(postings, term_count), ngrams, slop
        )
        documents = documents.sort_by(
            [("first", "ascending"), ("n_words", "ascending")]
        )
        doc_starts, n_words = (
            documents[name].to_numpy() for name in ("first", "n_words")
        )
        doc_idx = np.searchsorted(doc_starts, start, "right") - 1
        matches = {
            "item_id": item_ids.take(ngram_idx),
            "start": start - doc_starts[doc_idx],
            "end": end - doc_starts[doc_idx],
            "gaps": end - start - ngram_lengths[ngram_idx],
            "doc": documents["doc"].take(doc_idx),
        }
        return pa.table(matches).filter(matches["end"] <= n_words[doc_idx])

    query_terms = pa.table(
        {"term": encoded.dictionary, "term_id": np.arange(term_count)}
    )
    query_terms_df = broadcast(index.table.sparkSession.createDataFrame(query_terms))
    postings = (
        index.postings()
        .join(query_terms_df, "term")
        .select("segment", "term_id", "positions")
    )
    # Both sides of the cogroup come from the same table, so re-alias columns to avoid ambiguity.
    postings = postings.toDF(*postings.columns).groupBy("segment")
    schema = StructType.fromDDL("item_id string, start long, end long, gaps long")
    documents = index.documents()
    segments = documents.toDF(*documents.columns).groupBy("segment").cogroup(postings)
    return segments.applyInArrow(search_segment, schema.add(index.table.schema["doc"]))


class _Postings:
    """A segment's posting lists, stored as a sorted array of packed (term ID, position) keys."""

    def __init__(self, postings: pa.Table, term_count: int):
        postings = postings.sort_by("term_id")
        term_ids = postings["term_id"].to_numpy()
        data, offsets = joined(postings["positions"])
        self.counts = np.zeros(term_count, np.int64)
        self.counts[term_ids] = np.diff(offsets) // _POSITION_DTYPE.itemsize
        self._firsts = sizes_to_offsets(self.counts)
        self._positions = np.frombuffer(data, _POSITION_DTYPE)
        keys = (
            np.repeat(term_ids, self.counts[term_ids]) << _POSITION_BITS
            | self._positions
        )
        self._keys = np.append(keys, np.iinfo(np.int64).max >> 1)

    def all_of(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists for the given terms."""
        return self._positions[
            concat_ranges(self._firsts[term_ids], self.counts[term_ids])
        ]

    def next_of(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or ``_NO_POSITION``."""
        base_keys = term_ids << _POSITION_BITS
        next_keys = self._keys[np.searchsorted(self._keys, base_keys + positions)]
        return np.minimum(next_keys - base_keys, _NO_POSITION)


def _find_occurrences(postings: _Postings, ngrams: np.ndarray, slop: int) -> np.ndarray:
    """Return a segment's matches as a 3 x N array of n-gram indices, starts and ends."""
    term_freqs = np.append(postings.counts, _NO_POSITION)[ngrams]
    min_freqs = term_freqs.min(axis=1)
    candidate_idx = np.flatnonzero(min_freqs)
    matches = [np.empty((3, 0), np.int64)]
    for batch_slice in slice_by_size(min_freqs[candidate_idx], _CANDIDATE_BATCH_SIZE):
        batch_idx = candidate_idx[batch_slice]
        offsets_by_freq = np.argsort(term_freqs[batch_idx], axis=1)
        ngram_idx, start, end = _intersect_postings(
            postings, ngrams[batch_idx], offsets_by_freq, slop
        )
        matches.append(np.stack([batch_idx[ngram_idx], start, end]))
    return np.hstack(matches)


def _intersect_postings(
    postings: _Postings, ngrams: np.ndarray, offsets_by_freq: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate candidate starts from the rarest term, then filter by the others, rarest first."""
    rarest_term_ids = np.take_along_axis(ngrams, offsets_by_freq[:, :1], axis=1).ravel()
    ngram_idx = np.repeat(np.arange(len(ngrams)), postings.counts[rarest_term_ids])[
        :, None
    ]
    start = (
        postings.all_of(rarest_term_ids)[:, None]
        - offsets_by_freq[ngram_idx, 0]
        - np.arange(slop + 1)
    )
    candidates = np.unique((ngram_idx << _POSITION_BITS | start)[start >= 0])
    ngram_idx, start = np.divmod(candidates, 1 << _POSITION_BITS)
    for offsets in offsets_by_freq.T[1:]:
        offset = offsets[ngram_idx]
        term_ids = ngrams[ngram_idx, offset]
        expected_pos = start + offset
        within_slop = (term_ids == _NO_TERM) | (
            postings.next_of(term_ids, expected_pos) <= expected_pos + slop
        )
        ngram_idx = ngram_idx[within_slop]
        start = start[within_slop]

    end = start
    for term_ids in ngrams[ngram_idx].T:
        end = np.where(term_ids == _NO_TERM, end, postings.next_of(term_ids, end) + 1)
    gaps = end - start - (ngrams[ngram_idx] != _NO_TERM).sum(axis=1)
    is_match = (postings.next_of(ngrams[ngram_idx, 0], start) == start) & (gaps <= slop)
    return ngram_idx[is_match], start[is_match], end[is_match]
