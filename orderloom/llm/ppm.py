"""Language-model scoring using prediction by partial matching (PPM), with a unigram baseline.

The byte-context trie is a Spark table with one level per order. It grows with the corpus, so it is
never broadcast. Instead, documents are hash-partitioned into blocks of bounded size. Each block's
distinct byte n-grams and tokens are joined to the model, and the block is scored with the resulting
lookup table. Even the most frequent n-gram is thus shuffled once per block, not per occurrence.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    log10,
    octet_length,
    pmod,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from orderloom.llm.batches import (
    MEGABYTE,
    ROW_BYTES,
    WHITESPACE,
    joined,
    sizes_to_offsets,
    concat_ranges,
    split_words,
    slice_texts,
)
from orderloom.llm.corpus import materialize, sanitize_text
from orderloom.operators.joins import get_shuffle_partitions
from orderloom.sources.workspace import new_folder, scratch_space

ORDER = 4
BLOCK_BYTES = 16 * MEGABYTE

# UTF-8 never uses this byte, so it can pad the start of a text and mark its end.
_BOUNDARY = b"\xff"
_ALPHABET_SIZE = 256
_SLICE_BYTES = 2 * MEGABYTE
_BLOCK_COUNTS_SCHEMA = "block int, token string, gram long, count long"
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, n_bytes long, score double"
)


class LanguageModel(NamedTuple):
    """The training ``count`` of every ``token``, and of every ``gram`` of ``order`` + 1 bytes.

    The empty token marks the end of a text. Each n-gram is packed into a big-endian integer: the
    context bytes followed by the symbol.
    """

    tokens: DataFrame
    grams: DataFrame
    order: int


class _Blocks(NamedTuple):
    """Documents assigned a ``block`` id in ``range(number)``."""

    rows: DataFrame
    number: int

    def dealt(self, df: DataFrame) -> GroupedData:
        """Group rows by block, assigning blocks to partitions round-robin to avoid hash skew."""
        n_partitions = min(self.number, 4 * get_shuffle_partitions(df.sparkSession))
        return df.repartitionById(n_partitions, "block").groupBy("block")


def train(
    docs: DataFrame, order: int = ORDER, block_bytes: int = BLOCK_BYTES
) -> LanguageModel:
    """Count tokens and n-grams across all documents, including duplicate rows."""
    return _totals(
        _count_by_block(_assign_blocks(docs, lit(True), block_bytes), order), order
    )


def score(
    docs: DataFrame, model: LanguageModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score every row with a trained model. See ``train_and_score`` for the output columns."""
    return _score_blocks(
        _assign_blocks(docs, lit(False), block_bytes), model.order, model
    )


def train_and_score(
    docs: DataFrame,
    is_training: Column,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and score all rows, lowercasing A-Z.

    Returns ``doc_id``, a ``training`` flag and two log10 probabilities per row. ``score`` covers
    the row's ``n_bytes`` bytes plus an end marker under PPM, with escape method C and symbol
    exclusion. ``base_score`` covers its ``n_tokens`` tokens (whitespace-delimited words plus an end
    token) under an add-one smoothed unigram model trained on ``train_tokens`` tokens; ``n_known``
    counts the row's in-vocabulary tokens. A null or empty text has only the end marker. Without
    training data, all 256 bytes are equally likely and the base score is 0.
    """
    return _score_blocks(_assign_blocks(docs, is_training, block_bytes), order, None)


def compute_code_lengths(counts: DataFrame, order: int) -> DataFrame:
    """Compute the ``cost`` (-log10 of the symbol's probability) of each ``gram`` in ``counts``.

    N-grams with a count of 0 are treated as unseen but still get a cost.
    """
    is_seen = col("count") > 0
    denominator = col("total") + col("kinds")
    cost = when(is_seen, _cost("count", denominator)).otherwise(
        _cost("kinds", denominator) + col("fallback")
    )
    return _add_context_stats(counts, order).select("gram", cost.alias("cost"))


def _add_context_stats(counts: DataFrame, order: int) -> DataFrame:
    """Add each n-gram's context ``total``, distinct symbol count (``kinds``) and ``fallback``.

    ``fallback`` is the symbol's cost after escaping from this context, whose symbols are then
    excluded from lower orders. A context has at most 256 symbols and an n-gram at most 256
    extensions, so there are no hot keys.
    """
    context_window = Window.partitionBy(shiftright("gram", 8))
    is_seen = col("count") > 0
    stats = {
        "total": F.sum("count").over(context_window),
        "kinds": count_if(is_seen).over(context_window),
    }
    if order == 0:
        return counts.withColumns(stats).withColumn(
            "fallback", log10(_ALPHABET_SIZE - col("kinds"))
        )

    ngrams = counts.withColumn("suffix", col("gram") % _ALPHABET_SIZE**order)
    lower_order = _add_context_stats(
        _sum_counts_by("suffix", ngrams).toDF("gram", "count"), order - 1
    )
    lower_order = lower_order.select(
        col("gram").alias("suffix"), struct("*").alias("shorter")
    )
    excluded = F.sum(when(is_seen, col("shorter.count")).otherwise(0)).over(
        context_window
    )
    level_df = ngrams.join(lower_order, "suffix").withColumns(
        stats | {"excluded": excluded}
    )

    n_symbols = col("shorter.kinds") - col("kinds")
    denominator = col("shorter.total") - col("excluded") + n_symbols
    fallback = when(col("shorter.count") > 0, _cost("shorter.count", denominator))
    fallback = fallback.otherwise(
        _cost(n_symbols, denominator) + col("shorter.fallback")
    )
    return level_df.select("gram", "count", *stats, fallback.alias("fallback"))


def _cost(weight: Column | str, denominator: Column) -> Column:
    """Return ``-log10(weight / denominator)``. Escaping from a context with no symbols costs 0."""
    return coalesce(-log10(try_divide(weight, denominator)), lit(0.0))


def _assign_blocks(docs: DataFrame, is_training: Column, block_bytes: int) -> _Blocks:
    """Hash rows into blocks of at most roughly ``block_bytes``."""
    total_bytes = (
        docs.agg(F.sum(octet_length("text")) + count("*") * ROW_BYTES).first()[0] or 0
    )
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    assigned_df = docs.select(
        pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int").alias("block"),
        "doc_id",
        sanitize_text().alias("text"),
        is_training.eqNullSafe(True).alias("training"),
    )
    return _Blocks(assigned_df, n_blocks)


def _count_by_block(blocks: _Blocks, order: int) -> DataFrame:
    """Return each block's distinct tokens and n-grams, with their counts in its training rows."""
    if not 0 <= order <= 6:
        raise ValueError("the order must be from 0 to 6")

    def count_block(block: pa.Table) -> pa.Table:
        token_counts, ngram_counts = [], []
        for batch in _slice_block(block):
            weights = batch["training"].to_numpy().astype(np.int64)
            token_counts.append(
                _count_weighted("token", *_extract_tokens(batch["text"]), weights)
            )
            ngram_counts.append(
                _count_weighted("gram", *_extract_ngrams(batch["text"], order), weights)
            )
        totals = [
            _sum_counts(pa.concat_tables(counts))
            for counts in (token_counts, ngram_counts)
        ]
        block_counts = pa.concat_tables(totals, promote_options="default")
        return block_counts.append_column(
            "block", pa.repeat(block["block"][0], len(block_counts))
        )

    return materialize(
        blocks.dealt(blocks.rows.drop("doc_id")).applyInArrow(
            count_block, _BLOCK_COUNTS_SCHEMA
        )
    )


def _totals(block_counts: DataFrame, order: int) -> LanguageModel:
    seen_df = block_counts.filter(col("count") > 0)
    return LanguageModel(
        _sum_counts_by("token", seen_df), _sum_counts_by("gram", seen_df), order
    )


def _sum_counts_by(key: str, counts: DataFrame) -> DataFrame:
    return materialize(
        counts.dropna(subset=key).groupBy(key).agg(F.sum("count").alias("count"))
    )


def _score_blocks(
    blocks: _Blocks, order: int, model: LanguageModel | None
) -> DataFrame:
    spark = blocks.rows.sparkSession
    lookup_dir = new_folder(spark, "answers")
    with scratch_space(spark):
        block_counts = _count_by_block(blocks, order)
        model = model or _totals(block_counts, order)
        vocab_size, train_tokens = (
            model.tokens.agg(count("*"), F.sum("count")).fillna(0).first()
        )
        tokens, ngrams = (
            block_counts.select("block", key).dropna() for key in ("token", "gram")
        )
        all_ngrams = model.grams.union(ngrams.select("gram", lit(0)))
        costs = materialize(
            compute_code_lengths(_sum_counts_by("gram", all_ngrams), order)
        )
        token_counts = materialize(
            tokens.join(model.tokens, "token"), f"{lookup_dir}/tokens"
        )
        ngram_costs = materialize(ngrams.join(costs, "gram"), f"{lookup_dir}/grams")
    log_denominator = math.log10(train_tokens + vocab_size + 1)

    def score_block(block: pa.Table, lookup: pa.Table) -> pa.Table:
        token_counts = lookup.select(["token", "count"]).drop_null().combine_chunks()
        ngram_costs = lookup.select(["gram", "cost"]).drop_null().combine_chunks()
        counts = np.append(token_counts["count"].to_numpy(), 0)
        costs = ngram_costs["cost"].to_numpy()
        results = []
        for batch in _slice_block(block):
            tokens, n_tokens = _extract_tokens(batch["text"])
            ngrams, n_ngrams = _extract_ngrams(batch["text"], order)
            train_counts = counts[
                pc.index_in(tokens, token_counts["token"]).fill_null(-1).to_numpy()
            ]
            result = {
                "n_tokens": n_tokens,
                "n_known": _sum_runs(train_counts > 0, n_tokens),
                "base_score": _sum_runs(
                    np.log10(train_counts + 1) - log_denominator, n_tokens
                ),
                "n_bytes": n_ngrams - 1,
                "score": -_sum_runs(
                    costs[pc.index_in(ngrams, ngram_costs["gram"]).to_numpy()], n_ngrams
                ),
            }
            results.append(
                pa.table(
                    result | {name: batch[name] for name in ("doc_id", "training")}
                )
            )
        return pa.concat_tables(results)

    lookup = token_counts.unionByName(ngram_costs, allowMissingColumns=True)
    schema = StructType(
        [*blocks.rows["doc_id", "training"].schema, *StructType.fromDDL(_SCORES_SCHEMA)]
    )
    cogrouped = blocks.dealt(blocks.rows).cogroup(blocks.dealt(lookup))
    scores = cogrouped.applyInArrow(score_block, schema)
    return scores.withColumn("train_tokens", lit(train_tokens).cast("long"))


def _slice_block(block: pa.Table) -> Iterator[pa.Table]:
    return (block[row_slice] for row_slice in slice_texts(block["text"], _SLICE_BYTES))


def _extract_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all tokens in order, and the token count per text."""
    words = split_words(texts, WHITESPACE)
    # The end token is an empty word at each text's trailing newline.
    newline_offsets = np.repeat(words.offsets[1:] - 1, 2)
    edges = np.insert(words.edges, np.repeat(2 * words.bounds[1:], 2), newline_offsets)
    return words._replace(edges=edges).strings().cast(pa.string()), words.counts() + 1


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return the n-gram ending at each byte and end marker, and the n-gram count per text."""
    data, offsets = joined(texts, _BOUNDARY * order, _BOUNDARY)
    byte_windows = np.ndarray(len(data), ">u8", data.lower() + bytes(7), strides=1)
    in_bounds = np.ones(len(data), bool)
    in_bounds[concat_ranges(offsets[1:] - order, np.full(len(texts), order))] = False
    ngrams = (byte_windows >> np.uint64(8 * (7 - order))).view(np.int64)
    return pa.array(ngrams[in_bounds]), np.diff(offsets) - order


def _count_weighted(
    key: str, values: pa.Array, sizes: np.ndarray, weights: np.ndarray
) -> pa.Table:
    return _sum_counts(pa.table({key: values, "count": np.repeat(weights, sizes)}))


def _sum_counts(counts: pa.Table) -> pa.Table:
    groups = counts.group_by(counts.column_names[0], use_threads=False)
    return groups.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})


def _sum_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of ``values`` with the given ``sizes``. Runs must be non-empty."""
    return np.add.reduceat(values, sizes_to_offsets(sizes)[:-1])
