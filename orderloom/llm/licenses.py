"""License detection using n-gram matching and diagonal voting.

Each word n-gram in a document is joined on its rolling hash to its positions in the templates.
Each hit votes for a diagonal: its document position minus its template position. An exact copy of
a template puts all its votes on one diagonal, while inserted or deleted words shift votes to nearby
diagonals. Nearby diagonals are merged, and the span they cover is verified by word edit distance.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    floor,
    isnotnull,
    isnull,
    lag,
    levenshtein,
    lit,
    posexplode,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from orderloom.llm.batches import PUNCTUATION, to_list_array, split_words, make_text_udf
from orderloom.llm.corpus import select_keyed_texts, materialize
from orderloom.llm.license_templates import TEMPLATES, LicenseTemplate

GRAM_WORDS = 3
MAX_SHIFT = 8

_HASH_BASE = np.int64(0x100000001B3)
_GRAMS_TYPE = "struct<words: array<string>, grams: array<long>>"

# Each distinct word in a template is encoded as one character, starting at this code point.
_FIRST_SYMBOL = 0x10000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = GRAM_WORDS,
    max_shift: int = MAX_SHIFT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the sorted template ``matches`` for each input row.

    A match has zero-based word offsets ``start`` and ``end`` (exclusive), the ``template`` name,
    its ``label`` and a ``similarity`` of 1 - word edits / template words. Words are runs of
    letters, digits and non-ASCII characters, with A-Z lowercased. Up to ``max_shift`` consecutive
    words may be inserted or deleted. Overlapping and repeated matches are all returned, and null or
    empty texts have none. Duplicate rows each get the same result, other columns are ignored, and
    empty input gives empty output. Only the templates are broadcast, and no text is shuffled.
    """
    sizes, postings, rules = _build_template_tables(
        docs.sparkSession, templates, ngram_size, max_shift
    )
    hashed = make_text_udf(lambda texts: _hash_ngrams(texts, sizes), _GRAMS_TYPE)(
        "text"
    )
    texts = (
        select_keyed_texts(docs)
        .select("doc", hashed.alias("text"))
        .select("doc", "text.*")
    )

    # Append a null sentinel that never matches, so each row's word count survives the join.
    ngrams = posexplode(array_append("grams", lit(None).cast("long"))).alias(
        "index", "gram"
    )
    n_words = F.size("words")
    pos = floor(col("index") / len(sizes))
    hits = materialize(
        texts.select("doc", "words", ngrams)
        .join(broadcast(postings), "gram", "left")
        .filter(isnull("gram") | (pos + col("size") <= n_words))
        .select(
            "doc",
            n_words.cast("long").alias("n_words"),
            "template_id",
            "shift",
            (pos - col("offset")).alias("diagonal"),
            _build_vote(pos).alias("vote"),
        )
    )
    candidates = _merge_diagonals(hits.filter(isnotnull("template_id")))
    matches = _verify_candidates(candidates.join(broadcast(rules), "template_id"))
    doc_matches = matches.groupBy("doc").agg(
        sort_array(collect_list("match")).alias("matches")
    )
    rows = hits.filter(isnull("template_id")).join(doc_matches, "doc", "left")
    return rows.select(
        "doc.doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


def _build_vote(pos: Column) -> Column:
    """Build a vote that includes the words up to the next possible hit, to avoid rereading text."""
    words = F.slice("words", pos + 1, col("size") + col("shift")).alias("words")
    return struct(pos.alias("start"), (pos + col("size")).alias("end"), words)


def _merge_diagonals(hits: DataFrame) -> DataFrame:
    """Merge the ``votes`` of consecutive diagonals at most the template's ``shift`` apart.

    Diagonals that start at the same template ``offset`` are separate occurrences and not merged.
    """
    diagonals = hits.groupBy("doc", "template_id", "shift", "diagonal").agg(
        collect_set("vote").alias("votes"),
        (F.min("vote.start") - col("diagonal")).alias("offset"),
    )
    window = Window.partitionBy("doc", "template_id").orderBy("diagonal")
    has_gap = col("diagonal") - lag("diagonal").over(window) > col("shift")
    return (
        diagonals.withColumn(
            "apart", has_gap | (col("offset") == lag("offset").over(window))
        )
        .withColumn("run", count_if("apart").over(window))
        .groupBy("doc", "template_id", "run")
        .agg(flatten(collect_list("votes")).alias("votes"))
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return a ``match`` for each candidate within its template's maximum edit distance.

    Each word is encoded as one character so that ``levenshtein`` counts word-level edits.
    """
    size = F.size("wording")

    def encode_words(vote: Column) -> Column:
        """Pack each word's document position and first template position into one integer."""
        return transform(
            vote.words,
            lambda word, i: (vote.start + i) * (size + 1)
            + array_position("wording", word),
        )

    def to_symbol(code: Column) -> Column:
        first_pos = code % (size + 1)
        symbol = when(first_pos > 0, substr("spelling", first_pos, lit(1))).otherwise(
            "?"
        )
        return when(code < col("end") * (size + 1), symbol)

    spans = candidates.filter(F.size("votes") >= col("min_votes")).withColumns(
        {"start": array_min("votes.start"), "end": array_max("votes.end")}
    )
    spans = spans.filter(col("end") - col("start") <= size + col("max_edits"))
    word_codes = sort_array(array_distinct(flatten(transform("votes", encode_words))))
    edits = levenshtein(array_join(transform(word_codes, to_symbol), ""), "spelling")
    verified = spans.withColumn("edits", edits).filter(col("edits") <= col("max_edits"))
    similarity = (1 - col("edits") / size).alias("similarity")
    match = struct("start", "end", "template", "label", similarity)
    return verified.select("doc", match.alias("match"))


def _build_template_tables(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    ngram_size: int,
    max_shift: int,
) -> tuple[list[int], DataFrame, DataFrame]:
    """Return the n-gram sizes in use, the n-gram postings and per-template verification rules."""
    postings, rules = [], []
    for template_id, template in enumerate(templates):
        text = pa.array([template.text])
        words = split_words(text, PUNCTUATION).strings().to_pylist()
        if not words:
            raise ValueError(f"the template {template.name!r} has no words")
        size = min(ngram_size, len(words))
        ngrams = _hash_ngrams(text, [size])[0]["grams"].as_py()[: len(words) - size + 1]
        max_edits = len(words) - math.ceil(
            round(template.min_similarity * len(words), 6)
        )
        common = {
            "template_id": template_id,
            "size": size,
            "shift": min(max_shift, max_edits),
        }
        postings += [
            common | {"gram": ngram, "offset": pos} for pos, ngram in enumerate(ngrams)
        ]
        rules.append(
            {
                "template_id": template_id,
                "template": template.name,
                "label": template.label,
                "wording": words,
                "spelling": "".join(
                    chr(_FIRST_SYMBOL + words.index(word)) for word in words
                ),
                "max_edits": max_edits,
                # Count filter: a single edit affects at most `size` n-grams.
                "min_votes": len(ngrams) - size * max_edits,
            }
        )
    if not rules:
        raise ValueError("a scan needs at least one template")
    return (
        sorted({posting["size"] for posting in postings}),
        spark.createDataFrame(pa.Table.from_pylist(postings)),
        spark.createDataFrame(pa.Table.from_pylist(rules)),
    )


def _hash_ngrams(texts: pa.Array, sizes: Sequence[int]) -> pa.Array:
    """Return each text's words and n-gram hashes, with one hash per size at each word position."""
    words = split_words(texts, PUNCTUATION)
    strings = words.strings().cast(pa.string())
    encoded = strings.dictionary_encode()
    vocab_hashes = map(
        xxhash.xxh64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(vocab_hashes, np.uint64).view(np.int64)[
        encoded.indices.to_numpy()
    ]
    rolling_hashes = [hashes]
    for step in range(1, max(sizes)):
        rolling_hashes.append(rolling_hashes[-1] * _HASH_BASE + np.roll(hashes, -step))
    ngrams = np.column_stack([rolling_hashes[size - 1] for size in sizes]).ravel()
    columns = [
        to_list_array(words.bounds, strings),
        to_list_array(words.bounds * len(sizes), ngrams),
    ]
    return pa.StructArray.from_arrays(columns, ["words", "grams"])
