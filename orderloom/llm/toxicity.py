"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text.

A text's density is the total weight of its matches outside exception phrases, divided by its
smoothed word count. The lexicon can be written by hand or learned from labelled documents.
"""

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    explode,
    first,
    lit,
    median,
    sqrt,
    when,
    xxhash64,
)

from orderloom.llm.batches import MEGABYTE, make_text_udf, slice_texts
from orderloom.llm.corpus import materialize, sanitize_text
from orderloom.llm.folding import TextFolder
from orderloom.operators.joins import lookup_join
from orderloom.sources.workspace import scratch_space

THRESHOLD = 0.5

# Cap the number of labelled training rows and the terms selected per toxic document. Together
# these bound the size of the lexicon that is sent to every task.
MAX_LABELLED = 50_000
TERMS_PER_DOCUMENT = 5

# Allowlist of common benign phrases that contain a potentially offensive word.
HARMLESS_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "garbage can",
    "garbage collection",
    "garbage collector",
    "guinea pig",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)

# Smoothing term added to every word count, so a single match cannot dominate a short text's score.
_PRIOR_WORDS = 100
_STEM_LETTERS = 6
_CONFIDENCE_Z = 1.96

# Interpolation factor for the midpoint, from the mean clean density to the median toxic density.
_MIDPOINT_SHARE = 0.2


class Lexicon(NamedTuple):
    """Term weights, exception phrases that suppress matches, and the density that scores 0.5.

    A term is a word or a phrase. A trailing ``*`` makes it a prefix match. Terms written without
    accents are accent-insensitive.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = HARMLESS_PHRASES
    midpoint: float = 0.005


def toxicity(lexicon: Lexicon, text: Column | str = "text") -> Column:
    """Return a score from 0 to 1 that increases with match density. Null and empty texts score 0.

    The score uses the full text and no other row data, so identical texts get identical scores.
    """
    return 1 - 1 / (1 + F.pow(density(lexicon, text) / lexicon.midpoint, 2))


def density(lexicon: Lexicon, text: Column | str = "text") -> Column:
    """Return matched weight per word, counting only the highest weight at each start position."""
    return make_text_udf(_Matcher(lexicon).densities, "double")(sanitize_text(text))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep full rows that score below ``threshold``, including duplicates. Requires no shuffle."""
    return docs.filter(toxicity(lexicon) < threshold)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = HARMLESS_PHRASES,
    max_labelled: int = MAX_LABELLED,
    terms_per_document: int = TERMS_PER_DOCUMENT,
) -> Lexicon:
    """Learn word and stem weights from ``labels`` with columns ``doc_id`` and ``toxic`` (0 or 1).

    A term's weight measures how far the Wilson lower bound of its toxic rate exceeds the base rate.
    A term is selected if it ranks among the top terms of a toxic document and has at least half
    that document's highest weight. This excludes words that only co-occur with stronger signals.

    At most ``max_labelled`` IDs are sampled, by lowest hash. Null labels and IDs are ignored, and
    conflicting labels resolve to 1. If either class has no examples, the lexicon is empty and all
    texts score 0.
    """
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("toxic") > 0).alias("toxic"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_labelled
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    with scratch_space(docs.sparkSession):
        sample = materialize(texts.join(broadcast(sampled_labels), "doc_id"))
        base_rate = sample.agg(avg(col("toxic").cast("int"))).first()[0]
        if base_rate in (None, 0, 1):
            return Lexicon({}, exceptions)
        lexicon = Lexicon(
            _compute_term_weights(sample, base_rate, terms_per_document), exceptions
        )
        densities = sample.select("toxic", density(lexicon).alias("density"))
        clean_mean, toxic_median = densities.agg(
            avg(when(~col("toxic"), col("density"))),
            median(when(col("toxic") & (col("density") > 0), col("density"))),
        ).first()
    if toxic_median is None:
        return lexicon
    return lexicon._replace(
        midpoint=round(clean_mean + _MIDPOINT_SHARE * (toxic_median - clean_mean), 12)
    )


def _compute_term_weights(
    sample: DataFrame, base_rate: float, terms_per_document: int
) -> dict[str, float]:
    normalizer = TextFolder()

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_freqs = Counter()
            for row_slice in slice_texts(batch["text"]):
                for terms in _extract_terms(normalizer, batch["text"][row_slice]):
                    doc_freqs.update(terms)
            columns = [
                pa.array(doc_freqs, pa.string()),
                pa.array(doc_freqs.values(), pa.int64()),
            ]
            yield pa.record_batch(columns, names=["term", "documents"])

    def list_terms(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(list, _extract_terms(normalizer, texts)), pa.list_(pa.string())
        )

    terms_col = make_text_udf(list_terms, "array<string>", MEGABYTE)("text").alias(
        "terms"
    )
    toxic_terms = sample.filter("toxic").select("doc_id", terms_col)
    toxic_terms = materialize(
        toxic_terms.select("doc_id", explode("terms").alias("term"))
    )
    term_counts = (
        sample.select("text")
        .mapInArrow(count_terms, "term string, documents long")
        .unionByName(
            toxic_terms.select("term", lit(1).alias("toxic")), allowMissingColumns=True
        )
        .groupBy("term")
        .agg(F.sum("documents").alias("documents"), count("toxic").alias("toxic"))
    )
    weight = (_wilson_lower_bound(col("toxic"), col("documents")) - base_rate) / (
        1 - base_rate
    )
    candidates = term_counts.filter(col("toxic") > 1).select(
        "term", weight.alias("weight")
    )
    candidates = materialize(candidates.filter(col("weight") > 0))
    rank_window = Window.partitionBy("doc_id").orderBy(desc("weight"), "term")
    ranked = lookup_join(toxic_terms, candidates, "term", "inner").withColumns(
        {
            "rank": dense_rank().over(rank_window),
            "best": first("weight").over(rank_window),
        }
    )
    is_top_term = (col("rank") <= terms_per_document) & (
        2 * col("weight") >= col("best")
    )
    return dict(
        ranked.filter(is_top_term).select("term", "weight").distinct().collect()
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    margin = _CONFIDENCE_Z * sqrt(
        successes * (trials - successes) / trials + _CONFIDENCE_Z**2 / 4
    )
    return (successes + _CONFIDENCE_Z**2 / 2 - margin) / (trials + _CONFIDENCE_Z**2)


def _extract_terms(normalizer: TextFolder, texts: pa.Array) -> Iterator[set[str]]:
    """Yield the distinct words and stems of each text."""
    for line in normalizer.fold(texts.to_pylist()).split("\n")[:-1]:
        words = set(line.split())
        yield words | {
            f"{word[:_STEM_LETTERS]}*" for word in words if len(word) >= _STEM_LETTERS
        }


class _Matcher:
    """Aho-Corasick matcher for terms and exception phrases, keyed by accent-stripped pattern."""

    def __init__(self, lexicon: Lexicon):
        self._folding = TextFolder()
        entries = [
            *lexicon.weights.items(),
            *((phrase, None) for phrase in lexicon.exceptions),
        ]
        normalized = self._folding.fold([term for term, _ in entries]).split("\n")
        patterns_by_key = defaultdict(list)
        for pattern, (term, weight) in zip(normalized, entries):
            if pattern.strip():
                pattern = pattern.rstrip() if term.endswith("*") else pattern
                key = self._folding.without_accents(pattern)
                patterns_by_key[key].append((pattern, pattern == key, weight))
        self._automaton = ahocorasick.Automaton()
        for key, patterns in patterns_by_key.items():
            self._automaton.add_word(key, patterns)
        self._automaton.make_automaton()

    def densities(self, texts: pa.Array) -> pa.Array:
        normalized = self._folding.fold(texts.to_pylist())
        lines = normalized.split("\n")[:-1]
        line_ends = list(accumulate(len(line) + 1 for line in lines))
        totals = np.zeros(len(lines))
        for start, weight in self._matches(normalized).items():
            totals[bisect_right(line_ends, start)] += weight
        return pa.array(totals / [line.count(" ") - 1 + _PRIOR_WORDS for line in lines])

    def _matches(self, normalized: str) -> dict[int, float]:
        """Return the highest weight per start offset, ignoring matches inside exception phrases."""
        if not len(self._automaton):
            return {}
        term_matches = []
        exception_ends = defaultdict(int)
        for end, patterns in self._automaton.iter(
            self._folding.without_accents(normalized)
        ):
            for pattern, is_unaccented, weight in patterns:
                start = end + 1 - len(pattern)
                if not (is_unaccented or normalized.startswith(pattern, start)):
                    continue
                if weight is not None:
                    term_matches.append((start, end, weight))
                else:
                    exception_ends.update(dict.fromkeys(range(start, end), end))
        weights = defaultdict(float)
        for start, end, weight in term_matches:
            if end > exception_ends[start]:
                weights[start] = max(weights[start], weight)
        return weights
