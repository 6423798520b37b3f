import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from orderloom.llm import ppm, queries
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    sort_rows,
    random_text,
    stored_rows,
    split_tokens,
)

_GENERATOR = random.Random(5)
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, random_text(_GENERATOR, "aaAbcé \n", 30, glue="")) for n in range(80)),
]


class ReferenceModel:
    """Reference implementation of the unigram and PPM models, computed one symbol at a time."""

    def __init__(self, texts, order):
        self.order = order
        self.trie = defaultdict(Counter)
        self.tokens = Counter()
        for text in texts:
            self.tokens.update([*split_tokens(text), None])
            for context, symbol in self._steps(text):
                for start in range(order + 1):
                    self.trie[context[start:]][symbol] += 1
        self.total = self.tokens.total()

    def _steps(self, text):
        data = b"\xff" * self.order + ascii_lower(text).encode() + b"\xff"
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context, symbol):
        excluded, escape_prob = set(), 1.0
        for start in range(self.order + 1):
            counts = {
                s: n for s, n in self.trie[context[start:]].items() if s not in excluded
            }
            denominator = sum(counts.values()) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / denominator
            escape_prob *= len(counts) / denominator if counts else 1
            excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    def unigram(self, text):
        counts = [self.tokens[token] for token in [*split_tokens(text), None]]
        score = sum(
            math.log10((n + 1) / (self.total + len(self.tokens) + 1)) for n in counts
        )
        return len(counts), sum(n > 0 for n in counts), self.total, score

    def results(self, rows):
        for doc_id, text in rows:
            score = sum(
                math.log10(self.probability(*step)) for step in self._steps(text)
            )
            yield doc_id, *self.unigram(text), score


def assert_scores(scores, expected):
    expected = sort_rows(expected)
    columns = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    actual = sort_rows(scores.select(columns[: len(expected[0])]).collect())
    assert actual == [pytest.approx(row) for row in expected]


def test_held_out_and_training_scores_match_reference_model(strained):
    docs = documents(strained, ROWS)
    scores = ppm.train_and_score(docs, col("doc_id") % 2 == 0, block_bytes=5_000)
    model = ReferenceModel(
        [text for id_, text in ROWS if id_ is not None and id_ % 2 == 0], ppm.ORDER
    )
    assert_scores(scores, model.results(ROWS))


@pytest.mark.parametrize(("training", "order"), [(ROWS[-30:], 1), ([], 0)])
def test_trained_model_scores_unseen_documents(spark, training, order):
    scores = ppm.score(
        documents(spark, ROWS[:40]), ppm.train(documents(spark, training), order)
    )
    assert_scores(
        scores, ReferenceModel([text for _, text in training], order).results(ROWS[:40])
    )


def test_probabilities_sum_to_one_per_context(spark):
    train_counts = {b"abc": 5, b"abd": 1, b"xbc": 2, b"xbe": 7, b"xyz": 1}
    grams = [
        context + bytes([byte])
        for context in (b"ab", b"qb", b"qq")
        for byte in range(256)
    ]
    counts = [
        (int.from_bytes(gram, "big"), train_counts.get(gram, 0))
        for gram in {*train_counts, *grams}
    ]
    counts = spark.createDataFrame(counts, "gram long, count long")
    code_lengths = dict(ppm.compute_code_lengths(counts, order=2).collect())
    probabilities = [10 ** -code_lengths[int.from_bytes(gram, "big")] for gram in grams]
    assert [sum(probabilities[i : i + 256]) for i in (0, 256, 512)] == pytest.approx(
        [1, 1, 1]
    )
    # P(escape | "ab") = 2/8. After backing off with "c" and "d" excluded, P("e" | "b") = 7/8.
    assert probabilities[ord("e")] == pytest.approx(2 / 8 * 7 / 8)


def test_empty_input_returns_no_rows(spark):
    assert ppm.train_and_score(documents(spark, []), lit(True), order=1).collect() == []


def test_report_holds_out_one_seventh_and_achieves_low_bits_per_byte(spark, sample_dir):
    rows = stored_rows(sample_dir)
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    model = ReferenceModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], order=0
    )
    report = queries.language_model_report(spark, sample_dir)
    assert_scores(report, [(doc_id, *model.unigram(text)) for doc_id, text in rows])
    held_out_rows = report.filter("held_out").collect()
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    bits = -sum(row.score for row in held_out_rows) * math.log2(10)
    assert bits / sum(row.n_bytes for row in held_out_rows) < 2.6
