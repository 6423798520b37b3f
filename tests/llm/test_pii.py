"""All names, numbers and credentials in this file are synthetic test data."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from orderloom.llm import pii, queries
from orderloom.llm.pii_patterns import find_pattern_spans
from orderloom.llm.skip_chain import FREE, FactorGraph, Weights, propagate_beliefs
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    stored_rows,
    collect_checked_rows,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LONG_FILLER = " and so on" * 300

# Held-out texts, mapped to the mentions the tagger must detect beyond the regex matches.
UNSEEN = {
    f"Ümit Castell came{LONG_FILLER}. We met Dr. Castell in Oslo. CASTELL left.": [
        ("name", "Castell")
    ]
    * 2
    + [("name", "CASTELL")],
    "Ask Jon Weir of Acme Works, jon.weir@example.com. Weir knows.": [
        ("name", "Jon Weir"),
        ("name", "Weir"),
    ],
    "His name is Abel Voight.": [("name", "Abel Voight")],
    "Castell came. We met Castell in Oslo.": [],
    "“Mrs. Zoë Lindqvist”, said the Clerk. Lindqvist’s coat was wet.": [
        ("name", "Zoë Lindqvist"),
        ("name", "Lindqvist"),
    ],
    f'secret = "77aa01bc45de89f0a1b2c3"{LONG_FILLER} 77aa01bc45de89f0a1b2c3, 00ff11ee22dd33cc44bb55': [
        ("secret", "77aa01bc45de89f0a1b2c3")
    ]
    * 2,
    "My account number is 66120987. Bill 55230011 to 66120987.": [
        ("account", "66120987")
    ]
    * 2,
    f"4012 8888 8888 1881{LONG_FILLER} ends in 1881, not 1882.": [("card", "1881")],
    "The Key to Success. The Secret Life of Bees. " * 500: [],
}


def passes(kind, text):
    digits = [int(digit) for digit in re.findall("[0-9]", text)]
    if kind == "ip":
        return max(map(int, text.split("."))) <= 255
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text):
    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [(*match.span(), kind) for kind, match in matches if passes(kind, match[0])]


def added(spark, texts, tagger=None):
    docs = documents(spark, list(enumerate(texts))).coalesce(1)
    return {
        text: [
            (span.kind, text[span.start : span.end])
            for span in spans
            if not span.by_pattern
        ]
        for text, spans in docs.select(
            "text", pii.detect_pii_spans(tagger=tagger)
        ).collect()
    }


def test_pattern_spans_match_reference_regexes():
    rng = random.Random(0)
    parts = [
        "a",
        "é",
        "_",
        "@",
        "@b.c",
        ".",
        ".",
        "-",
        " ",
        "+1",
        "(",
        "0",
        "1.",
        "255.",
        "256",
    ]
    parts += ["0000", "4111 1111 ", "1111", "\u0663"]
    texts = [random_text(rng, parts, 14, glue="") for _ in range(20_000)]
    assert [find_pattern_spans(text) for text in texts] == [
        reference_spans(text) for text in texts
    ]
    assert {span.kind for text in texts for span in find_pattern_spans(text)} == set(
        PATTERNS
    )


def test_long_non_matching_input_takes_linear_time():
    assert (
        find_pattern_spans(f"@ {'a' * 300_000} {'1' * 300_000} 1.1.1.{'9' * 9_000}")
        == []
    )


def test_belief_propagation_is_exact_on_acyclic_graph():
    rng = np.random.default_rng(0)
    weights = Weights(*(rng.normal(size=shape) for shape in [(3, 6), (3, 3), (3, 3)]))
    chained = np.array([False, True, True, False, True, False])
    clamped = np.array([FREE, FREE, FREE, FREE, 2, FREE])
    graph = FactorGraph(
        np.arange(6)[None], chained, np.array([1, 1]), np.array([3, 5]), clamped
    )
    exact = np.zeros((3, 6))
    for labels in (labels for labels in product(range(3), repeat=6) if labels[4] == 2):
        score = weights.unary[labels, range(6)].sum()
        score += sum(
            weights.chain[labels[i - 1], labels[i]] for i in np.flatnonzero(chained)
        )
        score += sum(weights.skip[labels[1], labels[leaf]] for leaf in graph.leaves)
        exact[labels, range(6)] += np.exp(score)
    assert propagate_beliefs(graph, weights).tokens == pytest.approx(
        exact / exact.sum(axis=0)
    )


def test_labels_propagate_to_distant_mentions_only_within_a_document(spark):
    assert added(spark, UNSEEN) == UNSEEN


def test_without_skip_potentials_detects_only_mention_with_context_cue(spark):
    tagger = pii.default_tagger()
    text = next(iter(UNSEEN))
    linear_chain = tagger._replace(skip=tagger.skip * 0)
    assert added(spark, [text], linear_chain) == {text: [("name", "Castell")]}


def test_tagger_learns_from_custom_examples(spark):
    rows = [(f"ref {n}a{'7b' * 9} ok", [(4, 25, "secret")]) for n in range(10, 40)] + [
        (None, None)
    ]
    schema = "text string, spans array<struct<start: int, end: int, kind: string>>"
    tagger = pii.train_tagger(spark.createDataFrame(rows, schema))
    text = "see 00ff11ee22dd33cc44bb55"
    assert added(spark, [text], tagger) == {text: [("secret", text[4:])]}


def test_redaction_masks_overlapping_spans_and_preserves_edge_case_rows(spark):
    docs = documents(
        spark, [(1, "𝒳 4111111111111111@example.com, Mr. Oke"), *EDGE_CASE_ROWS]
    )
    assert collect_checked_rows(pii.redact(docs)) == sort_rows(
        [(1, "𝒳 [email], Mr. [name]"), *EDGE_CASE_ROWS]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "...")]])
def test_tables_without_words_have_no_spans(spark, rows):
    assert documents(spark, rows).select(pii.detect_pii_spans()).collect() == [
        ([],)
    ] * len(rows)


def test_report_includes_all_pattern_spans_and_adds_only_secrets(spark, sample_dir):
    texts = dict(stored_rows(sample_dir))
    report = queries.personal_data_report(spark, sample_dir).collect()
    assert len(report) == len(texts)
    for row in report:
        base_spans = reference_spans(texts[row.doc_id])
        serialized = [
            f"{kind}:{start}:{end}"
            for start, end, kind in sorted(base_spans, key=lambda s: s[0])
        ]
        assert list(row[1:5]) == [
            sum(span[2] == kind for span in base_spans) for kind in PATTERNS
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        required, allowed = (
            {
                "secret:%d:%d" % m.span(1)
                for m in re.finditer(pattern, texts[row.doc_id], re.I)
            }
            for pattern in (r'\btoken = "([0-9a-f]{40})"', r"([0-9a-f]{40})")
        )
        assert (
            {*serialized, *required}
            <= set(row.spans.split(","))
            <= {"", *serialized, *allowed}
        )
