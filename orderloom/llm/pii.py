"""PII detection and redaction using regexes and a skip-chain conditional random field (CRF).

Regexes match email addresses, IP addresses, card numbers and phone numbers. The CRF treats those as
observed and detects names, secrets and account numbers from context. Skip edges propagate a label
from an unambiguous mention, such as "Dr. Fenwick" or a full card number, to a bare "Fenwick" or the
card's last digits elsewhere in the text.
"""

from collections.abc import Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    isnotnull,
    struct,
    transform,
    when,
    xxhash64,
)

from orderloom.llm import skip_chain
from orderloom.llm.batches import MEGABYTE, make_text_udf
from orderloom.llm.corpus import sanitize_text
from orderloom.llm.pii_examples import EXAMPLES
from orderloom.llm.pii_patterns import Span, find_pattern_spans
from orderloom.llm.pii_tokens import FEATURE_COUNT, LABELS, TokenBatch
from orderloom.llm.skip_chain import FREE, Weights, propagate_beliefs

MAX_EXAMPLES = 1_000

_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, by_pattern: boolean>>"
_SPAN_STRUCT = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "by_pattern": pa.bool_(),
    }
)


def detect_pii_spans(
    text: Column | str = "text", tagger: Weights | None = None
) -> Column:
    """Return PII spans sorted by ``start``, with exclusive ``end``, ``kind`` and ``by_pattern``.

    Offsets are in code points. Regex spans of different kinds may overlap; ties are ordered email,
    ip, card, phone. CRF spans never overlap other spans. Null and empty texts have no spans. Each
    text is tagged in full without a shuffle, so no other row or column affects its result.
    """
    weights = tagger or default_tagger()
    tag_udf = make_text_udf(
        lambda texts: _tag(texts, weights), _SPANS_TYPE, MEGABYTE // 4
    )
    return tag_udf(sanitize_text(text))


def redact(docs: DataFrame, tagger: Weights | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with ``[kind]``. Null texts stay null."""
    weights = tagger or default_tagger()

    def redact_batch(texts: pa.Array) -> pa.Array:
        spans = _tag(texts, weights).to_pylist()
        return pa.array(map(_mask_spans, texts.to_pylist(), spans), pa.string())

    redacted = make_text_udf(redact_batch, "string", MEGABYTE // 4)(sanitize_text())
    return docs.withColumn("text", when(isnotnull("text"), redacted))


def train_tagger(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> Weights:
    """Train the CRF on the built-in examples plus rows of ``text`` and ``spans``.

    Each span has a ``start``, an ``end`` and a ``kind``. Training runs on the driver, so texts
    should be short passages. Only the ``max_examples`` rows with the lowest text hashes are used.
    """
    spans = transform("spans", lambda span: struct(span.start, span.end, span.kind))
    labeled_df = examples.select(
        sanitize_text().alias("text"), coalesce(spans, array()).alias("spans")
    )
    sample_df = labeled_df.orderBy(xxhash64("text"), "spans").limit(max_examples)
    return _fit([*EXAMPLES, *sample_df.collect()])


@cache
def default_tagger() -> Weights:
    """Return CRF weights trained on the built-in examples."""
    return _fit(EXAMPLES)


def _fit(examples: Sequence[tuple[str, Sequence[Span]]]) -> Weights:
    texts, annotations = zip(*examples)
    pattern_spans = [find_pattern_spans(text) for text in texts]
    tokens = TokenBatch(pa.array(texts))
    labels = tokens.labels(
        [
            [*annotated, *matched]
            for annotated, matched in zip(annotations, pattern_spans)
        ]
    )
    return skip_chain.fit(
        tokens.graph(pattern_spans), labels, len(LABELS), FEATURE_COUNT
    )


def _tag(texts: pa.Array, weights: Weights) -> pa.Array:
    pattern_spans = [find_pattern_spans(text) for text in texts.to_pylist()]
    tokens = TokenBatch(texts)
    graph = tokens.graph(pattern_spans)
    labels = propagate_beliefs(graph, weights).tokens.argmax(axis=0) * (
        graph.clamped == FREE
    )
    spans = [[(*span, True) for span in row_spans] for row_spans in pattern_spans]
    for row, span in tokens.spans(labels):
        spans[row].append((*span, False))
    return pa.array(
        [sorted(row_spans, key=lambda span: span[0]) for row_spans in spans],
        pa.list_(_SPAN_STRUCT),
    )


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
