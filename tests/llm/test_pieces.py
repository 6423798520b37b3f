import os
import random
import string

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from orderloom.llm import pieces, queries
from orderloom.llm.piece_lattice import suffix_array
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    stored_rows,
)
from tests.llm.piece_models import ALPHABET, BPE, UNIGRAM, write_model


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    )


def expected_tokens(processor, rows):
    for doc_id, text in rows:
        ids = processor.encode(text or "")
        yield doc_id, ids, len(ids), processor.decode(ids) == (text or "")


@given(st.lists(st.sampled_from([1, 1, 1, 2, 300]), min_size=1, max_size=80))
def test_suffix_array_sorts_suffixes(symbols):
    prefixes = [symbols[i : i + 16] for i in suffix_array(np.uint16(symbols), depth=16)]
    assert prefixes == sorted(symbols[i : i + 16] for i in range(len(symbols)))


def test_token_ids_match_sentencepiece(spark, processor):
    rng, model = random.Random(2), pieces.load_model()
    texts = ["<s> <0x41> <unk>", "a\u2581b", "🙂 ﬁ１２ \r\n\r\n", "=" * 3_001]
    texts.append("日本語の文" * 400)
    texts += [f"{' ' * size}x{'-' * size} " for size in range(70)]
    texts += [random_text(rng, model.spellings, 8, glue="") for _ in range(3_000)]
    texts.append("".join(rng.choices(string.ascii_lowercase, k=5_000)))
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    actual = pieces.tokenize(documents(spark, rows), model).collect()
    assert sort_rows(actual) == sort_rows(expected_tokens(processor, rows))
    assert [row.doc_id for row in actual if not row.round_trip] == [1]


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
@pytest.mark.parametrize(
    ("byte_fallback", "normalizes"), [(True, False), (False, True)]
)
def test_other_model_types_match_sentencepiece(
    spark, tmp_path, kind, byte_fallback, normalizes
):
    path = write_model(tmp_path / "made_up.model", kind, byte_fallback, normalizes)
    rng = random.Random(6)
    characters = [*ALPHABET * 6, *"  \t\nﬁ１漢🙂", "e\u0301"]
    texts = [random_text(rng, characters, 40, glue="") for _ in range(1_500)]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    actual = pieces.tokenize(documents(spark, rows), pieces.load_model(path)).collect()
    assert sort_rows(actual) == sort_rows(
        expected_tokens(SentencePieceProcessor(path), rows)
    )


def test_rejects_model_without_dummy_prefix(tmp_path):
    path = write_model(
        tmp_path / "made_up.model", UNIGRAM, True, False, dummy_prefix=False
    )
    with pytest.raises(ValueError, match="dummy prefix"):
        pieces.load_model(path)


def test_decode_matches_sentencepiece(spark, processor):
    rng = random.Random(4)
    token_ids = [*range(300), 0, 1, 2, 28705]
    rows = [rng.choices(token_ids, k=rng.randint(0, 6)) for _ in range(2_000)]
    edge_cases = {"": None, processor.decode([0, 0, 0]): [None, -1, 10**6]}
    ids_df = spark.createDataFrame(
        [[ids] for ids in [*rows, *edge_cases.values()]], "ids array<int>"
    )
    actual = ids_df.select(pieces.decode("ids", pieces.load_model())).collect()
    assert [row[0] for row in actual] == [*map(processor.decode, rows), *edge_cases]


def test_encode_decode_round_trip(spark):
    model = pieces.load_model()
    decoded = documents(spark, EDGE_CASE_ROWS).select(
        pieces.decode(pieces.encode("text", model), model)
    )
    assert [row[0] for row in decoded.collect()] == [
        text or "" for _, text in EDGE_CASE_ROWS
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_text_have_no_tokens(spark, rows):
    actual = pieces.tokenize(documents(spark, rows), pieces.load_model()).collect()
    assert actual == [(doc_id, [], 0, True) for doc_id, _ in rows]


def test_report_matches_sentencepiece(spark, sample_dir, processor):
    expected = expected_tokens(processor, stored_rows(sample_dir))
    assert sort_rows(queries.token_report(spark, sample_dir).collect()) == sort_rows(
        expected
    )
