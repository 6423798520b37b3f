import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from orderloom.llm import pieces
from tests.llm.corpora import COLLIDING_COLUMNS, EDGE_CASE_ROWS, documents

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "score": pa.int32()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


def random_prose(seed, n_words=30):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("bcdfgh", k=9)) for _ in range(n_words))


def run(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), data_dir / f"{name}.parquet"
        )
    tokens = corpus_pipeline.run(spark, str(data_dir))
    return tokens.select(
        "doc_id", pieces.decode("token_ids", pieces.load_model())
    ).collect()


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean = [(doc_id, random_prose(doc_id)) for doc_id in range(40)]
    toxic = [(doc_id, f"{random_prose(doc_id)} zorp zorp") for doc_id in range(40, 55)]
    injected = [
        (60, random_prose(1)),
        (61, f"{random_prose(2)}!\n{random_prose(61)}"),
        (62, random_prose(3).upper()),
        (63, f"{random_prose(63)} {random_prose('item', 12)}"),
    ]
    labels = [(doc_id, int(doc_id >= 40)) for doc_id in range(52)]
    tables = {"labels": labels, "benchmark": [(1, random_prose("item", 20))]}
    actual = run(
        spark, tmp_path, documents=clean + toxic + injected + EDGE_CASE_ROWS, **tables
    )
    # Texts without words count as near-duplicates of each other, as do repeated rows.
    expected_edge_cases = {(9001, ""), *EDGE_CASE_ROWS[3:]}
    assert len(actual) == len(set(actual))
    assert set(actual) == {*clean, (61, random_prose(61)), *expected_edge_cases}


def test_line_dedup_preserves_schema_and_updates_n_chars(spark):
    rows = [(1, "first\nsecond"), (2, "second\nthirdé"), (3, "first\n"), (4, None)]
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    deduplicated = corpus_pipeline.remove_repeated_lines(spark, docs, "")
    assert deduplicated.dtypes == docs.dtypes
    assert sorted(deduplicated.collect()) == [
        (1, "first\nsecond", *COLLIDING_COLUMNS, 12),
        (2, "thirdé", *COLLIDING_COLUMNS, 6),
        (4, None, *COLLIDING_COLUMNS, None),
    ]


def test_empty_tables_produce_no_tokens(spark, tmp_path):
    assert run(spark, tmp_path) == []
