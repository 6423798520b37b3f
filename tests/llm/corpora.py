"""Small synthetic corpora and text helpers shared by the brute-force reference implementations."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows

Row = tuple[int | None, str | None]

# Null and blank text, a duplicate row, duplicate and null ids, non-ASCII text and a very long word.
EDGE_CASE_ROWS: list[Row] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\n"),
    (9004, "The same row twice.\nAnd its second line."),
    (9004, "The same row twice.\nAnd its second line."),
    (9005, "One id"),
    (9005, "with two texts"),
    (None, "A row that has no id"),
    (-7, "ÉTÉ été 𝒳 漢字\0 İ\u212a\u00a0x\x0by"),
    (9006, "ab" * 20_000),
]

# Column names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "doc row words score count digest rank key kept first n_lines _salt a.b".split()
)


def documents(spark: SparkSession, rows: list[Row]) -> DataFrame:
    """Build a documents DataFrame with up to three partitions and extra ``COLLIDING_COLUMNS``."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = {name: lit(name) for name in COLLIDING_COLUMNS}
    return spark.createDataFrame(table).coalesce(3).withColumns(extra_columns)


def collect_checked_rows(docs: DataFrame) -> list[Row]:
    """Collect sorted (doc_id, text) rows, asserting that a filter preserved the extra columns."""
    assert docs.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    rows = docs.collect()
    assert all(list(row[2:]) == COLLIDING_COLUMNS for row in rows)
    return sort_rows(row[:2] for row in rows)


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def random_text(
    rng: random.Random, vocabulary, max_tokens: int, glue: str = " "
) -> str:
    return glue.join(rng.choices(vocabulary, k=rng.randint(0, max_tokens)))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def split_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def stored_rows(
    data_dir: str, table_name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def assert_agrees_with_sql(report: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the report's leading columns match the DuckDB query's schema and rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.register(
                table, pq.read_table(Path(data_dir, f"{table}.parquet"))
            )
        expected = connection.sql(query).to_arrow_table()
    actual = report.toArrow().select(range(expected.num_columns))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
