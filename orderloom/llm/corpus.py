"""Corpus table reader and DataFrame helpers shared by the text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64

from orderloom.sources.workspace import save

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def document_key(docs: DataFrame) -> Column:
    """Build a join key from ``doc_id`` and the text hash, to handle null and duplicate IDs."""
    return struct(docs["doc_id"], xxhash64(docs["text"]).alias("text_hash"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key as ``doc``, along with the sanitized ``text``."""
    return docs.select(document_key(docs).alias("doc"), sanitize_text().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the key as ``doc`` and nest all columns in ``row`` to avoid name collisions."""
    return docs.select(document_key(docs).alias("doc"), struct("*").alias("row"))


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Save a DataFrame and clean up its shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return save(df, path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
