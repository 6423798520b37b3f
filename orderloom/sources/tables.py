"""Batch and streaming readers for the source tables, stored as ``<data_dir>/<table>.parquet``."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField

from orderloom import schemas
from orderloom.functions.money import finite
from orderloom.functions.text import parse_zip, text_or_null
from orderloom.functions.times import parse_time
from orderloom.sources.files import Folder

# Maximum number of files per micro-batch when a stream processes a backlog.
FILES_PER_BATCH = 10_000


class Export(NamedTuple):
    """The five flat tables of one export, typed, with missing values as null."""

    orders: DataFrame
    order_items: DataFrame
    customers: DataFrame
    products: DataFrame
    payments: DataFrame

    def by_table_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by their table names in the data directory."""
        return {f"raw_{source}": table for source, table in self._asdict().items()}


def cast_raw_columns(raw_df: DataFrame, time_format: str | None = None) -> DataFrame:
    """Parse timestamps and zip codes and normalize missing values to null (batch or streaming)."""

    def cast_field(field: StructField) -> Column:
        if field.name in schemas.TIME_COLUMNS:
            return parse_time(col(field.name), time_format)
        if field.name == schemas.ZIP_COLUMN:
            return parse_zip(col(field.name))
        if field.dataType == schemas.TEXT:
            return text_or_null(field.name)
        return (
            finite(field.name) if field.dataType == schemas.AMOUNT else col(field.name)
        )

    return raw_df.select(
        *(cast_field(field).alias(field.name) for field in raw_df.schema)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without converting any values."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_typed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an export table or the change feed and cast its raw columns."""
    return cast_raw_columns(read_table(spark, data_dir, name))


def read_export(spark: SparkSession, data_dir: str) -> Export:
    """Read all five export tables and cast their raw columns."""
    return Export(
        *(read_typed(spark, data_dir, f"raw_{source}") for source in Export._fields)
    )


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored order documents."""
    return read_table(spark, data_dir, "stored_orders")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    if not Folder(spark, data_dir).names(f"{name}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    # By default Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # The file source requires a directory or a glob. The braces turn the exact name into a glob,
    # so the table can also be a single file.
    return reader.schema(schemas.TABLES[name]).parquet(f"{data_dir}/{{{name}.parquet}}")


def stream_typed(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream an export table or the change feed and cast its raw columns."""
    return cast_raw_columns(stream_table(spark, data_dir, name, files_per_batch))
