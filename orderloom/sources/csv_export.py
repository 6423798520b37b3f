"""Read and write CSV exports: five sources in one folder, each a file or a folder of part files."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import StructField

from orderloom import schemas
from orderloom.functions.text import text_or_null
from orderloom.sources.csv_rows import ExportError, read_columns
from orderloom.sources.files import Folder
from orderloom.sources.tables import Export, cast_raw_columns
from orderloom.sources.workspace import (
    DENSE_CODEC,
    run_concurrently,
    save,
    scratch_space,
)

_NUMBER = r"(?i)\A\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf|infinity)\s*\z"


@dataclass(frozen=True)
class CsvExport:
    """The location and format of a CSV export.

    Each source must match exactly one entry in ``folder`` (``*orders*.csv``,
    ``*order_items*.csv`` and so on); ``file_names`` overrides these patterns. Columns are resolved
    by name from each file's header, and extra columns are ignored.
    """

    folder: str
    file_names: Mapping[str, str] = field(default_factory=dict)
    time_format: str | None = None

    def read(
        self, spark: SparkSession, source: str, skip: Collection[str] = ()
    ) -> DataFrame:
        """Read one source as a typed DataFrame, excluding the schema columns listed in ``skip``.

        A missing column raises immediately. A malformed row, an invalid number or a missing
        required integer raises lazily, when the value is evaluated.
        """
        folder = Folder(spark, self.folder)
        name = _find_single_match(
            folder, self.file_names.get(source, f"*{source}*.csv*")
        )
        columns = [
            column
            for column in schemas.TABLES[f"raw_{source}"]
            if column.name not in skip
        ]
        text_df = read_columns(
            spark, f"{folder.path}/{name}", [column.name for column in columns]
        )
        raw_df = text_df.select(
            *(
                _cast_to_declared_type(column, source).alias(column.name)
                for column in columns
            )
        )
        return cast_raw_columns(raw_df, self.time_format)

    def land(
        self, spark: SparkSession, target: str, skip: Collection[str] = ()
    ) -> Export:
        """Parse and validate each row once, writing five typed Parquet tables under ``target``."""

        def land_source(source: str) -> DataFrame:
            return save(
                self.read(spark, source, skip),
                f"{target}/raw_{source}.parquet",
                DENSE_CODEC,
            )

        with scratch_space(spark):
            return Export(*run_concurrently(spark, land_source, Export._fields))


def _find_single_match(folder: Folder, pattern: str) -> str:
    matches = [
        name for name in folder.names(pattern) if not name.startswith((".", "_"))
    ]
    if len(matches) != 1:
        raise ExportError(
            f"expected one {pattern} in {folder.path}, found {matches or 'none'}"
        )
    return matches[0]


def _cast_to_declared_type(column: StructField, source: str) -> Column:
    """Cast a string column to its declared type. Integer casts truncate, so ``2.0`` becomes 2."""
    if column.dataType == schemas.TEXT:
        return col(column.name)
    text = text_or_null(column.name)
    number = when(
        text.rlike(_NUMBER), text.try_cast("double").try_cast(column.dataType)
    )
    cast_error = raise_error(
        concat(
            lit(f"{source}.{column.name} must be a number, found "),
            coalesce(text, lit("no value")),
        )
    )
    if column.name in schemas.REQUIRED_INTEGERS:
        return coalesce(number, cast_error)
    return coalesce(number, when(text.isNotNull(), cast_error))


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a flat DataFrame to a new folder of CSV files that ``CsvExport`` reads losslessly."""
    df.write.csv(
        path,
        compression=compression,
        header=True,
        escape='"',
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
