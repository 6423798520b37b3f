"""Persisted totals, updated incrementally by applying each batch's deltas exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from orderloom.sources.versioned import Batch, VersionedTable


def add_to_totals(
    table: VersionedTable, deltas: DataFrame, key_cols: Sequence[str], batch: Batch
) -> None:
    """Add ``deltas`` to the table's non-key columns, by key. Replaying a batch is a no-op."""
    sum_exprs = [
        coalesce(F.sum(field.name), lit(0)).cast(field.dataType).alias(field.name)
        for field in table.schema
        if field.name not in key_cols
    ]
    combined = deltas.select(*table.schema.names).unionByName(table.read())
    table.replace(combined.groupBy(*key_cols).agg(*sum_exprs), batch)
