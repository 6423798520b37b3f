"""The order store: one nested document per order, with a layout optimized for data skipping.

Documents are partitioned by purchase month. Within a month they are sorted by status, categories,
state and city, so Parquet min/max statistics can prune whole files and pages. Array predicates
cannot be pushed down, so each document also stores its minimum and maximum category as scalar
columns, along with its distinct category count, capped at three.

Upserts are merge-on-read: an updated document is appended with the previous version's write id in
``replaces``. Readers filter out replaced rows until ``compact`` removes them, so the cost of an
upsert is proportional to its size.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    least,
    lit,
    month,
    to_date,
    when,
    year,
)
from pyspark.sql.types import StructType

from orderloom.functions.documents import nullify_non_finite_amounts
from orderloom.functions.times import time_literal
from orderloom.operators.joins import (
    fits_broadcast,
    split_by_bloom_filter,
    prefilter_with_bloom,
    sparse_join,
)
from orderloom.schemas import DOCUMENT, INT, TEXT, record
from orderloom.sources.tables import read_orders
from orderloom.sources.versioned import (
    MAX_WRITES,
    Batch,
    Manifest,
    VersionedTable,
    key_lookup_write_options,
)
from orderloom.sources.workspace import DENSE_CODEC, new_folder, save, scratch_space

MONTH = "purchase_month"

_SEARCH_KEYS = record(
    categories=INT, first_category=TEXT, last_category=TEXT, purchase_month=INT
)
_MANY_CATEGORIES = 3

# Write id prefix for writes that may replace existing documents.
_UPSERT = "u"


class OrderStore:
    """Order documents stored under ``root``. All writes are atomic.

    Write methods expect one document per ``_id``, which ``orderloom.plans.load`` guarantees.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        schema = StructType([*DOCUMENT, *record(replaces=TEXT), *_SEARCH_KEYS])
        options = key_lookup_write_options("_id") | {"compression": DENSE_CODEC}
        self.table = VersionedTable(spark, f"{root}/documents", schema, MONTH, options)

    def exists(self) -> bool:
        """Return whether any load has been committed, even an empty one."""
        return self.table.manifest().version > 0

    def read(self) -> DataFrame:
        """Return a snapshot of all documents, unaffected by later writes."""
        return self.rows().select(*DOCUMENT.names)

    def rows(self, version: Manifest | None = None) -> DataFrame:
        """Return the current documents in a manifest's folders, with search keys and ``origin``."""
        version = version or self.table.manifest()
        return self.still_current(self.table.read_with_origin(version), version)

    def named_by(self, batch_df: DataFrame) -> DataFrame:
        """Look up documents by the ids in a materialized batch, prefiltering to limit the shuffle."""
        return self._rows_named_by(batch_df, *DOCUMENT.names).drop("origin")

    def _rows_named_by(self, batch_df: DataFrame, *columns: str) -> DataFrame:
        version = self.table.manifest()
        ids = batch_df.select("_id")
        revisions = self.table.read_with_origin(version).select(*columns, "origin")
        matched = prefilter_with_bloom(revisions, ids, "_id").join(
            ids, "_id", "left_semi"
        )
        replaced = self._replaced(version)
        return matched if replaced is None else _drop_replaced_rows(matched, replaced)

    def still_current(self, df: DataFrame, version: Manifest) -> DataFrame:
        """Filter out rows replaced as of ``version``, matching on ``_id`` and ``origin``."""
        replaced = self._replaced(version)
        if replaced is None:
            return df
        if fits_broadcast(replaced):
            return _drop_replaced_rows(df, broadcast(replaced))
        candidates, unchanged = split_by_bloom_filter(df, replaced, "_id", "origin")
        return unchanged.unionByName(_drop_replaced_rows(candidates, replaced))

    def _replaced(self, version: Manifest) -> DataFrame | None:
        upserts = _upsert_manifest(self.table.manifest(version.version))
        if not upserts.folders:
            return None
        return (
            self.table.read(upserts)
            .select("_id", col("replaces").alias("origin"))
            .dropna()
        )

    def find(
        self,
        *,
        status: str | None = None,
        state: str | None = None,
        city: str | None = None,
        category: str | None = None,
        bought_from: datetime | str | None = None,
        bought_before: datetime | str | None = None,
        version: Manifest | None = None,
    ) -> DataFrame:
        """Return the documents that match all given filters. Strings must match exactly."""
        df = self.rows(version)
        filters = {
            "order.status": status,
            "customer.state": state,
            "customer.city": city,
        }
        for path, value in filters.items():
            if value is not None:
                df = df.filter(col(path) == value)
        if category is not None:
            df = df.filter(_may_contain_category(category))
            df = df.filter(array_contains("items.product_category", category))
        purchased_at = col("order.purchase_timestamp")
        if bought_from is not None:
            start = time_literal(bought_from)
            df = df.filter(
                (col(MONTH) >= month_number(start)) & (purchased_at >= start)
            )
        if bought_before is not None:
            end = time_literal(bought_before)
            df = df.filter((col(MONTH) <= month_number(end)) & (purchased_at < end))
        return df.select(*DOCUMENT.names)

    def replace_all(self, documents: DataFrame) -> None:
        """Overwrite the store with ``documents``, which may be empty."""
        self.table.replace(apply_storage_layout(documents))

    def append(self, documents: DataFrame, batch: Batch | None = None) -> None:
        """Append documents. Their ids must not already exist in the store."""
        self.table.append(apply_storage_layout(documents), batch)

    def upsert(self, documents: DataFrame) -> None:
        """Upsert documents by ``_id``. Other documents are rewritten only by compaction.

        ``documents`` is read several times, so it should be a checkpoint or a table.
        """
        with scratch_space(self.spark):
            existing = save(self._rows_named_by(documents, "_id"))
            with_origin = sparse_join(
                documents.select(*DOCUMENT.names), existing, "_id"
            )
            self.table.append(
                apply_storage_layout(with_origin, col("origin")), prefix=_UPSERT
            )
        self.compact()

    def compact(self, max_writes: int = MAX_WRITES) -> None:
        """If a partition exceeds ``max_writes`` writes, re-sort it and merge all pending upserts."""
        months = set(self.table.crowded(max_writes))
        if not months:
            return
        version = self.table.manifest()
        if _upsert_manifest(version).folders:
            upserted_ids = self.table.read(_upsert_manifest(version)).select("_id")
            revisions = self.table.read(version).join(upserted_ids, "_id", "left_semi")
            months.update(revisions.agg(collect_set(MONTH)).first()[0])
        self.table.rewrite(
            months,
            apply_storage_layout(self.rows(version).filter(col(MONTH).isin(months))),
        )


def working_copy(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> OrderStore:
    """Open the store at ``root``. A new store is seeded with the stored orders in ``data_dir``."""
    store = OrderStore(spark, root or new_folder(spark, "store"))
    if not store.exists():
        store.replace_all(nullify_non_finite_amounts(read_orders(spark, data_dir)))
    return store


def month_number(timestamp: Column) -> Column:
    """Return the month as a ``yyyyMM`` integer, or 0 if the timestamp is null."""
    day = to_date(timestamp)
    return coalesce(year(day) * 100 + month(day), lit(0))


def _upsert_manifest(version: Manifest) -> Manifest:
    folders = [
        folder for folder in version.folders if folder.startswith(f"write={_UPSERT}")
    ]
    return version._replace(folders=folders)


def _drop_replaced_rows(df: DataFrame, replaced: DataFrame) -> DataFrame:
    # An equality would make origin a join key and reshuffle rows already partitioned by id.
    same_origin = col("origin").between(col("old_origin"), col("old_origin"))
    is_replaced = (col("_id") == col("old_id")) & same_origin
    return df.join(replaced.toDF("old_id", "old_origin"), is_replaced, "left_anti")


def _sort_order(get_key: Callable[[str], Column]) -> list[Column | str]:
    count = get_key("categories")
    first = get_key("first_category")
    last = get_key("last_category")
    # Most orders have one category, and its cardinality is low enough to sort on before location.
    single_category = when(count == 1, first)
    location = ["customer.state", "customer.city"]
    return [
        get_key(MONTH),
        "order.status",
        count,
        single_category,
        *location,
        first,
        last,
    ]


def _may_contain_category(category: str) -> Column:
    first = col("first_category")
    last = col("last_category")
    in_range = (
        (col("categories") == _MANY_CATEGORIES) & (first < category) & (last > category)
    )
    return (first == category) | (last == category) | in_range


def apply_storage_layout(
    documents: DataFrame, replaces: Column | None = None
) -> DataFrame:
    """Add search keys to the documents, and range-partition and sort them for writing."""
    categories = col("items.product_category")
    distinct_count = array_size(array_distinct(categories))
    search_keys = {
        "categories": least(distinct_count, lit(_MANY_CATEGORIES)),
        "first_category": array_min(categories),
        "last_category": array_max(categories),
        MONTH: month_number(col("order.purchase_timestamp")),
    }
    with_replaces = documents.select(
        *DOCUMENT.names, lit(replaces).cast(TEXT).alias("replaces")
    )
    # Including the id spreads a skewed status or city across multiple tasks.
    partitioned = with_replaces.repartitionByRange(*_sort_order(search_keys.get), "_id")
    return partitioned.withColumns(search_keys).sortWithinPartitions(*_sort_order(col))
