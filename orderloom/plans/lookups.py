"""Look up stored orders by status, location, item category or purchase time.

The store's layout supports status and time filters. It is not clustered by location or category,
so a narrow secondary index lists each order by state, city and each of its categories, sorted by
the index key ``heading``. Documents written since ``update_index`` are read directly from the store.

The jobs build a store from a data directory's orders, unless ``output`` already contains one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    concat,
    inline,
    lit,
    struct,
    transform,
)

from orderloom.functions.times import time_literal
from orderloom.schemas import INT, TEXT, TIME, record
from orderloom.sources.store import OrderStore, working_copy
from orderloom.sources.versioned import SMALL_PAGES, Batch, Manifest, VersionedTable

_SUMMARY_FIELDS = dict(
    _id=TEXT, status=TEXT, purchase_timestamp=TIME, state=TEXT, city=TEXT
)
_INDEX_SCHEMA = record(
    **_SUMMARY_FIELDS, items_count=INT, matching_items=INT, heading=TEXT, stored_in=TEXT
)

# Indexed fields in priority order. A lookup uses the first one it filters on.
_INDEXED_FIELDS = ("category", "city", "state")


def find_orders(store: OrderStore, **filters: str | None) -> DataFrame:
    """Return a summary row for each document that ``store.find`` returns for ``filters``.

    Filtering by category also adds a ``matching_items`` count.
    """
    active_filters = {
        name: value for name, value in filters.items() if value is not None
    }
    manifest = store.table.manifest()
    entries, indexed_manifest = _read_index_for_version(store, manifest)
    index_field = next(
        (
            name
            for name in _INDEXED_FIELDS
            if name in active_filters and indexed_manifest.folders
        ),
        None,
    )
    scanned = store.find(
        **active_filters,
        version=manifest.without(indexed_manifest) if index_field else manifest,
    )
    scan_results = scanned.select(
        *_summary_columns(), *_matching_items(active_filters.get("category"))
    )
    if index_field is None:
        return scan_results

    entries = entries.filter(
        col("heading") == f"{index_field} {active_filters[index_field]}"
    )
    for name in active_filters.keys() & _SUMMARY_FIELDS.keys():
        entries = entries.filter(col(name) == active_filters[name])
    if "bought_from" in active_filters:
        entries = entries.filter(
            col("purchase_timestamp") >= time_literal(active_filters["bought_from"])
        )
    if "bought_before" in active_filters:
        entries = entries.filter(
            col("purchase_timestamp") < time_literal(active_filters["bought_before"])
        )
    current_entries = store.still_current(
        entries.withColumnRenamed("stored_in", "origin"), manifest
    )
    return current_entries.select(*scan_results.columns).union(scan_results)


def update_index(store: OrderStore) -> OrderStore:
    """Index the documents written since the last update, or rebuild if the store was rewritten."""
    manifest = store.table.manifest()
    _, indexed_manifest = _read_index_for_version(store, manifest)

    def build_index_entry(
        name: str, value: Column | str, *count_cols: Column
    ) -> Column:
        index_key = concat(lit(f"{name} "), value).alias("heading")
        return struct(index_key, *count_cols or [lit(0).alias("matching_items")])

    location_entries = array(
        build_index_entry("state", "customer.state"),
        build_index_entry("city", "customer.city"),
    )
    category_entries = transform(
        array_distinct("items.product_category"),
        lambda category: build_index_entry(
            "category", category, *_matching_items(category)
        ),
    )
    order_entries = concat(location_entries, category_entries).alias("headings")
    entries = (
        store.rows(manifest.without(indexed_manifest))
        .select(*_summary_columns(), col("origin").alias("stored_in"), order_entries)
        .select("*", inline("headings"))
        .dropna(subset="heading")
        .select(*_INDEX_SCHEMA.names)
        .repartitionByRange("heading", "state", "_id")
        .sortWithinPartitions("heading", "state", "city", "status")
    )
    write = (
        _index_table(store).append
        if indexed_manifest.folders
        else _index_table(store).replace
    )
    write(entries, Batch("documents", manifest.version))
    return store


def _index_table(store: OrderStore) -> VersionedTable:
    root = f"{store.root}/directory"
    return VersionedTable(store.spark, root, _INDEX_SCHEMA, write_options=SMALL_PAGES)


def _read_index_for_version(
    store: OrderStore, manifest: Manifest
) -> tuple[DataFrame, Manifest]:
    """Return the index and the manifest it covers (empty if ``manifest`` dropped an indexed folder)."""
    index_table_manifest = _index_table(store).manifest()
    indexed_manifest = store.table.manifest(
        index_table_manifest.last_batches.get("documents", 0)
    )
    is_stale = bool(indexed_manifest.without(manifest).folders)
    return _index_table(store).read(index_table_manifest), (
        store.table.manifest(0) if is_stale else indexed_manifest
    )


def _summary_columns() -> list[Column | str]:
    fields = [
        "order.status",
        "order.purchase_timestamp",
        "customer.state",
        "customer.city",
    ]
    return ["_id", *fields, array_size("items.product_category").alias("items_count")]


def _matching_items(category: Column | str | None) -> list[Column]:
    if category is None:
        return []
    matching = F.filter("items.product_category", lambda value: value == category)
    return [array_size(matching).alias("matching_items")]


def find_orders_by_status_job(
    spark: SparkSession,
    data_dir: str,
    status: str = "canceled",
    output: str | None = None,
) -> DataFrame:
    """List the orders with the given status (canceled by default)."""
    return find_orders(working_copy(spark, data_dir, output), status=status)


def find_orders_by_place_job(
    spark: SparkSession,
    data_dir: str,
    state: str | None = "VQ",
    city: str | None = "Vila Zorém",
    output: str | None = None,
) -> DataFrame:
    """List the orders from a state, a city or both; pass ``None`` to skip either filter."""
    store = update_index(working_copy(spark, data_dir, output))
    return find_orders(store, state=state, city=city)


def find_orders_by_category_job(
    spark: SparkSession,
    data_dir: str,
    category: str = "board_games",
    output: str | None = None,
) -> DataFrame:
    """List the orders with at least one item in the given category."""
    return find_orders(
        update_index(working_copy(spark, data_dir, output)), category=category
    )


def find_orders_by_purchase_time_job(
    spark: SparkSession,
    data_dir: str,
    bought_from: str | None = "2023-11-20 12:00:00",
    bought_before: str | None = "2023-12-04 12:00:00",
    output: str | None = None,
) -> DataFrame:
    """List the orders placed from ``bought_from`` (inclusive) to ``bought_before`` (exclusive)."""
    store = working_copy(spark, data_dir, output)
    return find_orders(store, bought_from=bought_from, bought_before=bought_before)
