"""Jobs that update stored documents incrementally, without a full refresh.

Each job finds the changed documents and upserts only those, in one atomic commit. The jobs are
idempotent: retrying an interrupted run or reprocessing the same input produces the same store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from orderloom import schemas
from orderloom.functions.documents import unnest
from orderloom.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    prefilter_with_bloom,
    sparse_join,
)
from orderloom.plans import dashboard
from orderloom.plans.documents import (
    current_categories,
    build_deduplicated_documents,
    prune_export,
    with_order_fields,
)
from orderloom.plans.load import reject_log, classify_inserts
from orderloom.sources.store import OrderStore, working_copy
from orderloom.sources.tables import Export, read_export, read_typed
from orderloom.sources.versioned import Batch, VersionedTable, key_lookup_write_options
from orderloom.sources.workspace import save, save_result, scratch_space

_DOCUMENT_FIELDS = ("order", "customer", "items", "payments")
_APPLIED_UPDATES_SCHEMA = schemas.record(
    _id=schemas.TEXT, changed_at=schemas.TIME, update_id=schemas.LONG
)


def maintain_store(store: OrderStore, export: Export, updates: DataFrame) -> None:
    """Run all incremental stages: merge, attach late rows, apply updates, recategorize, report.

    Every stage is idempotent, so an interrupted run is safe to retry.
    """
    with scratch_space(store.spark):
        _merge(store, export)
        _attach(
            store, export.orders, export.order_items, export.products, export.payments
        )
        _update(store, updates)
        _recategorize(store, export.products)
    kpi_report(store).replace(dashboard.kpi_dashboard(store.read()))


def kpi_report(store: OrderStore) -> VersionedTable:
    """Return the dashboard table written by the store's last completed maintenance run."""
    return VersionedTable(
        store.spark, f"{store.root}/kpi_dashboard", dashboard.REPORT_SCHEMA
    )


def upsert_export(store: OrderStore, export: Export) -> DataFrame:
    """Upsert an export into the store, replacing existing orders in full and inserting new ones.

    Returns one row per document in the merged store, with the ``action`` taken and, for a
    replaced document, the fields that ``changed``.
    """
    actions = save_result(store.spark, lambda: _merge(store, export))
    merged = store.read().select(
        "_id",
        "order.status",
        array_size("items.order_item_id").alias("items_count"),
        array_size("payments.payment_sequential").alias("payments_count"),
    )
    return (
        merged.join(actions, "_id", "left")
        .fillna({"action": "kept"})
        .select("_id", "action", "changed", "status", "items_count", "payments_count")
    )


def _merge(store: OrderStore, export: Export) -> DataFrame:
    classification = classify_inserts(
        build_deduplicated_documents(prune_export(export))
    )
    if classification.report.documents_rejected:
        reject_log(store).append(
            classification.rejects, Batch(f"merge {classification.digest}")
        )
    incoming = classification.accepted

    # Join on ids first, so full documents are shuffled for comparison only for matched orders.
    stored_ids = prefilter_by_keys(store.read().select("_id"), incoming, "_id")
    matched_ids = save(stored_ids.join(incoming.select("_id"), "_id", "left_semi"))
    existing = store.named_by(matched_ids).select(
        "_id", struct(*_DOCUMENT_FIELDS).alias("old")
    )
    field_diffs = (
        when(~col(field).eqNullSafe(col(f"old.{field}")), field)
        for field in _DOCUMENT_FIELDS
    )
    changed_fields = concat_ws(",", *field_diffs).alias("changed")
    replaced = save(
        prefilter_with_bloom(incoming, matched_ids, "_id")
        .join(existing, "_id")
        .select("_id", changed_fields)
    )

    unchanged_ids = replaced.filter(col("changed") == "").select("_id")
    store.upsert(sparse_join(incoming, unchanged_ids, "_id", "left_anti"))
    action = when(isnull("changed"), "inserted").otherwise("replaced")
    return (
        incoming.select("_id")
        .join(replaced, "_id", "left")
        .withColumn("action", action)
    )


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest change for each order from a typed batch or streaming change feed."""
    change = struct("changed_at", "update_id", "customer_id", *schemas.ORDER.names)
    return (
        with_order_fields(updates)
        .filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(F.max(change).alias("newest"))
        .select("order_id", "newest.*")
    )


def unmatched_changes(store: OrderStore) -> VersionedTable:
    """Return the table of changes that matched no document. Reapply them once their orders are loaded."""
    return VersionedTable(
        store.spark, f"{store.root}/unmatched_changes", schemas.TYPED_UPDATES
    )


def apply_order_updates(store: OrderStore, updates: DataFrame) -> DataFrame:
    """Update each stored order's status and timestamps from its latest change.

    Applied changes are logged alongside the store, so the feed may arrive in multiple batches and
    out of order: an older change never overwrites a newer one. Changes that match no document go
    to ``unmatched_changes``. Returns every document's order fields after the update, with the
    effective ``update_id`` for orders that appear in ``updates``.
    """
    effective_updates = save_result(store.spark, lambda: _update(store, updates))
    return store.read().select("_id", "order.*").join(effective_updates, "_id", "left")


def _update(store: OrderStore, updates: DataFrame) -> DataFrame:
    applied_log = VersionedTable(
        store.spark,
        f"{store.root}/applied_changes",
        _APPLIED_UPDATES_SCHEMA,
        write_options=key_lookup_write_options("_id"),
    )
    incoming_version = struct("changed_at", "update_id")
    applied_version = col("last")
    latest = save(get_latest_changes(updates).withColumnRenamed("order_id", "_id"))
    last_applied = (
        prefilter_by_keys(applied_log.read(), latest, "_id")
        .groupBy("_id")
        .agg(F.max(incoming_version).alias("last"))
    )
    matched = save(
        store.named_by(latest).join(latest, "_id").join(last_applied, "_id", "left")
    )
    _quarantine_unmatched(store, updates, matched)

    # Log before upserting and reapply changes at the logged version, so an interrupted run loses nothing.
    applied_log.append(
        matched.filter(
            isnull(applied_version) | (incoming_version > applied_version)
        ).sortWithinPartitions("_id")
    )
    updated_order = struct(*schemas.ORDER.names)
    effective_version = greatest(incoming_version, applied_version)
    to_update = matched.filter(
        (incoming_version == effective_version) & (col("order") != updated_order)
    )
    store.upsert(to_update.withColumn("order", updated_order))
    return matched.select("_id", effective_version.update_id.alias("update_id"))


def _quarantine_unmatched(
    store: OrderStore, updates: DataFrame, matched: DataFrame
) -> None:
    matched_ids = matched.select(col("_id").alias("order_id"))
    unmatched = lookup_join(updates, matched_ids, "order_id", "left_anti")
    quarantine_table = unmatched_changes(store)
    incoming_update_ids = updates.select("update_id").distinct()
    previously_unmatched = quarantine_table.read().join(
        incoming_update_ids, "update_id", "left_anti"
    )
    quarantine_table.replace(unmatched.distinct().unionByName(previously_unmatched))


def attach_late_rows(
    store: OrderStore,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Attach late-arriving items and payments whose order is stored but is not in the export.

    Positions already present in a stored array are left unchanged. Returns the item and payment
    arrays of the updated documents, with the number of elements added to each.
    """
    return save_result(
        store.spark, lambda: _attach(store, orders, items, products, payments)
    )


def _attach(
    store: OrderStore,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    referenced_ids = (
        items.select("order_id").union(payments.select("order_id")).dropna()
    )
    exported_ids = orders.select("order_id", lit(True).alias("exported"))
    grouped_ids = exported_ids.unionByName(
        referenced_ids, allowMissingColumns=True
    ).groupBy("order_id")
    orphan_ids = save(
        grouped_ids.agg(count("exported").alias("rows")).filter("rows = 0").drop("rows")
    )

    def filter_late_rows(df: DataFrame) -> DataFrame:
        return save(
            lookup_join(
                prefilter_with_bloom(df, orphan_ids, "order_id"),
                orphan_ids,
                "order_id",
                "left_semi",
            )
        )

    category = coalesce("current_category", lit(schemas.UNKNOWN_CATEGORY))
    enriched_items = lookup_join(
        filter_late_rows(items), current_categories(products), "product_id"
    )
    late_elements = {
        "items": _deduplicate_by_position(
            enriched_items.withColumn("product_category", category), schemas.ITEM
        ),
        "payments": _deduplicate_by_position(
            filter_late_rows(payments), schemas.PAYMENT
        ),
    }
    target_ids = (
        late_elements["items"]
        .select("_id")
        .union(late_elements["payments"].select("_id"))
        .distinct()
    )
    existing = save(store.named_by(target_ids))

    merged = existing
    for array_name, elements in late_elements.items():
        new_elements = coalesce("gained", array())
        merged = (
            merged.join(
                _missing_elements(existing, array_name, elements), "_id", "left"
            )
            .withColumn(array_name, sort_array(concat(array_name, new_elements)))
            .withColumn(f"{array_name}_added", array_size(new_elements))
            .drop("gained")
        )
    changed = save(merged.filter(col("items_added") + col("payments_added") > 0))
    store.upsert(changed)
    return changed.select("_id", "items", "payments", "items_added", "payments_added")


def _deduplicate_by_position(df: DataFrame, element_schema: StructType) -> DataFrame:
    """Keep the minimum ``element`` per order and ``position``, the first field of ``element_schema``."""
    group_keys = (
        col("order_id").alias("_id"),
        col(element_schema.names[0]).alias("position"),
    )
    return save(
        df.groupBy(*group_keys).agg(
            F.min(struct(*element_schema.names)).alias("element")
        )
    )


def _missing_elements(
    documents: DataFrame, array_name: str, elements: DataFrame
) -> DataFrame:
    """Collect into ``gained`` the elements whose position is missing from each document's array."""
    position_field = elements.schema["element"].dataType.names[0]
    existing_positions = documents.select(
        "_id", explode(f"{array_name}.{position_field}").alias("position")
    )
    return (
        lookup_join(elements, documents.select("_id"), "_id", "left_semi")
        .join(existing_positions, ["_id", "position"], "left_anti")
        .groupBy("_id")
        .agg(collect_list("element").alias("gained"))
    )


def recategorize_stored_items(store: OrderStore, products: DataFrame) -> DataFrame:
    """Update stored items with their current category from the product catalog.

    Returns the item arrays of the documents that changed, with a ``changed_items`` count.
    """
    return save_result(store.spark, lambda: _recategorize(store, products))


def _recategorize(store: OrderStore, products: DataFrame) -> DataFrame:
    items = unnest(store.read(), "items", ["product_id", "product_category"], "_id")
    is_stale = ~col("product_category").eqNullSafe(col("current_category"))
    stored_products = (
        items.drop("_id").distinct().join(current_categories(products), "product_id")
    )
    stale_products = save(
        stored_products.filter(is_stale)
        .select("product_id", "current_category")
        .distinct()
    )
    category_map = map_from_entries(
        collect_set(struct("product_id", "current_category"))
    )
    corrections = save(
        lookup_join(
            prefilter_with_bloom(items, stale_products, "product_id"),
            stale_products,
            "product_id",
            "inner",
        )
        .filter(is_stale)
        .groupBy("_id")
        .agg(category_map.alias("moved"), count("*").cast("int").alias("changed_items"))
    )
    corrected_items = transform(
        "items",
        lambda item: item.withField(
            "product_category",
            coalesce(
                try_element_at("moved", item["product_id"]), item["product_category"]
            ),
        ),
    )
    affected = store.named_by(corrections).join(corrections, "_id")
    changed = save(affected.withColumn("items", corrected_items).drop("moved"))
    store.upsert(changed)
    return changed.select("_id", "items", "changed_items")


def store_maintenance_run_job(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Update a store from an export, the change feed and the product catalog in one run."""
    store = working_copy(spark, data_dir, output)
    updates = read_typed(spark, feed_dir or data_dir, "order_updates")
    maintain_store(store, read_export(spark, data_dir), updates)
    return store.read()


def upsert_order_documents_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert an export without a full refresh, and return the action taken for every document."""
    return upsert_export(
        working_copy(spark, data_dir, output), read_export(spark, data_dir)
    )


def apply_order_updates_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh stale statuses and timestamps in the store from the change feed."""
    updates = read_typed(spark, data_dir, "order_updates")
    return apply_order_updates(working_copy(spark, data_dir, output), updates)


def attach_late_rows_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Attach the items and payments that arrived after their order was loaded."""
    table_names = ("raw_orders", "raw_order_items", "raw_products", "raw_payments")
    tables = (read_typed(spark, data_dir, name) for name in table_names)
    return attach_late_rows(working_copy(spark, data_dir, output), *tables)


def recategorize_stored_items_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync stored items with the catalog after products have changed category."""
    products = read_typed(spark, data_dir, "raw_products")
    return recategorize_stored_items(working_copy(spark, data_dir, output), products)
