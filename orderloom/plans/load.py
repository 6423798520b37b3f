"""Build order documents from an export and load them, deduplicated by order id.

A document is rejected if its id is null, is already stored, or is shared with a document in the
batch that sorts before it. Rejects never block the valid documents; they are counted and
reported per id.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_xor,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from orderloom.functions.documents import (
    order_cents,
    purchase_month,
    nullify_non_finite_amounts,
)
from orderloom.functions.money import total, sum_as_amount
from orderloom.operators.joins import find_hot_keys, lookup_join, prefilter_by_keys
from orderloom.plans.dashboard import kpi_dashboard
from orderloom.plans.documents import (
    attach_items_and_payments,
    build_deduplicated_documents,
    build_deduplicated_headers,
    prune_export,
    build_order_headers,
)
from orderloom.schemas import DOCUMENT, LONG, TEXT, record
from orderloom.sources.csv_export import CsvExport
from orderloom.sources.store import OrderStore, working_copy
from orderloom.sources.tables import Export, read_export, read_orders
from orderloom.sources.versioned import Batch, VersionedTable
from orderloom.sources.workspace import DENSE_CODEC, new_folder, save, scratch_space

log = logging.getLogger(__name__)

_REJECTS_SCHEMA = record(_id=TEXT, reason=TEXT, offered=LONG, rejected=LONG)
UNUSED_COLUMNS = ("product_description", "product_weight_g")


class LoadReport(NamedTuple):
    """Row counts for one load. See ``reject_log`` for the rejected ids and their reasons."""

    joined_rows: int
    documents_stored: int

    @property
    def documents_rejected(self) -> int:
        return self.joined_rows - self.documents_stored

    def __str__(self) -> str:
        return (
            f"{self.joined_rows} joined rows, {self.documents_stored} documents stored, "
            f"{self.documents_rejected} rejected"
        )


class InsertClassification(NamedTuple):
    """A batch split into accepted and rejected rows.

    ``accepted`` has the row to insert for each new id. ``rejects`` has one row per id with any
    rejected rows: the ``reason``, and the ``offered`` and ``rejected`` counts. ``digest`` is a
    checksum of all ids and their classifications.
    """

    accepted: DataFrame
    rejects: DataFrame
    report: LoadReport
    digest: int | None


def classify_inserts(
    candidates: DataFrame, existing: DataFrame | None = None
) -> InsertClassification:
    """Accept or reject ``candidates``: one row per ``_id``, with its source row count in ``offered``."""
    is_stored = lit(False)
    if existing is not None:
        candidates = candidates.join(
            existing.select("_id", lit(True).alias("stored")), "_id", "left"
        )
        is_stored = isnotnull("stored")
    is_accepted = isnotnull("_id") & ~is_stored
    reason = (
        when(isnull("_id"), "missing_id")
        .when(is_stored, "already_stored")
        .when(col("offered") > 1, "duplicate_in_batch")
    )
    rejected_count = col("offered") - is_accepted.cast("long")

    with_reasons = candidates.withColumns(
        {"reason": reason, "rejected": rejected_count}
    ).drop("stored")
    classified = save(with_reasons, compression=DENSE_CODEC)
    total_offered, total_rejected, digest = classified.agg(
        total("offered"), total("rejected"), bit_xor(xxhash64(*_REJECTS_SCHEMA.names))
    ).first()
    accepted = classified.filter(col("rejected") < col("offered"))
    return InsertClassification(
        accepted=accepted.drop("reason", "offered", "rejected"),
        rejects=classified.filter(col("rejected") > 0).select(*_REJECTS_SCHEMA.names),
        report=LoadReport(total_offered, total_offered - total_rejected),
        digest=digest,
    )


def reject_log(store: OrderStore) -> VersionedTable:
    """Return the table of rejects from the store's last full refresh and every load since."""
    return VersionedTable(store.spark, f"{store.root}/rejects", _REJECTS_SCHEMA)


@contextmanager
def landed(spark: SparkSession, source: CsvExport) -> Iterator[Export]:
    """Parse and validate the CSV columns that documents need, and yield them as staging tables."""
    with scratch_space(spark) as staging_dir:
        yield source.land(spark, staging_dir, skip=UNUSED_COLUMNS)


def replace_store(store: OrderStore, export: Export) -> LoadReport:
    """Overwrite the store with the export's documents, even if the export is empty."""
    with scratch_space(store.spark):
        classification = classify_inserts(build_deduplicated_documents(export))
        store.replace_all(classification.accepted)
        reject_log(store).replace(classification.rejects)
    return _log_report(classification.report, store)


def full_refresh(source: CsvExport, store: OrderStore) -> LoadReport:
    """Overwrite the store with documents built from the five CSV sources.

    Every row is validated before the store is modified, and the new documents are committed
    atomically. A run interrupted at any point is safe to retry.
    """
    with landed(store.spark, source) as export:
        return replace_store(store, export)


def load_and_report(
    spark: SparkSession, source: CsvExport | str, store_root: str
) -> tuple[LoadReport, DataFrame]:
    """Run a full refresh and return its load report and KPI dashboard. This is the main entry point."""
    store = OrderStore(spark, store_root)
    report = full_refresh(
        source if isinstance(source, CsvExport) else CsvExport(source), store
    )
    return report, kpi_dashboard(store.read())


def append_export(
    store: OrderStore, export: Export, batch: Batch | None = None
) -> LoadReport:
    """Insert the export's documents whose ids are new, leaving existing documents unchanged."""
    with scratch_space(store.spark):
        export = prune_export(export)
        existing_ids = _stored_ids(
            store, export.orders.select(col("order_id").alias("_id"))
        )
        classification = classify_inserts(
            build_deduplicated_headers(export.orders, export.customers), existing_ids
        )
        return _insert(
            store,
            save(attach_items_and_payments(classification.accepted, export)),
            classification,
            batch,
        )


def append_documents(store: OrderStore, documents: DataFrame) -> LoadReport:
    """Insert prebuilt documents using the same deduplication and rejection rules as an export."""
    normalized = nullify_non_finite_amounts(documents).withColumns(
        {name: coalesce(name, array()) for name in ("items", "payments")}
    )
    candidates = normalized.groupBy("_id").agg(
        F.min(struct(*DOCUMENT.names[1:])).alias("least"), count("*").alias("offered")
    )
    with scratch_space(store.spark):
        classification = classify_inserts(
            candidates.select("_id", "least.*", "offered"),
            _stored_ids(store, documents),
        )
        return _insert(store, classification.accepted, classification)


def _stored_ids(store: OrderStore, batch_df: DataFrame) -> DataFrame:
    return prefilter_by_keys(store.read().select("_id"), batch_df, "_id")


def _insert(
    store: OrderStore,
    documents: DataFrame,
    classification: InsertClassification,
    batch: Batch | None = None,
) -> LoadReport:
    # Write rejects first, and only once: replaying a committed batch would reject all its documents.
    is_replay = batch is not None and store.table.manifest().includes(batch)
    if classification.report.documents_rejected and not is_replay:
        reject_log(store).append(classification.rejects, batch)
    if classification.report.documents_stored:
        store.append(documents, batch)
    return _log_report(classification.report, store)


def _log_report(report: LoadReport, store: OrderStore) -> LoadReport:
    level = logging.WARNING if report.documents_rejected else logging.INFO
    log.log(level, "load into %s: %s", store.root, report)
    return report


def rejected_documents(export: Export, rejects: DataFrame) -> DataFrame:
    """Build the full document and its ``reason`` for every export row counted in ``rejects``."""
    reasons = rejects.select(col("_id").alias("order_id"), "reason")
    flagged_orders = lookup_join(export.orders, reasons, "order_id").filter(
        isnull("order_id") | isnotnull("reason")
    )
    candidates = build_order_headers(
        flagged_orders.fillna({"reason": "missing_id"}), export.customers, "reason"
    )
    # A row id distinguishes exact duplicates. Materialize it so it stays stable across reads.
    headers = save(candidates.withColumn("row", monotonically_increasing_id()))
    accepted_rows = (
        headers.filter(col("reason") == "duplicate_in_batch")
        .groupBy("_id")
        .agg(F.min(struct("order", "customer", "row"))["row"].alias("row"))
    )
    rejected_headers = headers.join(accepted_rows, "row", "left_anti")
    documents = attach_items_and_payments(
        rejected_headers, export, headers, find_hot_keys(headers, "_id")
    )
    return documents.select(*DOCUMENT.names, "reason")


def quarantine_rejects(
    export: Export, existing: DataFrame, quarantine_path: str
) -> DataFrame:
    """Write the documents an insert would reject to ``quarantine_path``, and return counts per id."""
    candidates = build_deduplicated_headers(export.orders, export.customers).select(
        "_id", "offered"
    )
    rejects = classify_inserts(candidates, existing).rejects
    save(rejected_documents(export, rejects), quarantine_path)
    return rejects


def store_summary(orders: DataFrame) -> DataFrame:
    """Compute control totals per purchase month, for reconciling two loads."""
    order_metrics = orders.select(
        purchase_month(),
        array_size("items.price").alias("items_count"),
        array_size("payments.payment_sequential").alias("payments_count"),
        order_cents(),
    )
    return order_metrics.groupBy("purchase_month").agg(
        count("*").alias("orders_count"),
        F.sum("items_count").alias("items_count"),
        F.sum("payments_count").alias("payments_count"),
        sum_as_amount("order_cents").alias("total_revenue"),
    )


def append_order_documents_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append an export's new orders to the store, and return all stored documents."""
    store = working_copy(spark, data_dir, output)
    append_export(store, read_export(spark, data_dir))
    return store.read()


def rejected_order_documents_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the documents an insert would reject for inspection, and return the reasons."""
    quarantine_path = output or new_folder(spark, "quarantine")
    export = read_export(spark, data_dir)
    return quarantine_rejects(export, read_orders(spark, data_dir), quarantine_path)
