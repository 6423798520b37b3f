"""A persisted revenue rollup by month, state and category, updated incrementally on store merges.

A ledger table records each order's contribution to the totals. A merge applies the delta between
an order's new items and its ledger entries, so only the latest version of an order counts,
whichever export it arrives in, and replaying an export is a no-op.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import StructType

from orderloom.functions.documents import item_rows, purchase_month
from orderloom.functions.money import cents_to_amount, revenue_cents, total
from orderloom.operators.joins import lookup_join, prefilter_by_keys
from orderloom.operators.totals import add_to_totals
from orderloom.plans.documents import (
    with_product_match_count,
    build_deduplicated_headers,
)
from orderloom.schemas import DAY, LONG, TEXT, record
from orderloom.sources.tables import read_orders, read_typed
from orderloom.sources.versioned import Batch, VersionedTable, key_lookup_write_options
from orderloom.sources.workspace import new_folder, save, scratch_space

_GROUP_KEYS = ("purchase_month", "state", "product_category")
_MEASURES = ("items_count", "revenue_cents")
_TOTALS_SCHEMA = record(
    purchase_month=DAY,
    state=TEXT,
    product_category=TEXT,
    items_count=LONG,
    revenue_cents=LONG,
)
_ENTRIES_SCHEMA = StructType([*record(_id=TEXT), *_TOTALS_SCHEMA])


class RevenueRollup:
    """Maintains the versioned totals and ledger tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._totals = VersionedTable(spark, f"{root}/totals", _TOTALS_SCHEMA)
        self._ledger = VersionedTable(
            spark,
            f"{root}/ledger",
            _ENTRIES_SCHEMA,
            write_options=key_lookup_write_options("_id"),
        )

    def initialize(self, documents: DataFrame) -> None:
        """Build the initial rollup from the stored documents. No-op if the table already exists."""
        order_columns = ("_id", purchase_month(), "customer.state")
        items = item_rows(documents, *order_columns, fields=["product_category"])
        self._book(items.withColumn("items_count", lit(1)), Batch("initial"))

    def merge(
        self,
        orders: DataFrame,
        items: DataFrame,
        customers: DataFrame,
        products: DataFrame,
    ) -> None:
        """Upsert an export's orders and items, replacing each order's previous contribution."""
        with scratch_space(orders.sparkSession):
            headers = build_deduplicated_headers(orders, customers).filter(
                isnotnull("_id")
            )
            incoming_orders = save(
                headers.select("_id", purchase_month(), "customer.state")
            )

            item_revenue = items.select(
                col("order_id").alias("_id"),
                "product_id",
                revenue_cents().alias("revenue_cents"),
            )
            enriched_items = with_product_match_count(item_revenue, products)
            new_entries = lookup_join(
                enriched_items,
                incoming_orders,
                "_id",
                "inner",
                sample_from=item_revenue,
            ).select(
                "_id", *_GROUP_KEYS, "listings", col("listings") * col("revenue_cents")
            )
            ledger = prefilter_by_keys(self._ledger.read(), incoming_orders, "_id")
            existing_entries = ledger.join(incoming_orders, "_id", "left_semi")
            self._book(
                existing_entries.withColumns(
                    {name: -col(name) for name in _MEASURES}
                ).union(new_entries)
            )

    def read(self) -> DataFrame:
        """Return the item count and revenue of every non-empty group."""
        groups = self._totals.read().filter(col("items_count") > 0)
        return groups.select(
            *_GROUP_KEYS,
            "items_count",
            cents_to_amount("revenue_cents").alias("total_revenue"),
        )

    def _book(self, changes: DataFrame, batch: Batch | None = None) -> None:
        """Append net changes to the ledger, then apply all pending entries to the totals.

        Pending entries include any left over from an interrupted run.
        """
        entries = changes.groupBy("_id", *_GROUP_KEYS).agg(
            *(total(name).alias(name) for name in _MEASURES)
        )
        entries = entries.filter(
            (col("items_count") != 0) | (col("revenue_cents") != 0)
        )
        self._ledger.append(entries.sortWithinPartitions("_id"), batch)
        applied_manifest = self._ledger.manifest(
            self._totals.manifest().last_batches.get("ledger", 0)
        )
        pending_manifest = self._ledger.manifest().without(applied_manifest)
        ledger_batch = Batch("ledger", pending_manifest.version)
        add_to_totals(
            self._totals, self._ledger.read(pending_manifest), _GROUP_KEYS, ledger_batch
        )


def incremental_revenue_rollup_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge an export into the persisted revenue totals without a full recompute."""
    table_names = ("raw_orders", "raw_order_items", "raw_customers", "raw_products")
    rollup = RevenueRollup(spark, output or new_folder(spark, "rollup"))
    rollup.initialize(read_orders(spark, data_dir))
    rollup.merge(*(read_typed(spark, data_dir, name) for name in table_names))
    return rollup.read()
