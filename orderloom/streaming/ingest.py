"""Streaming jobs for the export tables: continuous ingestion, live revenue and payment matching."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from orderloom.functions.money import (
    cents,
    cents_to_amount,
    revenue_cents,
    sum_as_amount,
)
from orderloom.operators.joins import estimate_size_bytes
from orderloom.operators.totals import add_to_totals
from orderloom.plans.documents import with_product_match_count
from orderloom.plans.load import UNUSED_COLUMNS, append_export
from orderloom.schemas import AMOUNT, LONG, TEXT, TIME, record
from orderloom.sources.store import OrderStore
from orderloom.sources.tables import Export, read_export, read_typed, stream_typed
from orderloom.sources.versioned import Batch, VersionedTable, key_lookup_write_options
from orderloom.sources.workspace import run_concurrently, save
from orderloom.streaming.base import StreamJob

_JOIN_KEYS = {
    "order_items": "order_id",
    "customers": "customer_id",
    "products": "product_id",
    "payments": "order_id",
}


class OrderIngest(StreamJob):
    """Builds documents from incoming order rows and inserts each order id once.

    The four static tables come from ``export``. They are copied once, sorted by join key, so that
    a small batch can skip unrelated rows. A restart recopies the tables whose files have changed.
    Orders are deduplicated against the store itself, so duplicates are rejected however late they
    arrive; ``orderloom.plans.load.reject_log`` lists the rejected rows.
    """

    def __init__(self, spark: SparkSession, export: Export, root: str | None = None):
        super().__init__(spark, root)
        self.store = OrderStore(spark, self.root)
        self._export = export
        self._searchable: Export | None = None

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self._searchable = self._searchable or self._sorted_copies()
        append_export(
            self.store, self._searchable._replace(orders=save(batch_df)), batch
        )
        self.store.compact()

    def read(self) -> DataFrame:
        return self.store.read()

    def _sorted_copies(self) -> Export:
        def write_sorted_copy(source: str) -> DataFrame:
            df = getattr(self._export, source).drop(*UNUSED_COLUMNS)
            key = _JOIN_KEYS[source]
            fingerprint = str([*sorted(df.inputFiles()), estimate_size_bytes(df)])
            root = f"{self.root}/fixed/{source}/{uuid.uuid5(uuid.NAMESPACE_URL, fingerprint).hex}"
            table = VersionedTable(
                self.spark, root, df.schema, write_options=key_lookup_write_options(key)
            )
            table.replace(df.orderBy(key, F.hash(*df.columns)), Batch("export"))
            return table.read()

        copies = run_concurrently(self.spark, write_sorted_copy, _JOIN_KEYS)
        return self._export._replace(**dict(zip(_JOIN_KEYS, copies)))


class LiveCategoryRevenue(StreamJob):
    """Maintains running revenue per category from incoming item rows, ahead of the next load."""

    def __init__(
        self, spark: SparkSession, products: DataFrame, root: str | None = None
    ):
        super().__init__(spark, root)
        self._products = products
        self._totals = self.table(
            "totals", record(product_category=TEXT, cents=LONG, items=LONG)
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        (items,) = streams
        return items.select("product_id", revenue_cents().alias("cents"))

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        # Pre-aggregate by product so that best sellers do not skew the join.
        product_sales = batch_df.groupBy("product_id").agg(
            F.sum("cents").alias("cents"), count("*").alias("items")
        )
        deltas = with_product_match_count(product_sales, self._products).withColumns(
            {name: col(name) * col("listings") for name in ("cents", "items")}
        )
        add_to_totals(self._totals, deltas, ["product_category"], batch)

    def read(self) -> DataFrame:
        return self._totals.read().select(
            "product_category",
            cents_to_amount("cents").alias("total_revenue"),
            col("items").alias("items_count"),
        )


class OrderPaymentMatch(StreamJob):
    """Matches an order stream with a payment stream, regardless of arrival order or delay.

    A stream-stream join would keep every row in state and fan out on duplicates. Instead, the
    streams are unioned and aggregated into one small state row per order.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self._matches = self.keyed_table(
            "matches",
            record(
                order_id=TEXT,
                outcome=TEXT,
                purchase_timestamp=TIME,
                payments_count=LONG,
                paid=AMOUNT,
            ),
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        orders, payments = streams
        order_events = orders.select(
            "order_id", "order_purchase_timestamp", lit(True).alias("is_order")
        )
        payment_events = payments.select(
            "order_id",
            cents("payment_value").alias("cents"),
            lit(False).alias("is_order"),
        )
        order_count = count_if("is_order")
        payment_count = count_if(~col("is_order"))
        outcome = when(order_count == 0, "no_order").when(
            payment_count == 0, "no_payment"
        )
        return (
            order_events.unionByName(payment_events, allowMissingColumns=True)
            .filter(isnotnull("order_id"))
            .groupBy("order_id")
            .agg(
                outcome.otherwise("matched").alias("outcome"),
                F.min("order_purchase_timestamp").alias("purchase_timestamp"),
                payment_count.alias("payments_count"),
                sum_as_amount("cents").alias("paid"),
            )
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self._matches.upsert(batch_df, batch)

    def read(self) -> DataFrame:
        return self._matches.read()


def stream_order_ingest_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load order files as they arrive instead of waiting for the next export."""
    job = OrderIngest(spark, read_export(spark, data_dir), output)
    return job.catch_up(stream_typed(spark, data_dir, "raw_orders"))


def stream_revenue_by_category_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track revenue by category from item files as they arrive."""
    job = LiveCategoryRevenue(
        spark, read_typed(spark, data_dir, "raw_products"), output
    )
    return job.catch_up(stream_typed(spark, data_dir, "raw_order_items"))


def stream_order_payment_match_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track paid orders, unpaid orders and payments with no matching order."""
    streams = (
        stream_typed(spark, data_dir, name) for name in ("raw_orders", "raw_payments")
    )
    return OrderPaymentMatch(spark, output).catch_up(*streams)
