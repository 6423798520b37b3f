"""Data retention job: anonymize inactive customers while keeping their orders for KPI reporting."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, struct, when

from orderloom.functions.documents import nullify_non_finite_amounts
from orderloom.functions.times import time_literal
from orderloom.operators.joins import lookup_join
from orderloom.schemas import CUSTOMER, DOCUMENT
from orderloom.sources.store import OrderStore
from orderloom.sources.tables import read_orders
from orderloom.sources.workspace import new_folder, save, scratch_space

CUTOFF = "2023-01-01 00:00:00"


def anonymize_inactive(orders: DataFrame, cutoff: datetime | str = CUTOFF) -> DataFrame:
    """Null out all customer fields except state for customers with no purchase since ``cutoff``.

    Customers are keyed by ``customer.unique_id``, falling back to ``customer.id``, then ``_id``.
    """
    customer_key = coalesce(
        concat(lit("person "), "customer.unique_id"),
        concat(lit("account "), "customer.id"),
        concat(lit("order "), "_id"),
    )
    keyed_orders = orders.withColumn("buyer", customer_key)
    recent_orders = keyed_orders.filter(
        col("order.purchase_timestamp") >= time_literal(cutoff)
    )
    active_customers = save(
        recent_orders.select("buyer", lit(True).alias("active")).distinct()
    )
    masked_fields = (
        when(col("active") | (name == "state"), col(f"customer.{name}")).alias(name)
        for name in CUSTOMER.names
    )
    flagged_orders = lookup_join(keyed_orders, active_customers, "buyer")
    return flagged_orders.withColumn("customer", struct(*masked_fields)).select(
        *DOCUMENT.names
    )


def write_anonymized(
    orders: DataFrame, target: OrderStore, cutoff: datetime | str
) -> None:
    """Write the anonymized documents to a store that has never contained the originals.

    A store retains superseded files, so data cannot be erased in place: switch readers to
    ``target`` and retire the old store. This is a no-op if the target already contains this
    result, and raises ``FileExistsError`` if it has any other content or history.
    """
    with scratch_space(target.spark):
        documents = anonymize_inactive(nullify_non_finite_amounts(orders), cutoff)
        if not target.exists():
            target.replace_all(documents)
            return
        document_counts = (
            documents.union(target.read()).groupBy(*DOCUMENT.names).count()
        )
        if (
            target.table.manifest().version > 1
            or not document_counts.filter("count = 1").isEmpty()
        ):
            raise FileExistsError(
                f"{target.root} has held other documents; name a new store"
            )


def anonymize_inactive_customers_job(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, output: str | None = None
) -> DataFrame:
    """Copy the store, removing the identifiers and addresses of customers inactive since ``cutoff``."""
    store = OrderStore(spark, output or new_folder(spark, "store"))
    write_anonymized(read_orders(spark, data_dir), store, cutoff)
    return store.read()
