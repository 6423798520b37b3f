"""The transform stage: clean the five flat tables and nest them into one document per order.

A document consists of a *header* (``_id``, ``order``, ``customer``) and two arrays. The arrays are
aggregated before they are joined to the header, to avoid fan-out between items and payments.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    sort_array,
    struct,
    upper,
)
from pyspark.sql.types import StructType

from orderloom import schemas
from orderloom.functions.money import cents_to_amount, revenue_cents
from orderloom.functions.text import text_or_null, title_case
from orderloom.functions.times import parse_time
from orderloom.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    find_hot_keys_by_column,
    null_safe_isin,
    lookup_join,
    many_to_many_join,
    prefilter_by_keys,
    salted_join,
    summary_join,
)
from orderloom.sources.tables import (
    Export,
    read_export,
    read_table,
    read_typed,
    cast_raw_columns,
)

_ORDER_FIELDS = {f"order_{name}": name for name in schemas.ORDER.names}
_CUSTOMER_DETAILS = ("unique_id", "zip_code_prefix", "city", "state")


def with_order_fields(df: DataFrame) -> DataFrame:
    """Rename status and timestamp columns of typed order or change rows to document field names."""
    return df.withColumnsRenamed(_ORDER_FIELDS)


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """Cast raw order columns and count each row's unparseable dates in ``bad_dates``."""
    bad_dates = sum(
        (text_or_null(name).isNotNull() & parse_time(col(name)).isNull()).cast("int")
        for name in schemas.TIME_COLUMNS
    )
    return with_order_fields(
        cast_raw_columns(raw_orders.withColumn("bad_dates", bad_dates))
    )


def normalize_customers(customers: DataFrame) -> DataFrame:
    """Normalize customer rows for embedding: title-case the city and uppercase the state."""
    return customers.select(
        "customer_id",
        col("customer_unique_id").alias("unique_id"),
        col("customer_zip_code_prefix").alias("zip_code_prefix"),
        title_case(col("customer_city")).alias("city"),
        upper("customer_state").alias("state"),
    )


def categorize_items(
    items: DataFrame, products: DataFrame, hot: list | None = None
) -> DataFrame:
    """Add ``product_category`` by joining on ``product_id``, one row per matching product row."""
    category = col("product_category_name").alias("product_category")
    catalog = products.select("product_id", category)
    categorized = many_to_many_join(items, catalog, "product_id", hot)
    return categorized.fillna({"product_category": schemas.UNKNOWN_CATEGORY})


def with_product_match_count(items: DataFrame, products: DataFrame) -> DataFrame:
    """Like ``categorize_items``, but collapse duplicate matches into a ``listings`` count."""
    catalog = products.groupBy(
        "product_id", col("product_category_name").alias("product_category")
    ).agg(count("*").alias("listings"))
    categorized = lookup_join(items, catalog, "product_id")
    return categorized.fillna(
        {"product_category": schemas.UNKNOWN_CATEGORY, "listings": 1}
    )


def current_categories(products: DataFrame) -> DataFrame:
    """Return the minimum category name of each categorized product as ``current_category``."""
    categorized = products.dropna(subset=["product_id", "product_category_name"])
    min_category = F.min("product_category_name").alias("current_category")
    return categorized.groupBy("product_id").agg(min_category)


def items_with_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add category and revenue to the flat item table. Duplicate product rows duplicate items."""
    return categorize_items(items, products).select(
        "order_id",
        *schemas.ITEM.names,
        cents_to_amount(revenue_cents()).alias("revenue"),
    )


def collect_per_order(
    df: DataFrame, element_schema: StructType, output_col: str
) -> DataFrame:
    """Collect each order's rows into the ascending array ``output_col``, keeping duplicates."""
    elements = sort_array(collect_list(struct(*element_schema.names)))
    return df.groupBy(col("order_id").alias("_id")).agg(elements.alias(output_col))


def build_order_headers(
    orders: DataFrame, customers: DataFrame, *extra_cols: str, hot: list | None = None
) -> DataFrame:
    """Build one header per order row and matching customer row, passing through ``extra_cols``.

    An unmatched customer has only an id. ``hot`` lists the skewed customer ids, if already known.
    """
    joined = many_to_many_join(
        orders, normalize_customers(customers), "customer_id", hot
    )
    return _as_headers(joined, *extra_cols)


def build_deduplicated_headers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the minimum ``build_order_headers`` row per ``_id`` and the row count in ``offered``.

    Customers are deduplicated to their minimum row before the join, to avoid fan-out between
    duplicate orders and duplicate customers.
    """
    deduped_customers = (
        normalize_customers(customers)
        .groupBy("customer_id")
        .agg(F.min(struct(*_CUSTOMER_DETAILS)).alias("least"), count("*").alias("rows"))
        .select("customer_id", "least.*", "rows")
    )
    return (
        _as_headers(
            summary_join(orders, deduped_customers, "customer_id").fillna({"rows": 1}),
            "rows",
        )
        .groupBy("_id")
        .agg(
            F.min(struct("order", "customer")).alias("least"),
            F.sum("rows").alias("offered"),
        )
        .select("_id", "least.*", "offered")
    )


def attach_items_and_payments(
    headers: DataFrame,
    export: Export,
    ids: DataFrame | None = None,
    hot_ids: Sequence = (),
) -> DataFrame:
    """Join the ``items`` and ``payments`` arrays to the headers, defaulting to empty arrays.

    If the headers may have duplicate ids, pass a cheap-to-compute DataFrame of their ``_id`` values
    as ``ids``, and any ids too frequent for a single task as ``hot_ids``.
    """
    order_ids = (headers if ids is None else ids).select(col("_id").alias("order_id"))
    items = export.order_items
    payments = export.payments
    hot_keys = {}
    if fits_broadcast(order_ids):
        items = items.join(broadcast(order_ids), "order_id", "left_semi")
        payments = payments.join(broadcast(order_ids), "order_id", "left_semi")
    else:
        hot_keys = find_hot_keys_by_column(items, ["order_id", "product_id"])
        items = _drop_hot_key_orphans(items, hot_keys["order_id"], order_ids)
        payments = _drop_hot_key_orphans(
            payments, find_hot_keys(payments, "order_id"), order_ids
        )
    child_tables = {
        "items": (
            categorize_items(items, export.products, hot_keys.get("product_id")),
            schemas.ITEM,
        ),
        "payments": (payments, schemas.PAYMENT),
    }
    documents = headers
    for name, (child_df, schema) in child_tables.items():
        documents = salted_join(
            documents, collect_per_order(child_df, schema, name), "_id", hot_ids
        )
    return documents.withColumns(
        {name: coalesce(name, array()) for name in child_tables}
    )


def order_documents(export: Export) -> DataFrame:
    """Build all documents from an export. Null and duplicate ids are left to the load stage."""
    ids = export.orders.select(col("order_id").alias("_id"))
    hot_keys = find_hot_keys_by_column(export.orders, ["order_id", "customer_id"])
    headers = build_order_headers(
        export.orders, export.customers, hot=hot_keys["customer_id"]
    )
    return attach_items_and_payments(headers, export, ids, hot_keys["order_id"])


def build_deduplicated_documents(export: Export) -> DataFrame:
    """Join items and payments to ``build_deduplicated_headers``, reusing its partitioning by id."""
    ids = export.orders.select(col("order_id").alias("_id"))
    return attach_items_and_payments(
        build_deduplicated_headers(export.orders, export.customers), export, ids
    )


def prune_export(export: Export) -> Export:
    """Filter the export's other tables to the rows its orders reference, if there are few keys."""
    items = prefilter_by_keys(export.order_items, export.orders, "order_id")
    catalog = export.products.select("product_id", "product_category_name")
    return export._replace(
        order_items=items,
        customers=prefilter_by_keys(export.customers, export.orders, "customer_id"),
        products=prefilter_by_keys(catalog, items, "product_id"),
        payments=prefilter_by_keys(export.payments, export.orders, "order_id"),
    )


def _drop_hot_key_orphans(
    df: DataFrame, hot: Sequence, order_ids: DataFrame
) -> DataFrame:
    """Leave out the rows of ``hot`` ids that no document has, a placeholder say.

    The join to the headers drops all strays, but theirs would first be gathered into a huge list.
    """
    orphan_ids = set(hot)
    if orphan_ids:
        matched = order_ids.filter(null_safe_isin("order_id", list(orphan_ids))).agg(
            collect_set("order_id")
        )
        orphan_ids -= set(matched.first()[0])
    return df.filter(~null_safe_isin("order_id", [None, *orphan_ids]))


def _as_headers(joined: DataFrame, *extra_cols: str) -> DataFrame:
    return with_order_fields(joined).select(
        col("order_id").alias("_id"),
        struct(*schemas.ORDER.names).alias("order"),
        struct(col("customer_id").alias("id"), *_CUSTOMER_DETAILS).alias("customer"),
        *extra_cols,
    )


def clean_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview typed order rows with their counts of unparseable dates."""
    return clean_orders(read_table(spark, data_dir, "raw_orders"))


def normalize_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the normalized customer fields embedded in documents."""
    return normalize_customers(read_typed(spark, data_dir, "raw_customers"))


def items_with_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each exported item with its category and revenue."""
    items = read_typed(spark, data_dir, "raw_order_items")
    return items_with_category(items, read_typed(spark, data_dir, "raw_products"))


def orders_with_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the customer join in isolation, including fan-out from duplicate customer rows."""
    orders = read_typed(spark, data_dir, "raw_orders")
    return build_order_headers(orders, read_typed(spark, data_dir, "raw_customers"))


def order_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build nested documents from an export without storing them."""
    return order_documents(read_export(spark, data_dir))
