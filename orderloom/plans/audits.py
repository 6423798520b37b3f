"""Data quality and load reconciliation reports for exports and the order store.

The reports use per-key counts and never build documents, so they also run on exports whose
duplicate keys would produce oversized documents.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from orderloom.functions.money import (
    cents,
    finite,
    cents_to_amount,
    revenue_cents,
    total,
)
from orderloom.operators.joins import lookup_join
from orderloom.operators.quantiles import exact_quantiles
from orderloom.schemas import TEXT
from orderloom.sources.tables import Export, read_export, read_orders, read_typed
from orderloom.sources.workspace import save

# Key columns per table: an ID and, for child tables, a sequence number.
_TABLE_KEYS = {
    "raw_orders": ("order_id", None),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_customers": ("customer_id", None),
    "raw_products": ("product_id", None),
    "raw_payments": ("order_id", "payment_sequential"),
}


def profile_export(export: Export) -> DataFrame:
    """Compute row, null and exact distinct counts and total text length for each export column."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = (
            struct(
                lit(table_name).alias("table_name"),
                lit(field.name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(isnull(field.name)).alias("null_count"),
                count_distinct(field.name).alias("distinct_count"),
                (total(length(field.name)) if field.dataType == TEXT else lit(None))
                .cast("long")
                .alias("total_chars"),
            )
            for field in df.schema
        )
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    tables = export.by_table_name()
    return reduce(
        DataFrame.unionByName, (profile_table(*entry) for entry in tables.items())
    )


def etl_run_report(export: Export) -> DataFrame:
    """Summarize a full refresh in one row.

    Counts input, stored and rejected records, and stored orders with no items or no payments.
    """

    def count_matches(
        df: DataFrame, lookup: DataFrame, join_key: str, output_col: str
    ) -> DataFrame:
        matched = _with_match_count(df.select("order_id", join_key), lookup, join_key)
        return matched.select("order_id", col("matches").alias(output_col))

    orders = count_matches(
        export.orders, export.customers, "customer_id", "joined_rows"
    )
    items = count_matches(export.order_items, export.products, "product_id", "items")
    payments = export.payments.select("order_id", lit(1).alias("payments"))
    per_order = _totals_per_order(
        orders.withColumn("order_rows", lit(1)), items, payments
    )

    is_stored = isnotnull("order_id") & (col("order_rows") > 0)
    return per_order.agg(
        total("order_rows").alias("order_rows"),
        total("joined_rows").alias("joined_rows"),
        count_if(is_stored).alias("documents_stored"),
        (total("joined_rows") - count_if(is_stored)).alias("documents_rejected"),
        total(when(is_stored, col("items"))).alias("items_stored"),
        total(when(is_stored, col("payments"))).alias("payments_stored"),
        count_if(is_stored & (col("items") == 0)).alias("without_items"),
        count_if(is_stored & (col("payments") == 0)).alias("without_payments"),
    )


def duplicate_key_report(export: Export) -> DataFrame:
    """Report duplicate keys per table. ``variants`` is 1 when the rows are exact duplicates."""

    def find_duplicate_keys(table_name: str, df: DataFrame) -> DataFrame:
        id_col, seq_col = _TABLE_KEYS[table_name]
        seq = col(seq_col) if seq_col else lit(None).cast("int")
        variants = df.filter(isnotnull(id_col)).groupBy(*df.columns).count()
        return (
            variants.groupBy(col(id_col).alias("id"), seq.alias("seq"))
            .agg(F.sum("count").alias("row_count"), count("*").alias("variants"))
            .filter(col("row_count") > 1)
            .select(lit(table_name).alias("table_name"), "*")
        )

    tables = export.by_table_name()
    return reduce(
        DataFrame.unionByName, (find_duplicate_keys(*entry) for entry in tables.items())
    )


def orphan_key_report(export: Export) -> DataFrame:
    """Report orphaned foreign keys, whose rows the load silently drops or fills with defaults."""

    def find_orphans(
        relationship: str, child: DataFrame, parent: DataFrame, join_key: str
    ) -> DataFrame:
        return (
            child.groupBy(join_key)
            .agg(count("*").alias("row_count"))
            .join(parent.select(join_key).distinct(), join_key, "left_anti")
            .select(
                lit(relationship).alias("link"), col(join_key).alias("id"), "row_count"
            )
        )

    orphan_reports = [
        find_orphans("order_customer", export.orders, export.customers, "customer_id"),
        find_orphans("item_product", export.order_items, export.products, "product_id"),
        find_orphans("item_order", export.order_items, export.orders, "order_id"),
        find_orphans("payment_order", export.payments, export.orders, "order_id"),
    ]
    return reduce(DataFrame.unionByName, orphan_reports)


def revenue_bridge(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Reconcile exported revenue with stored revenue.

    Items with no matching order are dropped; duplicate products add revenue through join fan-out.
    """
    item_revenue = items.select(
        "order_id", "product_id", revenue_cents().alias("cents")
    )
    match_count = col("matches")
    per_order = _totals_per_order(
        orders.select("order_id", lit(1).alias("order_rows")),
        _with_match_count(item_revenue, products, "product_id").select(
            "order_id",
            lit(1).alias("rows"),
            "cents",
            (match_count - 1).alias("extra_rows"),
            ((match_count - 1) * col("cents")).alias("extra_cents"),
        ),
    )

    def aggregate_stage(
        name: str, condition: Column, row_count: Column, amount: Column
    ) -> Column:
        return struct(
            lit(name).alias("stage"),
            total(when(condition, row_count)).alias("item_rows"),
            cents_to_amount(total(when(condition, amount))).alias("revenue"),
        )

    is_stored = isnotnull("order_id") & (col("order_rows") > 0)
    row_count, amount = col("rows"), col("cents")
    extra_rows = col("extra_rows")
    extra_amount = col("extra_cents")
    stages = array(
        aggregate_stage("exported", lit(True), row_count, amount),
        aggregate_stage("lost", ~is_stored, row_count, amount),
        aggregate_stage("added", is_stored, extra_rows, extra_amount),
        aggregate_stage(
            "stored", is_stored, row_count + extra_rows, amount + extra_amount
        ),
    )
    return per_order.agg(stages.alias("stages")).select(inline("stages"))


def order_payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders whose payments do not match item prices plus freight to the cent."""
    paid_cents = cents("payment_value")
    per_order = _totals_per_order(
        items.select("order_id", lit(1).alias("items"), revenue_cents().alias("due")),
        payments.select("order_id", lit(1).alias("payments"), paid_cents.alias("paid")),
    )
    difference = col("paid") - col("due")
    finding = (
        when(col("items") == 0, "no_items")
        .when(col("payments") == 0, "no_payments")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
    )
    return per_order.select(
        "order_id",
        cents_to_amount("due").alias("due"),
        cents_to_amount("paid").alias("paid"),
        cents_to_amount(difference).alias("difference"),
        finding.alias("finding"),
    ).filter(isnotnull("order_id") & isnotnull("finding"))


def validate_stored_orders(orders: DataFrame) -> DataFrame:
    """Return one row per document and violated validation rule."""

    def has_invalid_amount(array_col: str) -> Column:
        return exists(
            array_col, lambda amount: ~coalesce(finite(amount) >= 0, lit(False))
        )

    def has_duplicates(array_col: str) -> Column:
        non_null_values = array_compact(array_col)
        return array_size(array_distinct(non_null_values)) < array_size(non_null_values)

    purchased_at = col("order.purchase_timestamp")
    delivered_at = col("order.delivered_customer_date")
    rules = {
        "no_purchase_time": purchased_at.isNull(),
        "no_customer": isnull("customer.id") | isnull("customer.unique_id"),
        "no_items": array_size("items.price") == 0,
        "no_payments": array_size("payments.payment_value") == 0,
        "approved_before_purchase": col("order.approved_at") < purchased_at,
        "delivered_before_purchase": delivered_at < purchased_at,
        "delivered_without_date": (col("order.status") == "delivered")
        & delivered_at.isNull(),
        "bad_amount": has_invalid_amount("items.price")
        | has_invalid_amount("items.freight_value")
        | has_invalid_amount("payments.payment_value"),
        "repeated_position": has_duplicates("items.order_item_id")
        | has_duplicates("payments.payment_sequential"),
    }
    violations = array(
        *(when(is_violated, rule) for rule, is_violated in rules.items())
    )
    return orders.select("_id", explode(violations).alias("rule")).filter(
        isnotnull("rule")
    )


def item_price_outliers(
    items: DataFrame, factor: int = 5, min_sales: int = 5
) -> DataFrame:
    """Return items priced more than ``factor`` times above or below their product's exact median."""
    prices = items.select("order_id", "order_item_id", "product_id", "price").filter(
        isnotnull("product_id") & isnotnull("price")
    )
    medians = exact_quantiles(
        prices, ["product_id"], "price", {"median_price": Fraction(1, 2)}
    )
    price = cents("price")
    median = cents("median_price")
    baselines = medians.filter((col("n") >= min_sales) & (median > 0)).drop("n")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup_join(prices, save(baselines), "product_id", "inner")
        .select(*prices.columns, "median_price", direction.alias("direction"))
        .filter(isnotnull("direction"))
    )


def _with_match_count(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Add ``matches``, the number of rows a left join to ``lookup`` would produce per input row."""
    counts = lookup.groupBy(join_key).agg(count("*").alias("matches"))
    return lookup_join(df, counts, join_key).fillna({"matches": 1})


def _totals_per_order(*dfs: DataFrame) -> DataFrame:
    """Union the inputs and sum all non-key columns by ``order_id``, with one shuffle and no join."""
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    sum_exprs = (
        total(name).alias(name) for name in combined.columns if name != "order_id"
    )
    return combined.groupBy("order_id").agg(*sum_exprs)


def etl_run_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input, stored and rejected row counts. Can run before or after a load."""
    return etl_run_report(read_export(spark, data_dir))


def duplicate_key_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys that cause rejected orders and double-counted revenue."""
    return duplicate_key_report(read_export(spark, data_dir))


def orphan_key_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys in an export."""
    return orphan_key_report(read_export(spark, data_dir))


def revenue_bridge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue between the item export and the loaded store."""
    table_names = ("raw_orders", "raw_order_items", "raw_products")
    return revenue_bridge(*(read_typed(spark, data_dir, name) for name in table_names))


def order_payment_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overpaid, underpaid and unpaid orders."""
    items = read_typed(spark, data_dir, "raw_order_items")
    return order_payment_reconciliation(
        items, read_typed(spark, data_dir, "raw_payments")
    )


def validate_stored_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored documents for missing or inconsistent data."""
    return validate_stored_orders(read_orders(spark, data_dir))


def item_price_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely price entry errors that would distort revenue."""
    return item_price_outliers(read_typed(spark, data_dir, "raw_order_items"))
