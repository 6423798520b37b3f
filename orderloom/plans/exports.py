"""Export the order store for downstream tools as JSON documents or a flat item table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from orderloom.functions.money import finite, cents_to_amount, revenue_cents
from orderloom.sources.json_lines import read_json_lines, write_json_lines
from orderloom.sources.tables import read_orders
from orderloom.sources.workspace import new_folder, save


def flatten_order_items(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per item, with its array index and the main order fields."""
    items = orders.select("*", posexplode("items").alias("item_index", "item"))
    return items.select(
        "_id",
        "item_index",
        "order.status",
        "order.purchase_timestamp",
        col("customer.id").alias("customer_id"),
        "customer.state",
        "item.order_item_id",
        "item.product_id",
        "item.product_category",
        finite("item.price").alias("price"),
        finite("item.freight_value").alias("freight_value"),
        cents_to_amount(revenue_cents("item.price", "item.freight_value")).alias(
            "revenue"
        ),
    )


def flatten_order_items_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per item sold, for tools that cannot read nested data."""
    return save(flatten_order_items(read_orders(spark, data_dir)), output)


def export_documents_json_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the order store as JSON Lines and return the documents read back from those files."""
    output_dir = write_json_lines(
        read_orders(spark, data_dir), output or new_folder(spark, "json")
    )
    return read_json_lines(spark, output_dir)
