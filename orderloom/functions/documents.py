"""Per-order metrics and helpers for exploding an order document's arrays into rows.

The array helpers zip only the required fields so that Spark can prune nested Parquet columns.
Exploding the original array would read every field of every element.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    arrays_zip,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
)

from orderloom.functions.money import cents, finite, revenue_cents
from orderloom.functions.times import month_start, seconds_between


def purchase_month() -> Column:
    """Return the first day of the order's purchase month."""
    return month_start("order.purchase_timestamp").alias("purchase_month")


def delay_seconds() -> Column:
    """Return the delivery delay in seconds: negative if early, null if either date is missing."""
    estimated = col("order.estimated_delivery_date")
    return seconds_between(estimated, col("order.delivered_customer_date")).alias(
        "delay_seconds"
    )


def select_item_fields(*field_names: str) -> Column:
    """Project the ``items`` array to the given fields."""
    return arrays_zip(*(f"items.{name}" for name in field_names))


def select_payment_fields(*field_names: str) -> Column:
    """Project the ``payments`` array to the given fields."""
    return arrays_zip(*(f"payments.{name}" for name in field_names))


def order_cents() -> Column:
    """Return the order's total item revenue in cents, or 0 if it has no items."""
    return aggregate(
        select_item_fields("price", "freight_value"),
        lit(0).cast("long"),
        lambda acc, item: acc
        + coalesce(revenue_cents(item["price"], item["freight_value"]), lit(0)),
    ).alias("order_cents")


def sum_cents(amounts: Column | str) -> Column:
    """Convert an array of amounts to cents and sum them, ignoring missing values."""
    return aggregate(
        amounts,
        lit(0).cast("long"),
        lambda acc, amount: acc + coalesce(cents(amount), lit(0)),
    )


def unnest(
    orders: DataFrame, array_col: str, fields: Sequence[str], *parent_cols: Column | str
) -> DataFrame:
    """Explode an array into one row per element, with ``parent_cols`` and its ``fields``."""
    # Project first to evaluate the parent columns once per document and allow column pruning.
    projected_df = orders.select(
        *parent_cols, *(f"{array_col}.{name}" for name in fields)
    )
    return projected_df.select(
        *projected_df.columns[: len(parent_cols)], inline(arrays_zip(*fields))
    )


def item_rows(
    orders: DataFrame, *parent_cols: Column | str, fields: Sequence[str] = ()
) -> DataFrame:
    """Return one row per item, with ``parent_cols``, its ``fields`` and ``revenue_cents``."""
    items = unnest(orders, "items", [*fields, "price", "freight_value"], *parent_cols)
    return items.withColumn("revenue_cents", revenue_cents())


def explode_items_with_flags(
    orders: DataFrame, *parent_cols: Column | str, fields: Sequence[str]
) -> DataFrame:
    """Explode items like ``item_rows``, adding flags to count orders without a distinct count.

    ``counts_order`` is true for one item per document, and ``counts_group`` for one item per
    document and combination of ``fields``. Both are computed within the row to avoid a shuffle.
    """
    sorted_items_df = orders.select(
        struct(*parent_cols).alias("carried"),
        sort_array(select_item_fields(*fields, "price", "freight_value")).alias("item"),
    )
    next_items = F.slice("item", 2, array_size("item")).alias("following")
    item_pairs_df = sorted_items_df.select(
        "carried", inline(arrays_zip("item", next_items))
    )
    is_last = isnull("following")
    group_key, next_group_key = (
        struct(*(f"{struct_col}.{name}" for name in fields))
        for struct_col in ("item", "following")
    )
    return item_pairs_df.select(
        "carried.*",
        "item.*",
        revenue_cents("item.price", "item.freight_value").alias("revenue_cents"),
        is_last.alias("counts_order"),
        (is_last | (group_key != next_group_key)).alias("counts_group"),
    )


def explode_payments(
    orders: DataFrame,
    *parent_cols: Column | str,
    fields: Sequence[str] = ("payment_type",),
) -> DataFrame:
    """Return one row per payment, with ``parent_cols``, its ``fields`` and ``value_cents``."""
    payments = unnest(orders, "payments", [*fields, "payment_value"], *parent_cols)
    return payments.withColumn("value_cents", cents("payment_value"))


def nullify_non_finite_amounts(documents: DataFrame) -> DataFrame:
    """Replace NaN and infinite amounts in the ``items`` and ``payments`` arrays with null."""

    def clean_array(array_col: str, *amount_fields: str) -> Column:
        def clean_element(element: Column) -> Column:
            cleaned = element
            for name in amount_fields:
                cleaned = cleaned.withField(name, finite(element[name]))
            return cleaned

        return transform(array_col, clean_element)

    return documents.withColumns(
        {
            "items": clean_array("items", "price", "freight_value"),
            "payments": clean_array("payments", "payment_value"),
        }
    )
