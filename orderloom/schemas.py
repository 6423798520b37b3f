"""Schemas for the flat export, the change feed and the nested order document."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
AMOUNT = DoubleType()
DAY = DateType()
TIME = TimestampNTZType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


RAW_ORDERS = record(
    order_id=TEXT,
    customer_id=TEXT,
    order_status=TEXT,
    order_purchase_timestamp=TEXT,
    order_approved_at=TEXT,
    order_delivered_customer_date=TEXT,
    order_estimated_delivery_date=TEXT,
)
RAW_ORDER_ITEMS = record(
    order_id=TEXT,
    order_item_id=INT,
    product_id=TEXT,
    price=AMOUNT,
    freight_value=AMOUNT,
)
RAW_CUSTOMERS = record(
    customer_id=TEXT,
    customer_unique_id=TEXT,
    customer_zip_code_prefix=TEXT,
    customer_city=TEXT,
    customer_state=TEXT,
)
RAW_PRODUCTS = record(
    product_id=TEXT,
    product_category_name=TEXT,
    product_description=TEXT,
    product_weight_g=INT,
)
RAW_PAYMENTS = record(
    order_id=TEXT,
    payment_sequential=INT,
    payment_type=TEXT,
    payment_installments=INT,
    payment_value=AMOUNT,
)
ORDER_UPDATES = StructType(
    [*record(update_id=LONG, changed_at=TIME, sent_at=TIME), *RAW_ORDERS]
)

# An order's four timestamp fields. The export and the change feed prefix them with "order_".
ORDER_TIMES = (
    "purchase_timestamp",
    "approved_at",
    "delivered_customer_date",
    "estimated_delivery_date",
)
TIME_COLUMNS = tuple(f"order_{name}" for name in ORDER_TIMES)
ZIP_COLUMN = "customer_zip_code_prefix"
REQUIRED_INTEGERS = ("order_item_id", "payment_sequential", "payment_installments")

TYPED_UPDATES = record(
    **{field.name: field.dataType for field in ORDER_UPDATES}
    | dict.fromkeys(TIME_COLUMNS, TIME)
)

ORDER = record(status=TEXT, **dict.fromkeys(ORDER_TIMES, TIME))
CUSTOMER = record(id=TEXT, unique_id=TEXT, zip_code_prefix=INT, city=TEXT, state=TEXT)
ITEM = record(
    order_item_id=INT,
    product_id=TEXT,
    product_category=TEXT,
    price=AMOUNT,
    freight_value=AMOUNT,
)
PAYMENT = record(
    payment_sequential=INT,
    payment_type=TEXT,
    payment_installments=INT,
    payment_value=AMOUNT,
)
DOCUMENT = record(
    _id=TEXT,
    order=ORDER,
    customer=CUSTOMER,
    items=ArrayType(ITEM),
    payments=ArrayType(PAYMENT),
)

# Fallback for items whose product is missing from the products table or has no category.
UNKNOWN_CATEGORY = "unknown"

TABLES = {
    "raw_orders": RAW_ORDERS,
    "raw_order_items": RAW_ORDER_ITEMS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "raw_payments": RAW_PAYMENTS,
    "order_updates": ORDER_UPDATES,
    "stored_orders": DOCUMENT,
    "incoming_documents": record(line_id=LONG, json_text=TEXT),
}
