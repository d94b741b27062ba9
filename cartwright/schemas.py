"""Declared schemas of every input the warehouse reads.

Nothing is inferred: raw feeds, API payloads and test-run files are read with
these types, all fields nullable, so a change upstream fails loudly instead of
silently shifting a column's type.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MONEY = DecimalType(18, 2)
"""Euro amounts: exact, two places."""

MONEY_SUM = DecimalType(28, 2)
"""Sums of euro amounts."""

RAW_CUSTOMERS = _struct(
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("email", StringType()),
    ("country", StringType()),
    ("signup_date", DateType()),
    ("preferred_language", StringType()),
)

CUSTOMER_EXTRACTS = StructType(RAW_CUSTOMERS.fields + [StructField("extracted_at", TimestampType(), True)])

RAW_PRODUCTS = _struct(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("subcategory", StringType()),
    ("unit_price_cents", LongType()),
)

RAW_ORDERS = _struct(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("order_date", DateType()),
    ("status", StringType()),
    ("region", StringType()),
    ("currency", StringType()),
    ("ingested_at", TimestampType()),
)

RAW_ORDER_ITEMS = _struct(
    ("order_item_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price_cents", LongType()),
    ("ingested_at", TimestampType()),
)

API_USER = _struct(
    ("id", LongType()),
    ("firstName", StringType()),
    ("lastName", StringType()),
    ("email", StringType()),
    ("birthDate", StringType()),
)

API_CART_PRODUCT = _struct(
    ("id", LongType()),
    ("title", StringType()),
    ("category", StringType()),
    ("price", DoubleType()),
    ("quantity", IntegerType()),
)

API_CART = _struct(
    ("id", LongType()),
    ("userId", LongType()),
    ("total", DoubleType()),
    ("products", ArrayType(API_CART_PRODUCT)),
)

API_BATCHES = _struct(
    ("batch_timestamp", StringType()),
    ("users", ArrayType(API_USER)),
    ("carts", ArrayType(API_CART)),
)

CHECK_RESULT = _struct(
    ("unique_id", StringType()),
    ("status", StringType()),
    ("failures", IntegerType()),
    ("message", StringType()),
    ("execution_time", DoubleType()),
)

CHECK_RUNS = _struct(
    ("invocation_id", StringType()),
    ("generated_at", TimestampType()),
    ("results", ArrayType(CHECK_RESULT)),
)

# Rows of a landed batch document, one array per target table.
BATCH_ORDER = _struct(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("order_date", DateType()),
    ("status", StringType()),
    ("region", StringType()),
    ("currency", StringType()),
)

BATCH_CUSTOMER = _struct(
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("email", StringType()),
    ("country", StringType()),
    ("signup_date", DateType()),
    ("preferred_language", StringType()),
)

BATCH_PRODUCT = _struct(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("subcategory", StringType()),
    ("unit_price_cents", LongType()),
)

BATCH_ORDER_ITEM = _struct(
    ("order_item_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price_cents", LongType()),
)

LANDED_BATCH = _struct(
    ("batch_timestamp", StringType()),
    ("order_count", IntegerType()),
    ("orders", ArrayType(BATCH_ORDER)),
    ("customers", ArrayType(BATCH_CUSTOMER)),
    ("products", ArrayType(BATCH_PRODUCT)),
    ("order_items", ArrayType(BATCH_ORDER_ITEM)),
)

ORDERS_ENRICHED = _struct(
    ("order_id", LongType()),
    ("order_date", DateType()),
    ("region", StringType()),
    ("status", StringType()),
    ("category", StringType()),
    ("customer_id", LongType()),
    ("total_amount", MONEY),
    ("customer_segment", StringType()),
)

RAW_TABLES = {
    "raw_orders": RAW_ORDERS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "raw_order_items": RAW_ORDER_ITEMS,
}
"""The four raw feeds of the warehouse, in the order reports list them."""

__all__ = [
    "API_BATCHES",
    "CHECK_RUNS",
    "CUSTOMER_EXTRACTS",
    "LANDED_BATCH",
    "MONEY",
    "MONEY_SUM",
    "ORDERS_ENRICHED",
    "RAW_CUSTOMERS",
    "RAW_ORDERS",
    "RAW_ORDER_ITEMS",
    "RAW_PRODUCTS",
    "RAW_TABLES",
]
