"""Explicit schemas for the marketplace tables. Nothing is inferred, so zip prefixes keep their leading zeros."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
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
BIGINT = LongType()
MONEY = DecimalType(12, 2)
DEGREES = DoubleType()
TIME = TimestampNTZType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The seven numeric product columns, spelled as in the source files, where they arrive as free text.
PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

ORDERS = make_schema(
    order_id=TEXT,
    customer_id=TEXT,
    order_status=TEXT,
    order_purchase_timestamp=TIME,
    order_approved_at=TIME,
    order_delivered_carrier_date=TIME,
    order_delivered_customer_date=TIME,
    order_estimated_delivery_date=TIME,
)
ORDER_UPDATES = StructType(
    make_schema(update_id=BIGINT, exported_at=TIME).fields + ORDERS.fields
)
ORDER_ITEMS = make_schema(
    order_id=TEXT,
    order_item_id=INT,
    product_id=TEXT,
    seller_id=TEXT,
    shipping_limit_date=TIME,
    price=MONEY,
    freight_value=MONEY,
)
ORDER_PAYMENTS = make_schema(
    order_id=TEXT,
    payment_sequential=INT,
    payment_type=TEXT,
    payment_installments=INT,
    payment_value=MONEY,
)
ORDER_REVIEWS = make_schema(
    review_id=TEXT,
    order_id=TEXT,
    review_score=INT,
    review_comment_title=TEXT,
    review_comment_message=TEXT,
    review_creation_date=TIME,
    review_answer_timestamp=TIME,
)
CUSTOMERS = make_schema(
    customer_id=TEXT,
    customer_unique_id=TEXT,
    customer_zip_code_prefix=TEXT,
    customer_city=TEXT,
    customer_state=TEXT,
)
SELLERS = make_schema(
    seller_id=TEXT, seller_zip_code_prefix=TEXT, seller_city=TEXT, seller_state=TEXT
)
PRODUCTS = make_schema(
    product_id=TEXT, product_category_name=TEXT, **dict.fromkeys(PRODUCT_MEASURES, TEXT)
)
GEOLOCATION = make_schema(
    geolocation_zip_code_prefix=TEXT,
    geolocation_lat=DEGREES,
    geolocation_lng=DEGREES,
    geolocation_city=TEXT,
    geolocation_state=TEXT,
)
CATEGORY_TRANSLATION = make_schema(
    product_category_name=TEXT, product_category_name_english=TEXT
)
CSV_RECORDS = make_schema(
    drop_folder=TEXT, file_name=TEXT, record_no=INT, record_text=TEXT
)
FILES = make_schema(drop_folder=TEXT, file_name=TEXT)

# Columns that must be non-empty in a landed record, because updates cannot be ordered without them.
REQUIRED_COLUMNS = ("update_id", "exported_at")

# Tables that arrive as CSV files, keyed by lake table name.
LANDED_TABLES = {
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "products": PRODUCTS,
}

# These also arrive as CSV files, but only some reports need them, so the regular job skips them.
LOOKUP_TABLES = {
    "geolocation": GEOLOCATION,
    "category_translation": CATEGORY_TRANSLATION,
}

# All tables that can be loaded on demand. The refresh jobs read `order_updates`.
LOADABLE_TABLES = {**LANDED_TABLES, **LOOKUP_TABLES, "order_updates": ORDER_UPDATES}

# Tables in a Parquet extract, keyed by file name. In extracts, the orders table is named `order_headers`.
EXTRACT_TABLES = {
    "order_headers": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "order_updates": ORDER_UPDATES,
    **LOOKUP_TABLES,
}
