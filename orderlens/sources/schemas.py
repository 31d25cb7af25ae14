"""Declared schemas of the marketplace extracts.

Times arrive as text exactly as the source ships them; parsing happens in
``orderlens.functions.timestamps`` so that bad text can be audited instead of
silently lost.  Zip-code prefixes are text because leading zeros matter.
Money is DECIMAL(18,2) so totals do not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, D, M = StringType(), IntegerType(), DoubleType(), DecimalType(18, 2)

SHOP_ORDERS = _schema(
    ("order_id", S),
    ("customer_id", S),
    ("order_status", S),
    ("order_purchase_timestamp", S),
    ("order_approved_at", S),
    ("order_delivered_carrier_date", S),
    ("order_delivered_customer_date", S),
    ("order_estimated_delivery_date", S),
)

CUSTOMERS = _schema(
    ("customer_id", S),
    ("customer_unique_id", S),
    ("customer_zip_code_prefix", S),
    ("customer_city", S),
    ("customer_state", S),
)

ORDER_ITEMS = _schema(
    ("order_id", S),
    ("order_item_id", I),
    ("product_id", S),
    ("seller_id", S),
    ("shipping_limit_date", S),
    ("price", M),
    ("freight_value", M),
)

ORDER_PAYMENTS = _schema(
    ("order_id", S),
    ("payment_sequential", I),
    ("payment_type", S),
    ("payment_installments", I),
    ("payment_value", M),
)

ORDER_REVIEWS = _schema(
    ("review_id", S),
    ("order_id", S),
    ("review_score", I),
    ("review_comment_title", S),
    ("review_comment_message", S),
    ("review_creation_date", S),
    ("review_answer_timestamp", S),
)

PRODUCTS = _schema(
    ("product_id", S),
    ("product_category_name", S),
    ("product_name_lenght", D),
    ("product_description_lenght", D),
    ("product_photos_qty", D),
    ("product_weight_g", D),
    ("product_length_cm", D),
    ("product_height_cm", D),
    ("product_width_cm", D),
)

SELLERS = _schema(
    ("seller_id", S),
    ("seller_zip_code_prefix", S),
    ("seller_city", S),
    ("seller_state", S),
)

CATEGORY_NAMES = _schema(
    ("product_category_name", S),
    ("product_category_name_english", S),
)

GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", S),
    ("geolocation_lat", D),
    ("geolocation_lng", D),
    ("geolocation_city", S),
    ("geolocation_state", S),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "shop_orders": SHOP_ORDERS,
    "customers": CUSTOMERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "category_names": CATEGORY_NAMES,
    "geolocation": GEOLOCATION,
}

# The nine raw extracts in the order the profiling jobs report them.
MARKETPLACE_TABLES = list(TABLE_SCHEMAS)
