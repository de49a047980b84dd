"""Fixed schemas of the nine raw marketplace tables.

Columns bind to these types by name, never by position. Every column is
nullable so that the quality checks can see bad rows. Review dates stay text
in the raw layer; the analytics layer parses them.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

_S = T.StringType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDERS = _struct(
    ("order_id", _S),
    ("customer_id", _S),
    ("order_status", _S),
    ("order_purchase_timestamp", _TS),
    ("order_approved_at", _TS),
    ("order_delivered_carrier_date", _TS),
    ("order_delivered_customer_date", _TS),
    ("order_estimated_delivery_date", _TS),
)

CUSTOMERS = _struct(
    ("customer_id", _S),
    ("customer_unique_id", _S),
    ("customer_zip_code_prefix", _S),
    ("customer_city", _S),
    ("customer_state", _S),
)

ORDER_ITEMS = _struct(
    ("order_id", _S),
    ("order_item_id", _I),
    ("product_id", _S),
    ("seller_id", _S),
    ("shipping_limit_date", _TS),
    ("price", MONEY),
    ("freight_value", MONEY),
)

ORDER_PAYMENTS = _struct(
    ("order_id", _S),
    ("payment_sequential", _I),
    ("payment_type", _S),
    ("payment_installments", _I),
    ("payment_value", MONEY),
)

ORDER_REVIEWS = _struct(
    ("review_id", _S),
    ("order_id", _S),
    ("review_score", _I),
    ("review_comment_title", _S),
    ("review_comment_message", _S),
    ("review_creation_date", _S),
    ("review_answer_timestamp", _S),
)

PRODUCTS = _struct(
    ("product_id", _S),
    ("product_category_name", _S),
    ("product_name_lenght", _I),
    ("product_description_lenght", _I),
    ("product_photos_qty", _I),
    ("product_weight_g", _I),
    ("product_length_cm", _I),
    ("product_height_cm", _I),
    ("product_width_cm", _I),
)

SELLERS = _struct(
    ("seller_id", _S),
    ("seller_zip_code_prefix", _S),
    ("seller_city", _S),
    ("seller_state", _S),
)

GEOLOCATIONS = _struct(
    ("geolocation_zip_code_prefix", _S),
    ("geolocation_lat", _D),
    ("geolocation_lng", _D),
    ("geolocation_city", _S),
    ("geolocation_state", _S),
)

CATEGORY_TRANSLATION = _struct(
    ("product_category_name", _S),
    ("product_category_name_english", _S),
)

# Table name -> fixed schema, in the order reports list the tables.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": ORDERS,
    "customers": CUSTOMERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "geolocations": GEOLOCATIONS,
    "category_translation": CATEGORY_TRANSLATION,
}

TABLE_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Text layout of the review date columns in the raw files.
REVIEW_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
REVIEW_DATE_COLUMNS = ("review_creation_date", "review_answer_timestamp")
