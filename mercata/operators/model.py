"""The star model and the per-row enrichments the analysis builds on.

Items, payments and reviews are three independent one-to-many children of an
order. Joining two of them multiplies rows, so each function here states its
grain and keeps it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions import expressions as X
from mercata.schema import REVIEW_DATE_COLUMNS, REVIEW_DATE_FORMAT
from mercata.tables import Tables


def parse_timestamps(df: DataFrame, cols, fmt: str = REVIEW_DATE_FORMAT) -> DataFrame:
    """Parse text columns to zone-free timestamps.

    Null stays null; a non-null value that does not match ``fmt`` fails the
    job, whether the session is in ANSI mode or not.
    """
    def parsed(c: str):
        value = F.to_timestamp_ntz(F.col(c), F.lit(fmt))
        return F.when(F.col(c).isNotNull() & value.isNull(), F.raise_error(
            F.concat(F.lit(f"{c} is not a date: "), F.col(c))).cast("timestamp_ntz")).otherwise(value)

    return df.withColumns({c: parsed(c) for c in cols})


def dim_products(t: Tables) -> DataFrame:
    """Every product with its English category, null when untranslated.

    One row per product: the translation has one row per Portuguese name,
    so the left join cannot repeat a product.
    """
    p = t.products
    return (p.join(t.translation, "product_category_name", "left")
             .select("product_id", "product_category_name", "product_category_name_english",
                     *[c for c in p.columns if c not in ("product_id", "product_category_name")]))


def product_categories(t: Tables) -> DataFrame:
    """``product_id`` with both category names; the lookup the reports join to."""
    return (t.products.select("product_id", "product_category_name")
             .join(t.translation, "product_category_name", "left")
             .select("product_id", "product_category_name", "product_category_name_english"))


def fact_order_items(t: Tables) -> DataFrame:
    """One row per item with its order's customer, status and dates."""
    o = t.orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                        "order_delivered_customer_date", "order_estimated_delivery_date")
    i = t.order_items.select("order_id", "order_item_id", "product_id", "seller_id",
                             "price", "freight_value",
                             (F.col("price") + F.col("freight_value")).alias("item_value"))
    return i.join(o, "order_id", "left").select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
        "item_value", "customer_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date")


def analytics_reviews(t: Tables) -> DataFrame:
    """Every review row with typed dates; repeated rows are kept."""
    r = t.reviews.select("review_id", "order_id", "review_score", "review_comment_title",
                         "review_comment_message", *REVIEW_DATE_COLUMNS)
    return parse_timestamps(r, REVIEW_DATE_COLUMNS)


def dim_date(t: Tables) -> DataFrame:
    """Gap-free calendar from the first to the last purchase date.

    The range comes from one global min/max aggregate; the calendar then has
    one row per day of that range, however many orders there are.
    """
    bounds = t.orders.agg(F.min(F.to_date("order_purchase_timestamp")).alias("lo"),
                          F.max(F.to_date("order_purchase_timestamp")).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        X.year_month("date").alias("year_month"),
        X.weekday_name("date").alias("weekday"),
    )


def enrich_items(t: Tables) -> DataFrame:
    """Items with their Portuguese and English category; no item is lost."""
    i = t.order_items.select("order_id", "order_item_id", "product_id", "seller_id",
                             "price", "freight_value")
    return i.join(product_categories(t), "product_id", "left").select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
        "product_category_name", "product_category_name_english")


def enrich_item_reviews(t: Tables) -> DataFrame:
    """Items with English category, once per review row of their order.

    Items of unreviewed orders keep one row with a null review.
    """
    i = enrich_items(t).select("order_id", "order_item_id", "product_id",
                               "product_category_name_english", "price")
    r = t.reviews.select("order_id", "review_id", "review_score")
    return i.join(r, "order_id", "left").select(
        "order_id", "order_item_id", "product_id", "product_category_name_english", "price",
        "review_id", "review_score")


def sequence_weighted_value(t: Tables) -> DataFrame:
    """Items with ``price + freight_value * order_item_id``, exact in cents.

    The sequence-weighted value is kept as the analysis defines it; it is
    not revenue, since later items' freight weighs more.
    """
    i = t.order_items
    return i.select("order_id", "order_item_id", "price", "freight_value",
                    (F.col("price") + F.col("freight_value") * F.col("order_item_id"))
                    .cast("decimal(24,2)").alias("total_order_value"))


def calendar_parts(t: Tables) -> DataFrame:
    """Each order with purchase hour, English weekday name and month number."""
    ts = F.col("order_purchase_timestamp")
    return t.orders.select("order_id", "order_purchase_timestamp",
                           F.hour(ts).alias("purchase_hour"),
                           X.weekday_name(ts).alias("purchase_day_name"),
                           F.month(ts).alias("purchase_month"))


def with_durations(df: DataFrame) -> DataFrame:
    """Add delay and lead time in seconds and in whole days to an orders frame."""
    delay = X.seconds_between("order_delivered_customer_date", "order_estimated_delivery_date")
    lead = X.seconds_between("order_delivered_customer_date", "order_purchase_timestamp")
    return (df.withColumns({"delay_seconds": delay, "lead_time_seconds": lead})
              .withColumns({"delay_days_trunc": X.days_trunc("delay_seconds"),
                            "delay_days_floor": X.days_floor("delay_seconds")}))


def delivery_durations(t: Tables, delivered_only: bool = False) -> DataFrame:
    """Each order's delay against the estimate and lead time from purchase."""
    o = t.orders
    if delivered_only:
        o = o.where(F.col("order_status") == "delivered")
    return with_durations(o).select("order_id", "order_status", "delay_seconds",
                                    "lead_time_seconds", "delay_days_trunc", "delay_days_floor")


def order_item_totals(t: Tables) -> DataFrame:
    """Per order_id in the items: item rows and item value (price + freight).

    Aggregating items to order grain before any join keeps joins one-to-one
    and lets the partial aggregate absorb orders with many items.
    """
    return t.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum(F.col("price") + F.col("freight_value")).alias("item_value"))


def order_payment_totals(t: Tables) -> DataFrame:
    """Per order_id in the payments: the sum of payment_value."""
    return t.payments.groupBy("order_id").agg(F.sum("payment_value").alias("sales"))
