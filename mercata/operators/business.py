"""Business, seller, payment and customer metrics.

Revenue has several meanings in this domain and each report names the one it
uses: item value (price + freight), product sales (price only) or payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions import expressions as X
from mercata.operators.model import order_item_totals
from mercata.tables import Tables



def business_summary(t: Tables) -> DataFrame:
    """Seven headline metrics as ``(metric, value)`` rows.

    Average order value divides the item value of orders that exist by the
    number of those orders that have items.
    """
    items = t.order_items.agg(X.round2(F.sum(X.item_value())).alias("total_revenue"),
                              F.count(F.lit(1)).alias("total_order_items"))
    orders = t.orders.agg(X.orders_count().alias("total_orders"))
    known = t.orders.select("order_id").distinct()
    aov = (order_item_totals(t).join(known, "order_id", "left_semi")
           .agg(X.round2(X.money_ratio(F.sum("item_value"), X.orders_count()))
                .alias("average_order_value")))
    customers = t.customers.agg(F.count_distinct("customer_id").alias("total_customers"))
    sellers = t.sellers.agg(F.count_distinct("seller_id").alias("total_sellers"))
    cats = (t.products.select("product_category_name").join(t.translation, "product_category_name")
            .agg(F.count_distinct("product_category_name_english").alias("total_product_categories")))
    one = items.transform(X.with_one_row, orders).transform(X.with_one_row, aov).transform(X.with_one_row, customers).transform(X.with_one_row, sellers).transform(X.with_one_row, cats)
    return X.metric_rows(one, ["total_revenue", "total_orders", "total_order_items",
                               "average_order_value", "total_customers", "total_sellers",
                               "total_product_categories"], "double")


def _seller_totals(t: Tables) -> DataFrame:
    per_seller = t.order_items.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_items"),
        F.sum("price").alias("_sales"),
        F.sum("freight_value").alias("_freight"))
    s = t.sellers.select("seller_id", "seller_city", "seller_state")
    return per_seller.join(s, "seller_id")


def top_sellers_by_revenue(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the highest product sales (price without freight)."""
    df = _seller_totals(t)
    return (df.orderBy(F.col("_sales").desc(), F.asc("seller_id")).limit(n)
            .select("seller_id", "seller_city", "seller_state", "total_orders", "total_items",
                    X.round2("_sales").alias("total_sales"),
                    X.round2("_freight").alias("total_freight"),
                    X.round2(X.money_ratio("_sales", "total_items")).alias("avg_item_price")))


def top_sellers_by_orders(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the most distinct orders and their item revenue."""
    df = _seller_totals(t)
    return (df.orderBy(F.col("total_orders").desc(), F.asc("seller_id")).limit(n)
            .select("seller_id", "seller_city", "seller_state", "total_orders",
                    X.round2(F.col("_sales") + F.col("_freight")).alias("total_revenue")))


def payment_type_distribution(t: Tables) -> DataFrame:
    """Per payment type: orders using it, total and mean value, share of paid orders."""
    p = t.payments
    total = p.agg(F.count_distinct("order_id").alias("_all"))
    agg = p.groupBy("payment_type").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("payment_value").alias("_total"),
        X.money_mean("payment_value").alias("_mean"))
    return (agg.transform(X.with_one_row, total)
            .select("payment_type", "order_count", X.round2("_total").alias("total_value"),
                    X.round2("_mean").alias("avg_value"),
                    X.pct("order_count", "_all").alias("pct_of_orders"))
            .orderBy(F.col("order_count").desc(), F.asc_nulls_last("payment_type")))


def payment_installments(t: Tables) -> DataFrame:
    """Per number of instalments: orders, total and mean payment value."""
    agg = t.payments.groupBy(F.col("payment_installments").alias("installments")).agg(
        F.count_distinct("order_id").alias("order_count"),
        X.round2(F.sum("payment_value")).alias("total_value"),
        X.round2(X.money_mean("payment_value")).alias("avg_value"))
    return agg.orderBy(F.asc_nulls_last("installments"))


def _person_orders(t: Tables) -> DataFrame:
    """Customer records with their orders (or one null order), keyed by person."""
    c = t.customers.select("customer_unique_id", "customer_id")
    o = t.orders.select("customer_id", "order_id")
    return c.join(o, "customer_id", "left")


def customer_lifetime_value(t: Tables, n: int = 20) -> DataFrame:
    """The ``n`` persons with the most orders, their records and item value."""
    # Item totals join the orders first: customers without orders would meet on one null order_id.
    o = (t.orders.select("customer_id", "order_id")
         .join(order_item_totals(t).select("order_id", "item_value"), "order_id", "left"))
    po = t.customers.select("customer_unique_id", "customer_id").join(o, "customer_id", "left")
    agg = po.groupBy("customer_unique_id").agg(
        F.count_distinct("customer_id").alias("customer_ids"),
        X.orders_count().alias("total_orders"),
        X.round2(F.sum("item_value")).alias("lifetime_value"))
    return (agg.where(F.col("total_orders") > 0)
            .orderBy(F.col("total_orders").desc(), F.asc("customer_unique_id")).limit(n))


def order_frequency_distribution(t: Tables) -> DataFrame:
    """How many persons placed zero, one, two or more orders."""
    per_person = _person_orders(t).groupBy("customer_unique_id").agg(
        X.orders_count().alias("order_count"))
    return (per_person.groupBy("order_count").agg(F.count(F.lit(1)).alias("num_customers"))
            .orderBy(F.col("order_count").desc()))


def order_status_distribution(t: Tables) -> DataFrame:
    """Per status: rows after pairing orders with their items, share and item value.

    An order with three items counts three times, so shares can total over
    100; this is the report's definition. Items are summed per order before
    the join, so the pairing never materialises.
    """
    o = t.orders.select("order_id", "order_status")
    total = o.agg(F.count(F.lit(1)).alias("_all"))
    joined = o.join(order_item_totals(t), "order_id", "left")
    agg = joined.groupBy("order_status").agg(
        F.sum(F.greatest(F.coalesce(F.col("n_items"), F.lit(0)), F.lit(1))).alias("order_count"),
        F.sum(F.coalesce(F.col("item_value"), F.lit(0))).alias("_value"))
    return (agg.transform(X.with_one_row, total)
            .select("order_status", F.col("order_count").cast("bigint").alias("order_count"),
                    X.pct("order_count", "_all").alias("pct_of_total"),
                    X.round2("_value").alias("total_value"))
            .orderBy(F.col("order_count").desc(), F.asc_nulls_last("order_status")))


def payment_reconciliation(t: Tables) -> DataFrame:
    """Orders whose payments and items disagree, or that lack one or the other, with the first reason that applies.

    Items and payments are summed per order before they meet, so several
    payments never repeat an item.
    """
    items = t.order_items.groupBy("order_id").agg(F.sum(X.item_value()).cast("decimal(22,2)").alias("item_total"))
    paid = t.payments.groupBy("order_id").agg(F.sum("payment_value").cast("decimal(22,2)").alias("payment_total"))
    orders = t.orders.select("order_id", "order_status", F.lit(True).alias("_known"))
    or_zero = lambda c: F.coalesce(F.col(c), F.lit(0).cast("decimal(22,2)"))
    difference = (or_zero("payment_total") - or_zero("item_total")).cast("decimal(22,2)")
    reason = (F.when(F.col("_known").isNull(), "unknown order").when(F.col("item_total").isNull(), "no items")
              .when(F.col("payment_total").isNull(), "no payments").when(F.col("difference") > 0, "overpaid")
              .when(F.col("difference") < 0, "underpaid"))
    return (orders.join(items, "order_id", "full_outer").join(paid, "order_id", "full_outer")
            .withColumn("difference", difference).withColumn("reason", reason).where("reason is not null")
            .select("order_id", "order_status", "item_total", "payment_total", "difference", "reason"))
