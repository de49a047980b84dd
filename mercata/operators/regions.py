"""Regional reports: customers, orders and item revenue per state and city.

Places are compared exactly as stored, so spellings that differ in case,
accents or spaces are different cities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions import expressions as X
from mercata.operators.timeseries import orders_with_item_value
from mercata.tables import Tables


def customers_by_state(t: Tables) -> DataFrame:
    """Customer records per state and how many of them placed an order."""
    buyers = t.orders.select("customer_id").distinct().withColumn("_has", F.lit(True))
    c = t.customers.select("customer_id", F.col("customer_state").alias("state"))
    agg = c.join(buyers, "customer_id", "left").groupBy("state").agg(
        F.count_distinct("customer_id").alias("total_customers"),
        F.count_distinct(F.when(F.col("_has"), F.col("customer_id"))).alias("customers_with_orders"))
    return agg.orderBy(F.col("total_customers").desc(), F.asc("state"))


def _orders_by_place(t: Tables, n: int, place: list[str]) -> DataFrame:
    c = t.customers.select("customer_id", *[F.col(f"customer_{p}").alias(p) for p in place])
    o = t.orders.select("order_id", "customer_id").join(
        orders_with_item_value(t).select("order_id", "item_value"), "order_id")
    agg = o.join(c, "customer_id").groupBy(*place).agg(
        X.orders_count().alias("total_orders"),
        X.round2(F.sum("item_value")).alias("total_revenue"))
    return agg.orderBy(F.col("total_orders").desc(), *[F.asc(p) for p in place]).limit(n)


def top_states_by_orders(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` customer states with the most orders that have items."""
    return _orders_by_place(t, n, ["state"])


def top_cities_by_orders(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` customer cities (with state) with the most orders that have items."""
    return _orders_by_place(t, n, ["city", "state"])
