"""A summary of the orders from which any dashboard selection is answered.

Orders are summed per purchase month, customer state and set of English
categories. As every order lies in exactly one such cell, sums over cells stay
exact for any choice of several months, states and categories, though one order
may belong to many categories. Distinct customers come from mergeable sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.functions import expressions as X
from mercata.operators.measures import TS, Slicers
from mercata.operators.model import order_payment_totals, product_categories
from mercata.tables import Tables

SKETCH_SIZE = 14  # 2^14 registers: a standard error of 0.7%
MEASURES = ("sales", "orders", "delivered_orders", "on_time_orders")


def order_cells(t: Tables) -> DataFrame:
    """The summary: one row per month, state and category set, with measures and a sketch of the customers."""
    category = F.col("product_category_name_english")
    sets = (t.order_items.select("order_id", "product_id")
            .join(product_categories(t).where(category.isNotNull()).select("product_id", category.alias("category")), "product_id")
            .groupBy("order_id").agg(F.array_sort(F.collect_set("category")).alias("categories")))
    buyers = t.customers.select("customer_id", "customer_unique_id", F.col("customer_state").alias("state"))
    delivered = X.is_delivered()
    return (t.orders.join(buyers, "customer_id", "left").join(sets, "order_id", "left")
            .join(order_payment_totals(t), "order_id", "left")
            .groupBy(X.year_month(TS).alias("year_month"), "state",
                     F.coalesce("categories", F.array().cast("array<string>")).alias("categories"))
            .agg(F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(22,2)").alias("sales"),
                 F.count(F.lit(1)).alias("orders"), F.count_if(delivered).alias("delivered_orders"),
                 F.count_if(delivered & (X.delivered_at() <= X.estimated_at())).alias("on_time_orders"),
                 F.hll_sketch_agg("customer_unique_id", SKETCH_SIZE).alias("buyers")))


def _summed() -> list[Column]:
    total = lambda m: F.coalesce(F.sum(m), F.lit(0)).cast("decimal(22,2)" if m == "sales" else "bigint").alias(m)
    return [*map(total, MEASURES),
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).alias("customers")]


def selection(cells: DataFrame, s: Slicers) -> DataFrame:
    """The measures of a selection as one row, from the summary alone."""
    for column, chosen in (("year_month", s.year_months), ("state", s.states)):
        cells = cells.where(F.col(column).isin(list(chosen))) if chosen else cells
    if s.categories:
        cells = cells.where(F.arrays_overlap("categories", F.array(*map(F.lit, s.categories))))
    return cells.agg(*_summed())


def slicer_cube(cells: DataFrame) -> DataFrame:
    """The measures per combination of one month, state and category, each null for no filter.

    Orders without a state or category count only where that column is null.
    """
    or_all = lambda c: F.explode(F.when(F.col(c).isNull(), F.array(F.lit(None).cast("string")))
                                 .otherwise(F.array(F.lit(None), F.col(c)))).alias(c)
    every_category = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.col("categories"))).alias("category")
    return (cells.select(or_all("year_month"), "state", "categories", *MEASURES, "buyers")
            .select("year_month", or_all("state"), "categories", *MEASURES, "buyers")
            .select("year_month", "state", every_category, *MEASURES, "buyers")
            .groupBy("year_month", "state", "category").agg(*_summed()))
