"""Product-category reports: units, revenue, weighted value and performance.

Items are first aggregated per product, which turns the largest table into
one row per product before it meets the product lookup; a product holding a
large share of all items then costs one row, not a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions import expressions as X
from mercata.operators.model import product_categories
from mercata.tables import Tables

CATEGORY = "product_category"


def _per_product(t: Tables) -> DataFrame:
    i = t.order_items
    return i.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("price").alias("price_sum"),
        F.sum("freight_value").alias("freight_sum"),
        F.sum(F.col("price") + F.col("freight_value") * F.col("order_item_id")).alias("weighted_sum"))


def category_item_totals(t: Tables) -> DataFrame:
    """Per English category (null as its own group) over items whose product exists."""
    cats = product_categories(t).select("product_id", F.col("product_category_name_english").alias(CATEGORY))
    return (_per_product(t).join(cats, "product_id")
            .groupBy(CATEGORY)
            .agg(F.sum("units").alias("units_sold"),
                 F.sum("price_sum").alias("product_revenue"),
                 F.sum("freight_sum").alias("freight_revenue"),
                 F.sum("weighted_sum").alias("weighted_value")))


def _units_report(t: Tables, n: int, ascending: bool) -> DataFrame:
    total = t.order_items.agg(F.count(F.lit(1)).alias("all_items"))
    units = F.col("units_sold")
    order = [units.asc() if ascending else units.desc(), F.asc_nulls_last(CATEGORY)]
    return (category_item_totals(t).transform(X.with_one_row, total)
            .select(CATEGORY, F.col("units_sold").cast("bigint").alias("units_sold"),
                    X.pct("units_sold", "all_items").alias("pct_of_total"))
            .orderBy(*order).limit(n))


def top_categories_by_units(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` English categories with the most item rows and their share of all items."""
    return _units_report(t, n, ascending=False)


def bottom_categories_by_units(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` English categories with the fewest item rows; unsold ones are absent."""
    return _units_report(t, n, ascending=True)


def _revenue_report(t: Tables, n: int, ascending: bool) -> DataFrame:
    total = F.col("product_revenue") + F.col("freight_revenue")
    df = category_item_totals(t).select(
        CATEGORY, F.col("units_sold").cast("bigint").alias("units_sold"),
        X.round2("product_revenue").alias("product_revenue"),
        X.round2("freight_revenue").alias("freight_revenue"),
        X.round2(total).alias("total_revenue"), total.alias("_total"))
    order = [F.col("_total").asc() if ascending else F.col("_total").desc(), F.asc_nulls_last(CATEGORY)]
    return df.orderBy(*order).limit(n).drop("_total")


def top_categories_by_revenue(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` English categories with the highest price plus freight revenue."""
    return _revenue_report(t, n, ascending=False)


def bottom_categories_by_revenue(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` English categories with the lowest price plus freight revenue."""
    return _revenue_report(t, n, ascending=True)


def _two_sided(df: DataFrame, value: str, n: int, tie: list) -> DataFrame:
    """Top and bottom ``n`` rows by ``value`` as ``side, rank, ...`` rows."""
    cols = [c for c in df.columns]
    top = X.ranked(df, n, [F.col(value).desc_nulls_last(), *tie]).withColumn("side", F.lit("top"))
    bottom = X.ranked(df, n, [F.col(value).asc_nulls_last(), *tie]).withColumn("side", F.lit("bottom"))
    return top.unionByName(bottom).select("side", "rank", *cols)


def categories_by_weighted_value(t: Tables, n: int = 10) -> DataFrame:
    """Top and bottom ``n`` English categories by the sequence-weighted item value."""
    df = (category_item_totals(t).where(F.col(CATEGORY).isNotNull())
          .select(CATEGORY, X.round2("weighted_value").alias("weighted_value")))
    return _two_sided(df, "weighted_value", n, [F.asc(CATEGORY)])


def order_category_items(t: Tables) -> DataFrame:
    """Items whose product exists, summed per order and English category.

    One row per (order_id, category) with item rows and price sum; pairing
    these with an order's reviews gives the item-by-review fan-out without
    materialising one row per item and review.
    """
    cats = product_categories(t).select("product_id", F.col("product_category_name_english").alias(CATEGORY))
    return (t.order_items.select("order_id", "product_id", "price").join(cats, "product_id")
            .groupBy("order_id", CATEGORY)
            .agg(F.count(F.lit(1)).alias("n_items"), F.sum("price").alias("price_sum")))


def category_performance(t: Tables, fanout_safe: bool = False) -> DataFrame:
    """Per English category: orders, units, revenue, mean price and review measures.

    Items are paired with every review row of their order, so a second review
    doubles an item's units and revenue and an unreviewed item scores 0; this
    is the fan-out the report is defined with. ``fanout_safe=True`` instead
    takes each order's mean score once per item, so units and revenue count
    every item once.
    """
    if fanout_safe:
        return _category_performance_per_order(t)
    reviews = t.reviews.select("order_id", "review_id", "review_score")
    joined = order_category_items(t).join(reviews, "order_id", "left")
    units = F.sum("n_items")
    agg = joined.groupBy(CATEGORY).agg(
        F.count_distinct("order_id").alias("orders_containing_category"),
        units.alias("units_sold"),
        F.sum("price_sum").alias("_revenue"),
        F.sum(F.col("n_items") * F.coalesce(F.col("review_score"), F.lit(0))).alias("_score_sum"),
        F.count_distinct("review_id").alias("total_reviews"))
    return agg.select(
        CATEGORY, "orders_containing_category", F.col("units_sold").cast("bigint").alias("units_sold"),
        X.round2("_revenue").alias("product_revenue"),
        X.round2(X.money_ratio("_revenue", "units_sold")).alias("avg_price"),
        X.round2(X.exact_ratio("_score_sum", "units_sold")).alias("avg_review_score"),
        "total_reviews", "_revenue",
    ).orderBy(F.col("_revenue").desc(), F.asc_nulls_last(CATEGORY)).drop("_revenue")


def _category_performance_per_order(t: Tables) -> DataFrame:
    r = t.reviews
    per_order = r.groupBy("order_id").agg(F.sum("review_score").alias("_s"), F.count("review_score").alias("_n"))
    oc = order_category_items(t)
    joined = oc.join(per_order, "order_id", "left")
    order_mean = X.exact_ratio("_s", "_n")
    ids = (oc.select("order_id", CATEGORY)
           .join(r.select("order_id", "review_id").where(F.col("review_id").isNotNull()), "order_id")
           .groupBy(CATEGORY).agg(F.count_distinct("review_id").alias("total_reviews")))
    agg = joined.groupBy(CATEGORY).agg(
        F.count(F.lit(1)).alias("orders_containing_category"),
        F.sum("n_items").alias("units_sold"),
        F.sum("price_sum").alias("_revenue"),
        F.sum(F.col("n_items") * F.coalesce(order_mean, F.lit(0))).alias("_score_sum"))
    return (agg.join(ids, agg[CATEGORY].eqNullSafe(ids[CATEGORY]), "left").select(
        agg[CATEGORY], "orders_containing_category", F.col("units_sold").cast("bigint").alias("units_sold"),
        X.round2("_revenue").alias("product_revenue"),
        X.round2(X.money_ratio("_revenue", "units_sold")).alias("avg_price"),
        X.round2(F.try_divide(F.col("_score_sum"), F.col("units_sold").cast("decimal(20,0)"))).alias("avg_review_score"),
        F.coalesce(F.col("total_reviews"), F.lit(0)).alias("total_reviews"), "_revenue")
        .orderBy(F.col("_revenue").desc(), F.asc_nulls_last(agg[CATEGORY])).drop("_revenue"))


def category_concentration(t: Tables) -> DataFrame:
    """Each English category's share of item revenue, rank and cumulative share.

    The window runs over one row per category, a dimension-sized input.
    """
    from pyspark.sql import Window
    base = (category_item_totals(t).where(F.col(CATEGORY).isNotNull())
            .select(CATEGORY, (F.col("product_revenue") + F.col("freight_revenue")).alias("rev")))
    w = Window.orderBy(F.col("rev").desc(), F.asc(CATEGORY))
    ranked = base.withColumns({
        "rank": F.row_number().over(w).cast("int"),
        "_cum": F.sum("rev").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_all": F.sum("rev").over(Window.partitionBy(F.lit(1))),
    })
    return ranked.select(
        CATEGORY, X.round2("rev").alias("revenue"),
        X.round2(X.money_ratio("rev", "_all", 100)).alias("share_pct"),
        "rank",
        X.round2(X.money_ratio("_cum", "_all", 100)).alias("cumulative_share_pct"))
