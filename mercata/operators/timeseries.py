"""Orders and item revenue over purchase time: hour, weekday, month, quarter.

Reports with revenue count only orders that have items. Items are summed per
order first, so the join to orders is one-to-one and the time grouping sees
one row per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions import expressions as X
from mercata.operators.model import order_item_totals
from mercata.tables import Tables

TS = "order_purchase_timestamp"


def _share_of_orders(t: Tables, key_cols: list, names: list[str]) -> DataFrame:
    o = t.orders
    total = o.agg(X.orders_count().alias("_all"))
    counts = o.groupBy(*[c.alias(n) for c, n in zip(key_cols, names)]).agg(
        X.orders_count().alias("orders_count"))
    return counts.transform(X.with_one_row, total).select(*names, "orders_count",
                                          X.pct("orders_count", "_all").alias("pct_of_total"))


def orders_by_hour(t: Tables) -> DataFrame:
    """Orders per purchase hour (0-23) with each hour's share of all orders."""
    df = _share_of_orders(t, [F.hour(TS)], ["hour_of_day"])
    return df.where(F.col("hour_of_day").isNotNull()).orderBy("hour_of_day")


def orders_by_weekday(t: Tables) -> DataFrame:
    """Orders per purchase weekday, Sunday first, with each day's share."""
    df = _share_of_orders(t, [F.dayofweek(F.to_date(TS)), X.weekday_name(TS)],
                          ["_dow", "day_of_week"])
    return df.where(F.col("_dow").isNotNull()).orderBy("_dow").drop("_dow")


def orders_with_item_value(t: Tables) -> DataFrame:
    """Orders that have items, with their item rows and item value."""
    return t.orders.select("order_id", TS).join(order_item_totals(t), "order_id")


def _revenue_by(t: Tables, keys: list, order: list[str], orders_name: str = "orders_count") -> DataFrame:
    agg = orders_with_item_value(t).groupBy(*keys).agg(
        X.orders_count().alias(orders_name),
        X.round2(F.sum("item_value")).alias("total_revenue"))
    return agg.orderBy(*order)


def monthly_sales(t: Tables) -> DataFrame:
    """Orders with items and their item revenue per purchase month (first day)."""
    return _revenue_by(t, [X.month_start(TS).alias("month")], ["month"])


def year_month_sales(t: Tables) -> DataFrame:
    """Orders with items and item revenue per integer purchase year and month."""
    d = F.to_date(TS)
    return _revenue_by(t, [F.year(d).alias("year"), F.month(d).alias("month")], ["year", "month"])


def quarterly_revenue(t: Tables) -> DataFrame:
    """Orders with items and item revenue per purchase year and quarter 'Q1'-'Q4'."""
    d = F.to_date(TS)
    keys = [F.year(d).alias("year"), F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter")]
    return _revenue_by(t, keys, ["year", "quarter"], orders_name="orders")


def month_seasonality(t: Tables) -> DataFrame:
    """Per calendar month pooled across years: orders, revenue and mean item value.

    The mean is per item row, not per order, as the metric is defined.
    """
    agg = orders_with_item_value(t).groupBy(F.month(F.to_date(TS)).alias("month")).agg(
        X.orders_count().alias("orders"),
        F.sum("item_value").alias("_rev"),
        F.sum("n_items").alias("_n"))
    return agg.select("month", "orders", X.round2("_rev").alias("total_revenue"),
                      X.round2(X.money_ratio("_rev", "_n")).alias("avg_order_value")).orderBy("month")


def order_spike_days(t: Tables, window: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days with more orders than the mean plus ``threshold`` standard deviations of the ``window`` days before.

    Days without orders count as 0 between the first and the last purchase.
    The windows run over one row per day.
    """
    day = F.to_date(TS)
    counts = t.orders.where(F.col(TS).isNotNull()).groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("orders"))
    span = counts.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = (span.select(F.explode(F.sequence("first", "last")).alias("day")).join(counts, "day", "left")
            .select("day", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))
    before = Window.orderBy("day").rowsBetween(-window, -1)
    recent = days.select("day", "orders", F.count("orders").over(before).alias("n"), F.sum("orders").over(before).alias("total"),
                         F.avg("orders").over(before).alias("mean"), F.stddev_samp("orders").over(before).alias("deviation"))
    return (recent.where((F.col("n") == window) & (F.col("orders") > F.col("mean") + threshold * F.col("deviation")))
            .select("day", X.weekday_name("day").alias("weekday"), "orders", X.ratio2("total", "n").alias("usual_orders")))
