"""Forecasts learned from past orders: late deliveries, bad reviews, and daily orders and sales.

How late an order will be depends first on how many days were promised, then on
the route from the seller's to the buyer's state. Past deliveries give a late
share and a median duration per promised day, and a factor per route against
what its promises alone would give. Groups with few deliveries are drawn towards
the whole, so a rare route moves a forecast little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.functions import expressions as X
from mercata.operators.measures import TS
from mercata.operators.model import order_payment_totals
from mercata.tables import Tables

LONGEST_PROMISE = 60  # promises of more days share one group
PRIOR_ORDERS, PRIOR_ROUTE = 20, 200  # the weight of the whole, in deliveries
LATEST_DAYS = 12  # deliveries that are later share one group
LEVEL_DAYS, WEEKDAY_DAYS = 28, 182  # whole weeks, so that each weekday counts alike


def _promised_orders(t: Tables) -> DataFrame:
    """Each order with what is known at purchase: the promised days and the route of its first item."""
    promised = X.seconds_between(X.estimated_at(), TS) / X.SECONDS_PER_DAY
    first = (t.order_items.groupBy("order_id").agg(F.min_by("seller_id", "order_item_id").alias("seller_id"))
             .join(t.sellers.select("seller_id", "seller_state"), "seller_id").select("order_id", "seller_state"))
    known = lambda c: F.coalesce(c, F.lit("?"))
    return (t.orders.join(first, "order_id", "left")
            .join(t.customers.select("customer_id", "customer_state"), "customer_id", "left")
            .select("order_id", TS, "order_status", X.delivered_at().alias("delivered_at"),
                    (X.delivered_at() > X.estimated_at()).alias("late"), promised.alias("promised_days"),
                    F.greatest(F.lit(0), F.least(F.lit(LONGEST_PROMISE), F.floor(promised))).cast("int").alias("promise"),
                    F.concat_ws(">", known(F.col("seller_state")), known(F.col("customer_state"))).alias("route"),
                    (X.seconds_between(X.delivered_at(), TS) / X.SECONDS_PER_DAY).cast("double").alias("days")))


def _drawn(value: Column | str, n: Column | str, whole: Column | str, weight: int) -> Column:
    """The mean of ``n`` orders, drawn towards that of the whole as if ``weight`` more orders had it."""
    value, n, whole = (F.col(c) if isinstance(c, str) else c for c in (value, n, whole))
    return (value * n + whole * weight) / (n + weight)


def late_delivery_risk(t: Tables, cutoff: str = "2018-05-01 00:00:00") -> DataFrame:
    """Orders bought from ``cutoff`` on: the risk of late delivery, the expected days, and what happened.

    Only orders delivered before ``cutoff`` are learned from. ``late`` is null
    for orders without a delivery time. Without any past delivery the risk is 0
    and the expected days are those promised.
    """
    time = F.lit(cutoff).cast("timestamp_ntz")
    orders = _promised_orders(t)
    past = orders.where((F.col("order_status") == "delivered") & (F.col("delivered_at") < time) & F.col("days").isNotNull())
    late, median = F.avg(F.col("late").cast("double")), F.percentile_approx("days", 0.5, 10_000)
    # One row per promised day and per route: small tables, whatever the number of orders.
    promises = (past.groupBy("promise").agg(F.count(F.lit(1)).alias("n"), late.alias("share"), median.alias("median"))
                .transform(X.with_one_row, past.agg(late.alias("all_late"), median.alias("all_days")))
                .select("promise", _drawn("share", "n", "all_late", PRIOR_ORDERS).alias("risk"),
                        _drawn("median", "n", "all_days", PRIOR_ORDERS).alias("usual_days")))
    expected = past.join(promises, "promise")
    ratio = lambda got, usual: F.when(usual > 0, got / usual).otherwise(1.0)
    routes = (expected.groupBy("route")
              .agg(F.count(F.lit(1)).alias("n"), ratio(F.sum(F.col("late").cast("double")), F.sum("risk")).alias("more_late"),
                   F.percentile_approx(ratio(F.col("days"), F.col("usual_days")), 0.5, 10_000).alias("slower"))
              .select("route", _drawn("more_late", "n", F.lit(1.0), PRIOR_ROUTE).alias("more_late"),
                      _drawn("slower", "n", F.lit(1.0), PRIOR_ROUTE).alias("slower")))
    whole = past.agg(late.alias("all_late"), median.alias("all_days"))
    factor = lambda c: F.coalesce(c, F.lit(1.0))
    return (orders.where(F.col(TS) >= time).join(promises, "promise", "left").join(routes, "route", "left")
            .transform(X.with_one_row, whole)
            .select("order_id",
                    F.least(F.lit(1.0), F.coalesce("risk", "all_late", F.lit(0.0)) * factor("more_late")).alias("late_risk"),
                    (F.coalesce("usual_days", "all_days", F.col("promised_days").cast("double"), F.lit(0.0))
                     * factor("slower")).alias("expected_days"), "late"))


def low_review_risk(t: Tables, cutoff: str = "2018-05-01 00:00:00") -> DataFrame:
    """Orders bought from ``cutoff`` on: the risk of a bad review (score 1 or 2), and what their reviews say.

    The risk is the bad share among earlier reviewed orders that went the same
    way: in time, late by as many days, or not delivered and in the same status.
    ``bad_review`` is null without a review. Without any earlier review the risk is 0.
    """
    time = F.lit(cutoff).cast("timestamp_ntz")
    days = F.ceil(X.seconds_between(X.delivered_at(), X.estimated_at()) / X.SECONDS_PER_DAY)
    late = F.greatest(F.lit(0), F.least(F.lit(LATEST_DAYS), days)).cast("string")
    way = F.when(X.delivered_at().isNotNull(), late).otherwise(F.coalesce("order_status", F.lit("?")))
    reviews = t.reviews.groupBy("order_id").agg((F.min("review_score") <= 2).alias("bad_review"))
    orders = t.orders.select("order_id", TS, way.alias("way")).join(reviews, "order_id", "left")
    past = orders.where((F.col(TS) < time) & F.col("bad_review").isNotNull())
    bad = F.avg(F.col("bad_review").cast("double"))
    whole = past.agg(bad.alias("all_bad"))
    # One row per way an order can go: a small table, whatever the number of orders.
    ways = (past.groupBy("way").agg(F.count(F.lit(1)).alias("n"), bad.alias("share")).transform(X.with_one_row, whole)
            .select("way", _drawn("share", "n", "all_bad", PRIOR_ORDERS).alias("risk")))
    return (orders.where(F.col(TS) >= time).join(ways, "way", "left").transform(X.with_one_row, whole)
            .select("order_id", F.coalesce("risk", "all_bad", F.lit(0.0)).alias("risk"), "bad_review"))


def sales_forecast(t: Tables, cutoff: str = "2018-07-01", days: int = 56) -> DataFrame:
    """Expected orders and sales for each of the ``days`` from the date ``cutoff`` on, beside what the tables hold.

    A day is expected to have the mean daily orders of the last four weeks times
    the usual share of its weekday, the median over half a year, which a single
    day of very many orders does not move. Each order is expected to bring the
    mean sales of the last four weeks. Only earlier days count for either.
    """
    start = F.to_date(F.lit(cutoff))
    day, ahead = F.col("day"), F.date_diff("day", start)
    # From here on there is one row per day.
    daily = (t.orders.select("order_id", F.to_date(TS).alias("day"))
             .join(order_payment_totals(t), "order_id", "left").groupBy("day")
             .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(22,2)").alias("sales")))
    first = daily.where(ahead < 0).agg(F.min("day").alias("first"))
    calendar = t.orders.sparkSession.range(-WEEKDAY_DAYS, days).select(F.date_add(start, F.col("id").cast("int")).alias("day"))
    filled = (calendar.join(daily, "day", "left").transform(X.with_one_row, first)
              .select("day", "first", F.coalesce("orders", F.lit(0)).alias("orders"),
                      F.coalesce("sales", F.lit(0)).cast("decimal(22,2)").alias("sales")))
    past = filled.where((ahead < 0) & (day >= F.col("first")))
    recent = past.where(ahead >= -LEVEL_DAYS).agg(F.avg("orders").alias("level"),
                                                  F.try_divide(F.sum("sales").cast("double"), F.sum("orders")).alias("per_order"))
    weekdays = past.groupBy(F.dayofweek("day").alias("weekday")).agg(F.median("orders").alias("usual"))
    weekdays = weekdays.transform(X.with_one_row, weekdays.agg(F.avg("usual").alias("mean")))
    share = F.coalesce(F.try_divide("usual", "mean"), F.lit(1.0))
    return (filled.where(ahead >= 0).withColumn("weekday", F.dayofweek("day")).join(weekdays, "weekday", "left")
            .transform(X.with_one_row, recent).withColumn("expected_orders", F.coalesce("level", F.lit(0.0)) * share)
            .select("day", "expected_orders", (F.col("expected_orders") * F.coalesce("per_order", F.lit(0.0))).alias("expected_sales"),
                    "orders", "sales"))
