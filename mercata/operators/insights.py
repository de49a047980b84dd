"""Findings as queries: concentration, repeat buying and fulfilment by payment.

Per-person and per-order choices ("first order", "latest review") are made
with ``min``/``max`` over structs in a grouped aggregate rather than a
window, so partial aggregation handles a person with very many records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions import expressions as X
from mercata.operators.model import order_item_totals, parse_timestamps
from mercata.tables import Tables


def buyer_orders(t: Tables) -> DataFrame:
    """Orders with the person of their customer record; orders without one are dropped."""
    return (t.orders.select("order_id", "customer_id", "order_purchase_timestamp", "order_status")
            .join(t.customers.select("customer_id", "customer_unique_id"), "customer_id"))


def _orders_per_buyer(t: Tables) -> DataFrame:
    return buyer_orders(t).groupBy("customer_unique_id").agg(X.orders_count().alias("n"))


def repeat_purchase_rate(t: Tables) -> DataFrame:
    """Buyers, one-time and repeat buyers and their shares."""
    agg = _orders_per_buyer(t).where(F.col("n") > 0).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("n") == 1, 1)).alias("one_time_buyers"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_buyers"))
    return agg.select("buyers", "one_time_buyers", "repeat_buyers",
                      X.pct("one_time_buyers", "buyers").alias("one_time_pct"),
                      X.pct("repeat_buyers", "buyers").alias("repeat_pct"))


def cohort_retention(t: Tables) -> DataFrame:
    """Monthly buyer cohorts: per first-purchase month and months since, the cohort's persons buying that month.

    A person's orders are first reduced to distinct purchase months, so the
    window that finds each person's first month holds at most one row per
    month however many orders the person placed. ``retention_pct`` is the
    share of the cohort (its month-0 buyers) active in that month.
    """
    active = (buyer_orders(t).where(F.col("order_purchase_timestamp").isNotNull())
              .select("customer_unique_id", X.month_start("order_purchase_timestamp").alias("month"))
              .distinct())
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    agg = (active.select(first.alias("cohort_month"), "month")
           .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since_first"))
           .groupBy("cohort_month", "months_since_first").agg(F.count(F.lit(1)).alias("customers")))
    # The aggregate holds one row per cohort and month offset, so the cohort
    # size comes from a window over it rather than a second pass.
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month"))
    return (agg.withColumn("cohort_size", size)
            .select("cohort_month", "months_since_first", "customers", "cohort_size",
                    X.pct("customers", "cohort_size").alias("retention_pct"))
            .orderBy("cohort_month", "months_since_first"))


def completion_by_payment(t: Tables) -> DataFrame:
    """Delivered share of orders per payment type and per single or multiple instalments."""
    o = t.orders.select("order_id", (F.col("order_status") == "delivered").alias("_d"))
    p = t.payments.select("order_id", "payment_type",
                          F.when(F.col("payment_installments") <= 1, F.lit("single"))
                          .when(F.col("payment_installments") > 1, F.lit("multiple")).alias("_inst"))
    p = p.join(o, "order_id")
    long = p.select("order_id", "_d", F.explode(F.array(
        F.struct(F.lit("payment_type").alias("dimension"), F.col("payment_type").alias("value")),
        F.struct(F.lit("installments").alias("dimension"), F.col("_inst").alias("value")))).alias("_k"))
    agg = long.select("order_id", "_d", "_k.*").where(F.col("value").isNotNull()).groupBy("dimension", "value").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(F.col("_d"), F.col("order_id"))).alias("delivered_orders"))
    return agg.select("dimension", "value", "orders", "delivered_orders",
                      X.pct("delivered_orders", "orders").alias("delivered_pct"))


def state_concentration(t: Tables, threshold: float = 1.0) -> DataFrame:
    """Each customer state's share of item revenue, rank, cumulative share and a small-state flag.

    The window runs over one row per state.
    """
    o = t.orders.select("order_id", "customer_id").join(
        t.customers.select("customer_id", F.col("customer_state").alias("state")), "customer_id")
    rev = (order_item_totals(t).join(o, "order_id").groupBy("state")
           .agg(F.sum("item_value").alias("rev")))
    w = Window.orderBy(F.col("rev").desc(), F.asc("state"))
    df = rev.withColumns({
        "rank": F.row_number().over(w).cast("int"),
        "_cum": F.sum("rev").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_all": F.sum("rev").over(Window.partitionBy(F.lit(1))),
    })
    share = X.money_ratio("rev", "_all", 100)
    return df.select("state", X.round2("rev").alias("revenue"), X.round2(share).alias("share_pct"),
                     "rank", X.round2(X.money_ratio("_cum", "_all", 100)).alias("cumulative_share_pct"),
                     (share < F.lit(threshold)).alias("below_threshold"))


def repeat_rate_by_review(t: Tables) -> DataFrame:
    """Repeat-purchase rate of buyers banded by the score their first order received.

    A buyer's first order is the earliest purchase (ties by order_id); its
    score is the latest review of that order (creation time, then answer time
    with nulls last, then review_id).
    """
    bo = buyer_orders(t)
    per_buyer = bo.groupBy("customer_unique_id").agg(
        X.orders_count().alias("n"),
        F.min(F.struct("order_purchase_timestamp", "order_id")).getField("order_id").alias("order_id"))
    r = parse_timestamps(t.reviews.select("order_id", "review_id", "review_score",
                                          "review_creation_date", "review_answer_timestamp"),
                         ["review_creation_date", "review_answer_timestamp"])
    latest = r.groupBy("order_id").agg(F.max(F.struct(
        "review_creation_date", F.col("review_answer_timestamp").isNotNull().alias("_has"),
        "review_answer_timestamp", "review_id", "review_score")).getField("review_score").alias("score"))
    band = (F.when(F.col("score") == 5, F.lit("5")).when(F.col("score") == 4, F.lit("4"))
            .when(F.col("score").isNotNull(), F.lit("3 or below")))
    agg = (per_buyer.where(F.col("n") > 0).join(latest, "order_id")
           .select(band.alias("score_band"), "n").where(F.col("score_band").isNotNull())
           .groupBy("score_band").agg(F.count(F.lit(1)).alias("buyers"),
                                      F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_buyers")))
    return agg.select("score_band", "buyers", "repeat_buyers",
                      X.pct("repeat_buyers", "buyers").alias("repeat_rate_pct"))


def approx_monthly_buyers(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Exact orders and approximate distinct buyers per purchase month.

    ``approx_count_distinct`` keeps a fixed-size HyperLogLog++ sketch per
    group (relative standard deviation ``rsd``); it is exact for small counts.
    """
    o = t.orders.select("order_id", "customer_id", X.month_start("order_purchase_timestamp").alias("month"))
    persons = t.customers.select("customer_id", "customer_unique_id")
    return (o.join(persons, "customer_id", "left").groupBy("month")
            .agg(X.orders_count().alias("orders"),
                 F.approx_count_distinct("customer_unique_id", rsd).alias("buyers"))
            .where(F.col("month").isNotNull()).orderBy("month"))
