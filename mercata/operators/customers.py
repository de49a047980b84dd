"""Buyers over time: where they lived when they ordered, and how recently, often and for how much they bought."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions import expressions as X
from mercata.functions.stats import exact_quantiles
from mercata.operators.measures import TS
from mercata.operators.model import order_payment_totals
from mercata.operators.places import plain_city
from mercata.session import checkpointed
from mercata.tables import Tables


def _stays(rows: DataFrame, *part: str) -> DataFrame:
    """Neighbouring rows of a partition in the same place merged into one."""
    order = Window.partitionBy(*part).orderBy("valid_from", "first_order")
    place = F.struct("city", "state")
    moved = F.coalesce((~place.eqNullSafe(F.lag(place).over(order))).cast("int"), F.lit(1))
    return (rows.withColumn("moved", moved).withColumn("stay", F.sum("moved").over(order))
            .groupBy(*part, "stay")
            .agg(F.min(F.struct("valid_from", "first_order")).alias("start"), F.first("city").alias("city"),
                 F.first("state").alias("state"), F.sum("orders").alias("orders"))
            .select(*part, "stay", "city", "state", "start.*", "orders"))


def customer_history(t: Tables) -> DataFrame:
    """The stays of each person: consecutive orders from one place, dated for as-of joins.

    Orders are merged within each month first, so that a person with very many
    orders reaches the last step as few rows.
    """
    places = t.customers.select("customer_id", "customer_unique_id", plain_city(F.col("customer_city")).alias("city"),
                                F.col("customer_state").alias("state"))
    orders = (t.orders.join(places, "customer_id")
              .select("customer_unique_id", X.month_start(TS).alias("month"), "city", "state",
                      F.col(TS).alias("valid_from"), F.col("order_id").alias("first_order"), F.lit(1).alias("orders")))
    stays = _stays(_stays(orders, "customer_unique_id", "month").drop("stay"), "customer_unique_id")
    following = Window.partitionBy("customer_unique_id").orderBy("stay")
    return stays.select("customer_unique_id", F.col("stay").cast("int"), "city", "state", "valid_from",
                        F.lead("valid_from").over(following).alias("valid_to"), "orders")


def _score(value: Column, cuts: list[float]) -> Column:
    """One more than the number of ``cuts`` below ``value``."""
    return sum((F.when(value > F.lit(c), 1).otherwise(0) for c in cuts), F.lit(1)).cast("int")


def customer_segments(t: Tables, scores: int = 5) -> DataFrame:
    """Each buyer's recency, number of orders and spending, scored from 1 (worst) to ``scores`` by rank.

    A score grows with the share of buyers who do worse, and equal values score
    alike. A score begins above the value at a fixed rank, so a few exact
    quantiles replace a ranking of all buyers.
    """
    people = t.customers.select("customer_id", "customer_unique_id")
    latest = t.orders.agg(F.max(F.to_date(TS)).alias("latest"))
    days = F.date_diff("latest", F.to_date("last"))
    buyers = checkpointed(
        t.orders.select("customer_id", "order_id", TS).join(people, "customer_id")
        .join(order_payment_totals(t), "order_id", "left").groupBy("customer_unique_id")
        .agg(F.max(TS).alias("last"), X.orders_count().alias("orders"),
             F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(22,2)").alias("spent"))
        .transform(X.with_one_row, latest)
        .select("customer_unique_id", days.alias("recency_days"), "orders", "spent"))
    n = buyers.count()
    # Score s + 1 needs s * n / scores worse buyers, so it starts above the value at that rank.
    ranks = [-(-s * n // scores) - 1 for s in range(1, scores)]
    values = buyers.select((-F.col("recency_days")).alias("recent"), "orders", "spent")
    cuts = exact_quantiles(values, values.columns, [Fraction(max(r, 0), max(n - 1, 1)) for r in ranks]) if n else {}
    score = lambda c, name: _score(c.cast("double"), cuts.get(name, []))
    return buyers.select("*", score(-F.col("recency_days"), "recent").alias("recency_score"),
                         score(F.col("orders"), "orders").alias("frequency_score"),
                         score(F.col("spent"), "spent").alias("money_score"))
