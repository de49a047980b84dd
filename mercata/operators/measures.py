"""Dashboard measures: slicer context, KPIs, month-over-month growth and views.

Sales are payments, summed per order; orders are distinct order ids;
customers are distinct persons (customer_unique_id) of the orders' customer
records. A slicer selection is a set of orders, and every measure is computed
over the selected orders, so an order counts once however many items of a
selected category it holds. Growth compares with the previous calendar month
through a join on the month, so a month without orders leaves a null prior.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions import expressions as X
from mercata.operators.model import order_payment_totals, product_categories
from mercata.operators.products import _two_sided
from mercata.tables import Tables

TS = "order_purchase_timestamp"


@dataclass(frozen=True)
class Slicers:
    """A slicer selection; an empty tuple means no filter on that dimension."""

    year_months: tuple[str, ...] = ()
    states: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()


def _months_later(s: Slicers | None) -> tuple[Slicers | None, tuple[str, ...]]:
    """Split a selection for growth measures: month filters apply after the comparison.

    A month slicer must not hide the prior month a selected month compares with.
    """
    if s is None or not s.year_months:
        return s, ()
    return Slicers(states=s.states, categories=s.categories), s.year_months


def _keep_months(df: DataFrame, months: tuple[str, ...]) -> DataFrame:
    return df.where(X.year_month("month").isin(list(months))) if months else df


def _in_month(year_month: str) -> Column:
    """Purchases of a month such as 2018-05, as a range that the scan can filter by."""
    year, month = map(int, year_month.split("-"))
    first = lambda y, m: F.lit(f"{y:04d}-{m:02d}-01 00:00:00").cast("timestamp_ntz")
    return (F.col(TS) >= first(year, month)) & (F.col(TS) < first(year + month // 12, month % 12 + 1))


def selected_orders(t: Tables, s: Slicers | None = None) -> DataFrame:
    """The orders passing every given slicer (semi joins keep order grain)."""
    s = s or Slicers()
    o = t.orders
    if s.year_months:
        o = o.where(reduce(or_, map(_in_month, s.year_months)))
    if s.states:
        c = t.customers.where(F.col("customer_state").isin(list(s.states))).select("customer_id")
        o = o.join(c, "customer_id", "left_semi")
    if s.categories:
        cats = product_categories(t).where(
            F.col("product_category_name_english").isin(list(s.categories))).select("product_id")
        with_cat = t.order_items.select("order_id", "product_id").join(cats, "product_id", "left_semi")
        o = o.join(with_cat.select("order_id"), "order_id", "left_semi")
    return o


def with_sales(o: DataFrame, t: Tables) -> DataFrame:
    """Orders with their payment total, null without payments."""
    return o if "sales" in o.columns else o.join(order_payment_totals(t), "order_id", "left")


def with_customer(o: DataFrame, t: Tables, known: bool = False) -> DataFrame:
    """Orders with the person, city and state of their customer record; with ``known`` only those that have one."""
    if "has_customer" in o.columns:
        return o.where("has_customer") if known else o
    c = t.customers.select("customer_id", "customer_unique_id", F.col("customer_city").alias("city"),
                           F.col("customer_state").alias("state"), F.lit(True).alias("has_customer"))
    return o.join(c, "customer_id", "inner" if known else "left")


def _headline(orders_only: bool = False) -> list[Column]:
    """Aggregates over an order-grain frame with ``sales`` and ``customer_unique_id``, or over orders alone."""
    delay = X.seconds_between(X.delivered_at(), X.estimated_at())
    joined = [] if orders_only else [F.sum("sales").alias("_sales"),
                                     F.count_distinct("customer_unique_id").alias("customers")]
    return joined + [
        X.orders_count().alias("orders"),
        X.orders_count(X.is_delivered()).alias("_delivered"),
        X.orders_count(X.is_delivered() & (X.delivered_at() <= X.estimated_at())).alias("_on_time"),
        F.sum(delay).alias("_delay_sum"), F.count(delay).alias("_delay_n"),
        F.sum(F.when(X.delivered_at() > X.estimated_at(), delay)).alias("_late_sum"),
        F.count(F.when(X.delivered_at() > X.estimated_at(), delay)).alias("_late_n"),
    ]


def _headline_cols() -> dict[str, Column]:
    """The rounded measures computed from :func:`_headline`, by output name."""
    day = X.SECONDS_PER_DAY
    cols = {
        "sales": X.round2("_sales"),
        "orders": F.col("orders").cast("bigint"),
        "customers": F.col("customers").cast("bigint"),
        "delivered_pct": X.pct("_delivered", "orders"),
        "on_time_pct": X.pct("_on_time", "_delivered"),
        "avg_delivery_delay": X.round2(X.exact_ratio("_delay_sum", F.col("_delay_n") * day)),
        "avg_late_delay": X.round2(X.exact_ratio("_late_sum", F.col("_late_n") * day)),
    }
    return {name: c.alias(name) for name, c in cols.items()}


def order_facts(t: Tables, s: Slicers | None = None) -> DataFrame:
    """Selected orders with their payment total and customer, one row per order.

    Stored and put in place of the orders table (``Tables.replaced``), the facts
    spare every measure these joins.
    """
    return with_customer(with_sales(selected_orders(t, s), t), t)


def sliced_kpis(t: Tables, s: Slicers | None = None) -> DataFrame:
    """The headline measures under a slicer selection, as one row."""
    return order_facts(t, s).agg(*_headline()).select(*_headline_cols().values())


SLICER_DIMENSIONS = ("year_month", "customer_state", "product_category", "order_status")


def kpis_by(t: Tables, by: list[str], s: Slicers | None = None) -> DataFrame:
    """The headline measures per value of the slicer dimensions ``by``.

    Dimensions: year_month, customer_state, order_status and product_category.
    An order counts once in every category it contains, so category rows
    overlap like the category slicer does.
    """
    unknown = [b for b in by if b not in SLICER_DIMENSIONS]
    if unknown:
        raise ValueError(f"unknown dimensions {unknown}; use {SLICER_DIMENSIONS}")
    person_cols = ["customer_id", "customer_unique_id"] + (["customer_state"] if "customer_state" in by else [])
    df = (selected_orders(t, s).join(order_payment_totals(t), "order_id", "left")
          .join(t.customers.select(*person_cols), "customer_id", "left")
          .withColumn("year_month", X.year_month(TS)))
    if "product_category" in by:
        cats = product_categories(t).select("product_id", F.col("product_category_name_english").alias("product_category"))
        bridge = (t.order_items.select("order_id", "product_id").join(cats, "product_id")
                  .select("order_id", "product_category").distinct())
        df = df.join(bridge, "order_id", "left")
    # The bridge is distinct per (order, category), so every group still has
    # one row per order and the order counts stay exact.
    return df.groupBy(*by).agg(*_headline()).select(*by, *_headline_cols().values())


def kpis_by_state_month(t: Tables, s: Slicers | None = None) -> DataFrame:
    """The headline measures per customer state and purchase month: the slicer matrix of the dashboard."""
    return kpis_by(t, ["customer_state", "year_month"], s)


def kpis_by_category(t: Tables, s: Slicers | None = None) -> DataFrame:
    """The headline measures per English product category.

    An order counts in every category it holds; orders with no categorised
    item fall in the null category.
    """
    return kpis_by(t, ["product_category"], s)


def kpi_trend(t: Tables, grain: str = "month", s: Slicers | None = None) -> DataFrame:
    """Sales, orders and customers per period, gaps filled with zeros.

    Distinct counts are taken per period at the requested grain, never summed
    from a finer grain.
    """
    df = order_facts(t, s).withColumn("period", X.period_start(TS, grain))
    agg = df.groupBy("period").agg(F.sum("sales").alias("_sales"),
                                   X.orders_count().alias("orders"),
                                   F.count_distinct("customer_unique_id").alias("customers"))
    step = {"day": "INTERVAL 1 DAY", "month": "INTERVAL 1 MONTH",
            "quarter": "INTERVAL 3 MONTH", "year": "INTERVAL 1 YEAR"}[grain]
    periods = (agg.where(F.col("period").isNotNull())
               .agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
               .where(F.col("lo").isNotNull())
               .select(F.explode(F.sequence("lo", "hi", F.expr(step))).alias("period")))
    return (periods.join(agg, "period", "left")
            .select("period", X.round2(F.coalesce(F.col("_sales"), F.lit(0))).alias("sales"),
                    F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"))
            .orderBy("period"))


def _with_prior(monthly: DataFrame, value: str, prior: str, keys: list[str] | None = None) -> DataFrame:
    """Attach the previous calendar month's ``value`` of the same keys."""
    keys = keys or []
    prev = monthly.select(*keys, F.add_months("month", 1).alias("month"), F.col(value).alias(prior))
    return monthly.join(prev, [*keys, "month"], "left")


def _paid() -> Column:
    """Payment sales of a group of orders; orders without payments count as 0."""
    return F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(22,2)")


def _monthly_sales(t: Tables, s: Slicers | None = None) -> DataFrame:
    return (with_sales(selected_orders(t, s), t)
            .groupBy(X.month_start(TS).alias("month")).agg(_paid().alias("sales")).where(F.col("month").isNotNull()))


def sales_mom(t: Tables, s: Slicers | None = None) -> DataFrame:
    """Monthly payment sales with change against the prior calendar month."""
    s, months = _months_later(s)
    df = _keep_months(_with_prior(_monthly_sales(t, s), "sales", "prior_sales"), months)
    exact = X.money_ratio(F.col("sales") - F.col("prior_sales"), "prior_sales", 100)
    return df.select(
        "month", X.round2("sales").alias("sales"), X.round2("prior_sales").alias("prior_sales"),
        X.round2(F.col("sales") - F.col("prior_sales")).alias("variance"),
        X.round2(exact).alias("mom_pct"), X.signed_pct_text(exact).alias("mom_text")).orderBy("month")


def orders_mom(t: Tables, s: Slicers | None = None) -> DataFrame:
    """Monthly distinct orders with change against the prior calendar month."""
    s, months = _months_later(s)
    monthly = (selected_orders(t, s).groupBy(X.month_start(TS).alias("month"))
               .agg(X.orders_count().alias("orders")).where(F.col("month").isNotNull()))
    df = _keep_months(_with_prior(monthly, "orders", "prior_orders"), months)
    variance = F.col("orders") - F.col("prior_orders")
    exact = X.exact_ratio(variance, "prior_orders", 100)
    return df.select("month", "orders", "prior_orders", variance.alias("variance"),
                     X.round2(exact).alias("mom_pct"), X.signed_pct_text(exact).alias("mom_text")
                     ).orderBy("month")


def customers_mom(t: Tables, s: Slicers | None = None) -> DataFrame:
    """Monthly distinct buyers with change against the prior calendar month."""
    s, months = _months_later(s)
    monthly = (with_customer(selected_orders(t, s), t, known=True)
               .groupBy(X.month_start(TS).alias("month"))
               .agg(F.count_distinct("customer_unique_id").alias("customers"))
               .where(F.col("month").isNotNull() & (F.col("customers") > 0)))
    df = _keep_months(_with_prior(monthly, "customers", "prior_customers"), months)
    exact = X.exact_ratio(F.col("customers") - F.col("prior_customers"), "prior_customers", 100)
    return df.select("month", "customers", "prior_customers", X.round2(exact).alias("mom_pct"),
                     X.signed_pct_text(exact).alias("mom_text")).orderBy("month")


def delivery_kpis_by_month(t: Tables, s: Slicers | None = None) -> DataFrame:
    """Monthly delivered rate, on-time rate and mean delays in days."""
    df = selected_orders(t, s).withColumn("month", X.month_start(TS))
    agg = df.groupBy("month").agg(*_headline(orders_only=True)).where(F.col("month").isNotNull())
    cols = _headline_cols()
    return agg.select("month", *[cols[n] for n in ("orders", "delivered_pct", "on_time_pct",
                                                   "avg_delivery_delay", "avg_late_delay")]).orderBy("month")


def top_bottom_categories(t: Tables, n: int = 5, s: Slicers | None = None, only: tuple[str, ...] = ()) -> DataFrame:
    """Best and worst ``n`` English categories, or of those in ``only``, by the payment sales of orders containing them."""
    english = F.col("product_category_name_english")
    cats = product_categories(t).where(english.isin(list(only)) if only else english.isNotNull()).select(
        "product_id", english.alias("product_category"))
    bridge = t.order_items.select("order_id", "product_id").join(cats, "product_id").select(
        "order_id", "product_category").distinct()
    sales = with_sales(selected_orders(t, s), t).select("order_id", "sales")
    agg = bridge.join(sales, "order_id").groupBy("product_category").agg(_paid().alias("_s"))
    df = agg.select("product_category", X.round2("_s").alias("sales"))
    return _two_sided(df, "sales", n, [F.asc("product_category")])


def top_bottom_cities(t: Tables, n: int = 5, s: Slicers | None = None) -> DataFrame:
    """Best and worst ``n`` customer cities by payment sales."""
    o = with_customer(with_sales(selected_orders(t, s), t), t, known=True)
    agg = o.groupBy("city", "state").agg(_paid().alias("_s"))
    df = agg.select("city", "state", X.round2("_s").alias("sales"))
    return _two_sided(df, "sales", n, [F.asc("city"), F.asc("state")])


def city_sales_growth(t: Tables, s: Slicers | None = None) -> DataFrame:
    """Monthly payment sales per customer city with growth against its prior month."""
    s, months = _months_later(s)
    o = with_customer(with_sales(selected_orders(t, s), t), t, known=True).withColumn("month", X.month_start(TS))
    monthly = o.groupBy("city", "state", "month").agg(_paid().alias("sales"))
    df = _keep_months(_with_prior(monthly, "sales", "prior_sales", ["city", "state"]), months)
    variance = F.col("sales") - F.col("prior_sales")
    return df.select("city", "state", "month", X.round2("sales").alias("sales"),
                     X.round2("prior_sales").alias("prior_sales"), X.round2(variance).alias("variance"),
                     X.round2(X.money_ratio(variance, "prior_sales", 100)).alias("mom_pct"))


def payment_mix_trend(t: Tables, s: Slicers | None = None) -> DataFrame:
    """Share of payment value per type, per purchase month and over the whole period.

    Orders without a purchase time count in the whole period only.

    The month totals come from a window over the per-month aggregate, whose
    partitions hold one row per payment type.
    """
    o = selected_orders(t, s).select("order_id", X.month_start(TS).alias("month"))
    p = t.payments.select("order_id", "payment_type", "payment_value").join(o, "order_id")
    monthly = p.groupBy("month", "payment_type").agg(F.sum("payment_value").alias("_v"))
    # Each monthly sum counts in its month and again in the whole period, which has no month.
    in_month = F.struct(F.lit(False).alias("whole"), F.col("month"))
    in_all = F.struct(F.lit(True).alias("whole"), F.lit(None).cast("date").alias("month"))
    places = F.when(F.col("month").isNull(), F.array(in_all)).otherwise(F.array(in_month, in_all))
    both = (monthly.select(F.explode(places).alias("at"), "payment_type", "_v")
            .select("at.*", "payment_type", "_v").groupBy("whole", "month", "payment_type")
            .agg(F.sum("_v").cast("decimal(22,2)").alias("_v")))
    total = F.sum("_v").over(Window.partitionBy("month"))
    return both.select("month", "payment_type", X.round2("_v").alias("value"),
                       X.round2(X.money_ratio("_v", total, 100)).alias("share_pct"))


def order_status_funnel(t: Tables, s: Slicers | None = None) -> DataFrame:
    """Orders and share per status at order grain."""
    o = selected_orders(t, s)
    total = o.agg(X.orders_count().alias("_all"))
    agg = o.groupBy("order_status").agg(X.orders_count().alias("orders"))
    return (agg.transform(X.with_one_row, total).select("order_status", "orders", X.pct("orders", "_all").alias("share_pct"))
            .orderBy(F.col("orders").desc(), F.asc_nulls_last("order_status")))


def undelivered_orders(t: Tables, s: Slicers | None = None) -> DataFrame:
    """Orders not delivered, per purchase month and status."""
    o = selected_orders(t, s).where(~F.col("order_status").eqNullSafe(F.lit("delivered")))
    agg = o.groupBy(X.month_start(TS).alias("month"), "order_status").agg(
        X.orders_count().alias("orders"))
    return agg.orderBy(F.asc_nulls_last("month"), F.col("orders").desc(), F.asc_nulls_last("order_status"))


def top_late_cities(t: Tables, n: int = 10, s: Slicers | None = None) -> DataFrame:
    """The ``n`` customer cities with the most late deliveries, with their late rate."""
    o = with_customer(selected_orders(t, s).where(X.is_delivered() & X.delivered_at().isNotNull()), t, known=True)
    agg = o.groupBy("city", "state").agg(
        X.orders_count().alias("delivered_orders"),
        X.orders_count(X.delivered_at() > X.estimated_at()).alias("late_orders"))
    return (agg.select("city", "state", "delivered_orders", "late_orders",
                       X.pct("late_orders", "delivered_orders").alias("late_rate_pct"))
            .orderBy(F.col("late_orders").desc(), F.asc("city"), F.asc("state")).limit(n))


def sales_detail(t: Tables, s: Slicers | None = None) -> DataFrame:
    """Sales table view: each order with date, customer place, payment types and total."""
    pay = t.payments.groupBy("order_id").agg(
        F.array_join(F.array_sort(F.collect_set("payment_type")), ", ").alias("payment_types"),
        F.sum("payment_value").cast("decimal(22,2)").alias("payment_total"))
    o = with_customer(selected_orders(t, s), t).withColumn("purchase_date", F.to_date(TS))
    return (o.join(pay, "order_id", "left")
            .select("order_id", "purchase_date", "city", "state",
                    F.when(F.col("payment_types") != "", F.col("payment_types")).alias("payment_types"),
                    "payment_total"))


def service_detail(t: Tables, s: Slicers | None = None) -> DataFrame:
    """Service table view: each order with status, dates, delay and mean review score.

    Exact repeated review rows count once in the mean.
    """
    r = t.reviews.distinct().groupBy("order_id").agg(
        F.count_distinct("review_id").alias("review_count"),
        X.round2(X.int_mean("review_score")).alias("avg_review_score"))
    o = selected_orders(t, s)
    delay = X.days_trunc(X.seconds_between(X.delivered_at(), X.estimated_at())).cast("int")
    return (o.join(r, "order_id", "left")
            .select("order_id", "order_status", "order_purchase_timestamp",
                    "order_estimated_delivery_date", "order_delivered_customer_date",
                    delay.alias("delay_days"),
                    F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint").alias("review_count"),
                    "avg_review_score"))
