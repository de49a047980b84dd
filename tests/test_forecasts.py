"""Delivery forecasts on months that they were not learned from."""

import statistics

from pyspark.sql import functions as F

from mercata.operators.forecasts import late_delivery_risk, low_review_risk, sales_forecast
from mercata.tables import Tables
from tests.builders import order, payment, review, tables

CUTOFF = "2018-05-01 00:00:00"


def test_forecasts_beat_the_averages_of_the_past(spark, data_root):
    t = Tables.from_parquet(spark, f"{data_root}/sf0.1")
    days = (F.unix_timestamp(F.col("order_delivered_customer_date").cast("timestamp"))
            - F.unix_timestamp(F.col("order_purchase_timestamp").cast("timestamp"))) / 86400
    past = t.orders.where(f"order_status = 'delivered' and order_delivered_customer_date < timestamp_ntz'{CUTOFF}'")
    usual_days, usual_late = past.select(F.median(days), F.avg((F.col("order_delivered_customer_date")
                                                               > F.col("order_estimated_delivery_date")).cast("int"))).first()
    scored = late_delivery_risk(t).join(t.orders.select("order_id", days.alias("days")), "order_id").collect()
    assert len(scored) == t.orders.where(f"order_purchase_timestamp >= timestamp_ntz'{CUTOFF}'").count()
    assert all(0 <= r["late_risk"] <= 1 and r["expected_days"] >= 0 for r in scored)
    known = [r for r in scored if r["late"] is not None]
    error = lambda risk: statistics.fmean((risk(r) - r["late"]) ** 2 for r in known)
    away = lambda guess: statistics.fmean(abs(guess(r) - r["days"]) for r in known)
    assert abs(statistics.fmean(r["late_risk"] - r["late"] for r in known)) < 0.03
    assert error(lambda r: r["late_risk"]) < 0.9 * error(lambda r: usual_late)
    assert away(lambda r: r["expected_days"]) < 0.9 * away(lambda r: usual_days)


def test_nothing_after_the_cutoff_is_learned(spark, sf001):
    t = Tables.from_parquet(spark, sf001)
    later = F.col("order_purchase_timestamp") >= F.lit(CUTOFF).cast("timestamp_ntz")
    hidden = t.orders.withColumns({c: F.when(~later, F.col(c)) for c in ("order_delivered_customer_date", "order_status")})
    forecasts = lambda orders: sorted(map(tuple, late_delivery_risk(t.replaced("shop_orders", orders)).drop("late").collect()))
    assert forecasts(t.orders) == forecasts(hidden)


def test_without_past_deliveries_the_promise_counts(spark):
    t = tables(spark, shop_orders=[order("o1", "2018-06-01 00:00:00", "created", estimated="2018-06-11 12:00:00")])
    assert tuple(late_delivery_risk(t).first()) == ("o1", 0.0, 10.5, None)


def test_bad_reviews_are_told_better_than_by_their_share(spark, data_root):
    t = Tables.from_parquet(spark, f"{data_root}/sf0.1")
    rows = low_review_risk(t).collect()
    assert len(rows) == t.orders.where(f"order_purchase_timestamp >= timestamp_ntz'{CUTOFF}'").count()
    known = [r for r in rows if r.bad_review is not None]
    usual = (t.orders.where(f"order_purchase_timestamp < timestamp_ntz'{CUTOFF}'").join(t.reviews, "order_id")
             .groupBy("order_id").agg(F.min("review_score").alias("s")).agg(F.avg((F.col("s") <= 2).cast("int"))).first()[0])
    error = lambda risk: statistics.fmean((risk(r) - r.bad_review) ** 2 for r in known)
    assert abs(statistics.fmean(r.risk - r.bad_review for r in known)) < 0.03
    assert error(lambda r: r.risk) < 0.95 * error(lambda r: usual)


def test_an_order_is_not_judged_by_its_own_review(spark):
    rows = {"shop_orders": [order("old", "2018-04-01 00:00:00", "shipped"), order("new", "2018-06-01 00:00:00", "shipped")]}
    risk = lambda *reviews: [tuple(r)[1:] for r in low_review_risk(tables(spark, **rows, order_reviews=list(reviews))).collect()]
    assert risk(review("r", "new", 1)) == [(0.0, True)]
    assert risk(review("r", "old", 2), review("s", "new", 5)) == [(1.0, False)]
    assert risk() == [(0.0, None)]


def test_sales_forecast_beats_a_flat_one(spark, data_root):
    t = Tables.from_parquet(spark, f"{data_root}/sf0.1")
    past = t.orders.where("to_date(order_purchase_timestamp) between date'2018-06-03' and date'2018-06-30'").count() / 28
    rows = sales_forecast(t).collect()
    assert len({r.day for r in rows}) == len(rows) == 56
    error = lambda guess: statistics.fmean(abs(guess(r) - r.orders) for r in rows)
    assert error(lambda r: r.expected_orders) < 0.9 * error(lambda r: past)
    assert abs(sum(r.expected_sales for r in rows) / float(sum(r.sales for r in rows)) - 1) < 0.2


def test_sales_forecast_of_short_histories(spark):
    days = [order(f"o{d}", f"2018-06-{d} 10:00:00") for d in (29, 30)] + [order("later", "2018-07-02 23:59:59")]
    t = tables(spark, shop_orders=days, order_payments=[payment("o29", 1, 3), payment("o30", 1, 5), payment("later", 1, 7)])
    rows = {str(r.day): tuple(r)[1:] for r in sales_forecast(t, days=3).collect()}
    assert rows == {"2018-07-01": (1.0, 4.0, 0, 0), "2018-07-02": (1.0, 4.0, 1, 7), "2018-07-03": (1.0, 4.0, 0, 0)}
    assert [tuple(r)[1:] for r in sales_forecast(tables(spark), days=1).collect()] == [(0.0, 0.0, 0, 0)]
