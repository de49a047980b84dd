"""Hand-computed cases for the semantic traps of the reports."""

from mercata.operators import business, measures, model, products, profile, quality, reviews, timeseries
from mercata.operators.measures import Slicers
from tests.builders import customer, item, order, payment, product, review, tables, translation


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_status_report_keeps_item_fan_out_but_funnel_counts_orders(spark):
    t = tables(spark, shop_orders=[order("o1")], order_items=[item("o1", 1), item("o1", 2), item("o1", 3)])
    dist = rows(business.order_status_distribution(t))
    assert dist == [{"order_status": "delivered", "order_count": 3, "pct_of_total": 300.0, "total_value": 30.0}]
    funnel = rows(measures.order_status_funnel(t))
    assert funnel == [{"order_status": "delivered", "orders": 1, "share_pct": 100.0}]


def test_review_fan_out_in_category_reports(spark):
    t = tables(spark, shop_orders=[order("o1"), order("o2")],
               order_items=[item("o1", 1, price=10), item("o2", 1, price=10)],
               products=[product("p1", "cat_a")], category_translation=[translation("cat_a", "A")],
               order_reviews=[review("r1", "o1", 5), review("r2", "o1", 1)])
    perf = rows(products.category_performance(t))[0]
    assert perf["units_sold"] == 3 and perf["product_revenue"] == 30.0 and perf["avg_review_score"] == 2.0
    assert perf["orders_containing_category"] == 2 and perf["total_reviews"] == 2
    scores = rows(reviews.category_review_scores(t))[0]
    assert scores["avg_review_score"] == 3.0 and scores["review_count"] == 2


def test_four_meanings_of_revenue(spark):
    t = tables(spark, shop_orders=[order("o1")],
               order_items=[item("o1", 1, price=10, freight=2), item("o1", 2, price=10, freight=2)])
    assert rows(timeseries.monthly_sales(t))[0]["total_revenue"] == 24.0
    weighted = sorted(float(r["total_order_value"]) for r in rows(model.sequence_weighted_value(t)))
    assert weighted == [12.0, 14.0]
    summary = {r["metric"]: r["value"] for r in rows(business.business_summary(t))}
    assert summary["average_order_value"] == 24.0 and summary["total_revenue"] == 24.0
    assert rows(timeseries.month_seasonality(t))[0]["avg_order_value"] == 12.0


def test_sunday_is_named_and_sorted_first(spark):
    t = tables(spark, shop_orders=[order("o1", "2018-01-09 10:00:00"), order("o2", "2018-01-07 10:00:00")])
    days = [r["day_of_week"] for r in rows(timeseries.orders_by_weekday(t))]
    assert days == ["Sunday", "Tuesday"]
    assert rows(model.calendar_parts(t).where("order_id = 'o2'"))[0]["purchase_day_name"] == "Sunday"


def test_orphans_with_and_without_null_awareness(spark):
    left = spark.createDataFrame([("1",), ("2",)], "k string")
    right = spark.createDataFrame([("1",), (None,)], "k string")
    assert quality.orphan_count(left, right, "k").collect()[0][0] == 1
    assert quality.orphan_count(left, right, "k", null_aware=True).collect()[0][0] == 0


def test_untranslated_category_is_a_null_group_in_sql_reports_only(spark):
    t = tables(spark, shop_orders=[order("o1")],
               order_items=[item("o1", 1, product_id="p1"), item("o1", 2, product_id="p2")],
               products=[product("p1", "cat_a"), product("p2", "cat_untranslated")],
               category_translation=[translation("cat_a", "A")])
    units = {r["product_category"]: r["units_sold"] for r in rows(products.top_categories_by_units(t))}
    assert units == {"A": 1, None: 1}
    counts = rows(profile.value_counts(t).where("column_name = 'product_category_name_english'"))
    assert [r["value"] for r in counts] == ["A"]


def test_ties_break_by_name_at_any_partition_count(spark):
    cats = [f"cat_{i:02d}" for i in range(11)]
    t = tables(spark, shop_orders=[order("o1")],
               order_items=[item("o1", i + 1, product_id=f"p{i}") for i in range(11)],
               products=[product(f"p{i}", c) for i, c in enumerate(cats)],
               category_translation=[translation(c, c.upper()) for c in cats])
    expected = [c.upper() for c in cats[:10]]
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        got = [r["product_category"] for r in rows(products.top_categories_by_units(t))]
        assert got == expected
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_mean_rounds_half_away_from_zero(spark):
    t = tables(spark, order_payments=[payment("o1", 1, "1.00"), payment("o2", 1, "1.01")])
    assert rows(business.payment_type_distribution(t))[0]["avg_value"] == 1.01


def test_composite_key_counts_pairs_holding_a_null(spark):
    t = tables(spark, order_items=[item("1", None), item("1", 2), item("1", 2)])
    got = {r["key_columns"]: r for r in rows(quality.key_uniqueness(t))}
    assert got["order_id,order_item_id"]["distinct_keys"] == 2


def test_left_join_checks_report_rows_and_distinct_keys(spark):
    t = tables(spark, shop_orders=[order("o1")], order_items=[item("o1", 1), item("o1", 2)])
    got = {r["check_name"]: r for r in rows(quality.join_cardinality(t))}["orders_items"]
    assert (got["distinct_before"], got["distinct_after"], got["rows_before"], got["rows_after"]) == (1, 1, 1, 2)


def test_orders_overview_has_five_rows(spark):
    t = tables(spark, shop_orders=[order("o1"), order("o2", status="canceled")])
    got = {r["metric"]: r["value"] for r in rows(profile.orders_overview(t))}
    assert got == {"total_orders": "2", "delivered_orders": "1", "canceled_orders": "1",
                   "first_purchase_date": "2018-01-10", "last_purchase_date": "2018-01-10"}


def test_category_slicer_counts_an_order_once_per_category(spark):
    t = tables(spark, shop_orders=[order("o1")], order_payments=[payment("o1", 1, 100)],
               order_items=[item("o1", 1, product_id="pa"), item("o1", 2, product_id="pa"),
                            item("o1", 3, product_id="pb")],
               products=[product("pa", "a"), product("pb", "b")],
               category_translation=[translation("a", "A"), translation("b", "B")],
               customers=[customer("co1", "u1")])
    sales = {(r["side"], r["product_category"]): r["sales"] for r in rows(measures.top_bottom_categories(t))}
    assert sales[("top", "A")] == 100.0 and sales[("top", "B")] == 100.0
    assert rows(measures.sliced_kpis(t))[0]["sales"] == 100.0
    assert rows(measures.sliced_kpis(t, Slicers(categories=("A",))))[0]["sales"] == 100.0


def test_growth_compares_with_the_calendar_month_before_a_month_slicer(spark):
    orders = [order("o1", "2018-01-10 10:00:00"), order("o3", "2018-03-10 10:00:00"),
              order("o4", "2018-04-10 10:00:00")]
    pays = [payment("o1", 1, 10), payment("o3", 1, 20), payment("o4", 1, 30)]
    t = tables(spark, shop_orders=orders, order_payments=pays)
    full = {str(r["month"]): r for r in rows(measures.sales_mom(t))}
    assert full["2018-03-01"]["prior_sales"] is None and full["2018-03-01"]["mom_pct"] is None
    assert full["2018-04-01"]["mom_pct"] == 50.0 and full["2018-04-01"]["mom_text"] == "+50.0%"
    sliced = rows(measures.sales_mom(t, Slicers(year_months=("2018-04",))))
    assert len(sliced) == 1 and sliced[0]["prior_sales"] == 20.0


def test_lateness_bands_close_on_their_upper_edge(spark):
    t = tables(spark, shop_orders=[
        order("a", delivered="2018-01-20 00:00:00"),
        order("b", delivered="2018-01-23 00:00:00"),
        order("c", delivered="2018-01-23 00:00:01"),
        order("d", delivered="2018-02-20 00:00:00"),
        order("e", status="shipped", delivered="2018-01-25 00:00:00"),
        order("f", delivered=None),
    ], order_reviews=[review("r1", "b", 1), review("r2", "b", 4), review("r3", "c", 2), review("r4", "e", 1)])
    rows = [(r["band_order"], r["delivered_orders"], r["reviewed_orders"], r["avg_review_score"], r["low_score_pct"])
            for r in reviews.review_score_by_delay(t).collect()]
    assert rows == [(0, 1, 0, None, None), (1, 1, 1, 2.5, 50.0), (2, 1, 1, 2.0, 100.0), (4, 1, 0, None, None)]


def test_payments_of_undated_orders_count_in_the_whole_period_only(spark):
    undated = order("o2") | {"order_purchase_timestamp": None}
    t = tables(spark, shop_orders=[order("o1"), undated],
               order_payments=[payment("o1", 1, 3), payment("o1", 2, 1, "voucher"), payment("o2", 1, 4, "boleto")])
    mix = {(str(r["month"]), r["payment_type"]): (r["value"], r["share_pct"]) for r in rows(measures.payment_mix_trend(t))}
    assert mix == {("2018-01-01", "credit_card"): (3.0, 75.0), ("2018-01-01", "voucher"): (1.0, 25.0),
                   ("None", "credit_card"): (3.0, 37.5), ("None", "voucher"): (1.0, 12.5), ("None", "boleto"): (4.0, 50.0)}
