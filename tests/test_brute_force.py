"""Queries without a DuckDB SQL version against brute-force pandas versions and exact round trips."""

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from mercata.operators import measures, products, profile, quality
from mercata.operators.measures import Slicers
from mercata.plans import pipelines
from mercata.sources import files
from mercata.tables import Tables


def half_up(x) -> float | None:
    if x is None or (isinstance(x, float) and pd.isna(x)):
        return None
    return float(Decimal(str(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@pytest.fixture(scope="module")
def pdt(sf001):
    names = ["shop_orders", "customers", "order_items", "order_payments", "products", "category_translation"]
    return {n: pd.read_parquet(f"{sf001}/{n}.parquet") for n in names}


def brute_kpis(pdt, months=(), states=(), categories=()):
    o = pdt["shop_orders"].copy()
    c = pdt["customers"]
    if months:
        o = o[o.order_purchase_timestamp.dt.strftime("%Y-%m").isin(months)]
    if states:
        o = o[o.customer_id.isin(c[c.customer_state.isin(states)].customer_id)]
    if categories:
        cats = pdt["products"].merge(pdt["category_translation"], on="product_category_name")
        pids = cats[cats.product_category_name_english.isin(categories)].product_id
        oids = pdt["order_items"][pdt["order_items"].product_id.isin(pids)].order_id
        o = o[o.order_id.isin(oids)]
    pay = pdt["order_payments"]
    sales = sum((v for v in pay[pay.order_id.isin(o.order_id)].payment_value), Decimal(0))
    persons = c[c.customer_id.isin(o.customer_id)].customer_unique_id.nunique()
    delivered = o[o.order_status == "delivered"]
    on_time = delivered[delivered.order_delivered_customer_date <= delivered.order_estimated_delivery_date]
    both = o.dropna(subset=["order_delivered_customer_date", "order_estimated_delivery_date"])
    secs = (both.order_delivered_customer_date - both.order_estimated_delivery_date).dt.total_seconds()
    late = secs[secs > 0]

    def ratio(a, b, scale=100):
        return None if b == 0 else half_up(Decimal(a) * scale / Decimal(b))
    return {"sales": half_up(sales) if len(pay[pay.order_id.isin(o.order_id)]) else None,
            "orders": len(o), "customers": persons,
            "delivered_pct": ratio(len(delivered), len(o)), "on_time_pct": ratio(len(on_time), len(delivered)),
            "avg_delivery_delay": ratio(int(secs.sum()), len(secs) * 86400, 1),
            "avg_late_delay": ratio(int(late.sum()), len(late) * 86400, 1)}


@pytest.mark.parametrize("sel", [
    {}, {"months": ("2018-05",)}, {"states": ("SP", "RJ")},
    {"categories": ("phone_accessories", "gourmet_kitchen_tools")},
    {"months": ("2017-11", "2017-12"), "states": ("SP",), "categories": ("gourmet_kitchen_tools",)},
])
def test_sliced_kpis_match_brute_force(spark, sf001, pdt, sel):
    t = Tables.from_parquet(spark, sf001)
    s = Slicers(year_months=sel.get("months", ()), states=sel.get("states", ()),
                categories=sel.get("categories", ()))
    got = measures.sliced_kpis(t, s).collect()[0].asDict()
    assert got == brute_kpis(pdt, **sel)


def test_quality_report_agrees_with_single_checks(spark, sf001):
    t = Tables.from_parquet(spark, sf001)
    report = {(r["table_name"], r["check_name"], r["column_name"]): r["value"]
              for r in pipelines.quality_report(spark, sf001).collect()}
    for r in quality.null_counts_all(t).collect():
        assert report[(r["table_name"], "null_count", r["column_name"])] == r["null_count"]
    for r in quality.duplicate_rows(t).collect():
        assert report[(r["table_name"], "duplicate_rows", None)] == r["duplicate_rows"]
    orphans = {r["check_name"]: r["orphan_keys"] for r in quality.orphan_keys(t).collect()}
    got = {k[1]: v for k, v in report.items() if k[1] in orphans}
    assert got == orphans


def test_dashboard_views_equal_the_single_measures(spark, sf001):
    t = Tables.from_parquet(spark, sf001)
    counts = {r["view_name"]: r["row_count"] for r in pipelines.dashboard_refresh(spark, sf001).collect()}
    assert counts["sales_mom"] == measures.sales_mom(t).count()
    assert counts["trend_day"] == measures.kpi_trend(t, "day").count()
    assert counts["service_detail"] == t.orders.count()


def test_kpis_by_state_add_up_to_the_whole(spark, sf001):
    t = Tables.from_parquet(spark, sf001)
    by_state = measures.kpis_by(t, ["customer_state"]).collect()
    assert sum(r["orders"] for r in by_state) == measures.sliced_kpis(t).collect()[0]["orders"]


def test_fanout_safe_performance_counts_each_item_once(spark, sf001):
    t = Tables.from_parquet(spark, sf001)
    safe = {r["product_category"]: r for r in products.category_performance(t, fanout_safe=True).collect()}
    units = {r["product_category"]: r["units_sold"] for r in products.category_item_totals(t).collect()}
    assert {k: v["units_sold"] for k, v in safe.items()} == units


def test_csv_round_trip_keeps_every_row_and_byte(spark, sf001, tmp_path):
    t = Tables.from_parquet(spark, sf001)
    for name in ("order_reviews", "order_items", "shop_orders"):
        path = str(tmp_path / f"{name}.csv")
        files.write_csv(t.table(name), path)
        # Quoted fields keep empty strings apart from nulls, so no null token is needed.
        back = files.read_csv_table(spark, path, name, null_tokens=())
        original = t.table(name)
        assert back.count() == original.count()
        assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_preview_sorts_on_every_column(spark, sf001):
    t = Tables.from_parquet(spark, sf001)
    first = profile.preview(t.customers, 5, ["customer_state"]).collect()
    expected = t.customers.toPandas().sort_values(list(t.customers.columns)).sort_values(
        "customer_state", kind="stable").head(5)
    assert [r["customer_id"] for r in first] == list(expected.customer_id)
