"""Reports stay exact when one key holds a third of all rows.

The tables are made up for the test: one product, seller and category carry
a third of the items, one person a third of the customer records, one order
a third of the payment rows, one review id a third of the reviews and one
geolocation row a third of the geolocations. Broadcast joins are turned off
and adaptive skew-join splitting is forced on, so the hot keys go through
shuffled joins whose skewed partitions are split.
"""

from decimal import Decimal

import pandas as pd
import pytest

from mercata.operators import business, insights, measures, quality
from mercata.operators.measures import Slicers
from tests import builders as b
from tests.test_brute_force import brute_kpis, half_up

N_ORDERS = 3000
SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def _rows():
    orders, customers, items, payments, reviews = [], [], [], [], []
    for i in range(N_ORDERS):
        oid = f"o{i}"
        day = 1 + i % 28
        month = 1 + i % 12
        delivered = f"2018-{month:02d}-{day:02d} 12:00:00" if i % 5 else None
        orders.append(b.order(oid, purchase=f"2017-{month:02d}-{day:02d} 09:30:00",
                              status="delivered" if i % 7 else "shipped", customer_id=f"c{i}",
                              delivered=delivered, estimated=f"2018-{month:02d}-15 00:00:00"))
        person = "hot_person" if i % 3 == 0 else f"u{i}"
        customers.append(b.customer(f"c{i}", person, state="SP" if i % 2 else "RJ"))
        for n in (1, 2, 3):
            hot = n == 1
            items.append(b.item(oid, n, product_id="p_hot" if hot else f"p{i % 200}",
                                seller_id="s_hot" if hot else f"s{i % 50}",
                                price=10 + i % 17 + n, freight=i % 5))
        payments.append(b.payment(oid, 1, 20 + i % 31))
        reviews.append(b.review("r_hot" if i % 3 == 0 else f"r{i}", oid, 1 + i % 5))
    payments += [b.payment("o0", 2 + k, 1) for k in range(N_ORDERS // 2)]
    products = [b.product("p_hot", "cama")] + [b.product(f"p{k}", f"cat{k % 9}") for k in range(200)]
    translation = [b.translation("cama", "bed")] + [b.translation(f"cat{k}", f"c{k}") for k in range(9)]
    sellers = [{"seller_id": s, "seller_zip_code_prefix": "01000", "seller_city": "x", "seller_state": "SP"}
               for s in ["s_hot"] + [f"s{k}" for k in range(50)]]
    hot_geo = {"geolocation_zip_code_prefix": "01000", "geolocation_lat": -23.5, "geolocation_lng": -46.6,
               "geolocation_city": "sao paulo", "geolocation_state": "SP"}
    geos = [dict(hot_geo) for _ in range(2000)] + [
        {**hot_geo, "geolocation_zip_code_prefix": f"{k % 1500:05d}", "geolocation_lat": -20.0 - k % 1500}
        for k in range(4000)]
    return {"shop_orders": orders, "customers": customers, "order_items": items, "order_payments": payments,
            "order_reviews": reviews, "products": products, "category_translation": translation,
            "sellers": sellers, "geolocations": geos}


@pytest.fixture(scope="module")
def data():
    return _rows()


@pytest.fixture(scope="module")
def t(spark, data):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield b.tables(spark, **data)
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.fixture(scope="module")
def pdt(data):
    return {n: pd.DataFrame(rows) for n, rows in data.items()}


@pytest.mark.parametrize("sel", [{}, {"categories": ("bed",)}, {"states": ("SP",), "categories": ("c3",)}])
def test_kpis_with_a_hot_category_and_person(t, pdt, sel):
    s = Slicers(states=sel.get("states", ()), categories=sel.get("categories", ()))
    got = measures.sliced_kpis(t, s).collect()[0].asDict()
    assert got == brute_kpis(pdt, **sel)


def test_kpis_by_category_count_each_order_once_per_category(t, pdt):
    got = {r["product_category"]: r["orders"] for r in measures.kpis_by_category(t).collect()}
    cats = pdt["products"].merge(pdt["category_translation"], on="product_category_name")
    pairs = pdt["order_items"].merge(cats, on="product_id")[["order_id", "product_category_name_english"]]
    want = pairs.drop_duplicates().groupby("product_category_name_english").size().to_dict()
    assert got == want and got["bed"] == N_ORDERS


def test_hot_seller_totals(t, pdt):
    top = business.top_sellers_by_revenue(t, n=1).collect()[0]
    it = pdt["order_items"]
    hot = it[it.seller_id == "s_hot"]
    assert top["seller_id"] == "s_hot"
    assert (top["total_orders"], top["total_items"]) == (hot.order_id.nunique(), len(hot))
    assert top["total_sales"] == half_up(sum(hot.price, Decimal(0)))
    assert top["total_freight"] == half_up(sum(hot.freight_value, Decimal(0)))


def test_hot_person_and_hot_order_counts(t):
    person = quality.repeat_customer_ids(t, n=1).collect()[0]
    assert (person["customer_unique_id"], person["customer_ids"]) == ("hot_person", N_ORDERS // 3)
    order = quality.multi_payment_orders(t, n=1).collect()[0]
    assert (order["order_id"], order["payment_count"]) == ("o0", 1 + N_ORDERS // 2)


def test_hot_review_id_flags_every_copy(t, pdt):
    flags = quality.flag_repeated_review_ids(t)
    r = pdt["order_reviews"]
    want = r.review_id.map(r.review_id.value_counts()) > 1
    assert flags.count() == len(r)
    assert flags.where("is_repeated").count() == int(want.sum()) == N_ORDERS // 3


def test_hot_identical_row_keeps_exactly_one_copy(t, pdt):
    g = pdt["geolocations"]
    flags = quality.flag_duplicates(t.geolocations, salt_buckets=8)
    kept = flags.where("NOT is_duplicate").drop("is_duplicate")
    assert flags.count() == len(g)
    assert kept.count() == len(g.drop_duplicates())
    assert kept.exceptAll(t.geolocations.distinct()).count() == 0


def test_cohorts_with_a_hot_person(t, pdt):
    o = pdt["shop_orders"].merge(pdt["customers"], on="customer_id")
    o["month"] = o.order_purchase_timestamp.dt.to_period("M")
    act = o[["customer_unique_id", "month"]].drop_duplicates()
    act["cohort"] = act.groupby("customer_unique_id").month.transform("min")
    act["k"] = [(m - c).n for m, c in zip(act.month, act.cohort)]
    want = {(c.start_time.date(), k): n for (c, k), n in act.groupby(["cohort", "k"]).size().items()}
    got = {(r["cohort_month"], r["months_since_first"]): r["customers"]
           for r in insights.cohort_retention(t).collect()}
    assert got == want
