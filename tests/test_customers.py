"""The customer dimension and the segments on small made-up tables."""

from mercata.operators.customers import customer_history, customer_segments
from tests.builders import customer, order, payment, tables, ts


def test_a_return_is_a_new_stay_and_spellings_are_one_place(spark):
    places = [("São  Paulo", "SP"), (" SAO PAULO", "SP"), ("campinas", "SP"), ("sao paulo", "SP"), ("sao paulo", "RJ")]
    t = tables(spark, customers=[customer(f"c{i}", "p", *place) for i, place in enumerate(places)] + [customer("c9", "q")],
               shop_orders=[order(f"o{i}", f"2018-0{1 + i // 2}-0{1 + i} 10:00:00", customer_id=f"c{i}") for i in range(5)]
               + [order("o8", customer_id="unknown")])
    rows = sorted(map(tuple, customer_history(t).collect()))
    start = [ts(f"2018-0{1 + i // 2}-0{1 + i} 10:00:00") for i in range(5)]
    assert rows == [("p", 1, "sao paulo", "SP", start[0], start[2], 2), ("p", 2, "campinas", "SP", start[2], start[3], 1),
                    ("p", 3, "sao paulo", "SP", start[3], start[4], 1), ("p", 4, "sao paulo", "RJ", start[4], None, 1)]


def test_equal_buyers_score_alike(spark):
    spent = [0, 5, 5, 5, 9, 9, 20]
    t = tables(spark, customers=[customer(f"c{i}", f"p{i}") for i in range(7)],
               shop_orders=[order(f"o{i}", customer_id=f"c{i}") for i in range(7)],
               order_payments=[payment(f"o{i}", 1, v) for i, v in enumerate(spent) if v])
    rows = {r.customer_unique_id: r for r in customer_segments(t).collect()}
    assert [rows[f"p{i}"].money_score for i in range(7)] == [1 + 5 * sum(w < v for w in spent) // 7 for v in spent]
    assert {(r.recency_days, r.orders, r.recency_score, r.frequency_score) for r in rows.values()} == {(0, 1, 1, 1)}


def test_one_buyer_and_none(spark):
    one = tables(spark, customers=[customer("c", "p")], shop_orders=[order("o", customer_id="c")])
    assert [r.money_score for r in customer_segments(one).collect()] == [1]
    assert customer_segments(tables(spark)).count() == customer_history(tables(spark)).count() == 0
