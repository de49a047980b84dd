"""Answers from the order summary against the measures computed from the orders."""

import pytest

from mercata.operators import cube, measures
from mercata.operators.measures import Slicers
from mercata.tables import Tables
from tests.builders import customer, item, order, payment, product, tables, translation
from tests.oracle import duck

EXACT = """
WITH cats AS (
  SELECT DISTINCT order_id, product_category_name_english AS category
  FROM order_items JOIN products USING (product_id) JOIN category_translation USING (product_category_name)),
paid AS (SELECT order_id, sum(payment_value) AS sales FROM order_payments GROUP BY order_id),
facts AS (
  SELECT o.order_id, strftime(order_purchase_timestamp, '%Y-%m') AS year_month, customer_state AS state, customer_unique_id,
    coalesce(sales, 0) AS sales, order_status = 'delivered' AS delivered,
    order_status = 'delivered' AND order_delivered_customer_date <= order_estimated_delivery_date AS on_time
  FROM shop_orders o LEFT JOIN customers USING (customer_id) LEFT JOIN paid USING (order_id)),
every AS (SELECT *, NULL AS category FROM facts UNION ALL SELECT facts.*, category FROM facts JOIN cats USING (order_id))
SELECT year_month, state, category, sum(sales), count(*), count(*) FILTER (delivered), count(*) FILTER (on_time),
  count(DISTINCT customer_unique_id)
FROM every GROUP BY GROUPING SETS ((category), (year_month, category), (state, category), (year_month, state, category))
HAVING (grouping(state) = 1 OR state IS NOT NULL)
"""


def near(estimate, exact):
    return abs(estimate - exact) <= (1 if exact <= 20 else 0.05 * exact)


def test_cube_equals_grouping_the_orders(spark, sf001):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in cube.slicer_cube(cube.order_cells(Tables.from_parquet(spark, sf001))).collect()}
    want = {r[:3]: r[3:] for r in duck(sf001).execute(EXACT).fetchall()}
    assert {k: v[:4] for k, v in got.items()} == {k: v[:4] for k, v in want.items()}
    assert all(near(v[4], want[k][4]) for k, v in got.items())


@pytest.mark.parametrize("s", [Slicers(), Slicers(("2018-05", "2018-06"), ("SP", "RJ")), Slicers(categories=("wall_decor", "gourmet_kitchen_tools")),
                               Slicers(("2018-01",), ("MG",), ("phone_accessories", "wall_decor")), Slicers(states=("none",))])
def test_choices_of_several_values_count_each_order_once(spark, sf001, s):
    t = Tables.from_parquet(spark, sf001)
    got = cube.selection(cube.order_cells(t), s).first()
    want = measures.sliced_kpis(t, s).first()
    assert (float(got["sales"]), got["orders"]) == (want["sales"] or 0.0, want["orders"])
    assert near(got["customers"], want["customers"])


def test_an_order_in_two_categories_without_a_customer(spark):
    t = tables(spark, shop_orders=[order("o1", customer_id="lost"), order("o2", customer_id="c")], customers=[customer("c", "p")],
               order_items=[item("o1", 1), item("o1", 2, "p2"), item("o2", 1)], order_payments=[payment("o1", 1, 5), payment("o2", 1, 2)],
               products=[product("p1", "a"), product("p2", "b")], category_translation=[translation("a", "A"), translation("b", "B")])
    cells = cube.order_cells(t)
    rows = {tuple(r)[:3]: (float(r["sales"]), r["orders"], r["customers"]) for r in cube.slicer_cube(cells).collect()}
    assert rows[None, None, None] == (7.0, 2, 1) and rows[None, None, "A"] == (7.0, 2, 1) and rows[None, None, "B"] == (5.0, 1, 0)
    assert rows[None, "SP", None] == (2.0, 1, 1) and (None, "SP", "B") not in rows
    assert cube.selection(cells, Slicers(categories=("A", "B"))).first()["orders"] == 2
