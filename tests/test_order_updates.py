"""Updates from a newer export against a full computation."""

from mercata.plans import order_updates
from mercata.tables import Tables
from tests.builders import customer, frame, order, payment


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def exports(spark):
    """Made-up exports: o2 is delivered later, o3 moves to another month, o4 is gone, o5 is new, o1 and o6 stay."""
    old = [order("o1", "2018-01-05 00:00:00"), order("o2", "2018-02-05 00:00:00", "shipped"), order("o3", "2018-03-01 00:00:00"),
           order("o4", "2018-04-01 00:00:00"), order("o6", "2018-06-01 00:00:00", delivered="2018-06-09 00:00:00")]
    new = [old[0], order("o2", "2018-02-05 00:00:00", delivered="2018-02-09 00:00:00"), order("o3", "2018-05-01 00:00:00"),
           order("o5", "2018-02-07 00:00:00", "created"), old[4]]
    return frame(spark, "shop_orders", old), frame(spark, "shop_orders", new)


def test_merging_keeps_one_row_per_order(spark, tmp_path):
    old, new = exports(spark)
    path, report = str(tmp_path / "orders"), str(tmp_path / "report")
    order_updates.store_orders(old, path)
    got = {str(r["month"]): tuple(r)[1:] for r in order_updates.merge_orders(new, path, report).collect()}
    assert got == {"2018-01-01": (0, 0, 1), "2018-02-01": (1, 1, 0), "2018-05-01": (0, 1, 0), "2018-06-01": (0, 0, 1)}
    stored = lambda: rows(spark.read.parquet(path).select(*new.columns))
    assert stored() == sorted(rows(new) + rows(old.where("order_id = 'o4'")), key=repr)
    again = order_updates.merge_orders(new, path, report)
    assert again.selectExpr("sum(new_orders)", "sum(changed_orders)", "sum(unchanged_orders)").first() == (0, 0, 5)
    assert len(stored()) == 6


def test_only_changed_months_are_recomputed(spark, tmp_path):
    old, new = exports(spark)
    people = frame(spark, "customers", [customer("co2", "p"), customer("co5", "p"), customer("co6", "q")])
    paid = frame(spark, "order_payments", [payment("o2", 1, 3), payment("o5", 1, 4), payment("o6", 1, 9)])
    bundle = lambda orders: Tables.from_frames(spark, shop_orders=orders, customers=people, order_payments=paid)
    path = str(tmp_path / "months")
    order_updates.store_monthly_kpis(bundle(old), path)
    for _ in range(2):  # a repeated update changes nothing
        got = order_updates.update_monthly_kpis(bundle(new), old, path)
        assert rows(got.drop("recomputed")) == rows(order_updates.monthly_kpis(bundle(new)))
        assert {str(r["month"]): r["recomputed"] for r in got.collect()} == {
            "2018-01-01": False, "2018-02-01": True, "2018-05-01": True, "2018-06-01": False}
    february = [r for r in got.collect() if str(r["month"]) == "2018-02-01"][0]
    assert tuple(february)[1:6] == (2, 1, 7, 1, 1)


def test_an_equal_export_recomputes_nothing(spark, tmp_path):
    old, _ = exports(spark)
    t, path = Tables.from_frames(spark, shop_orders=old), str(tmp_path / "months")
    order_updates.store_monthly_kpis(t, path)
    assert not any(r["recomputed"] for r in order_updates.update_monthly_kpis(t, old, path).collect())
