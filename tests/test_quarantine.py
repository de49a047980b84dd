"""Every row is accepted or quarantined for its first fault, and accepted rows pass again."""

import collections

from pyspark.sql import functions as F

from mercata.operators import quality
from mercata.plans import pipelines
from mercata.schema import TABLE_NAMES
from mercata.tables import Tables
from tests.builders import item, order, payment, product, shuffle_files, tables


def report(df):
    return {(r.table_name, r.outcome): r.row_count for r in df.collect()}


def test_first_fault_wins(spark, tmp_path):
    t = tables(spark, shop_orders=[order("o1")], products=[product("p1", None)],
               order_items=[item("o1", 1), item("o1", 1), item("o1", 2, product_id="x"), item("x", 1, product_id="x"),
                            item("x", 1, product_id="x"), item(None, 1)],
               order_payments=[payment("o1", 1, 5), payment("o2", 1, 5)])
    assert report(pipelines.load_with_quarantine(t, str(tmp_path))) == {
        ("shop_orders", "accepted"): 1, ("products", "accepted"): 1, ("order_payments", "accepted"): 1,
        ("order_payments", "unknown order"): 1, ("order_items", "repeated row"): 2, ("order_items", "unknown order"): 2,
        ("order_items", "unknown product"): 1, ("order_items", "unknown seller"): 1}


def test_tables_against_a_plain_count(spark, sf001, tmp_path):
    t = Tables.from_parquet(spark, sf001)
    got = report(pipelines.load_with_quarantine(t, str(tmp_path)))
    ids = {c: {r[0] for r in t.table(n).select(c).collect()}
           for c, n in (("order_id", "shop_orders"), ("product_id", "products"), ("seller_id", "sellers"))}
    want = collections.Counter()
    for name in ("order_items", "order_payments", "order_reviews", "geolocations"):
        seen = set()
        for row in t.stored(name).collect():
            fault = "repeated row" if row in seen else next(
                (f"unknown {c[:-3]}" for c in ids if name in ("order_items", "order_payments", "order_reviews")
                 and (c == "order_id" or name == "order_items") and row[c] not in ids[c]), "accepted")
            seen.add(row)
            want[name, fault] += 1
    assert {k: v for k, v in got.items() if k[0] in {n for n, _ in want}} == want
    accepted = {n: spark.read.parquet(f"{tmp_path}/{n}/outcome=accepted") for n in TABLE_NAMES}
    again = report(pipelines.load_with_quarantine(Tables.from_frames(spark, **accepted), f"{tmp_path}/again"))
    assert again == {k: v for k, v in got.items() if k[1] == "accepted"}


def test_rows_are_shuffled_once(spark):
    df = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("a"), (F.col("id") % 7).alias("b"))

    def shuffled(rows) -> int:
        before = shuffle_files(spark)
        rows.write.format("noop").mode("overwrite").save()
        return sum(size for name, size in shuffle_files(spark).items() if name not in before)

    assert 0 < shuffled(quality.flag_duplicates(df)) < 1.5 * shuffled(df.repartition("a"))
