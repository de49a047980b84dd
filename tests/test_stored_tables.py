"""Tables as a cluster stores them: folders of part files, columns beyond the known ones, raw text."""

import pytest
from pyspark.sql import functions as F

from mercata.operators import measures, model, profile, quality
from mercata.plans import jobs
from mercata.schema import RAW_SCHEMAS, TABLE_NAMES
from mercata.sources.files import read_csv_table
from mercata.streaming import monthly_orders, review_dedup
from mercata.tables import Tables


@pytest.fixture(scope="module")
def folders(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("shop_orders", "order_reviews"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_streams_equal_the_batch_result_in_both_layouts(spark, sf001, folders, layout):
    root = sf001 if layout == "file" else folders
    t = Tables.from_parquet(spark, sf001)
    for _ in range(2):  # a restart adds nothing
        got = monthly_orders.streaming_monthly_orders(spark, root).collect()
        assert sorted(got) == sorted(monthly_orders.monthly_order_counts(t.orders).collect())
        rows = review_dedup.streaming_review_dedup(spark, root)
        assert rows.count() == t.reviews.distinct().count() and rows.exceptAll(t.reviews.distinct()).isEmpty()


def test_profiles_describe_the_stored_columns(spark, tmp_path):
    for name in TABLE_NAMES:
        df = spark.createDataFrame([], RAW_SCHEMAS[name])
        if name == "sellers":
            df = spark.sql("SELECT 7 AS rating, 'a' AS seller_city, 's1' AS seller_id, CAST(NULL AS DOUBLE) AS score "
                           "UNION ALL SELECT 8, 'a', 's1', 1.5D")
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    t = Tables.from_parquet(spark, str(tmp_path))
    of = lambda df: [tuple(r)[1:] for r in df.where("table_name = 'sellers'").collect()]
    assert of(profile.table_shape(t)) == [(2, 4)]
    assert of(profile.column_info(t)) == [("rating", 1, "int", 2), ("seller_city", 2, "string", 2),
                                          ("seller_id", 3, "string", 2), ("score", 4, "double", 1)]
    assert ("score", 1) in of(quality.null_counts_all(t))
    assert of(quality.duplicate_rows(t)) == [(2, 2, 0)]
    assert {r["column_name"] for r in profile.describe_numeric(t, ("sellers",)).collect()} == {"rating", "score"}
    assert {r["column_name"] for r in profile.describe_categorical(t, ("sellers",)).collect()} == {"seller_city", "seller_id"}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_dates_fail_in_any_session(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        # "soon" is made-up text in place of a date.
        with pytest.raises(Exception):
            model.parse_timestamps(spark.createDataFrame([("soon",)], "d string"), ["d"]).collect()
        assert model.parse_timestamps(spark.createDataFrame([(None,)], "d string"), ["d"]).first()["d"] is None
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_month_selection_reaches_the_scan_and_jobs_take_it(spark, sf001, capsys):
    df = jobs.sliced_kpis(spark, sf001, s=measures.Slicers(year_months=("2018-05", "2017-12")))
    df.explain("formatted")
    assert "GreaterThanOrEqual(order_purchase_timestamp" in capsys.readouterr().out
    months = Tables.from_parquet(spark, sf001).orders.select(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("m"))
    assert df.first()["orders"] == months.where("m in ('2018-05', '2017-12')").count()


def test_orders_without_payments_count_as_zero_sales(spark):
    orders = spark.sql("SELECT 'o1' order_id, 'c1' customer_id, TIMESTAMP_NTZ'2018-01-05' order_purchase_timestamp "
                       "UNION ALL SELECT 'o2', 'c1', TIMESTAMP_NTZ'2018-02-05'")
    pay = spark.sql("SELECT 'o2' order_id, CAST(10 AS DECIMAL(12,2)) payment_value")
    customers = spark.sql("SELECT 'c1' customer_id, 'u1' customer_unique_id, 'x' customer_city, 'SP' customer_state")
    t = Tables.from_frames(spark, shop_orders=orders, order_payments=pay, customers=customers)
    assert [(r["sales"], r["prior_sales"]) for r in measures.sales_mom(t).collect()] == [(0.0, None), (10.0, 0.0)]


def test_flagged_copies_expand_over_several_blocks(spark):
    df = spark.range(1, 2).selectExpr("'a' AS x", "explode(sequence(1, 50)) AS k").select("x")
    got = quality.flag_duplicates(df, salt_buckets=2, block=4).groupBy("is_duplicate").count().collect()
    assert sorted(map(tuple, got)) == [(False, 1), (True, 49)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_csv_values_fail_in_any_session(spark, tmp_path, ansi):
    # Values made up for the test.
    (tmp_path / "p.csv").write_text('﻿product_id,product_weight_g,product_category_name\r\n"a, ""b""",NaN," x\ny "\r\nb,1x,None\r\n')
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = read_csv_table(spark, f"{tmp_path}/p.csv", "products", multiline=True)
        assert [tuple(r) for r in rows.select("product_id", "product_category_name").collect()] == [('a, "b"', " x\ny "), ("b", None)]
        with pytest.raises(Exception, match="product_weight_g holds a malformed value: 1x"):
            rows.collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
