"""Ingest, catalog load, model build, quality report, dashboard and streams."""

import shutil

from pyspark.sql import functions as F

from mercata.operators import measures, model
from mercata.plans import pipelines
from mercata.schema import TABLE_NAMES
from mercata.sources import files
from mercata.streaming import monthly_orders, review_dedup
from mercata.tables import Tables


def test_raw_ingest_writes_every_row_once_and_types_review_dates(spark, sf001):
    first = {r["table_name"]: r for r in pipelines.raw_ingest(spark, sf001).collect()}
    again = {r["table_name"]: r for r in pipelines.raw_ingest(spark, sf001).collect()}
    assert set(first) == set(TABLE_NAMES)
    for name, r in again.items():
        assert r["rows_read"] == r["rows_written"] == first[name]["rows_written"]
    processed = files.read_processed(spark, pipelines.processed_dir_for(spark, sf001))
    types = dict(processed["order_reviews"].dtypes)
    assert types["review_creation_date"] == "timestamp_ntz"
    assert dict(processed["order_items"].dtypes)["price"] == "decimal(12,2)"


def test_raw_ingest_reads_csv_exports(spark, sf001, tmp_path):
    t = Tables.from_parquet(spark, sf001)
    for name, df in t.items():
        files.write_csv(df, str(tmp_path / f"{name}.csv"))
    got = {r["table_name"]: r["rows_written"] for r in pipelines.raw_ingest(spark, str(tmp_path), fmt="csv").collect()}
    assert got == {name: df.count() for name, df in t.items()}


def test_staging_load_replaces_tables(spark, sf001):
    first = {r["table_name"]: r["row_count"] for r in pipelines.staging_load(spark, sf001).collect()}
    again = {r["table_name"]: r["row_count"] for r in pipelines.staging_load(spark, sf001).collect()}
    assert first == again
    assert first["shop_orders"] == spark.read.parquet(f"{sf001}/shop_orders.parquet").count()
    assert spark.table("staging.order_reviews").count() == first["order_reviews"]


def test_model_build_and_quality_report(spark, sf001):
    built = {r["table_name"]: r["row_count"] for r in pipelines.analytics_model_build(spark, sf001).collect()}
    t = Tables.from_parquet(spark, sf001)
    assert built["fact_order_items"] == t.order_items.count()
    assert built["analytics_reviews"] == t.reviews.count()
    assert built["dim_products"] == t.products.count()
    report = pipelines.quality_report(spark, sf001)
    checks = {r["check_name"] for r in report.select("check_name").distinct().collect()}
    assert {"null_count", "duplicate_rows", "extra_key_rows", "orders_without_items"} <= checks
    assert report.where("check_name = 'null_count'").count() == sum(len(df.columns) for _, df in t.items())


def test_dim_date_has_no_gap(spark, sf001):
    d = model.dim_date(Tables.from_parquet(spark, sf001))
    lo, hi, n = d.agg(F.min("date"), F.max("date"), F.count("*")).collect()[0]
    assert (hi - lo).days + 1 == n


def test_dashboard_refresh_stores_every_view(spark, sf001):
    got = {r["view_name"]: r["row_count"] for r in pipelines.dashboard_refresh(spark, sf001).collect()}
    assert got["kpi_cards"] == 1 and got["trend_month"] > 0 and got["sales_detail"] > 0


def test_streaming_monthly_orders_equals_batch_and_survives_restart(spark, sf001):
    t = Tables.from_parquet(spark, sf001)
    batch = sorted(tuple(r) for r in monthly_orders.monthly_order_counts(t.orders).collect())
    streamed = sorted(tuple(r) for r in monthly_orders.streaming_monthly_orders(spark, sf001).collect())
    rerun = sorted(tuple(r) for r in monthly_orders.streaming_monthly_orders(spark, sf001).collect())
    assert streamed == batch == rerun


def test_streaming_review_dedup_keeps_one_copy_of_each_row(spark, data_root):
    odd = f"{data_root}/odd"
    out = review_dedup.streaming_review_dedup(spark, odd)
    raw = spark.read.parquet(f"{odd}/order_reviews.parquet")
    assert out.count() == raw.distinct().count()
    assert out.exceptAll(raw.distinct()).count() == 0
    assert review_dedup.streaming_review_dedup(spark, odd).count() == raw.distinct().count()


def test_stream_resumes_from_checkpoint_with_new_files(spark, tmp_path, sf001):
    src = tmp_path / "orders"
    src.mkdir()
    shutil.copy(f"{sf001}/shop_orders.parquet", src / "part-1.parquet")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    first = monthly_orders.run_monthly_orders(spark, str(src), out, ck).agg(F.sum("orders")).collect()[0][0]
    shutil.copy(f"{sf001}/shop_orders.parquet", src / "part-2.parquet")
    second = monthly_orders.run_monthly_orders(spark, str(src), out, ck).agg(F.sum("orders")).collect()[0][0]
    assert second == 2 * first


def test_csv_scan_handles_mark_quoted_breaks_quotes_and_null_tokens(spark, tmp_path):
    # Made-up review rows for the test: a byte-order mark, a quoted line break,
    # doubled quotes and an NA token.
    text = ("﻿review_id,order_id,review_score,review_comment_title,review_comment_message,"
            "review_creation_date,review_answer_timestamp\n"
            'r1,o1,5,NA,"linha um\nlinha ""dois""",2018-01-01 00:00:00,2018-01-02 10:00:00\n'
            "r2,o2,4,,ok,2018-01-03 00:00:00,NA")
    path = tmp_path / "order_reviews.csv"
    path.write_bytes(text.encode("utf-8"))
    df = files.read_csv_table(spark, str(path), "order_reviews")
    got = {r["review_id"]: r for r in df.collect()}
    assert df.columns[0] == "review_id" and len(got) == 2
    assert got["r1"]["review_comment_message"] == 'linha um\nlinha "dois"'
    assert got["r1"]["review_comment_title"] is None and got["r2"]["review_answer_timestamp"] is None
    assert got["r1"]["review_score"] == 5


def test_staging_order_tables_join_without_a_shuffle(spark, sf001):
    pipelines.staging_load(spark, sf001)
    t = Tables.from_catalog(spark, "staging")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = model.fact_order_items(t)
        plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert df.count() == t.order_items.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_sliced_dashboard_equals_the_single_reports(spark, sf001):
    t, s = Tables.from_parquet(spark, sf001), measures.Slicers(("2018-04", "2018-05"), ("SP", "MG"), ("wall_decor", "gourmet_kitchen_tools"))
    values = {}
    for r in pipelines.sliced_dashboard(spark, sf001, s, "month").collect():
        assert (r["visual"], r["label"]) not in values
        values[r["visual"], r["label"]] = r["value"]
    of = lambda visual: {label: v for (name, label), v in values.items() if name == visual}
    assert of("orders") == {str(r["period"]): r["orders"] for r in measures.kpi_trend(t, "month", s).collect()}
    assert set(of("top_categories")) == set(of("bottom_categories")) == {"wall_decor", "gourmet_kitchen_tools"}
    assert of("payment_mix") == {r["payment_type"]: r["share_pct"] for r in measures.payment_mix_trend(t, s).where("month is null").collect()}
    assert of("order_status") == {r["order_status"]: r["orders"] for r in measures.order_status_funnel(t, s).collect()}
    cities = measures.top_bottom_cities(t, s=s).where("side = 'top'").collect()
    assert of("top_cities") == {f"{r['city']}, {r['state']}": r["sales"] for r in cities}
    late = {f"{r['city']}, {r['state']}": r["late_orders"] for r in measures.top_late_cities(t, s=s).collect()}
    assert of("late_cities") == late != {}
