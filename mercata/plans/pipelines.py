"""End-to-end pipelines: ingest, staging load, star model, quality report, dashboard.

Each pipeline writes its tables eagerly under a stable folder of the shared
work root (see :mod:`mercata.session`) and returns a lazy DataFrame that
reads the written tables back, so the reported counts are those of the
stored data. Output folders are replaced as a whole on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.functions import expressions as X
from mercata.operators import cube, customers, measures, model, places, profile, quality
from mercata.schema import REVIEW_DATE_COLUMNS, TABLE_NAMES
from mercata.session import job_dir
from mercata.sources import catalog, files, jdbc
from mercata.tables import Tables


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def processed_tables(t: Tables) -> dict[str, DataFrame]:
    """The processed layer: raw tables with fixed types and typed review dates.

    No row is dropped, deduplicated, trimmed or imputed.
    """
    out = {name: df for name, df in t.items()}
    out["order_reviews"] = model.parse_timestamps(t.reviews, REVIEW_DATE_COLUMNS)
    return out


def ingest(spark: SparkSession, raw_dir: str, processed_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw tables, type them and write one processed folder per table."""
    t = files.read_raw(spark, raw_dir, fmt)
    for name, df in processed_tables(t).items():
        files.write_table(df, f"{processed_dir}/{name}")
    back = files.read_processed(spark, processed_dir)
    return _union([
        t.table(n).agg(F.count(F.lit(1)).alias("rows_read"))
        .transform(X.with_one_row, back[n].agg(F.count(F.lit(1)).alias("rows_written")))
        .select(F.lit(n).alias("table_name"), "rows_read", "rows_written")
        for n in TABLE_NAMES])


def ingest_csv(spark: SparkSession, csv_dir: str, processed_dir: str) -> DataFrame:
    """Load ``<table>.csv`` exports into the processed layer and audit every stored column.

    Any table may hold line breaks inside quotes. A value that does not fit its
    column's type fails the job.
    """
    for name, df in processed_tables(files.read_raw(spark, csv_dir, "csv", multiline=True)).items():
        files.write_table(df, f"{processed_dir}/{name}")
    return _union([profile.load_audit(df, name) for name, df in files.read_processed(spark, processed_dir).items()])


def processed_dir_for(spark: SparkSession, data_dir: str) -> str:
    return f"{job_dir(spark, 'ingest', data_dir)}/processed"


def raw_ingest(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Ingest the raw exports under ``data_dir``, Parquet or CSV, into the processed layer."""
    return ingest(spark, data_dir, processed_dir_for(spark, data_dir), fmt)


# The order-keyed tables share one bucketing, so their joins on order_id are co-located.
ORDER_BUCKETS = {"shop_orders": ("order_id",), "order_items": ("order_id",),
                 "order_payments": ("order_id",), "order_reviews": ("order_id",)}


def load_staging(spark: SparkSession, processed_dir: str, database: str = "staging",
                 location: str | None = None, buckets: int = 64) -> DataFrame:
    """Publish the processed tables as catalog tables ``<database>.<table>``.

    Orders, items, payments and reviews are bucketed alike on order_id.
    """
    catalog.ensure_database(spark, database, location)
    return catalog.replace_tables(spark, files.read_processed(spark, processed_dir), database,
                                  ORDER_BUCKETS, buckets)


def staging_load(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Ingest ``data_dir`` and publish the processed layer to the ``staging`` database."""
    processed = processed_dir_for(spark, data_dir)
    ingest(spark, data_dir, processed, fmt)
    return load_staging(spark, processed, "staging",
                        f"{job_dir(spark, 'warehouse', data_dir)}/staging.db")


def external_db_publish(spark: SparkSession, processed_dir: str, url: str,
                        schema: str | None = None, properties: dict | None = None) -> DataFrame:
    """Copy the processed tables into an external database over a caller-given connection."""
    return jdbc.publish_tables(spark, files.read_processed(spark, processed_dir), url, schema, properties)


def star_model(t: Tables) -> dict[str, DataFrame]:
    """The four tables of the analytics model."""
    return {
        "dim_products": model.dim_products(t),
        "fact_order_items": model.fact_order_items(t),
        "analytics_reviews": model.analytics_reviews(t),
        "dim_date": model.dim_date(t),
    }


def analytics_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the star model; report rows read back per stored table."""
    out = f"{job_dir(spark, 'analytics', data_dir)}/model"
    tables = star_model(Tables.from_parquet(spark, data_dir))
    for name, df in tables.items():
        files.write_table(df, f"{out}/{name}")
    return _union([spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count") for name in tables])


KEY_CHECKS = (
    ("shop_orders", ("order_id",)),
    ("customers", ("customer_id",)),
    ("order_items", ("order_id", "order_item_id")),
    ("order_payments", ("order_id", "payment_sequential")),
    ("order_reviews", ("review_id",)),
    ("products", ("product_id",)),
    ("sellers", ("seller_id",)),
)


def quality_checks(t: Tables) -> DataFrame:
    """Every check of the suite as ``table_name, check_name, column_name, value`` rows."""
    rows = _union([quality.row_profile(df, name) for name, df in t.stored_items()])
    keys = _union([quality.key_counts(t.table(name), list(k)).select(
        F.lit(name).alias("table_name"), F.lit("extra_key_rows").alias("check_name"),
        F.lit(",".join(k)).alias("column_name"),
        (F.col("row_count") - F.col("distinct_keys")).alias("value")) for name, k in KEY_CHECKS])
    orphans = quality.orphan_counts(t).select(
        F.col("first_table").alias("table_name"), "check_name", F.col("key_column").alias("column_name"),
        F.col("orphan_keys").alias("value"))
    return _union([rows, keys, orphans]).select(
        "table_name", "check_name", "column_name", F.col("value").cast("bigint"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole quality suite over the raw tables and store the report."""
    out = f"{job_dir(spark, 'quality', data_dir)}/report"
    files.write_table(quality_checks(Tables.from_parquet(spark, data_dir)), out)
    return spark.read.parquet(out)


def dashboard_views(t: Tables, s: measures.Slicers | None = None) -> dict[str, DataFrame]:
    """Every card, chart series and table view of the three dashboard pages."""
    views = {
        "kpi_cards": measures.sliced_kpis(t, s),
        "sales_mom": measures.sales_mom(t, s),
        "orders_mom": measures.orders_mom(t, s),
        "customers_mom": measures.customers_mom(t, s),
        "top_bottom_categories": measures.top_bottom_categories(t, s=s),
        "top_bottom_cities": measures.top_bottom_cities(t, s=s),
        "city_sales_growth": measures.city_sales_growth(t, s),
        "payment_mix_trend": measures.payment_mix_trend(t, s),
        "sales_detail": measures.sales_detail(t, s),
        "delivery_kpis_by_month": measures.delivery_kpis_by_month(t, s),
        "order_status_funnel": measures.order_status_funnel(t, s),
        "undelivered_orders": measures.undelivered_orders(t, s),
        "top_late_cities": measures.top_late_cities(t, s=s),
        "service_detail": measures.service_detail(t, s),
    }
    for grain in ("day", "month", "quarter", "year"):
        views[f"trend_{grain}"] = measures.kpi_trend(t, grain, s)
    return views


def with_order_facts(t: Tables, path: str, s: measures.Slicers) -> Tables:
    """The bundle with the order facts of the selected states and categories, stored under ``path``, as its orders."""
    facts = measures.order_facts(t, measures.Slicers(states=s.states, categories=s.categories))
    files.write_table(facts, path)
    return t.replaced("shop_orders", facts.sparkSession.read.schema(facts.schema).parquet(path))


def dashboard_refresh(spark: SparkSession, data_dir: str, s: measures.Slicers | None = None) -> DataFrame:
    """Recompute and store every dashboard view of a selection; report rows per stored view.

    The orders of the selected states and categories are joined with their
    payments and customers once; all views then read the stored result. Months
    are selected view by view, as growth needs the month before.
    """
    root = job_dir(spark, "dashboard", data_dir)
    out, s = f"{root}/views", s or measures.Slicers()
    views = dashboard_views(with_order_facts(Tables.from_parquet(spark, data_dir), f"{root}/order_facts", s),
                            measures.Slicers(year_months=s.year_months))
    for name, df in views.items():
        files.write_table(df, f"{out}/{name}")
    return _union([spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("view_name"), "row_count") for name in views])


def dashboard_visuals(t: Tables, s: measures.Slicers, grain: str) -> DataFrame:
    """The values behind the dashboard's charts for the orders of ``t``, one row per visual and label.

    Categories of ``s`` are those ranked; its other filters must be applied already.
    """
    trend = measures.kpi_trend(t, grain).withColumn("label", F.col("period").cast("string"))
    categories = measures.top_bottom_categories(t, only=s.categories).withColumn("label", F.col("product_category"))
    place = F.concat_ws(", ", "city", "state")
    cities = measures.top_bottom_cities(t).withColumn("label", place)
    row = lambda df, visual, value: df.select(
        (F.lit(visual) if isinstance(visual, str) else visual).alias("visual"), "label", F.col(value).cast("double").alias("value"))
    return _union([
        *(row(trend, name, name) for name in ("sales", "orders", "customers")),
        row(categories, F.concat("side", F.lit("_categories")), "sales"),
        row(cities, F.concat("side", F.lit("_cities")), "sales"),
        row(measures.payment_mix_trend(t).where("month is null").withColumn("label", F.col("payment_type")), "payment_mix", "share_pct"),
        row(measures.order_status_funnel(t).withColumn("label", F.col("order_status")), "order_status", "orders"),
        row(measures.top_late_cities(t).withColumn("label", place), "late_cities", "late_orders")])


def sliced_dashboard(spark: SparkSession, data_dir: str, s: measures.Slicers = measures.Slicers(states=("SP",)),
                     grain: str = "quarter") -> DataFrame:
    """The dashboard's charts for one selection and time grain; by default the largest state by quarter.

    The selected orders are joined with their payments and customers once and
    stored; every chart reads that result.
    """
    t = Tables.from_parquet(spark, data_dir)
    facts = measures.order_facts(t, s)
    path = f"{job_dir(spark, 'sliced_dashboard', data_dir)}/order_facts"
    files.write_table(facts, path)
    return dashboard_visuals(t.replaced("shop_orders", spark.read.schema(facts.schema).parquet(path)), s, grain)


def city_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every spelling of a city to one name and store the mapping for the city reports."""
    out = f"{job_dir(spark, 'places', data_dir)}/city_names"
    files.write_table(places.city_name_matching(Tables.from_parquet(spark, data_dir)), out)
    return spark.read.parquet(out)


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the summary of the orders and list every combination of one month, state and category in it."""
    out = f"{job_dir(spark, 'cube', data_dir)}/order_cells"
    files.write_table(cube.order_cells(Tables.from_parquet(spark, data_dir)), out)
    return cube.slicer_cube(spark.read.parquet(out))


def dim_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the place dimension that links buyers and sellers to geography."""
    out = f"{job_dir(spark, 'places', data_dir)}/dim_places"
    files.write_table(places.dim_places(Tables.from_parquet(spark, data_dir)), out)
    return spark.read.parquet(out)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the customer dimension with history: where each person lived, and from when to when."""
    out = f"{job_dir(spark, 'customers', data_dir)}/customer_history"
    files.write_table(customers.customer_history(Tables.from_parquet(spark, data_dir)), out)
    return spark.read.parquet(out)


def load_with_quarantine(t: Tables, path: str) -> DataFrame:
    """Store every table's rows under ``path/<table>``, apart by outcome; report rows per table and outcome.

    ``outcome=accepted`` holds the rows fit for reports, the other folders the
    quarantined rows under their fault. The ids that a table refers to in vain
    are stored first, under ``path/unknown_ids``.
    """
    counts = []
    for name in TABLE_NAMES:
        unknown = {}
        for column, other, _ in quality.REFERENCES.get(name, ()):
            ids = quality.unknown_ids(t, name, column, other)
            files.write_table(ids, f"{path}/unknown_ids/{name}/{column}")
            unknown[column] = ids.sparkSession.read.schema(ids.schema).parquet(f"{path}/unknown_ids/{name}/{column}")
        rows = quality.judged_rows(t, name, unknown)
        rows.write.mode("overwrite").partitionBy("outcome").parquet(f"{path}/{name}")
        stored = rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/{name}")
        counts.append(stored.groupBy("outcome").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "outcome", "row_count"))
    return _union(counts)


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the nine tables into accepted rows and rows quarantined by the quality checks."""
    return load_with_quarantine(Tables.from_parquet(spark, data_dir), f"{job_dir(spark, 'quarantine', data_dir)}/tables")
