"""Invariants of the results and shape checks of the physical plans."""

import pytest
from pyspark.sql import functions as F

from mercata.operators import measures, products, quality
from mercata.plans import jobs, pipelines
from mercata.tables import Tables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables.from_parquet(spark, sf001)


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_funnel_shares_total_100(t):
    total = measures.order_status_funnel(t).agg(F.sum("share_pct")).collect()[0][0]
    assert abs(total - 100) < 0.05 * t.orders.select("order_status").distinct().count()


def test_duplicate_flags_leave_one_copy(t):
    geo = t.geolocations
    flags = quality.flag_duplicate_geolocations(t)
    assert flags.count() == geo.count()
    assert flags.where("is_duplicate").count() == geo.count() - geo.distinct().count()
    assert flags.where("NOT is_duplicate").drop("is_duplicate").exceptAll(geo.distinct()).count() == 0


def test_results_do_not_depend_on_partition_count(spark, t):
    def run():
        return [tuple(r) for r in products.category_performance(t).collect()]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = run()
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    b = run()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


@pytest.mark.parametrize("name", ["top_categories_by_revenue", "monthly_sales", "top_sellers_by_revenue",
                                  "sliced_kpis", "category_performance", "null_counts"])
def test_plans_have_no_python_udf_or_cartesian_product(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(jobs.top_categories_by_revenue(spark, sf001))
    assert "ReadSchema: struct<product_id:string,price:decimal(12,2),freight_value:decimal(12,2)>" in plan


def test_null_profile_reads_each_table_once(spark, sf001):
    plan = plan_text(jobs.null_counts(spark, sf001))
    assert plan.count("order_items.parquet]") == 1


def test_dashboard_joins_payments_and_customers_once(spark, sf001, tmp_path):
    t, s = Tables.from_parquet(spark, sf001), measures.Slicers(("2018-03", "2018-04"), ("SP", "RJ"), ("wall_decor", "gourmet_kitchen_tools"))
    shared = pipelines.with_order_facts(t, str(tmp_path / "facts"), s)
    views = pipelines.dashboard_views(shared, measures.Slicers(year_months=s.year_months))
    scans = lambda table: {n for n, df in views.items() if f"/{table}.parquet" in df._jdf.queryExecution().sparkPlan().toString()}
    assert scans("customers") == set() and scans("shop_orders") == set()
    assert scans("order_payments") == {"payment_mix_trend", "sales_detail"}  # these need the payment types
    for name, df in pipelines.dashboard_views(t, s).items():
        assert df.columns == views[name].columns
        assert sorted(map(repr, df.collect())) == sorted(map(repr, views[name].collect())), name
