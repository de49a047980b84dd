"""The command-line runner."""

from mercata.__main__ import main, registry
from mercata.operators import measures
from mercata.tables import Tables


def test_registry_lists_reports_pipelines_and_streams():
    names = registry()
    assert {"top_categories_by_revenue", "raw_ingest", "streaming_monthly_orders"} <= set(names)


def test_run_writes_the_whole_result(spark, sf001, tmp_path):
    out = str(tmp_path / "overview")
    assert main(["run", "orders_overview", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 5


def test_unknown_job_is_refused():
    assert main(["run", "no_such_job", "/nowhere"]) == 2


def test_selection_and_grain_reach_the_job(spark, sf001, tmp_path):
    out = str(tmp_path / "trend")
    assert main(["run", "kpi_trend", sf001, "--grain", "year", "--state", "SP", "--out", out]) == 0
    want = measures.kpi_trend(Tables.from_parquet(spark, sf001), "year", measures.Slicers(states=("SP",)))
    assert sorted(spark.read.parquet(out).collect()) == sorted(want.collect())


def test_options_that_a_job_lacks_are_refused(sf001):
    assert main(["run", "table_shape", sf001, "--state", "SP"]) == 2
