"""Saved tables hold no disk beyond themselves."""

from pyspark.sql import functions as F

from mercata.llm.storage import FREE_SHUFFLES, saved
from tests.builders import shuffle_files


def test_a_saved_table_leaves_no_shuffle_files(spark):
    before, setting = set(shuffle_files(spark)), spark.conf.get(FREE_SHUFFLES, None)
    counted = saved(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counted")
    assert set(shuffle_files(spark)) <= before
    assert counted.count() == 10 and counted.agg(F.sum("count")).first()[0] == 1000
    assert spark.conf.get(FREE_SHUFFLES, None) == setting
