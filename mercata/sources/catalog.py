"""Catalog tables: publish DataFrames as tables of a Spark database."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if absent, optionally at an explicit location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def replace_tables(spark: SparkSession, frames: Mapping[str, DataFrame], database: str,
                   bucket_by: Mapping[str, Sequence[str]] | None = None, buckets: int = 64) -> DataFrame:
    """Replace one catalog table per frame and report rows and columns read back.

    Each table's data is written to a folder under the database location,
    replacing what was there, as an external table over that folder. A rerun
    after a stop, even from a new session whose catalog has forgotten the
    tables, therefore yields the same tables, never doubled ones.

    Tables named in ``bucket_by`` are hash-bucketed and sorted on those
    columns into ``buckets`` buckets; tables bucketed alike on a join key
    join without a shuffle when read back through the catalog.
    """
    root = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    bucket_by = dict(bucket_by or {})
    for name, df in frames.items():
        path = f"{root}/{name}"
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        keys = list(bucket_by.get(name, ()))
        if keys:
            (df.repartition(buckets, *keys).write.mode("overwrite").format("parquet")
               .bucketBy(buckets, *keys).sortBy(*keys).option("path", path)
               .saveAsTable(f"`{database}`.`{name}`"))
        else:
            df.write.mode("overwrite").parquet(path)
            spark.sql(f"CREATE TABLE `{database}`.`{name}` USING parquet LOCATION '{path}'")
    parts = []
    for name in frames:
        stored = spark.table(f"`{database}`.`{name}`")
        parts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(stored.columns)).cast("int").alias("column_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A schema-qualified catalog table such as ``staging.shop_orders``."""
    return spark.table(name)
