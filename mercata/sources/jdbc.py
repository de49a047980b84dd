"""Publish tables to an external relational database over JDBC.

The caller supplies the connection URL, credentials and target schema; this
module holds none. Writes run in parallel from the executors, one
connection per partition, capped by ``num_partitions``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_tables(spark: SparkSession, frames: Mapping[str, DataFrame], url: str,
                   schema: str | None = None, properties: Mapping[str, str] | None = None,
                   num_partitions: int = 8, batch_size: int = 10000) -> DataFrame:
    """Replace each target table and count it by reading it back through ``url``."""
    props = dict(properties or {})
    parts = []
    for name, df in frames.items():
        target = f"{schema}.{name}" if schema else name
        (df.write.mode("overwrite").option("numPartitions", num_partitions)
           .option("batchsize", batch_size).jdbc(url, target, properties=props))
        counted = (spark.read.format("jdbc").option("url", url)
                   .option("query", f"SELECT COUNT(*) AS ROW_COUNT FROM {target}")
                   .options(**props).load())
        parts.append(counted.select(F.lit(name).alias("table_name"),
                                    F.col(counted.columns[0]).cast("bigint").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int = 8) -> DataFrame:
    """Read a table over JDBC, split into ``num_partitions`` range reads when a
    numeric ``partition_column`` and its bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**dict(properties or {}))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    return reader.load()
