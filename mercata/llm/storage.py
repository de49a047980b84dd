"""Intermediate tables in the shared folder.

A saved table cuts the lineage of what follows: a lost executor costs a
re-read, not a recomputation. Each call makes a folder of its own under the
folder that ``spark.checkpoint.dir`` names; they are scratch, like Spark's own
checkpoints, and may go once the results that read them are written.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from mercata.session import work_root

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other call gets."""
    return f"{work_root(spark)}/mercata/corpus/{name}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside give their shuffle files back as soon as they end.

    Otherwise the files stay until the driver's next garbage collection, so a
    job of many steps holds the shuffles of all of them on disk at once.
    """
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def saved(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """``df`` written as Parquet to a new folder and read back."""
    path = scratch_path(df.sparkSession, name)
    with shuffles_freed(df.sparkSession):
        df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, by which hot keys are split."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
