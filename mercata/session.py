"""Session defaults and the shared work folder.

Jobs that write (ingest layers, catalog tables, stream checkpoints) put their
output under the folder the cluster names in ``spark.checkpoint.dir``. A local
session without that setting gets a fresh private folder; a cluster session
without it is an error, because a machine-local folder would not survive the
loss of an executor.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the library is tuned for: adaptive execution re-plans joins and
# shuffle sizes at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  app_name: str = "mercata", **conf: str) -> SparkSession:
    """A local session with the recommended settings, for tests and laptops."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="mercata-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared work root, so that what follows has a short plan."""
    context, root = df.sparkSession.sparkContext, work_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for ``job`` run over ``source``.

    The same job over the same input always lands in the same folder, so a
    rerun replaces its earlier output or resumes its stream checkpoint.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]
    return f"{work_root(spark)}/mercata/{job}/{tag}"
