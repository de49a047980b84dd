"""Monthly order and delivery counts maintained from the orders table as a stream.

Late rows count in their own purchase month however late they arrive: the
aggregate has no watermark, so no row is dropped for lateness, and its state
is one row per month. Progress and state live in a checkpoint, so a restart
resumes without losing or double counting rows; every micro-batch rewrites
the whole (small) monthly table, which makes the sink idempotent.

Orders are counted as rows: order_id is the key of the orders table, so the
row count of a month equals its distinct order count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.functions import expressions as X
from mercata.schema import ORDERS
from mercata.session import job_dir
from mercata.sources.files import table_glob


def monthly_order_counts(orders: DataFrame) -> DataFrame:
    """The monthly aggregate; works on a batch or a streaming orders frame."""
    return (orders.where(F.col("order_purchase_timestamp").isNotNull())
            .groupBy(X.month_start("order_purchase_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(X.is_delivered(), 1)).alias("delivered_orders")))


def run_monthly_orders(spark: SparkSession, source: str, output: str, checkpoint: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available under ``source`` and return the output table."""
    stream = spark.readStream.schema(ORDERS)
    if files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    stream = stream.parquet(source)

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.select("month", F.col("orders").cast("bigint"), F.col("delivered_orders").cast("bigint")) \
            .write.mode("overwrite").parquet(output)

    query = (monthly_order_counts(stream).writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint).foreachBatch(write)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(output)


def streaming_monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts from ``<data_dir>/shop_orders.parquet`` read as a stream."""
    root = job_dir(spark, "streaming_monthly_orders", data_dir)
    return run_monthly_orders(spark, table_glob(data_dir, "shop_orders"),
                              f"{root}/monthly", f"{root}/checkpoint")
