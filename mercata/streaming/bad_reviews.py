"""Bad reviews matched with their orders while both arrive as streams.

A review may come long before or after its order, so the join keeps both sides
without a watermark and loses no match. Its state is kept small instead: only
bad reviews, each distinct one once, and four columns of each order. Matches are
appended by the file sink, whose log lets a restart go on without losing or
repeating one. Run large streams with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.functions import expressions as X
from mercata.schema import ORDER_REVIEWS, ORDERS
from mercata.session import job_dir
from mercata.sources.files import table_glob

MATCH = ("review_id", "order_id", "review_score", "review_comment_message", "customer_id", "order_status", "late")


def bad_reviews_with_orders(reviews: DataFrame, orders: DataFrame, worst: int = 2) -> DataFrame:
    """Distinct reviews with a score of at most ``worst`` and a known order; works on batches or streams."""
    late = (X.delivered_at() > X.estimated_at()).alias("late")
    return (reviews.where(F.col("review_score") <= worst).dropDuplicates()
            .join(orders.select("order_id", "customer_id", "order_status", late), "order_id").select(*MATCH))


def run_bad_reviews(spark: SparkSession, reviews: str, orders: str, output: str, checkpoint: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Match everything available under ``reviews`` and ``orders``, append new matches to ``output`` and return it."""
    def stream(path: str, schema) -> DataFrame:
        source = spark.readStream.schema(schema)
        return (source.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else source).parquet(path)

    matches = bad_reviews_with_orders(stream(reviews, ORDER_REVIEWS), stream(orders, ORDERS))
    (matches.writeStream.format("parquet").outputMode("append").option("path", output)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(matches.schema).parquet(output)


def order_review_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad reviews with their orders, from the reviews and orders tables read as streams."""
    root = job_dir(spark, "order_review_stream", data_dir)
    return run_bad_reviews(spark, table_glob(data_dir, "order_reviews"), table_glob(data_dir, "shop_orders"),
                           f"{root}/matches", f"{root}/checkpoint")
