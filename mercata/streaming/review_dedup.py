"""Drop exact repeated review deliveries from the reviews table read as a stream.

Streaming ``dropDuplicates`` over all seven columns remembers every distinct
row in the checkpointed state store (nulls equal to nulls, text compared
exactly), so a repeat that arrives long after its first copy is still
dropped, and the file sink's commit log keeps a restart from emitting a row
twice. For large state, run the session with the RocksDB state store
provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercata.schema import ORDER_REVIEWS
from mercata.session import job_dir
from mercata.sources.files import table_glob


def run_review_dedup(spark: SparkSession, source: str, output: str, checkpoint: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Append the distinct review rows of ``source`` to ``output`` and return it."""
    stream = spark.readStream.schema(ORDER_REVIEWS)
    if files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    stream = stream.parquet(source)
    query = (stream.dropDuplicates().writeStream.format("parquet").outputMode("append")
             .option("path", output).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(ORDER_REVIEWS).parquet(output)


def streaming_review_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of ``<data_dir>/order_reviews.parquet`` read as a stream."""
    root = job_dir(spark, "streaming_review_dedup", data_dir)
    return run_review_dedup(spark, table_glob(data_dir, "order_reviews"),
                            f"{root}/distinct", f"{root}/checkpoint")
