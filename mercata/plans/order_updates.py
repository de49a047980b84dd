"""Stored orders and monthly measures, brought up to date from a newer export.

Both tables are partitioned by month, and an update rewrites only the months
that the newer export changes. Each partition is replaced as a whole, so a
rerun after a stop leaves one row per order and one per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercata.functions import expressions as X
from mercata.operators import measures
from mercata.operators.measures import TS, Slicers
from mercata.schema import ORDERS
from mercata.session import checkpointed
from mercata.tables import Tables

KPI_SCHEMA = ("month date, orders bigint, customers bigint, sales decimal(22,2), delivered_orders bigint, "
              "late_orders bigint")
PART = "stored_month"


def _write(df: DataFrame, path: str, part: str, update: bool = False) -> None:
    """Replace the table under ``path``, or with ``update`` only the partitions that ``df`` has rows for."""
    # Rebalancing gathers a partition's rows in few files, and splits a large one over tasks.
    (df.hint("rebalance", part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if update else "static")
     .partitionBy(part).parquet(path))


def compared(stored: DataFrame, newer: DataFrame) -> DataFrame:
    """Each order of either table as ``old`` and ``new`` row, with ``change``: new, changed, unchanged or absent.

    Orders are changed if they differ in any column of ``newer``; nulls are equal.
    """
    row = F.struct(*newer.columns)
    extra = [c for c in stored.columns if c not in newer.columns]
    both = (stored.select("order_id", row.alias("old"), *extra)
            .join(newer.select("order_id", row.alias("new")), "order_id", "full_outer"))
    return both.withColumn("change", F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "absent")
                           .when(F.col("old").eqNullSafe(F.col("new")), "unchanged").otherwise("changed"))


def store_orders(orders: DataFrame, path: str) -> None:
    """Store an export of the orders, replacing what ``path`` held."""
    _write(orders.withColumn(PART, X.month_start(TS)), path, PART)


def merge_orders(newer: DataFrame, path: str, report_path: str) -> DataFrame:
    """Merge a newer export into the stored orders; per purchase month, how many orders were new, changed or neither.

    Stored orders that the newer export lacks stay. An order stays in the
    partition it was first stored in, so it can never end up in two.
    """
    spark = newer.sparkSession
    stored = spark.read.schema(T.StructType([*ORDERS.fields, T.StructField(PART, T.DateType())])).parquet(path)
    both = compared(stored, newer)
    count = lambda change: F.count_if(F.col("change") == change).alias(f"{change}_orders")
    (both.where("new is not null").groupBy(X.month_start(f"new.{TS}").alias("month"))
     .agg(count("new"), count("changed"), count("unchanged")).write.mode("overwrite").parquet(report_path))
    placed = both.withColumn(PART, F.when(F.col("old").isNull(), X.month_start(f"new.{TS}")).otherwise(F.col(PART)))
    touched = placed.where(F.col("change").isin("new", "changed")).select(F.struct(PART).alias("part")).distinct()
    # The merged rows are kept aside first: their source is the table that they replace.
    merged = checkpointed(placed.join(touched, F.struct(PART) == F.col("part"), "left_semi")
                          .select(F.coalesce("new", "old").alias("order"), PART).select("order.*", PART))
    _write(merged, path, PART, update=True)
    return spark.read.parquet(report_path)


def monthly_kpis(t: Tables, s: Slicers | None = None) -> DataFrame:
    """Orders, distinct persons, payments, delivered and late orders per purchase month."""
    late = X.is_delivered() & (X.delivered_at() > X.estimated_at())
    return (measures.order_facts(t, s).where(F.col(TS).isNotNull()).groupBy(X.month_start(TS).alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_unique_id").alias("customers"),
                 F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(22,2)").alias("sales"),
                 F.count_if(X.is_delivered()).alias("delivered_orders"), F.count_if(late).alias("late_orders")))


def store_monthly_kpis(t: Tables, path: str) -> None:
    """Store the monthly measures of all orders, replacing what ``path`` held."""
    _write(monthly_kpis(t), path, "month")


def update_monthly_kpis(newer: Tables, stored_orders: DataFrame, path: str) -> DataFrame:
    """Recompute the stored measures of the months in which orders are new, changed or gone.

    ``stored_orders`` is the export that the stored measures came from. Returns
    all months with orders, and whether each was recomputed.
    """
    spark = stored_orders.sparkSession
    both = compared(stored_orders, newer.orders).where("change != 'unchanged'")
    months = (both.select(F.explode(F.array(X.month_start(f"old.{TS}"), X.month_start(f"new.{TS}"))).alias("month"))
              .where("month is not null").distinct())
    # One value per calendar month reaches the driver; as a filter it spares the scan the other months.
    changed = sorted(r["month"] for r in months.collect())
    if changed:
        fresh = monthly_kpis(newer, Slicers(year_months=tuple(f"{m:%Y-%m}" for m in changed)))
        every = spark.createDataFrame([(m,) for m in changed], "month date").join(fresh, "month", "left")
        _write(every.fillna(0), path, "month", update=True)  # a month that lost all orders keeps a row of zeros
    return (spark.read.schema(KPI_SCHEMA).parquet(path).where("orders > 0")
            .select(*(c.split()[0] for c in KPI_SCHEMA.replace("(22,2)", "").split(", ")),
                    F.col("month").isin(changed).alias("recomputed")))
