"""Profiling: previews, shapes, column types, summary statistics and overviews.

Each profile reads a table once: all per-column statistics of a table are one
aggregate, which is then turned into rows, instead of one scan per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercata.functions import expressions as X
from mercata.functions.stats import exact_quantiles, exact_quantiles_many
from mercata.operators.model import enrich_items, with_durations

from mercata.tables import Tables

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType,
                 T.DoubleType, T.FloatType)
STAT_COLUMNS = ("count", "mean", "std", "min", "q25", "q50", "q75", "max")


def preview(df: DataFrame, n: int = 10, order_by: list | None = None) -> DataFrame:
    """The first ``n`` rows of ``df`` by ``order_by`` (default: all columns), as a top-k.

    Every sort ends with all columns, so ties never depend on file order.
    """
    keys = list(order_by or []) + [F.asc_nulls_last(f"`{c}`") for c in df.columns]
    return df.orderBy(*keys).limit(n)


def table_preview(t: Tables, n: int = 10) -> DataFrame:
    """The first ``n`` orders by purchase time, then order_id."""
    return t.orders.orderBy(F.asc_nulls_last("order_purchase_timestamp"), F.asc("order_id")).limit(n)


def table_shape(t: Tables) -> DataFrame:
    """Row and column count of each table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(len(df.columns)).cast("int").alias("column_count"))
             for name, df in t.stored_items()]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _rows_from_structs(one_row: DataFrame, structs: list) -> DataFrame:
    return one_row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def column_info(t: Tables) -> DataFrame:
    """Per table and column: position, stored type and non-null count."""
    parts = []
    for name, df in t.stored_items():
        counts = df.selectExpr(*[f"count({X.sql_ident(c)}) AS n{i}" for i, c in enumerate(df.columns)])
        rows = ", ".join(f"{X.sql_str(f.name)}, {i + 1}, {X.sql_str(f.dataType.simpleString())}, n{i}"
                         for i, f in enumerate(df.schema.fields))
        parts.append(counts.selectExpr(
            f"{X.sql_str(name)} AS table_name",
            f"stack({len(df.columns)}, {rows}) AS (column_name, position, data_type, non_null_count)"
        ).selectExpr("table_name", "column_name", "CAST(position AS INT) AS position", "data_type",
                     "CAST(non_null_count AS BIGINT) AS non_null_count"))
    return _union(parts)


def _exact_mean(dtype: T.DataType, x) -> object:
    """Mean as a double; decimals and integers divide exactly before the cast."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.avg(x)
    total = F.sum(x).cast("decimal(22,2)") if isinstance(dtype, T.DecimalType) else F.sum(x).cast("decimal(20,0)")
    return F.try_divide(total, F.count(x).cast("decimal(20,0)")).cast("double")


def numeric_stats(df: DataFrame, cols: list[str], exact: bool = True,
                  accuracy: int = 10000, quantiles: bool = True) -> list:
    """Aggregate expressions for the summary statistics of ``cols``.

    Quartiles are exact and linearly interpolated (``percentile``) or, with
    ``exact=False``, approximate (``percentile_approx``) with rank error at
    most ``1/accuracy`` of the count.
    """
    out = []
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`")
        xd = x.cast("double")
        if exact:
            qs = F.percentile(xd, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        else:
            qs = F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy).cast("array<double>")
        out += [F.count(x).alias(f"c{i}"), _exact_mean(df.schema[c].dataType, x).alias(f"m{i}"),
                F.stddev_samp(xd).alias(f"s{i}"), F.min(x).cast("double").alias(f"lo{i}"),
                F.max(x).cast("double").alias(f"hi{i}")]
        if quantiles:
            out.append(qs.alias(f"q{i}"))
    return out


def _stat_struct(i: int, labels: list) -> object:
    return F.struct(*labels,
                    F.col(f"c{i}").cast("bigint").alias("count"),
                    F.col(f"m{i}").alias("mean"),
                    F.when(F.col(f"c{i}") >= 2, F.col(f"s{i}")).alias("std"),
                    F.col(f"lo{i}").alias("min"),
                    F.col(f"q{i}")[0].alias("q25"), F.col(f"q{i}")[1].alias("q50"),
                    F.col(f"q{i}")[2].alias("q75"),
                    F.col(f"hi{i}").alias("max"))


def _describe(df: DataFrame, cols: list[str], labels: list[tuple], label_names: list[str],
              method: str, quartiles: dict | None = None) -> DataFrame:
    """Summary statistics of ``cols`` of ``df``, one row per column, labelled by ``labels``.

    With ``method="refine"``, ``quartiles`` maps each column to its exact
    quartiles, found beforehand by :func:`exact_quantiles_many`.
    """
    one = df.agg(*numeric_stats(df, cols, exact=True, quantiles=method == "percentile"))
    if method == "percentile":
        return _rows_from_structs(one, [
            _stat_struct(i, [F.lit(v).alias(n) for v, n in zip(lab, label_names)])
            for i, lab in enumerate(labels)])
    if method != "refine":
        raise ValueError(f"unknown quantile method {method!r}")
    if quartiles is None:
        quartiles = exact_quantiles(df, cols, (0.25, 0.5, 0.75))
    structs = []
    for i, (c, lab) in enumerate(zip(cols, labels)):
        q25, q50, q75 = quartiles[c]
        structs.append(F.struct(
            *[F.lit(v).alias(n) for v, n in zip(lab, label_names)],
            F.col(f"c{i}").cast("bigint").alias("count"), F.col(f"m{i}").alias("mean"),
            F.when(F.col(f"c{i}") >= 2, F.col(f"s{i}")).alias("std"), F.col(f"lo{i}").alias("min"),
            F.lit(q25).cast("double").alias("q25"), F.lit(q50).cast("double").alias("q50"),
            F.lit(q75).cast("double").alias("q75"), F.col(f"hi{i}").alias("max")))
    return _rows_from_structs(one, structs)


DESCRIBED_TABLES = ("order_items", "order_payments", "order_reviews", "products", "geolocations")


def describe_numeric(t: Tables, tables=DESCRIBED_TABLES, method: str = "refine") -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of every numeric column.

    ``method="refine"`` finds the exact quartiles with bounded memory per task
    (:func:`mercata.functions.stats.exact_quantiles`); ``"percentile"`` uses
    Spark's ``percentile``, which holds each column's distinct values in one task.
    """
    sources = []
    for name in tables:
        df = t.stored(name)
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
        if cols:
            sources.append((name, df, cols))
    found = [None] * len(sources)
    if method == "refine" and sources:
        found = exact_quantiles_many([(df, cols) for _, df, cols in sources], (0.25, 0.5, 0.75))
    return _union([_describe(df, cols, [(name, c) for c in cols], ["table_name", "column_name"], method, q)
                   for (name, df, cols), q in zip(sources, found)])


APPROX_COLUMNS = (("order_items", "price"), ("order_items", "freight_value"),
                  ("order_payments", "payment_value"))


def describe_numeric_approx(t: Tables, columns=APPROX_COLUMNS, accuracy: int = 10000) -> DataFrame:
    """Exact count, mean and range with approximate quartiles, for cheap profiling.

    ``percentile_approx`` keeps a bounded sketch per partition, so memory does
    not grow with the data; its rank error is at most count / accuracy.
    """
    parts = []
    for name in dict.fromkeys(tn for tn, _ in columns):
        df = t.table(name)
        cols = [c for tn, c in columns if tn == name]
        one = df.agg(*numeric_stats(df, cols, exact=False, accuracy=accuracy))
        structs = []
        for i, c in enumerate(cols):
            structs.append(F.struct(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                F.col(f"c{i}").cast("bigint").alias("count"), F.col(f"m{i}").alias("mean"),
                F.col(f"lo{i}").alias("min"), F.col(f"q{i}")[0].alias("q25"),
                F.col(f"q{i}")[1].alias("q50"), F.col(f"q{i}")[2].alias("q75"),
                F.col(f"hi{i}").alias("max")))
        parts.append(_rows_from_structs(one, structs))
    return _union(parts)


def describe_categorical(t: Tables, tables=("shop_orders", "customers")) -> DataFrame:
    """Per text column: non-null count, distinct values, most frequent value and its rows.

    Ties for the most frequent value go to the smallest by code point.
    """
    spark = t.orders.sparkSession
    parts = []
    listing = []
    for name in tables:
        df = t.stored(name)
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        listing += [(name, c) for c in cols]
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in cols]))
            .alias("_r")).select(F.lit(name).alias("table_name"), "_r.*")
        parts.append(long.where(F.col("value").isNotNull())
                     .groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    freq = _union(parts)
    per_col = freq.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min(F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"))).alias("_top"))
    names = spark.createDataFrame(listing, "table_name string, column_name string")
    return (names.join(per_col, ["table_name", "column_name"], "left")
            .select("table_name", "column_name",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                    F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
                    F.col("_top.v").alias("top"), (-F.col("_top.k")).cast("bigint").alias("freq")))


def describe_duration(t: Tables, method: str = "refine") -> DataFrame:
    """Statistics of delay and lead time in seconds, over all and over delivered orders."""
    o = with_durations(t.orders).select(
        "delay_seconds", "lead_time_seconds",
        (F.col("order_status") == "delivered").alias("_d"))
    o = o.select("delay_seconds", "lead_time_seconds",
                 F.when(F.col("_d"), F.col("delay_seconds")).alias("delay_delivered"),
                 F.when(F.col("_d"), F.col("lead_time_seconds")).alias("lead_delivered"))
    cols = ["delay_seconds", "lead_time_seconds", "delay_delivered", "lead_delivered"]
    labels = [("delay", "all"), ("lead_time", "all"), ("delay", "delivered"), ("lead_time", "delivered")]
    return _describe(o, cols, labels, ["measure", "population"], method)


def value_counts(t: Tables) -> DataFrame:
    """Non-null value frequencies of the inspected columns, as text."""
    items = enrich_items(t)
    ts = F.col("order_purchase_timestamp")
    sources = [
        (items, "product_category_name", F.col("product_category_name")),
        (items, "product_category_name_english", F.col("product_category_name_english")),
        (t.customers, "customer_unique_id", F.col("customer_unique_id")),
        (t.customers, "customer_state", F.col("customer_state")),
        (t.orders, "purchase_hour", F.hour(ts).cast("string")),
        (t.orders, "purchase_day_name", X.weekday_name(ts)),
        (t.orders, "purchase_month", F.month(ts).cast("string")),
    ]
    parts = [df.select(F.lit(name).alias("column_name"), value.alias("value"))
             .where(F.col("value").isNotNull())
             .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
             for df, name, value in sources]
    return _union(parts)


def orders_overview(t: Tables) -> DataFrame:
    """Total, delivered and canceled orders and the first and last purchase date, as text."""
    o = t.orders
    d = F.to_date("order_purchase_timestamp")
    one = o.agg(
        X.orders_count().alias("total_orders"),
        X.orders_count(F.col("order_status") == "delivered").alias("delivered_orders"),
        X.orders_count(F.col("order_status") == "canceled").alias("canceled_orders"),
        F.min(d).cast("string").alias("first_purchase_date"),
        F.max(d).cast("string").alias("last_purchase_date"))
    return X.metric_rows(one, ["total_orders", "delivered_orders", "canceled_orders",
                               "first_purchase_date", "last_purchase_date"], "string")


def customers_overview(t: Tables) -> DataFrame:
    """Distinct customer ids, persons, states and city spellings."""
    one = t.customers.agg(F.count_distinct("customer_id").alias("customer_ids"),
                          F.count_distinct("customer_unique_id").alias("unique_customers"),
                          F.count_distinct("customer_state").alias("states"),
                          F.count_distinct("customer_city").alias("cities"))
    return X.metric_rows(one, ["customer_ids", "unique_customers", "states", "cities"], "bigint")


def products_overview(t: Tables) -> DataFrame:
    """Distinct products and distinct Portuguese categories."""
    one = t.products.agg(F.count_distinct("product_id").alias("products"),
                         F.count_distinct("product_category_name").alias("categories"))
    return X.metric_rows(one, ["products", "categories"], "bigint")


def items_overview(t: Tables) -> DataFrame:
    """Item rows, distinct orders and distinct sellers in the items."""
    one = t.order_items.agg(F.count(F.lit(1)).alias("item_rows"),
                            F.count_distinct("order_id").alias("orders"),
                            F.count_distinct("seller_id").alias("sellers"))
    return X.metric_rows(one, ["item_rows", "orders", "sellers"], "bigint")


def reviews_overview(t: Tables) -> DataFrame:
    """Review rows, distinct reviewed orders and the mean score."""
    one = t.reviews.agg(F.count(F.lit(1)).alias("review_rows"),
                        F.count_distinct("order_id").alias("orders"),
                        X.round2(X.int_mean("review_score")).alias("avg_score"))
    return X.metric_rows(one, ["review_rows", "orders", "avg_score"], "double")




def load_audit(df: DataFrame, table_name: str) -> DataFrame:
    """Per column of a loaded table: rows, nulls and, for text, the characters stored; one scan.

    Compared between two loads, it shows dropped rows, lost values and cut texts.
    """
    sums, rows = [F.count(F.lit(1)).alias("rows")], []
    for i, field in enumerate(df.schema.fields):
        c, text = F.col(X.sql_ident(field.name)), isinstance(field.dataType, T.StringType)
        length = F.coalesce(F.sum(F.char_length(c)), F.lit(0)) if text else F.lit(None)
        sums += [F.count(c).alias(f"n{i}"), length.cast("bigint").alias(f"length{i}")]
        rows.append(F.struct(F.lit(field.name).alias("column_name"), F.col("rows").alias("row_count"),
                             (F.col("rows") - F.col(f"n{i}")).alias("null_count"), F.col(f"length{i}").alias("text_length")))
    return df.agg(*sums).select(F.explode(F.array(*rows)).alias("audit")).select(F.lit(table_name).alias("table_name"), "audit.*")
