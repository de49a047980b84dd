"""Data-quality checks: nulls, duplicates, key uniqueness, orphans and fan-out.

The generic checks take any DataFrame; the named ones apply them to the keys
the marketplace tables are expected to have. Nothing here stops on a failed
check: every function returns counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions import expressions as X
from mercata.tables import Tables


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _q(c: str):
    return F.col(f"`{c}`")


def null_counts(df: DataFrame, table_name: str, cols: list[str] | None = None) -> DataFrame:
    """``table_name, column_name, null_count`` for ``cols`` (default all), one scan.

    All counts are one global aggregate, then ``stack`` turns the row into one
    row per column.
    """
    cols = list(cols or df.columns)
    one = df.selectExpr("count(1) AS _rows", *[f"count({X.sql_ident(c)}) AS n{i}" for i, c in enumerate(cols)])
    pairs = ", ".join(f"{X.sql_str(c)}, _rows - n{i}" for i, c in enumerate(cols))
    return one.selectExpr(f"{X.sql_str(table_name)} AS table_name",
                          f"stack({len(cols)}, {pairs}) AS (column_name, null_count)"
                          ).selectExpr("table_name", "column_name", "CAST(null_count AS BIGINT) AS null_count")


def null_counts_all(t: Tables) -> DataFrame:
    """Null count of every column of every table."""
    return _union([null_counts(df, name) for name, df in t.stored_items()])


def row_duplicates(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct whole rows (nulls equal) and the surplus, as one row.

    Grouping by every column lets the map-side partial aggregate collapse
    copies before the shuffle, however many copies one row has.
    """
    g = df.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return g.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                 F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(table_name).alias("table_name"), "row_count", "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"))


def row_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Null counts per column and whole-row duplicates of one table from a single shuffle.

    Rows are grouped by every column (copies collapse map-side); the null
    count of a column is then the sum of group sizes where it is null.
    Returns ``table_name, check_name, column_name, value`` rows with
    ``null_count`` per column and one ``duplicate_rows`` row.
    """
    cols = df.columns
    g = df.groupBy(*[_q(c) for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
    one = g.selectExpr("coalesce(sum(_n), 0) AS _rows", "count(1) AS _distinct",
                       *[f"coalesce(sum(CASE WHEN {X.sql_ident(c)} IS NULL THEN _n END), 0) AS n{i}"
                         for i, c in enumerate(cols)])
    rows = ", ".join([f"'null_count', {X.sql_str(c)}, n{i}" for i, c in enumerate(cols)]
                     + ["'duplicate_rows', CAST(NULL AS STRING), _rows - _distinct"])
    return one.selectExpr(f"{X.sql_str(table_name)} AS table_name",
                          f"stack({len(cols) + 1}, {rows}) AS (check_name, column_name, value)"
                          ).selectExpr("table_name", "check_name", "column_name", "CAST(value AS BIGINT) AS value")


def duplicate_rows(t: Tables) -> DataFrame:
    """Whole-row duplicates of every table."""
    return _union([row_duplicates(df, name) for name, df in t.stored_items()])


def key_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows and distinct key values (a null counting as a value), as one row."""
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return g.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                 F.count(F.lit(1)).alias("distinct_keys"))


DUPLICATE_KEY_CHECKS = (
    ("order_items", ("order_id",)),
    ("order_payments", ("order_id",)),
    ("customers", ("customer_unique_id",)),
    ("sellers", ("seller_id",)),
    ("order_items", ("order_id", "order_item_id")),
    ("order_reviews", ("order_id",)),
)


def duplicate_keys(t: Tables, checks=DUPLICATE_KEY_CHECKS) -> DataFrame:
    """Rows beyond the first per key value, for each checked key."""
    return _union([key_counts(t.table(name), list(keys)).select(
        F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
        (F.col("row_count") - F.col("distinct_keys")).alias("extra_rows"))
        for name, keys in checks])


UNIQUE_KEY_CHECKS = (
    ("shop_orders", ("order_id",)),
    ("order_items", ("order_id", "order_item_id")),
    ("sellers", ("seller_id",)),
    ("order_reviews", ("review_id",)),
)


def key_uniqueness(t: Tables, checks=UNIQUE_KEY_CHECKS) -> DataFrame:
    """Row count against distinct key count for the expected keys."""
    return _union([key_counts(t.table(name), list(keys)).select(
        F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
        "row_count", "distinct_keys",
        (F.col("row_count") == F.col("distinct_keys")).alias("is_unique"))
        for name, keys in checks])


def flag_repeated_review_ids(t: Tables) -> DataFrame:
    """Every review row, flagged when its review_id occurs on two or more rows.

    Counts per review_id come from an aggregate (partial aggregation absorbs a
    hot id) and are joined back; adaptive execution splits a skewed join key.
    """
    r = t.reviews.select("review_id", "order_id", "review_score")
    counts = r.groupBy(F.col("review_id").alias("_rid")).agg(F.count(F.lit(1)).alias("_n"))
    return (r.join(counts, F.col("review_id").eqNullSafe(F.col("_rid")), "left")
            .select("review_id", "order_id", "review_score",
                    F.coalesce(F.col("_n") > 1, F.lit(False)).alias("is_repeated")))


def flag_duplicates(df: DataFrame, salt_buckets: int = 32, block: int = 10_000) -> DataFrame:
    """All rows of ``df`` with ``is_duplicate``: true on all but one copy of each identical row.

    Copies are indistinguishable, so the result is rebuilt from counts: rows
    are counted per value, which shuffles them once, and the counts are
    expanded back into rows. A value with more than ``block`` copies is expanded
    in blocks of at most so many, dealt out over ``salt_buckets`` tasks, so no
    task or array has to hold all copies of a frequent row.
    """
    qc = [_q(c) for c in df.columns]
    counts = df.groupBy(*qc).agg(F.count(F.lit(1)).alias("_n"))
    few = counts.where(F.col("_n") <= block).withColumn("_from", F.lit(0).cast("bigint"))
    many = (counts.where(F.col("_n") > block)
            .select("*", F.explode(F.sequence(F.lit(0), F.col("_n") - 1, F.lit(block))).alias("_from"))
            .repartition(*qc, F.pmod("_from", F.lit(salt_buckets * block))))
    exploded = few.union(many).select(*qc, F.explode(F.sequence(
        F.col("_from") + 1, F.least(F.col("_n"), F.col("_from") + block))).alias("_k"))
    return exploded.select(*qc, (F.col("_k") > 1).alias("is_duplicate"))


def flag_duplicate_geolocations(t: Tables) -> DataFrame:
    """Geolocation rows with the surplus copies of identical rows flagged."""
    return flag_duplicates(t.geolocations)


def repeat_customer_ids(t: Tables, n: int = 20) -> DataFrame:
    """The ``n`` persons spread over the most distinct customer records (more than one)."""
    agg = t.customers.groupBy("customer_unique_id").agg(F.count_distinct("customer_id").alias("customer_ids"))
    return (agg.where(F.col("customer_ids") > 1)
            .orderBy(F.col("customer_ids").desc(), F.asc_nulls_last("customer_unique_id")).limit(n))


def _repeated(df: DataFrame, key: str, count_name: str, n: int | None) -> DataFrame:
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)
    if n is None:
        return agg
    return agg.orderBy(F.col(count_name).desc(), F.asc_nulls_last(key)).limit(n)


def multi_payment_orders(t: Tables, n: int = 20) -> DataFrame:
    """The ``n`` orders with the most payment rows, among those with more than one."""
    return _repeated(t.payments, "order_id", "payment_count", n)


def multi_payment_order_count(t: Tables) -> DataFrame:
    """How many orders are paid in more than one payment row."""
    return _repeated(t.payments, "order_id", "payment_count", None).agg(
        F.count(F.lit(1)).alias("orders_with_multiple_payments"))


def multi_review_orders(t: Tables, n: int = 20) -> DataFrame:
    """The ``n`` orders with the most review rows, among those with more than one."""
    return _repeated(t.reviews, "order_id", "review_count", n)


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct non-null values of ``key``."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def orphan_count(left: DataFrame, right: DataFrame, key: str, null_aware: bool = False) -> DataFrame:
    """Distinct non-null ``key`` values of ``left`` absent from ``right``, as one row.

    By default a null on the right hides nothing (anti join). ``null_aware``
    gives SQL ``NOT IN`` semantics, where any null on the right empties the
    result.
    """
    # Both sides use the same distinct-key plan, so checks sharing a table
    # share one shuffle through exchange reuse.
    missing = distinct_keys(left, key).join(distinct_keys(right, key), key, "left_anti")
    n = missing.agg(F.count(F.lit(1)).alias("orphan_keys"))
    if null_aware:
        has_null = right.agg(F.max(F.col(key).isNull().cast("int")).alias("_null"))
        n = n.transform(X.with_one_row, has_null).select(
            F.when(F.col("_null") == 1, F.lit(0)).otherwise(F.col("orphan_keys")).cast("bigint").alias("orphan_keys"))
    return n


def key_presence(frames: list[tuple[str, DataFrame]], key: str) -> DataFrame:
    """One row per distinct non-null ``key`` with a bit for every frame that holds it.

    All frames' key columns go through one aggregate: map-side partial
    aggregation removes repeats before the shuffle, and each frame's key
    column is read once however many checks use it.
    """
    parts = [df.select(F.col(key).alias("key"), F.lit(1 << i).alias("bit")) for i, (_, df) in enumerate(frames)]
    return _union(parts).where(F.col("key").isNotNull()).groupBy("key").agg(F.bit_or("bit").alias("present"))


def _bit(frames: list[tuple[str, DataFrame]], name: str) -> int:
    return 1 << [n for n, _ in frames].index(name)


ORPHAN_CHECKS = (
    ("items_without_orders", "order_items", "shop_orders", "order_id"),
    ("orders_without_items", "shop_orders", "order_items", "order_id"),
    ("products_without_items", "products", "order_items", "product_id"),
    ("sellers_without_items", "sellers", "order_items", "seller_id"),
    ("items_without_products", "order_items", "products", "product_id"),
    ("items_without_sellers", "order_items", "sellers", "seller_id"),
    ("payments_without_orders", "order_payments", "shop_orders", "order_id"),
    ("orders_without_payments", "shop_orders", "order_payments", "order_id"),
    ("reviews_without_orders", "order_reviews", "shop_orders", "order_id"),
    ("orders_without_reviews", "shop_orders", "order_reviews", "order_id"),
)


def orphan_counts(t: Tables) -> DataFrame:
    """The ten referential checks as ``check_name, first_table, key_column, orphan_keys``.

    One key-presence aggregate per key (order, product, seller) answers all
    checks on that key with conditional counts.
    """
    by_key: dict[str, list[tuple[str, str, str]]] = {}
    for check, first, second, key in ORPHAN_CHECKS:
        by_key.setdefault(key, []).append((check, first, second))
    parts = []
    for key, checks in by_key.items():
        names = list(dict.fromkeys([n for _, a, b in checks for n in (a, b)]))
        frames = [(n, t.table(n)) for n in names]
        present = key_presence(frames, key)
        counts = present.agg(*[
            F.count(F.when((F.col("present").bitwiseAND(_bit(frames, a)) != 0) & (F.col("present").bitwiseAND(_bit(frames, b)) == 0), 1))
            .alias(check) for check, a, b in checks])
        pairs = ", ".join(f"{X.sql_str(c)}, {X.sql_str(a)}, {X.sql_str(key)}, {X.sql_ident(c)}" for c, a, _ in checks)
        parts.append(counts.selectExpr(f"stack({len(checks)}, {pairs}) AS (check_name, first_table, key_column, orphan_keys)"))
    return _union(parts).select("check_name", "first_table", "key_column",
                                F.col("orphan_keys").cast("bigint").alias("orphan_keys"))


def orphan_keys(t: Tables) -> DataFrame:
    """Distinct unmatched keys for the ten referential checks."""
    return orphan_counts(t).select("check_name", "orphan_keys")


def key_coverage(t: Tables) -> DataFrame:
    """Distinct order ids in orders, in items, and in both."""
    frames = [("shop_orders", t.orders), ("order_items", t.order_items)]
    present = key_presence(frames, "order_id")
    return present.agg(F.count(F.when(F.col("present").bitwiseAND(1) != 0, 1)).alias("order_ids"),
                       F.count(F.when(F.col("present").bitwiseAND(2) != 0, 1)).alias("item_order_ids"),
                       F.count(F.when(F.col("present") == 3, 1)).alias("common_order_ids"))


def join_cardinality_check(name: str, left: DataFrame, right: DataFrame, key: str,
                           probe_from_right: bool = False) -> DataFrame:
    """Rows and distinct probe values before and after ``left`` left-joined to ``right``.

    Both sides are first counted per key, so the join is one-to-one, a hot key
    is one row, and the fan-out is summed rather than materialised.
    """
    rc = right.groupBy(key).agg(F.count(F.lit(1)).alias("_m")).where(F.col(key).isNotNull())
    lc = left.groupBy(key).agg(F.count(F.lit(1)).alias("_l"))
    probe_after = F.when(F.col("_m").isNotNull(), F.col(key)) if probe_from_right else F.col(key)
    return lc.join(rc, key, "left").agg(
        F.coalesce(F.sum("_l"), F.lit(0)).alias("rows_before"),
        F.sum(F.col("_l") * F.coalesce(F.col("_m"), F.lit(1))).cast("bigint").alias("rows_after"),
        F.count(key).alias("distinct_before"),
        F.count(probe_after).alias("distinct_after"),
    ).select(F.lit(name).alias("check_name"), "rows_before",
             F.coalesce(F.col("rows_after"), F.lit(0)).cast("bigint").alias("rows_after"),
             "distinct_before", "distinct_after")


def join_cardinality(t: Tables) -> DataFrame:
    """Fan-out and lost keys of the joins the quality checks perform."""
    o, i, p, s, pay, r = t.orders, t.order_items, t.products, t.sellers, t.payments, t.reviews
    checks = [
        ("orders_items", o, i, "order_id", False),
        ("items_products", i, p, "product_id", False),
        ("items_sellers", i, s, "seller_id", False),
        ("products_items", p, i, "product_id", False),
        ("payments_orders", pay, o, "order_id", False),
        ("items_by_seller", i, s, "seller_id", True),
        ("reviews_orders", r, o, "order_id", False),
    ]
    return _union([join_cardinality_check(*c) for c in checks])


# Per table: its column, the table whose column of that name must hold the value, and the fault otherwise.
REFERENCES = {
    "order_items": (("order_id", "shop_orders", "unknown order"), ("product_id", "products", "unknown product"),
                    ("seller_id", "sellers", "unknown seller")),
    "order_payments": (("order_id", "shop_orders", "unknown order"),),
    "order_reviews": (("order_id", "shop_orders", "unknown order"),),
}


def unknown_ids(t: Tables, name: str, column: str, other: str) -> DataFrame:
    """The distinct values of a table's ``column`` that the whole table ``other`` lacks."""
    return distinct_keys(t.stored(name), column).join(t.stored(other).select(column), column, "left_anti")


def judged_rows(t: Tables, name: str, unknown: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of a table as stored, each with an ``outcome``: 'accepted' or the first fault that applies.

    Of identical rows, all but one are a 'repeated row'. ``unknown`` has the
    ``unknown_ids`` of every reference of the table by column; these are few as a
    rule, so rows need no shuffle to meet them. A null refers to nothing.
    """
    table = t.stored(name)
    rows = flag_duplicates(table)
    outcome = F.when(F.col("is_duplicate"), "repeated row")
    for column, other, fault in REFERENCES.get(name, ()):
        lacking = f"_not_in_{other}"
        rows = rows.join(unknown[column].withColumn(lacking, F.lit(True)), column, "left")
        outcome = outcome.when(F.col(column).isNull() | F.col(lacking), fault)
    return rows.select(*[_q(c) for c in table.columns], outcome.otherwise("accepted").alias("outcome"))
