"""Column helpers: exact rounding, ratios, durations and calendar parts.

Money stays decimal until the final rounding, so sums do not depend on how
Spark partitions the data. Ratios divide decimals of scale 18, round half
away from zero to two places and only then become doubles. Calendar parts
come from zone-free arithmetic (``to_date``, ``hour``, ``dayofweek``), never
from functions that consult the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# English weekday names in the order of dayofweek() (1 = Sunday).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

_COUNT = "decimal(20,0)"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: Column | str) -> Column:
    """Round half away from zero to 2 places and return a double."""
    return F.round(col(c), 2).cast("double")


def exact_ratio(num: Column | str, den: Column | str, scale: int = 1) -> Column:
    """``scale * num / den`` over counts in decimal arithmetic; null when den is 0.

    Both sides are widened to decimal(20,0), so the quotient keeps 18
    fractional digits and rounding it afterwards is exact.
    """
    n = col(num).cast(_COUNT)
    if scale != 1:
        n = n * F.lit(scale).cast(_COUNT)
    return F.try_divide(n, F.nullif(col(den).cast(_COUNT), F.lit(0).cast(_COUNT)))


def pct(num: Column | str, den: Column | str) -> Column:
    """100 x num / den over counts, rounded to 2 places; null for a zero den."""
    return round2(exact_ratio(num, den, 100))


def ratio2(num: Column | str, den: Column | str) -> Column:
    """num / den over integers, rounded to 2 places; null for a zero den."""
    return round2(exact_ratio(num, den))


def money_ratio(num: Column | str, den: Column | str, scale: int = 1) -> Column:
    """``scale * num / den`` for decimal amounts; null when den is 0 or null.

    Amounts are widened to decimal(22,2), which keeps 16 fractional digits
    in the quotient.
    """
    n = col(num).cast("decimal(22,2)")
    if scale != 1:
        n = (n * F.lit(scale).cast("decimal(5,0)")).cast("decimal(22,2)")
    return F.try_divide(n, F.nullif(col(den).cast("decimal(22,2)"), F.lit(0).cast("decimal(22,2)")))


def money_mean(c: Column | str) -> Column:
    """Exact mean of a decimal column (sum over non-null count), unrounded."""
    return F.try_divide(F.sum(col(c)), F.nullif(F.count(col(c)), F.lit(0)).cast(_COUNT))


def int_mean(c: Column | str) -> Column:
    """Exact mean of an integer column as a decimal of scale 18, unrounded."""
    return F.try_divide(F.sum(col(c)).cast(_COUNT), F.nullif(F.count(col(c)), F.lit(0)).cast(_COUNT))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``; null when either is null.

    Subtracting zone-free timestamps gives a day-time interval, and casting
    that to bigint counts its seconds without any daylight-saving shift.
    """
    return (col(later) - col(earlier)).cast("bigint")


def days_trunc(seconds: Column | str) -> Column:
    """Whole days rounded toward zero (-36 h is -1 day)."""
    s = col(seconds)
    return ((s - s % SECONDS_PER_DAY) / SECONDS_PER_DAY).cast("bigint")


def days_floor(seconds: Column | str) -> Column:
    """Whole days rounded down (-36 h is -2 days)."""
    s = col(seconds)
    return ((s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("bigint")


def fractional_days(seconds: Column | str) -> Column:
    """Seconds as exact fractional days (decimal, unrounded)."""
    return col(seconds).cast(_COUNT) / F.lit(SECONDS_PER_DAY).cast(_COUNT)


def weekday_name(ts: Column | str) -> Column:
    """English full weekday name of a zone-free timestamp or date."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.dayofweek(F.to_date(col(ts))))


def month_start(ts: Column | str) -> Column:
    """First day of the month containing a zone-free timestamp, as a date."""
    return F.trunc(F.to_date(col(ts)), "month")


def period_start(ts: Column | str, grain: str) -> Column:
    """First day of the day, month, quarter or year containing ``ts``."""
    d = F.to_date(col(ts))
    if grain == "day":
        return d
    if grain in ("month", "quarter", "year"):
        return F.trunc(d, grain)
    raise ValueError(f"unknown grain {grain!r}; use day, month, quarter or year")


def year_month(ts: Column | str) -> Column:
    """'YYYY-MM' of a zone-free timestamp or date."""
    d = F.to_date(col(ts))
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def signed_pct_text(p: Column | str) -> Column:
    """A percentage as display text with sign and one decimal, such as '+12.3%'."""
    r = F.round(col(p).cast("decimal(38,18)"), 1).cast("decimal(38,1)")
    sign = F.when(r >= 0, F.lit("+")).otherwise(F.lit(""))
    return F.concat(sign, r.cast("string"), F.lit("%"))


def ranked(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based rank.

    The limit runs as a distributed top-k; the numbering then sees at most
    ``n`` rows, so its single window partition stays tiny.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def metric_rows(df: DataFrame, metrics: list[str], value_type: str,
                metric_col: str = "metric", value_col: str = "value") -> DataFrame:
    """Turn a one-row aggregate into ``(metric, value)`` rows in the given order."""
    casted = df.select(*[F.col(m).cast(value_type).alias(m) for m in metrics])
    return casted.unpivot([], metrics, metric_col, value_col)


def is_delivered() -> Column:
    """The order status is exactly 'delivered'."""
    return F.col("order_status") == "delivered"


def delivered_at() -> Column:
    return F.col("order_delivered_customer_date")


def estimated_at() -> Column:
    return F.col("order_estimated_delivery_date")


def item_value() -> Column:
    """Item revenue: price plus freight, exact in cents."""
    return F.col("price") + F.col("freight_value")


def orders_count(cond: Column | None = None) -> Column:
    """Orders in an order-grain frame (one row per order), optionally where ``cond``.

    order_id is the key of the orders table, so counting its non-null values
    on a frame with one row per order counts distinct orders without the
    extra shuffle a distinct count needs.
    """
    oid = F.col("order_id")
    return F.count(oid if cond is None else F.when(cond, oid))


def sql_ident(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_str(text: str) -> str:
    """A string literal for a SQL expression."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def with_one_row(df: DataFrame, one: DataFrame) -> DataFrame:
    """Append the columns of ``one`` to every row of ``df``.

    ``one`` must be a global aggregate (no grouping keys), so it holds at most
    one row however large the data grows; it is broadcast, and ``df`` is
    neither shuffled nor multiplied.
    """
    return df.crossJoin(F.broadcast(one))
