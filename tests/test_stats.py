"""Exact quantiles against a brute-force sort, and the approximate reports' error bounds."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercata.functions.stats import exact_quantiles
from mercata.operators import insights, profile
from mercata.tables import Tables

PROBS = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)


def brute(values, probs):
    arr = np.array(sorted(values), dtype=float)
    return [float(np.quantile(arr, p)) for p in probs]


@pytest.mark.parametrize("buckets", [4096, 16, 4, 2])
def test_exact_quantiles_match_a_full_sort(spark, buckets):
    rng = random.Random(7)
    rows = [(rng.gauss(0, 1), rng.choice([1.0, 2.0, 2.0, 2.0, 1e9]), float(rng.randint(-3, 3)),
             2.0 ** rng.randint(0, 200)) for _ in range(5000)]
    rows += [(None, None, None, None)] * 3
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = exact_quantiles(df, ["a", "b", "c", "d"], PROBS, buckets=buckets)
    for i, c in enumerate("abcd"):
        assert got[c] == pytest.approx(brute([r[i] for r in rows if r[i] is not None], PROBS), rel=1e-12)


def test_exact_quantiles_of_tiny_and_empty_columns(spark):
    df = spark.createDataFrame([(5.0, None), (5.0, None), (7.0, None)], "x double, y double")
    got = exact_quantiles(df, ["x", "y"], (0.25, 0.5, 1.0))
    assert got["x"] == [5.0, 5.0, 7.0] and got["y"] == [None, None, None]


@pytest.mark.parametrize("edges", [["nan"], ["inf"], ["-inf", "inf", "nan"], ["-inf"] * 9 + ["nan"] * 9, ["1.7e308", "-1.7e308"], ["5e-324"]])
def test_quantiles_with_infinite_missing_and_extreme_numbers(spark, edges):
    values = [1.0, 2.0, 4.0, *map(float, edges)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(df, ["x"], PROBS, buckets=4)["x"]
    ordered = sorted(values, key=lambda v: (math.isnan(v), v if not math.isnan(v) else 0))

    def at(p):
        low, share = divmod(p * (len(values) - 1), 1)
        a, b = ordered[int(low)], ordered[min(int(low) + 1, len(values) - 1)]
        return a if share == 0 or a == b else a + share * (b - a)

    assert got == pytest.approx([at(p) for p in PROBS], nan_ok=True)


def test_approximate_quartiles_are_values_within_rank_bounds(spark, sf001):
    t = Tables.from_parquet(spark, sf001)
    rows = {(r["table_name"], r["column_name"]): r for r in profile.describe_numeric_approx(t).collect()}
    for (table, column), r in rows.items():
        values = sorted(float(v[0]) for v in t.table(table).select(column).where(F.col(column).isNotNull()).collect())
        n = len(values)
        assert r["count"] == n and r["min"] == values[0] and r["max"] == values[-1]
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert q in values
            lo, hi = values.index(q), n - 1 - values[::-1].index(q)
            assert min(abs(lo - p * n), abs(hi - p * n)) <= 0.01 * n or lo <= p * n <= hi


def test_approximate_monthly_buyers_are_close(spark, data_root):
    t = Tables.from_parquet(spark, f"{data_root}/sf0.1")
    exact = {r["month"]: r["n"] for r in (
        t.orders.join(t.customers, "customer_id")
        .groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"))
        .agg(F.count_distinct("customer_unique_id").alias("n")).collect())}
    for r in insights.approx_monthly_buyers(t).collect():
        n = exact.get(r["month"], 0)
        assert abs(r["buyers"] - n) <= (1 if n <= 20 else 0.05 * n)
