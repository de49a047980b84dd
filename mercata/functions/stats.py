"""Exact quantiles without holding a column's distinct values in one task.

Spark's ``percentile`` keeps a map of every distinct value of a group in the
final aggregation task, which does not fit for high-cardinality columns at
scale. :func:`exact_quantiles` instead narrows, pass by pass, the interval
that holds each target rank. Every pass is one distributed aggregate that
splits each open interval into equal-width buckets and counts rows, smallest
and largest value per bucket; a running count over the (at most ``buckets``)
bucket rows of each interval picks, on the cluster, the bucket holding each
target rank, so one row per target reaches the driver whatever the size of
the data. That bucket, bounded by real data values, becomes the next
interval; a target is done when its interval holds one value. Targets still
open after ``max_passes`` are settled by one pass that counts the values left
inside their (by then narrow) intervals.

Quantiles are interpolated linearly at position ``p * (n - 1)`` of the sorted
values, the same definition as ``percentile``. Infinities sort outside all
finite values and NaN after them; their counts alone settle the ranks they
hold, so only finite values are ever narrowed down.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.session import checkpointed


def _long(df: DataFrame, cols: Sequence[str], first: int = 0) -> DataFrame:
    """(k, v) rows: column index (from ``first``) and value as double, nulls dropped."""
    pairs = F.array(*[F.struct(F.lit(first + i).alias("k"), F.col(f"`{c}`").cast("double").alias("v"))
                      for i, c in enumerate(cols)])
    return df.select(F.explode(pairs).alias("_p")).select("_p.k", "_p.v").where(F.col("v").isNotNull())


def _edge_value(rank: int, below: int, finite: int, above: int) -> float | None:
    """The infinity or NaN at ``rank``, or None if a finite value is there."""
    if below <= rank < below + finite:
        return None
    return -math.inf if rank < below else math.inf if rank < below + finite + above else math.nan


def _between(low: float, high: float, share: float) -> float:
    """The value at ``share`` of the way from ``low`` to ``high``, which may be infinite."""
    return low if share == 0 or low == high else low + share * (high - low)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                    buckets: int = 4096) -> dict[str, list[float | None]]:
    """Exact, linearly interpolated quantiles ``probs`` of each column in ``cols``.

    Returns ``{column: [value per prob]}``, with None for a column without
    values. Values compare as doubles.
    """
    return exact_quantiles_many([(df, list(cols))], probs, buckets)[0]


def exact_quantiles_many(sources: Sequence[tuple[DataFrame, Sequence[str]]], probs: Sequence[float],
                         buckets: int = 4096) -> list[dict[str, list[float | None]]]:
    """:func:`exact_quantiles` for columns of several DataFrames in shared passes.

    All columns are refined together, and each pass reads only the tables
    that still have open targets.
    """
    spark = sources[0][0].sparkSession
    spans: list[tuple[DataFrame, list[str], int]] = []
    first = 0
    for df, cs in sources:
        spans.append((df, list(cs), first))
        first += len(cs)

    def values(ks: set[int]) -> DataFrame:
        parts = []
        for df, cs, start in spans:
            mine = [(start + i, c) for i, c in enumerate(cs) if start + i in ks]
            if mine:
                parts.append(_long(df, [c for _, c in mine], 0).select(
                    F.element_at(F.array(*[F.lit(k) for k, _ in mine]), F.col("k") + 1).alias("k"), "v"))
        return _union(parts)

    all_ks = set(range(first))
    finite = F.when(F.abs("v") < math.inf, F.col("v"))
    bounds = {r["k"]: r for r in values(all_ks).groupBy("k").agg(
        F.count("v").alias("n"), F.count(finite).alias("finite"), F.min(finite).alias("lo"), F.max(finite).alias("hi"),
        F.count_if(F.col("v") == -math.inf).alias("below"), F.count_if(F.col("v") == math.inf).alias("above")).collect()}

    # One target per (column, rank); state is [lo, hi, below, value].
    targets: dict[tuple[int, int], list] = {}
    for k in all_ks:
        b = bounds.get(k)
        if b is None or b["n"] == 0:
            continue
        for p in probs:
            pos = p * (b["n"] - 1)
            for r in {math.floor(pos), math.ceil(pos)}:
                lo, hi = b["lo"], b["hi"]
                edge = _edge_value(r, b["below"], b["finite"], b["above"])
                targets[(k, r)] = [lo, hi, b["below"], lo if edge is None and lo == hi else edge]

    # The lowest and highest value of an interval never share a bucket, so every pass narrows all open ones.
    while open_ := {key: st for key, st in targets.items() if st[3] is None}:
        # Targets that share a column and interval share one bucket count.
        intervals = sorted({(k, st[0], st[1]) for (k, _r), st in open_.items()})
        index = {iv: j for j, iv in enumerate(intervals)}
        ivs = spark.createDataFrame([(j, k, float(lo), float(hi)) for (k, lo, hi), j in index.items()],
                                    "t int, k int, lo double, hi double")
        keys = list(open_)
        # Each target's position inside its interval; the bucket whose running
        # count passes it is picked on the cluster, so one row per target
        # reaches the driver.
        tdf = spark.createDataFrame(
            [(q, index[(key[0], targets[key][0], targets[key][1])], key[1] - targets[key][2])
             for q, key in enumerate(keys)], "q int, t int, off long")
        # Halved values keep the difference of very large ones finite.
        unit = F.when(F.col("hi") - F.col("lo") == math.inf, 0.5).otherwise(1.0)
        place = (F.col("v") * unit - F.col("lo") * unit) / (F.col("hi") * unit - F.col("lo") * unit)
        counts = (values({k for k, _ in open_}).join(F.broadcast(ivs), "k")
                  .where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
                  .select("t", "v", F.least(F.lit(buckets - 1), F.floor(place * buckets)).cast("int").alias("b"))
                  .groupBy("t", "b").agg(F.count("v").alias("c"), F.min("v").alias("bmin"),
                                         F.max("v").alias("bmax")))
        upto = Window.partitionBy("t").orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        hits = (counts.withColumn("_end", F.sum("c").over(upto)).join(F.broadcast(tdf), "t")
                .where((F.col("_end") - F.col("c") <= F.col("off")) & (F.col("off") < F.col("_end")))
                .select("q", "bmin", "bmax", (F.col("_end") - F.col("c")).alias("before")).collect())
        for h in hits:
            state = targets[keys[h["q"]]]
            state[0], state[1], state[2] = h["bmin"], h["bmax"], state[2] + h["before"]
            if h["bmin"] == h["bmax"]:
                state[3] = h["bmin"]

    results: list[dict[str, list[float | None]]] = []
    k = 0
    for _df, cs, _start in spans:
        out: dict[str, list[float | None]] = {}
        for c in cs:
            b = bounds.get(k)
            if b is None or b["n"] == 0:
                out[c] = [None for _ in probs]
            else:
                vals = []
                for p in probs:
                    pos = p * (b["n"] - 1)
                    v0 = targets[(k, math.floor(pos))][3]
                    v1 = targets[(k, math.ceil(pos))][3]
                    vals.append(_between(v0, v1, pos - math.floor(pos)))
                out[c] = vals
            k += 1
        results.append(out)
    return results


def grouped_medians(df: DataFrame, keys: Sequence[str], value: str, passes: int = 2, buckets: int = 1000) -> DataFrame:
    """The exact ``median`` of the finite values of each group; groups without any are absent.

    As in :func:`exact_quantiles`, each pass narrows the interval that holds the
    middle by a distributed count over ``buckets``. Only the distinct values left
    in it are sorted at the end, so a group may be of any size.
    """
    keys = list(keys)
    v = F.col("v")
    values = checkpointed(df.select(*keys, F.col(value).cast("double").alias("v")).where(F.abs(v) < math.inf)
                          .groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("c")))
    # The middle is one rank or two; each is a target of its own, "off" values above its interval's start.
    n = F.col("n")
    spans = (values.groupBy(*keys).agg(F.sum("c").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
             .select(*keys, "lo", "hi", F.posexplode(F.array(F.floor((n - 1) / 2), F.floor(n / 2))).alias("side", "off")))
    upto = Window.partitionBy(*keys, "side").orderBy("lo")
    end = F.col("end")

    def narrowed(spans: DataFrame, place: Column) -> DataFrame:
        inside = values.join(spans, keys).where(v.between(F.col("lo"), F.col("hi")))
        return (inside.groupBy(*keys, "side", "off", place.alias("place"))
                .agg(F.sum("c").alias("c"), F.min("v").alias("lo"), F.max("v").alias("hi"))
                .withColumn("end", F.sum("c").over(upto)).where((end - F.col("c") <= F.col("off")) & (F.col("off") < end))
                .select(*keys, "lo", "hi", "side", (F.col("off") - end + F.col("c")).alias("off")))

    # Halved values keep the difference of very large ones finite.
    share = F.coalesce(F.try_divide(v / 2 - F.col("lo") / 2, F.col("hi") / 2 - F.col("lo") / 2), F.lit(0.0))
    for _ in range(passes):
        spans = narrowed(spans, F.least(F.lit(buckets - 1.0), F.floor(share * buckets).cast("double")))
    return narrowed(spans, v).groupBy(*keys).agg((F.sum(F.col("lo") / 2)).alias("median"))
