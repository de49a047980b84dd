"""Mixing sources to target weights by minimum-cost flow.

Documents may belong to several sources. They are aggregated by membership
pattern, and a small flow network routes the words of each pattern to the
quotas of its sources; every further repetition of a document costs more than
the one before, so repeats spread over all documents before any is used a
third time. Within a pattern, a seeded hash order decides which documents are
repeated once more.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.llm.storage import saved, shuffle_partitions
from mercata.llm.text import whole, words


def capped_targets(sizes: Mapping[str | None, int], weights: Sequence[float] = (1, 2, 3),
                   max_repeats: int = 3) -> dict[str | None, float]:
    """Each source's target: its weight's share of all words, at most ``max_repeats`` times its size.

    Sources take the weights in turn, ordered by code point with null last.
    What a capped source cannot use is shared among the others by weight.
    """
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    targets: dict[str | None, float] = {}
    while len(targets) < len(ordered):
        free = [s for s in ordered if s not in targets]
        rest = sum(sizes.values()) - sum(targets.values())
        share = rest / sum(weight[s] for s in free)
        over = [s for s in free if share * weight[s] > max_repeats * sizes[s]]
        targets |= {s: float(max_repeats * sizes[s]) for s in over} if over else {
            s: share * weight[s] for s in free}
    return targets


def route(capacity: Mapping[frozenset, int], quotas: Mapping[Hashable, int],
          max_repeats: int = 3) -> dict[tuple[frozenset, Hashable], int]:
    """Words that each pattern gives to each of its sources, at the least cost of repetition.

    A pattern's first use is free and its r-th costs r - 1 per word. Shortest
    augmenting paths through the residual network find the cheapest of the
    largest flows.
    """
    order = lambda items: sorted(items, key=repr)
    arcs: list[list] = []  # target node, free capacity, cost; the reverse arc is at index ^ 1
    out: dict[Hashable, list[int]] = {}

    def arc(a: Hashable, b: Hashable, free: int, cost: int) -> int:
        arcs.extend(([b, free, cost], [a, 0, -cost]))
        out.setdefault(a, []).append(len(arcs) - 2)
        out.setdefault(b, []).append(len(arcs) - 1)
        return len(arcs) - 2

    given = {}
    for pattern in sorted(capacity, key=lambda p: repr(order(p))):
        for r in range(max_repeats):
            arc("start", ("pattern", pattern), capacity[pattern], r)
        for source in order(pattern):
            given[pattern, source] = arc(("pattern", pattern), ("source", source),
                                         max_repeats * capacity[pattern], 0)
    for source in order(quotas):
        arc(("source", source), "end", quotas[source], 0)
    while True:
        cost, via, queue = {"start": 0}, {}, deque(["start"])
        while queue:
            node = queue.popleft()
            for i in out.get(node, ()):
                to, free, step = arcs[i]
                if free > 0 and cost[node] + step < cost.get(to, float("inf")):
                    cost[to], via[to] = cost[node] + step, i
                    queue.append(to)
        if "end" not in via:
            return {k: arcs[i ^ 1][1] for k, i in given.items()}
        path, node = [], "end"
        while node != "start":
            path.append(via[node])
            node = arcs[via[node] ^ 1][0]
        amount = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= amount
            arcs[i ^ 1][1] += amount


def mix(docs: DataFrame, sources_col: str = "sources", id_col: str = "doc_id", size_col: str = "size",
        weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """Per row of ``docs``: how many of its words the mix takes, repeats counted.

    ``sources_col`` is an array of source names, where null is a source too.
    A document in several sources counts towards the size of each, and the
    flow decides which of them its words serve. Returns the id, the sources,
    the size and ``taken``. One document per pattern may be taken in part, so
    that each pattern meets its share exactly. Rows of size 0 take nothing;
    reruns with the same seed agree. The driver handles one row per pattern
    of sources, not per document.
    """
    spark = docs.sparkSession
    bits = (16 * shuffle_partitions(spark)).bit_length()
    draw = F.xxhash64(F.lit(seed), "id")
    rows = docs.select(F.col(id_col).alias("id"), F.array_sort(F.array_distinct(sources_col)).alias("pattern"),
                       F.col(size_col).cast("bigint").alias("size"), draw.alias("draw"),
                       F.shiftrightunsigned(draw, 64 - bits).alias("bucket"))
    totals = {tuple(r["pattern"]): r["size"]
              for r in rows.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    sizes: dict[str | None, int] = {}
    for pattern, size in totals.items():
        for source in pattern:
            sizes[source] = sizes.get(source, 0) + size
    quotas = {s: round(t) for s, t in capped_targets(sizes, weights, max_repeats).items()}
    flow = route({frozenset(p): n for p, n in totals.items()}, quotas, max_repeats)
    shares = []
    for pattern, size in totals.items():
        words_out = sum(flow[frozenset(pattern), s] for s in set(pattern))
        shares.append((list(pattern), words_out // size if size else 0, words_out % size if size else 0))
    share = spark.createDataFrame(shares, "pattern array<string>, passes bigint, rest bigint")
    # Running totals in hash order: over buckets first, then inside each small bucket. A bucket is
    # the leading bits of the hash, so the order is the same however many buckets there are.
    before = Window.partitionBy("pattern").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("pattern", "bucket").agg(F.sum("size").alias("bucket_size"))
              .select("pattern", "bucket", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)).alias("start"))
              .join(share, "pattern"))
    inside = (Window.partitionBy("pattern", "bucket").orderBy("draw", "id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    once_more = F.least("size", F.greatest(F.lit(0), F.col("rest") - F.col("start") - F.col("ahead")))
    return (rows.withColumn("ahead", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(starts, ["pattern", "bucket"])
            .select(F.col("id").alias(id_col), F.col("pattern").alias(sources_col), F.col("size").alias(size_col),
                    (F.col("passes") * F.col("size") + once_more).alias("taken")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                **options) -> DataFrame:
    """The mix of a table with one source per document.

    Returns per row the id, ``size`` (words), ``source_size``, the source's
    ``target`` and the words ``taken``. A null text has size 0; a null source
    is a source of its own.
    """
    spark = docs.sparkSession
    sized = saved(docs.select(F.col(id_col).alias("doc_id"), F.array(source_col).alias("sources"),
                              F.size(words(whole(text_col))).cast("bigint").alias("size")), "document-sizes")
    sizes = {r["source"]: r["size"] for r in
             sized.groupBy(F.col("sources")[0].alias("source")).agg(F.sum("size").alias("size")).collect()}
    targets = capped_targets(sizes, **{k: v for k, v in options.items() if k != "seed"})
    by_source = spark.createDataFrame([([s], sizes[s], targets[s]) for s in sizes],
                                      "sources array<string>, source_size bigint, target double")
    return (mix(sized, **options).join(by_source, "sources")
            .select(F.col("doc_id").alias(id_col), "size", "source_size", "target", "taken"))


def repeat_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                     **options) -> DataFrame:
    """``docs`` with every row as often as the mix takes it, columns unchanged.

    Documents are taken whole: one that the mix takes in part stays if at
    least half of it is taken. Documents without words are left out.
    """
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        F.xxhash64(id_col, whole(text_col)).alias("row"))
    taken = (mix_sources(keyed.select("row", F.col("doc").getField(text_col).alias("text"),
                                      F.col("doc").getField(source_col).cast("string").alias("source")), "row", **options)
             .where("size > 0").groupBy("row")
             .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("times")).where("times > 0"))
    return (keyed.join(taken, "row").select("doc", F.explode(F.array_repeat(F.lit(1), F.col("times"))))
            .select(*[F.col("doc").getField(c).alias(c) for c in docs.columns]))
