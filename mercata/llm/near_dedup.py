"""Near-duplicates by an LSH forest.

Every distinct set of word shingles gets MinHash values, dealt out to several
trees. A tree sorts the sets by its values, so sets with a long common prefix
are neighbours and become candidates. How deep a prefix must be depends on how
crowded its region is. In a crowded region, such as the many edited copies of
one text, neighbours alone would miss links, so every member is also compared
with the region's hub: the member whose values agree most with the majority.
What the forest leaves out is found by a prefix filter, which misses no pair:
with the shingles of every set in one fixed order, two sets that are similar
enough share a shingle near their starts. Rare shingles come first, so texts
made from one template meet only where they share more than the template. Only
sets that the forest has not joined yet are compared.
All candidates are confirmed on their full shingle sets, and links are closed
to components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.llm.components import components
from mercata.llm.hashing import shingle_set
from mercata.llm.storage import saved
from mercata.llm.text import whole

TREES, DEPTH = 16, 4
N_HASHES = TREES * DEPTH
FACTORS = np.random.default_rng(7).integers(1, 2**62, N_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
# Of 64 one-bit hashes, two sets of similarity 0.85 differ in 4.8 +- 2.1.
MAX_BITS = 14
# So many texts show which shingles are common; the order they give affects the time, never the pairs found.
SAMPLED_TEXTS, COMMON_SHINGLES = 20_000, 1_000_000


def min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row of MinHash values per non-empty set."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    joined = np.concatenate(sets)
    return np.stack([np.minimum.reduceat(joined * f, starts) for f in FACTORS], axis=1)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
            sets = [shingle_set(t.as_py()) for t in part.column(2)]
            nodes = [hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets]
            regions, leaves, bits = ([None] * len(sets) for _ in range(3))
            if some := [i for i, s in enumerate(sets) if len(s)]:
                values = min_hashes([sets[i] for i in some])
                mixed = (values ^ (values >> np.uint64(31))) * MIX_B >> np.uint64(32)
                tree = mixed.reshape(len(some), TREES, DEPTH)
                region = ((tree[:, :, 0] * MIX_A + tree[:, :, 1]) * MIX_B + np.arange(TREES, dtype=np.uint64)) * MIX_A
                leaf = (tree[:, :, 2] << np.uint64(31)) ^ tree[:, :, 3]
                bit = (mixed & np.uint64(1)) << np.arange(N_HASHES, dtype=np.uint64)
                for k, i in enumerate(some):
                    regions[i], leaves[i] = region[k].view(np.int64), leaf[k].view(np.int64)
                    bits[i] = int(np.bitwise_or.reduce(bit[k]).view(np.int64))
            longs = pa.list_(pa.int64())
            yield pa.record_batch([part.column(0), part.column(1), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array(nodes, pa.binary()), pa.array(regions, longs), pa.array(leaves, longs),
                                   pa.array(bits, pa.int64())],
                                  names=["id", "row", "n_shingles", "node", "regions", "leaves", "bits"])


def _confirm(percent: int):
    """A function for mapInArrow that keeps pairs of texts whose sets are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, None
        for batch in batches:
            keep = []
            for b, text, hub_text in zip(batch.column(1), batch.column(2), batch.column(3)):
                if b != hub:
                    hub, hub_set = b, shingle_set(hub_text.as_py())
                own = shingle_set(text.as_py())
                common = len(np.intersect1d(own, hub_set, assume_unique=True))
                keep.append(100 * common >= percent * (len(own) + len(hub_set) - common))
            yield pa.record_batch([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _shingle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
            found, counts = np.unique(np.concatenate([shingle_set(t.as_py()) for t in part.column(0)]), return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(counts, pa.int64())], names=["shingle", "n"])


def _prefixes(common, percent: int):
    """A function for mapInArrow that gives the first shingles of each text's set, rare ones first.

    Sets of at least ``percent`` similarity share one of them. ``common`` is a
    broadcast of the common shingles, sorted, and their counts.
    """
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = common.value
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                sizes, firsts = [], []
                for text in part.column(1):
                    own = shingle_set(text.as_py())
                    at = np.searchsorted(hashes[:-1], own)
                    order = np.argsort(np.where(hashes[at] == own, counts[at], 0), kind="stable")
                    sizes.append(len(own))
                    firsts.append(own[order[:len(own) + 1 - -(-percent * len(own) // 100)]].view(np.int64))
                yield pa.record_batch([part.column(0), pa.array(sizes, pa.int64()), pa.array(firsts, pa.list_(pa.int64()))],
                                      names=["row", "size", "first"])

    return prefixes


def unjoined_pairs(rows: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """All pairs of nodes with different labels that may be similar enough, by a prefix filter.

    ``rows`` has row and text; ``labels`` has node, its row and label.
    """
    spark = rows.sparkSession
    every = -(-max(labels.count(), 1) // SAMPLED_TEXTS)
    counted = (rows.where(F.pmod("row", F.lit(every)) == 0).select("text").mapInArrow(_shingle_counts, "shingle bigint, n bigint")
               .groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 1")
               .orderBy(F.col("n").desc(), "shingle").limit(COMMON_SHINGLES).toArrow())
    hashes = counted.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    # The last entry stands for shingles beyond the table.
    common = spark.sparkContext.broadcast((np.append(hashes[order], np.uint64(0)),
                                           np.append(counted.column("n").to_numpy()[order], 0)))
    # A shingle at place p of a set of s leaves s - p for the overlap, enough for partners of at most ``reach`` shingles.
    reach = F.floor((F.col("size") - F.col("place")) * (100 + percent) / percent + 1e-6) - F.col("size")
    postings = (rows.select("row", "text").mapInArrow(_prefixes(common, percent), "row bigint, size bigint, first array<bigint>")
                .join(labels.select("row", F.xxhash64("label").alias("label")), "row")
                .select("row", "label", "size", F.posexplode("first").alias("place", "shingle"))
                .select("shingle", "row", "label", "size", reach.alias("reach")))
    same = Window.partitionBy("shingle")
    mixed = saved(postings.withColumns({"low": F.min("label").over(same), "high": F.max("label").over(same),
                                        "open": F.max(F.col("reach") >= F.col("size")).over(same)})
                  .where("low != high and open").select("shingle", "row", "label", "size", "reach"), "postings")
    # Of two nodes with different labels, one at least is outside the shingle's largest label.
    largest = (mixed.groupBy("shingle", "label").count()
               .groupBy("shingle").agg(F.max(F.struct("count", "label")).alias("top")).select("shingle", "top.label"))
    split = saved(mixed.join(largest.withColumnRenamed("label", "top"), "shingle")
                  .withColumn("outside", F.col("label") != F.col("top")).drop("top"), "postings")
    # The smaller set of a pair reaches sets of its own size.
    small, large = split.where("reach >= size").alias("s"), split.alias("l")
    fits = F.expr("s.shingle = l.shingle and s.label != l.label and s.size <= l.size and l.size <= s.reach and s.size <= l.reach")
    pairs = (small.where("outside").join(large, fits).select("s.row", F.col("l.row").alias("other"))
             .union(small.where("not outside").join(large.where("outside"), fits).select("s.row", F.col("l.row").alias("other"))))
    pairs = pairs.select(F.least("row", "other").alias("row"), F.greatest("row", "other").alias("other")).distinct()
    return (pairs.join(labels.select("row", F.col("node").alias("a")), "row")
            .join(labels.select(F.col("row").alias("other"), F.col("node").alias("b")), "other").select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85,
                    crowded: int = 512, with_row: bool = False) -> DataFrame:
    """Per row of ``docs``: set size, component and whether the row's id names its component.

    Texts are linked when their sets of five-word shingles share at least
    ``percent`` of their union; a shorter text is one shingle. The component is
    the smallest id reachable over links. Null and empty texts link with
    nothing. Rows that repeat an id are compared each for itself; a null id
    is never a component's name unless all its rows have none. ``with_row``
    adds a hash that tells rows of one id apart, and the component's label,
    which tells components of one id apart and is null without words.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, whole(text_col)).alias("row"),
                       whole(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    hashed = saved(rows.mapInArrow(_signatures, f"id {kind}, row bigint, n_shingles bigint, node binary, "
                                   "regions array<bigint>, leaves array<bigint>, bits bigint"), "signatures")
    # Equal sets are one node from here on.
    classes = saved(hashed.where("node is not null").groupBy("node")
                    .agg(F.min("id").alias("id"), F.min_by(F.struct("row", "regions", "leaves", "bits"), "row")
                         .alias("first")).select("node", "id", "first.*"), "shingle-classes")
    placed = (classes.select("node", "bits", F.explode(F.arrays_zip("regions", "leaves")).alias("at"))
              .select("node", "bits", F.col("at.regions").alias("region"), F.col("at.leaves").alias("leaf")))
    shared = saved(placed.groupBy("region").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "regions")
    members = saved(placed.join(shared, "region"), "region-members")

    heavy = (members.groupBy("region", "leaf").count()
             .groupBy("region").agg(F.max(F.struct("count", "leaf")).alias("top"))
             .select("region", F.col("top.leaf").alias("leaf")))
    score = members.join(heavy, ["region", "leaf"]).groupBy("node").agg(F.count(F.lit(1)).alias("score"))
    standing = members.join(score, "node").select("region", "score", "node", "bits")
    hubs = saved(standing.groupBy("region").agg(F.max(F.struct("score", "node", "bits")).alias("x"),
                                                F.min(F.struct(-F.col("score"), "node", "bits")).alias("y"))
                 .select("region", F.explode(F.array(F.struct("x.node", "x.bits"), F.struct("y.node", "y.bits"))).alias("hub")),
                 "hubs")
    alike = lambda a, b: F.bit_count(a.bitwiseXOR(b)) <= MAX_BITS
    to_hub = (members.join(hubs, "region").where(alike(F.col("bits"), F.col("hub.bits")))
              .select(F.col("node").alias("a"), F.col("hub.node").alias("b")).where("a != b").distinct())

    is_crowded = F.col("members") > crowded
    order = Window.partitionBy(
        "region", F.when(is_crowded, F.shiftright("leaf", 31)),
        F.when(is_crowded, F.pmod(F.xxhash64("node"), F.ceil(F.col("members") / crowded)))).orderBy("leaf", "node")
    following = [F.lead(F.struct("node", "bits"), k).over(order) for k in range(1, 7)]
    beside = (members.select("node", "bits", F.array(*following).alias("next"))
              .select("node", "bits", F.explode("next").alias("other")).where("other is not null")
              .where(alike(F.col("bits"), F.col("other.bits")))
              .select(F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b")).distinct())

    to_hub, beside = saved(to_hub, "hub-pairs"), saved(beside, "neighbour-pairs")

    def texts_of(pairs: DataFrame) -> DataFrame:
        named = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        return saved(rows.select("row", "text").join(classes.join(named, "node").select("node", "row"), "row")
                     .select("node", "text"), "texts")

    def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        return (pairs.join(texts.select(F.col("node").alias("a"), "text"), "a")
                .join(texts.select(F.col("node").alias("b"), F.col("text").alias("hub_text")), "b")
                .select("a", "b", "text", "hub_text").mapInArrow(_confirm(percent), "a binary, b binary"))

    texts = texts_of(to_hub.union(beside))
    links = saved(confirmed(to_hub, texts), "hub-links")
    groups = components(links)
    # Neighbours that the hubs have joined already need no check of their own.
    label = lambda side: groups.select(F.col("node").alias(side), F.col("label").alias(f"{side}_label"))
    apart = (beside.join(label("a"), "a", "left").join(label("b"), "b", "left")
             .where("a_label is null or b_label is null or a_label != b_label").select("a", "b"))
    links = links.union(saved(confirmed(apart, texts), "neighbour-links"))

    def labelled(groups: DataFrame) -> DataFrame:
        return saved(classes.select("node", "id", "row").join(groups, "node", "left")
                     .select("node", "id", "row", F.coalesce("label", "node").alias("label")), "labelled-nodes")

    named_groups = labelled(components(links))
    left_out = saved(unjoined_pairs(rows, named_groups, percent), "unjoined-pairs")
    further = saved(confirmed(left_out, texts_of(left_out)), "further-links")
    if not further.isEmpty():
        named_groups = labelled(components(links.union(further)))
    smallest = named_groups.groupBy("label").agg(F.min("id").alias("component_id"))
    by_node = saved(named_groups.join(smallest, "label").select("node", "label", "component_id"), "node-components")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return (hashed.select("id", "row", "n_shingles", "node").join(by_node, "node", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept"), *(["row", "label"] if with_row else [])))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component of near-duplicates, columns unchanged.

    The row with the component's smallest id stays. Of repeated rows one stays;
    documents without words all stay. Components are told apart by their texts,
    so different texts stay even if they share an id or have none.
    """
    found = near_duplicates(docs, id_col, text_col, percent, with_row=True)
    chosen = (found.where("kept").groupBy("label", F.when(F.col("n_shingles") == 0, F.col("row")))
              .agg(F.min("row").alias("row")).select("row"))
    every = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return (docs.select(every.alias("doc"), F.xxhash64(id_col, whole(text_col)).alias("row"))
            .join(chosen, "row").dropDuplicates(["row"])
            .select(*[F.col("doc").getField(c).alias(c) for c in docs.columns]))
