"""A Merkle manifest of a table: any row can be checked against one root digest.

Leaves are ordered by id inside their group. Their places come from a bitmap of
the ids, kept as 64-bit words with the empty ones left out, and a directory of
running counts over the words: a leaf's place is the count before its word plus
the bits below its own. So no leaf is sorted, and no window holds more than a
million directory entries. The tree is then built ten levels at a time: nodes meet in
slot arrays of 1,024, keyed by group and place, and each array folds to one node
of the next. Groups hang under the root in the order of their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.llm.storage import saved

LEVELS = 10  # tree levels per slot array
BLOCK_BITS = 20
NO_ID = -(1 << 57) - 1  # the word of rows without an id, below every other


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 over the columns in order: each is its UTF-8 length, a colon and its value, or a dash for null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _with_counts_before(counts: DataFrame, bits: int = 58) -> DataFrame:
    """``counts`` (grp, word, n) with ``before``: the sum of n over the group's smaller words.

    Words are summed in blocks of 2^20 and the blocks are counted alike, so
    no window holds more rows than that.
    """
    if bits <= BLOCK_BITS:
        inside, blocks = Window.partitionBy("grp"), None
    else:
        inside, blocks = Window.partitionBy("grp", F.shiftright("word", BLOCK_BITS)), _with_counts_before(
            counts.groupBy("grp", F.shiftright("word", BLOCK_BITS).alias("word")).agg(F.sum("n").alias("n")), bits - BLOCK_BITS)
    earlier = F.coalesce(F.sum("n").over(inside.orderBy("word").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = counts.withColumn("before", earlier)
    if blocks is None:
        return counted
    blocks = blocks.select("grp", F.col("word").alias("block"), F.col("before").alias("block_before"))
    return (counted.withColumn("block", F.shiftright("word", BLOCK_BITS)).join(blocks, ["grp", "block"])
            .withColumn("before", F.col("before") + F.col("block_before")).drop("block", "block_before"))


def place_by_id(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each leaf (grp, id, digest, item) with its ``slot`` in its group, and the groups' sizes (grp, n).

    Rows without an id come first. Rows that share an id, which a bitmap cannot
    tell apart, are put in order by digest.
    """
    bit = F.col("id").bitwiseAND(63).cast("int")
    keyed = leaves.withColumn("word", F.coalesce(F.shiftright("id", 6), F.lit(NO_ID)))
    words = saved(keyed.groupBy("grp", "word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
                                                   .alias("bits"), F.count(F.lit(1)).alias("n")), "id-bitmap")
    directory = _with_counts_before(words.select("grp", "word", "n")).drop("n")
    found = saved(keyed.join(words.join(directory, ["grp", "word"]), ["grp", "word"]), "placed-leaves")
    below = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("bigint"), bit))
    unique = F.col("n").eqNullSafe(F.bit_count("bits"))
    in_word = Window.partitionBy("grp", "word").orderBy(F.col("id").asc_nulls_first(), "digest")
    pick = lambda slot: ("grp", slot.cast("bigint").alias("slot"), "digest", "item")
    slots = (found.where(unique).select(*pick(F.col("before") + F.bit_count(F.col("bits").bitwiseAND(below))))
             .union(found.where(~unique).select(*pick(F.col("before") + F.row_number().over(in_word) - 1))))
    return slots, words.groupBy("grp").agg(F.sum("n").alias("n"))


def _fold_once(nodes: Column) -> Column:
    """Every two neighbours become the digest of both; a last single one that of itself."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int")), lambda i: F.sha2(
        F.concat(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))).cast("binary"), 256))


def _levels(nodes: Column, depth: Column) -> Column:
    """The nodes and the ``depth`` levels above them, as an array of arrays."""
    return F.aggregate(F.sequence(F.lit(0), depth), F.array(nodes),
                       lambda done, k: F.when(k == 0, done).otherwise(
                           F.concat(done, F.array(_fold_once(F.element_at(done, -1))))))


def _build(nodes: DataFrame, sizes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The slot arrays of each ten levels, lowest first, and each group's top node (grp, digest, height)."""
    height = F.when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0)
    heights = saved(sizes.select("grp", height.alias("height")), "tree-heights")
    highest = heights.agg(F.max("height")).first()[0] or 0
    arrays = []
    for done in range(0, max(highest, 1), LEVELS):
        depth = F.greatest(F.lit(0), F.least(F.lit(LEVELS), F.col("height") - done))
        met = (nodes.groupBy("grp", F.shiftright("slot", LEVELS).alias("array"))
               .agg(F.array_sort(F.collect_list(F.struct("slot", "digest", "item"))).alias("nodes"))
               .join(heights, "grp").withColumn("depth", depth))
        digests = F.transform("nodes", lambda x: x.digest)
        arrays.append(saved(met.withColumn("levels", _levels(digests, F.col("depth"))), "slot-arrays"))
        nodes = arrays[-1].select("grp", F.col("array").alias("slot"),
                                  F.element_at(F.element_at("levels", -1), 1).alias("digest"), F.lit(None).alias("item"))
    return arrays, nodes.join(heights, "grp").select("grp", "digest", "height")


def _prove(arrays: list[DataFrame], above: DataFrame) -> DataFrame:
    """Each lowest node (grp, slot, digest, item) with its siblings up to the root.

    ``above`` has each group's columns, which are passed on, and the siblings of its top node.
    """
    above = above.withColumn("array", F.lit(0).cast("bigint"))
    passed = [c for c in above.columns if c not in ("grp", "array", "siblings")]
    for level in reversed(arrays):
        beside = lambda levels, at: F.transform(levels, lambda row, k: F.get(row, F.call_function(
            "shiftright", at, k).bitwiseXOR(F.lit(1))))
        own = F.transform("nodes", lambda x, at: F.struct(
            x.slot.alias("slot"), x.digest.alias("digest"), x.item.alias("item"),
            beside(F.slice("levels", F.lit(1), F.col("depth")), at).alias("own")))
        above = (level.join(above, ["grp", "array"]).select("grp", *passed, "siblings", F.inline(own))
                 .select("grp", *passed, F.concat("own", "siblings").alias("siblings"), F.col("slot").alias("array"),
                         "digest", "item"))
    return above.withColumnRenamed("array", "slot")


def manifest(rows: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf") -> DataFrame:
    """``rows`` with what it takes to check each against the root of all.

    ``leaf_col`` holds the rows' digests, ``id_col`` integers. Adds ``subroot``
    (of the row's group), ``root``, ``siblings`` (one digest per level from the
    leaf up, null where a node has none) and ``route``, whose bit k is 1 where
    the sibling of level k stands to the left. A null group is a group of its
    own and the first. An empty table gives no rows.
    """
    grp = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(grp.alias("grp"), F.col(id_col).cast("bigint").alias("id"), F.col(leaf_col).alias("digest"),
                         F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("item"))
    arrays, subroots = _build(*place_by_id(leaves))
    # One row per group from here on.
    tops = saved(subroots.select(F.lit("").alias("grp"), (F.row_number().over(Window.orderBy("grp")) - 1).cast("bigint")
                                 .alias("slot"), "digest", F.struct("grp", "height").alias("item")), "subroots")
    top_arrays, root = _build(tops, tops.groupBy("grp").agg(F.count(F.lit(1)).alias("n")))
    no_siblings = F.array().cast("array<string>")
    groups = (_prove(top_arrays, root.select("grp", F.col("digest").alias("root"), no_siblings.alias("siblings")))
              .select("item.grp", "root", F.col("digest").alias("subroot"), "siblings",
                      F.call_function("shiftleft", F.col("slot"), F.col("item.height")).alias("group_route")))
    return (_prove(arrays, groups)
            .select(*[F.col("item").getField(c).alias(c) for c in rows.columns], "subroot", "root", "siblings",
                    (F.col("group_route") + F.col("slot")).alias("route")))


def folded(leaf: Column, siblings: Column, route: Column) -> Column:
    """The root that a leaf leads to with its siblings; another root than the manifest's shows a changed row."""
    steps = F.transform(siblings, lambda s, k: F.struct(
        s.alias("sibling"), (F.call_function("shiftright", route, k).bitwiseAND(1) == 1).alias("left")))
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(
        F.when(s.left, F.coalesce(s.sibling, F.lit(""))).otherwise(""), node,
        F.when(s.left, "").otherwise(F.coalesce(s.sibling, F.lit("")))).cast("binary"), 256))
