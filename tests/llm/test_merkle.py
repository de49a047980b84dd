"""The manifest against trees built level by level in plain Python."""

import collections
import hashlib

from pyspark.sql import functions as F

from mercata.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def siblings(levels, at):
    out = []
    for nodes in levels[:-1]:
        out.append(nodes[at ^ 1] if at ^ 1 < len(nodes) else None)
        at //= 2
    return out


def expected(rows):
    """(id, leaf) to (subroot, root, siblings), groups in order of their names and null first."""
    groups = collections.defaultdict(list)
    for doc_id, lang, leaf in rows:
        groups[lang].append((doc_id is not None, doc_id or 0, leaf, doc_id))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for _, _, leaf, _ in sorted(groups[g])]) for g in names}
    top = tree([trees[g][-1][0] for g in names])
    return collections.Counter(
        (doc_id, leaf, trees[g][-1][0], top[-1][0], tuple(siblings(trees[g], i) + siblings(top, at)))
        for at, g in enumerate(names) for i, (_, _, leaf, doc_id) in enumerate(sorted(groups[g])))


def check(spark, ids):
    rows = [(i, lang, sha(str(i), lang or "", str(k))) for k, (i, lang) in enumerate(ids)]
    got = merkle.manifest(spark.createDataFrame(rows, "doc_id long, lang string, leaf string"))
    got = got.withColumn("folded", merkle.folded(F.col("leaf"), F.col("siblings"), F.col("route"))).collect()
    assert collections.Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple(r.siblings)) for r in got) == expected(rows)
    assert all(r.folded == r.root for r in got)


def test_groups_of_many_sizes_and_scattered_ids(spark):
    ids = [(i * 7919 - 9_000_000, "en") for i in range(2500)] + [(i, "é") for i in range(65)]
    ids += [(2**63 - 1, None), (-2**63, None), (63, None), (5, ""), (5, "de")]
    check(spark, ids)


def test_repeated_and_missing_ids(spark):
    check(spark, [(3, "a"), (3, "a"), (None, "a"), (None, "a"), (1, "a"), (64, "a"), (9, None)])


def test_one_leaf_is_the_root_and_no_rows_give_none(spark):
    check(spark, [(1, "x")])
    none = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert merkle.manifest(none).count() == 0


def test_leaves_tell_columns_and_nulls_apart(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("é", "")], "a string, b string")
    got = [r[0] for r in df.select(merkle.leaf_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [sha("2:ab1:c"), sha("1:a2:bc"), sha("-1:-"), sha("1:--"), sha("2:é0:")]


def test_a_changed_row_leads_to_another_root(spark):
    rows = [(i, "en", sha(str(i))) for i in range(5)]
    got = merkle.manifest(spark.createDataFrame(rows, "doc_id long, lang string, leaf string"))
    folded = merkle.folded(F.when(F.col("doc_id") == 4, sha("x")).otherwise(F.col("leaf")), F.col("siblings"), F.col("route"))
    assert {r[0]: r[1] for r in got.select("doc_id", folded == F.col("root")).collect()} == {0: True, 1: True, 2: True, 3: True, 4: False}


def test_columns_with_names_of_the_operator_are_kept(spark):
    df = spark.createDataFrame([(1, "a", "x", 7, 8), (2, "a", "y", 7, 8)], "doc_id long, lang string, leaf string, grp int, word int")
    assert {(r.grp, r.word) for r in merkle.manifest(df).collect()} == {(7, 8)}
