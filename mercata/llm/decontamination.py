"""Benchmark passages in documents, by a prefix-filtered join of word shingles.

A document holds a window of an item's words only if it holds every pair of
adjacent words in it. So one pass finds all places where a pair of the benchmark
stands in the corpus, each window waits at its rarest pair only, and those few
places are compared word by word.

Words are runs of letters, digits and characters beyond ASCII, A-Z lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.llm.storage import saved
from mercata.llm.text import let, whole

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def plain_words(text: Column) -> Column:
    """The words of a text in order; none for a null or empty one."""
    spaced = F.translate(whole(text), UPPER + SEPARATORS, UPPER.lower() + " " * len(SEPARATORS))
    return F.array_remove(F.split(spaced, " "), "")


def _pairs(words: Column) -> Column:
    """A hash of each word and the next one; the last word has none."""
    return let(words, lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))),
                                            lambda x, i: F.xxhash64(x, F.get(w, i + 1))))


def item_windows(benchmark: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """The windows of ``width`` words of all items, one row per item and distinct window; a shorter item is one."""
    words = plain_words(F.col(text_col))
    windows = let(words, lambda w: F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - width, F.lit(0))),
                                               lambda i: F.slice(w, i + 1, width)))
    return (benchmark.select(F.col(id_col).cast("string").alias("item"), F.explode(windows).alias("words"))
            .where(F.size("words") > 0).withColumn("window", F.array_join("words", " ")).distinct())


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 10, id_col: str = "doc_id",
               text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its words, the words inside benchmark windows, and the items they come from.

    A window is ``width`` consecutive words of an item, or all words of a
    shorter one. Columns: the id, n_words, n_hit and items (distinct item ids as
    strings, sorted). Null and empty texts have no words, an item without
    words has no window, and one without an id hits words but is not listed.
    Repeated rows are each returned.
    """
    # 128 bits tell rows apart; equal rows share their hits.
    key = F.struct(F.xxhash64(id_col, whole(text_col)).alias("a"), F.xxhash64(whole(text_col), id_col).alias("b"))
    rows = docs.select(key.alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    listed = saved(item_windows(benchmark, width, item_id_col, item_text_col), "item-windows")
    windows = listed.select("window", "words").distinct()
    window_pairs = windows.select("window", F.size("words").alias("size"), F.posexplode(_pairs(F.col("words"))).alias("offset", "pair"))

    places = saved(rows.select("row", F.posexplode(_pairs(plain_words(F.col("text")))).alias("place", "pair"))
                   .join(window_pairs.select("pair").distinct(), "pair"), "pair-places")
    counts = places.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    # A window with a pair that no document has waits at that pair, and so is never met.
    rarest = (window_pairs.join(counts, "pair", "left")
              .groupBy("window", "size").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "pair", "offset")).alias("at"))
              .select("window", "size", "at.pair", "at.offset"))
    start = F.col("place") - F.col("offset")
    candidates = places.join(rarest, "pair").where(start >= 0).select("row", start.alias("start"), "size", "window")
    one_word = windows.where(F.size("words") == 1).select("window")
    single = (rows.select("row", F.posexplode(plain_words(F.col("text"))).alias("start", "window")).join(one_word, "window")
              .select("row", "start", F.lit(1).alias("size"), "window"))
    met = candidates.union(single).groupBy("row").agg(F.collect_set(F.struct("start", "size", "window")).alias("met"))

    def hits(words: Column) -> Column:
        return F.filter("met", lambda m: F.array_join(F.slice(words, m.start + 1, m.size), " ") == m.window)

    words_of = lambda found: F.size(F.array_distinct(F.flatten(F.transform(
        found, lambda m: F.sequence(m.start, m.start + m.size - 1)))))
    result = lambda words: F.struct(F.size(words).cast("bigint").alias("n_words"), let(hits(words), lambda found: F.struct(
        words_of(found).cast("bigint").alias("n_hit"),
        F.array_distinct(F.transform(found, lambda m: m.window)).alias("windows"))).alias("found"))
    checked = saved(rows.join(met, "row", "left").select("row", "id", let(plain_words(F.col("text")), result).alias("r"))
                    .select("row", "id", "r.n_words", F.coalesce("r.found.n_hit", F.lit(0)).alias("n_hit"),
                            "r.found.windows"), "checked-windows")
    items = (checked.select("row", F.explode("windows").alias("window")).join(listed.select("window", "item"), "window")
             .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return (checked.join(items, "row", "left")
            .select(F.col("id").alias(id_col), "n_words", "n_hit",
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
