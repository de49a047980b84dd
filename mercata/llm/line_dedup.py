"""Boilerplate lines by the number of distinct sites that carry them.

A HyperLogLog sketch of sites is built per line hash on each map task and the
sketches merge in the aggregation, so a line on millions of pages costs a few
hundred bytes per task. Lines whose estimate lies near the threshold get an
exact distinct count. A line on enough sites is removed everywhere but in the
document with the smallest id, so the corpus keeps one copy of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.llm.storage import saved
from mercata.llm.text import WHITE, let, whole


def _lines(docs: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    """One row per line that is not blank: line hash, document, site, place."""
    text = whole(text_col)
    return (docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text).alias("doc"),
                        F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"),
                        F.posexplode(F.split(text, "\n")).alias("place", "line"))
            .where(F.btrim("line", F.lit(WHITE)) != "")
            .select("id", "doc", "site", "place", F.xxhash64("line").alias("key")))


def boilerplate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      site_col: str = "source", min_sites: int = 4,
                      near: float = 0.3) -> DataFrame:
    """Hashes of the lines on at least ``min_sites`` distinct sites, with the document that keeps each.

    Estimates within ``near`` of the threshold are settled by exact counts.
    """
    lines = _lines(docs, id_col, text_col, site_col)
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "doc")
    spread = saved(
        lines.groupBy("key").agg(F.hll_sketch_agg("site", 10).alias("sketch"), F.min(order).alias("first"))
        .select("key", F.col("first.doc").alias("keeper"), F.hll_sketch_estimate("sketch").alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - near)), "line-spread")
    clear = spread.where(F.col("sites") > min_sites * (1 + near)).select("key", "keeper")
    close = spread.where(F.col("sites") <= min_sites * (1 + near)).select("key", "keeper")
    exact = (lines.join(close, "key").groupBy("key", "keeper", "site").agg(F.lit(1).alias("one"))
             .groupBy("key", "keeper").count().where(F.col("count") >= min_sites).select("key", "keeper"))
    return saved(clear.unionByName(exact), "boilerplate-lines")


def _without(text: Column, places: Column) -> Column:
    """The text without the lines at the given places."""
    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    return let(F.split(text, "\n"), rest)


def remove_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       site_col: str = "source", min_sites: int = 4,
                       removed_col: str | None = None) -> DataFrame:
    """``docs`` with cross-site boilerplate lines removed from the text, other columns unchanged.

    Every row stays, also one whose text becomes empty. Null texts stay null,
    null sites count as one site, and repeated rows are treated alike. Lines of
    any length count; only blank lines always stay. ``removed_col`` names a
    further column for the number of removed lines.
    """
    found = boilerplate_lines(docs, id_col, text_col, site_col, min_sites)
    drops = (_lines(docs, id_col, text_col, site_col).join(found, "key")
             .where("doc != keeper").groupBy("doc").agg(F.collect_set("place").alias("places")))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    text = F.col("row").getField(text_col)
    joined = (docs.select(row.alias("row"), F.xxhash64(id_col, whole(text_col)).alias("doc"))
              .join(drops, "doc", "left"))
    columns = [F.when(F.col("places").isNull(), text).otherwise(_without(text, F.col("places"))).alias(c)
               if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns]
    if removed_col:
        columns.append(F.coalesce(F.size("places"), F.lit(0)).cast("bigint").alias(removed_col))
    return joined.select(*columns)
