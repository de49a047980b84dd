"""Exact duplicates by content sort.

Rows are range-partitioned on their normalised text by sampled splitters and
sorted externally, so equal texts stand next to each other and a comparison of
whole neighbouring texts finds them. The splitters are short: the first
characters, a hash and a piece number, so the sample that picks them stays
small however long the texts are. The piece number is 0 but for a text with
very many copies, which it splits over tasks; the pieces of one text meet again
by SHA-256, one row per piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.llm.storage import saved, shuffle_partitions
from mercata.llm.text import whole, without_white


def in_pieces(rows: DataFrame, piece_rows: int, most: int) -> DataFrame:
    """``rows`` (id, tag) with the piece of its text's copies that each belongs to.

    Only a text with more than ``piece_rows`` copies has several, at most ``most``.
    """
    crowded = rows.groupBy("tag").count().where(F.col("count") > piece_rows).select(
        "tag", F.least(F.ceil(F.col("count") / piece_rows), F.lit(most)).alias("pieces"))
    # At most one row per ``piece_rows`` rows.
    return (rows.join(F.broadcast(crowded), "tag", "left")
            .withColumn("piece", F.pmod(F.xxhash64("id"), F.coalesce("pieces", F.lit(1))).cast("int")).drop("pieces"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     splitter_chars: int = 24, piece_rows: int = 250) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Texts are equal when identical without white space; null counts as empty,
    so all empty texts form one group. The row with the most code points in
    its original text stays, then the smallest id; a null id comes last, and
    of repeated rows one stays. Texts of up to ``piece_rows`` copies are never
    split. Returns the id, keep_id, group_size, kept and
    text_sha256 (of the normalised text). Other columns are ignored.
    """
    text = whole(text_col)
    rows = (docs.select(F.col(id_col).alias("id"), F.length(text).alias("chars"),
                        without_white(text).alias("content"))
            .select("id", "chars", "content",
                    F.substring("content", 1, splitter_chars).alias("head"),
                    F.xxhash64("content").alias("tag")))
    # A text is split from a quarter of a task's share on, so at most four texts a task are split, whatever the input.
    tasks = shuffle_partitions(docs.sparkSession)
    rows = in_pieces(rows, max(piece_rows, -(-docs.count() // (4 * tasks))), tasks).repartitionByRange("head", "tag", "piece")
    # The range partitioning already clusters these keys: the window adds a sort, no shuffle.
    equal = Window.partitionBy("head", "tag", "piece", "content")
    best_first = (F.col("chars").desc(), F.col("id").asc_nulls_last())
    sorted_rows = saved(
        rows.select("id", "chars", "piece", F.unhex(F.sha2("content", 256)).alias("digest"),
                    F.row_number().over(equal.orderBy(*best_first)).alias("place"),
                    F.count(F.lit(1)).over(equal).alias("copies")), "content-sort")
    # One row per piece of a group, at most the shuffle width for a text however many copies it has.
    group = Window.partitionBy("digest")
    heads = (sorted_rows.where("place = 1")
             .select("digest", "piece",
                     F.first("id").over(group.orderBy(*best_first, "piece")).alias("keep_id"),
                     F.first("piece").over(group.orderBy(*best_first, "piece")).alias("keep_piece"),
                     F.sum("copies").over(group).alias("group_size")))
    return (sorted_rows.join(heads, ["digest", "piece"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    ((F.col("place") == 1) & (F.col("piece") == F.col("keep_piece"))).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
