"""Review-score reports per English category and overall.

A review belongs to an order, not an item, so pairing reviews with items
weighs a review once per item of its order; the category reports here are
defined with that weighting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions import expressions as X
from mercata.operators.model import analytics_reviews
from mercata.operators.places import plain_text
from mercata.operators.products import CATEGORY, _two_sided, order_category_items
from mercata.tables import Tables


def _reviews_by_category(t: Tables) -> DataFrame:
    """One row per review and category of its order, with the order's number of items in the category."""
    return t.reviews.select("order_id", "review_id", "review_score").join(
        order_category_items(t).select("order_id", CATEGORY, "n_items"), "order_id")


def category_review_scores(t: Tables) -> DataFrame:
    """Per English category: distinct reviews and the item-weighted mean, min and max score.

    Each review row pairs with the items of its order, summed per category
    first, so a review of an order with three items of a category weighs three.
    """
    rows = _reviews_by_category(t)
    score = F.col("review_score")
    agg = rows.groupBy(CATEGORY).agg(
        F.count_distinct("review_id").alias("review_count"),
        X.round2(X.exact_ratio(F.sum(F.col("n_items") * score),
                               F.sum(F.when(score.isNotNull(), F.col("n_items"))))).alias("avg_review_score"),
        F.min("review_score").alias("min_score"),
        F.max("review_score").alias("max_score"))
    return agg.orderBy(F.col("avg_review_score").desc_nulls_last(), F.asc_nulls_last(CATEGORY))


def _reviewed_ranking(t: Tables, n: int, min_reviews: int, ascending: bool) -> DataFrame:
    s = F.col("avg_review_score")
    df = (category_review_scores(t).where(F.col("review_count") >= min_reviews)
          .select(CATEGORY, "review_count", "avg_review_score"))
    order = [s.asc_nulls_last() if ascending else s.desc_nulls_last(), F.asc_nulls_last(CATEGORY)]
    return df.orderBy(*order).limit(n)


def best_reviewed_categories(t: Tables, n: int = 10, min_reviews: int = 10) -> DataFrame:
    """Highest mean score among categories with at least ``min_reviews`` reviews."""
    return _reviewed_ranking(t, n, min_reviews, ascending=False)


def worst_reviewed_categories(t: Tables, n: int = 10, min_reviews: int = 10) -> DataFrame:
    """Lowest mean score among categories with at least ``min_reviews`` reviews."""
    return _reviewed_ranking(t, n, min_reviews, ascending=True)


def category_mean_score(t: Tables, n: int = 10) -> DataFrame:
    """Top and bottom ``n`` categories by unrounded mean score, each review weighing as often as its order has items."""
    score = F.col("review_score")
    df = (_reviews_by_category(t).where(F.col(CATEGORY).isNotNull()).groupBy(CATEGORY)
          .agg((F.sum(F.col("n_items") * score) / F.sum(F.when(score.isNotNull(), F.col("n_items")))).alias("mean_score")))
    return _two_sided(df, "mean_score", n, [F.asc(CATEGORY)])


def review_score_distribution(t: Tables) -> DataFrame:
    """Review rows and share per score, highest score first."""
    r = t.reviews
    total = r.agg(F.count(F.lit(1)).alias("_all"))
    return (r.groupBy(F.col("review_score").alias("score")).agg(F.count(F.lit(1)).alias("count"))
            .transform(X.with_one_row, total)
            .select("score", "count", X.pct("count", "_all").alias("pct"))
            .orderBy(F.col("score").desc_nulls_last()))


def review_response_time(t: Tables) -> DataFrame:
    """Per review score: review rows, answered rows and hours from creation to answer.

    Answer times that precede the creation date count as early answers and
    are kept in the mean as negative durations.
    """
    r = analytics_reviews(t).select(
        "review_score", X.seconds_between("review_answer_timestamp", "review_creation_date").alias("_s"))
    agg = r.groupBy(F.col("review_score").alias("score")).agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count("_s").alias("answered_rows"),
        F.count(F.when(F.col("_s") < 0, 1)).alias("answered_before_creation"),
        F.sum("_s").alias("_sum"))
    return agg.select("score", "review_rows", "answered_rows", "answered_before_creation",
                      X.round2(X.exact_ratio("_sum", F.col("answered_rows") * 3600)).alias("avg_response_hours")
                      ).orderBy(F.col("score").desc_nulls_last())


# Upper edges in whole days of the lateness bands; an order later than the
# last edge falls in the open-ended band after it.
LATE_BAND_DAYS = (3, 7, 14)


def review_score_by_delay(t: Tables, edges=LATE_BAND_DAYS) -> DataFrame:
    """Per band of lateness against the estimate: delivered orders, mean review score and share of 1-2 stars.

    Band 0 holds orders delivered on or before the estimate; band k holds
    orders late by more than ``edges[k-2]`` (0 for k = 1) and at most
    ``edges[k-1]`` days, and the last band everything later. Reviews are
    summed per order before the join, so each order is one row; the mean
    score and the low-score share count review rows with a score.
    """
    day = X.SECONDS_PER_DAY
    r = t.reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("_s"), F.count("review_score").alias("_n"),
        F.count(F.when(F.col("review_score") <= 2, 1)).alias("_low"))
    delay = X.seconds_between(X.delivered_at(), X.estimated_at())
    band = F.when(delay <= 0, F.lit(0))
    labels = F.when(F.col("band_order") == 0, F.lit("on time"))
    lo = 0
    for k, hi in enumerate(edges, start=1):
        band = band.when(delay <= hi * day, F.lit(k))
        labels = labels.when(F.col("band_order") == k, F.lit(f"late {lo}-{hi} days"))
        lo = hi
    band = band.otherwise(F.lit(len(edges) + 1))
    labels = labels.otherwise(F.lit(f"late over {lo} days"))
    d = (t.orders.where(X.is_delivered() & X.delivered_at().isNotNull() & X.estimated_at().isNotNull())
         .select("order_id", band.alias("band_order")))
    agg = d.join(r, "order_id", "left").groupBy("band_order").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count(F.when(F.col("_n") > 0, 1)).alias("reviewed_orders"),
        F.sum("_s").alias("_s"), F.sum("_n").alias("_n"), F.sum("_low").alias("_low"))
    return agg.select(
        F.col("band_order").cast("int").alias("band_order"), labels.alias("delay_band"),
        "delivered_orders", "reviewed_orders",
        X.round2(X.exact_ratio("_s", "_n")).alias("avg_review_score"),
        X.pct("_low", "_n").alias("low_score_pct"),
    ).orderBy("band_order")


def review_complaint_words(t: Tables, min_reviews: int = 10) -> DataFrame:
    """Words of review texts with how much more often than usual a review that holds them is bad (score 1 or 2).

    Words are runs of letters, compared without case and accents and counted
    once per review; a review delivered several times counts once.
    """
    texts = t.reviews.select("review_id", "review_score", "review_comment_title", "review_comment_message").distinct()
    # The line break keeps a title's last word apart from the message.
    text = plain_text(F.concat_ws("\n", "review_comment_title", "review_comment_message"))
    found = (texts.select(F.coalesce(F.col("review_score") <= 2, F.lit(False)).cast("int").alias("bad"),
                          F.array_distinct(F.regexp_extract_all(text, F.lit("\\p{L}+"), F.lit(0))).alias("words"))
             .where(F.size("words") > 0))
    share = found.agg(F.avg("bad").alias("bad_share"))
    return (found.select("bad", F.explode("words").alias("word")).groupBy("word")
            .agg(F.count(F.lit(1)).alias("reviews"), F.sum("bad").alias("bad_reviews")).where(F.col("reviews") >= min_reviews)
            .transform(X.with_one_row, share)
            .select("word", "reviews", "bad_reviews",
                    F.try_divide(F.col("bad_reviews") / F.col("reviews"), F.col("bad_share")).alias("lift")))
