"""The stream of bad reviews against the batch join, whichever table is ahead."""

import collections

import pytest

from mercata.streaming.bad_reviews import bad_reviews_with_orders, run_bad_reviews
from mercata.tables import Tables


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("ahead", ["reviews", "orders"])
def test_equals_the_batch_join_and_resumes(spark, sf001, tmp_path, ahead):
    t = Tables.from_parquet(spark, sf001)
    tables = {"reviews": t.reviews.union(t.reviews.limit(50)), "orders": t.orders}
    behind = "orders" if ahead == "reviews" else "reviews"
    paths = {n: str(tmp_path / n) for n in tables}
    run = lambda: run_bad_reviews(spark, paths["reviews"], paths["orders"], str(tmp_path / "out"), str(tmp_path / "log"), 2)
    tables[ahead].repartition(3).write.parquet(paths[ahead])
    first, second = tables[behind].randomSplit([0.5, 0.5], 1)
    first.write.parquet(paths[behind])
    early = sum(bag(run()).values())
    second.write.mode("append").parquet(paths[behind])
    want = bag(bad_reviews_with_orders(t.reviews, t.orders))
    assert bag(run()) == want and 0 < early < sum(want.values())
    assert bag(run()) == want  # nothing new: no match is repeated
