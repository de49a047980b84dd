"""What people buy together, and how the prices of what they buy move."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions import expressions as X
from mercata.operators.measures import TS
from mercata.operators.model import product_categories
from mercata.tables import Tables


def categories_bought_together(t: Tables) -> DataFrame:
    """Pairs of English categories that the same persons buy, over all their orders, with their lift.

    Lift is the share of persons who buy both against what chance would give.
    A person's categories are at most those of the translation table, so the
    pairs of one person stay few however much they buy.
    """
    category = F.col("product_category_name_english")
    cats = product_categories(t).where(category.isNotNull()).select("product_id", category.alias("category"))
    bought = (t.order_items.select("order_id", "product_id").join(cats, "product_id")
              .join(t.orders.select("order_id", "customer_id"), "order_id")
              .join(t.customers.select("customer_id", "customer_unique_id"), "customer_id"))
    persons = bought.groupBy("customer_unique_id").agg(F.array_sort(F.collect_set("category")).alias("categories"))
    # A category paired with itself carries its own number of buyers.
    pairs = F.flatten(F.transform("categories", lambda a, i: F.transform(
        F.slice("categories", i + 1, F.size("categories")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    counts = persons.select(F.explode(pairs).alias("pair")).groupBy("pair.a", "pair.b").agg(F.count(F.lit(1)).alias("n"))
    buyers = lambda side: counts.where("a = b").select(F.col("a").alias(side), F.col("n").alias(f"buyers_{side}"))
    return (counts.where("a != b").join(buyers("a"), "a").join(buyers("b"), "b")
            .transform(X.with_one_row, persons.agg(F.count(F.lit(1)).alias("buyers")))
            .select(F.col("a").alias("category_a"), F.col("b").alias("category_b"), "buyers_a", "buyers_b",
                    F.col("n").alias("buyers_both"),
                    (F.col("n").cast("double") * F.col("buyers") / (F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("lift")))


def price_changes(t: Tables) -> DataFrame:
    """Sales at another price than the same seller's previous sale of the product.

    The previous sale has an earlier purchase time; of several at that time the
    one with the highest order id and item number counts. Sales are compared
    within a month, and the first of a month with the latest month before it,
    so a product that sells very often is spread over tasks.
    """
    sales = (t.order_items.select("order_id", "order_item_id", "product_id", "seller_id", "price")
             .join(t.orders.select("order_id", F.col(TS).alias("sold_at")), "order_id")
             .withColumns({"month": X.month_start("sold_at"),
                           "sale": F.struct("sold_at", "order_id", "order_item_id", "price")}))
    product = ("product_id", "seller_id")
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("sold_at"))
    earlier = Window.partitionBy(*product, "month").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    months = (sales.groupBy(*product, "month").agg(F.max("sale").alias("latest"))
              .select(*product, "month", F.lag("latest").over(Window.partitionBy(*product).orderBy("month")).alias("before")))
    previous = F.coalesce("within", "before").getField("price")
    return (sales.withColumn("within", F.max("sale").over(earlier)).join(months, [*product, "month"])
            .withColumn("previous_price", previous).where("price != previous_price")
            .select("order_id", "order_item_id", *product, "sold_at", "price", "previous_price",
                    F.when(F.col("previous_price") != 0, (F.col("price") - F.col("previous_price")).cast("double") * 100
                           / F.col("previous_price").cast("double")).alias("change_pct")))
