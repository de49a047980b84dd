"""Small hand-built tables for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mercata.schema import RAW_SCHEMAS
from mercata.tables import Tables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def frame(spark, table: str, rows: list[dict]):
    schema = RAW_SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark, **rows) -> Tables:
    """A bundle from lists of row dicts per table; absent tables are empty."""
    return Tables.from_frames(spark, **{name: frame(spark, name, r) for name, r in rows.items()})


def order(order_id: str, purchase: str = "2018-01-10 10:00:00", status: str = "delivered",
          customer_id: str | None = None, delivered: str | None = None,
          estimated: str | None = "2018-01-20 00:00:00") -> dict:
    return {"order_id": order_id, "customer_id": customer_id or f"c{order_id}", "order_status": status,
            "order_purchase_timestamp": ts(purchase),
            "order_delivered_customer_date": ts(delivered) if delivered else None,
            "order_estimated_delivery_date": ts(estimated) if estimated else None}


def item(order_id: str, n: int, product_id: str = "p1", seller_id: str = "s1",
         price=10, freight=0) -> dict:
    return {"order_id": order_id, "order_item_id": n, "product_id": product_id, "seller_id": seller_id,
            "shipping_limit_date": ts("2018-01-11 00:00:00"), "price": money(price),
            "freight_value": money(freight)}


def product(product_id: str, category: str | None) -> dict:
    return {"product_id": product_id, "product_category_name": category}


def translation(pt: str, en: str) -> dict:
    return {"product_category_name": pt, "product_category_name_english": en}


def review(review_id: str, order_id: str, score: int, created: str = "2018-01-21 00:00:00",
           answered: str | None = "2018-01-22 10:00:00") -> dict:
    return {"review_id": review_id, "order_id": order_id, "review_score": score,
            "review_creation_date": created, "review_answer_timestamp": answered}


def payment(order_id: str, seq: int, value, kind: str = "credit_card", installments: int = 1) -> dict:
    return {"order_id": order_id, "payment_sequential": seq, "payment_type": kind,
            "payment_installments": installments, "payment_value": money(value)}


def customer(customer_id: str, person: str, city: str = "sao paulo", state: str = "SP") -> dict:
    return {"customer_id": customer_id, "customer_unique_id": person, "customer_zip_code_prefix": "01000",
            "customer_city": city, "customer_state": state}


def shuffle_files(spark) -> dict[str, int]:
    """The bytes of every shuffle file that the local session holds."""
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    every = [files.apply(i) for i in range(files.size())]
    return {f.getName(): f.length() for f in every if f.getName().startswith("shuffle_")}
