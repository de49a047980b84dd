"""The table bundle: the nine marketplace tables as typed DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercata.schema import RAW_SCHEMAS, TABLE_NAMES


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df`` to ``schema`` by column name.

    Known columns are cast to their fixed type (a value that does not fit
    fails the job under ANSI mode rather than turning into null), missing
    known columns are added as typed nulls, and unknown columns pass through
    as strings after the known ones.
    """
    if [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]:
        return df
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    known = set(schema.fieldNames())
    for name in df.columns:
        if name not in known:
            c = F.col(f"`{name}`")
            if df.schema[name].dataType != T.StringType():
                c = c.cast("string")
            cols.append(c.alias(name))
    return df.select(*cols)


class Tables:
    """Lazily loaded, schema-bound marketplace tables.

    Attributes are plain DataFrames; reading is lazy in Spark anyway, so a
    bundle costs nothing until a query touches a table, and Catalyst prunes
    the columns each query needs down to the Parquet scan.
    """

    def __init__(self, frames: Mapping[str, DataFrame | Callable[[], DataFrame]]):
        missing = [n for n in TABLE_NAMES if n not in frames]
        if missing:
            raise ValueError(f"missing tables: {missing}")
        self._sources = {n: frames[n] for n in TABLE_NAMES}
        self._frames: dict[str, DataFrame] = {}
        self._stored: dict[str, Callable[[], DataFrame]] = {}

    def _get(self, name: str) -> DataFrame:
        # Tables are bound on first use, so a query pays only for what it reads.
        if name not in self._frames:
            src = self._sources[name]
            df = src if isinstance(src, DataFrame) else src()
            self._frames[name] = conform(df, RAW_SCHEMAS[name])
        return self._frames[name]

    def stored(self, name: str) -> DataFrame:
        """A table with the columns, order and types that its source has."""
        if name in self._stored:
            return self._stored[name]()
        src = self._sources[name]
        return src if isinstance(src, DataFrame) else src()

    def stored_items(self) -> list[tuple[str, DataFrame]]:
        return [(n, self.stored(n)) for n in TABLE_NAMES]

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str,
                     names: Mapping[str, str] | None = None,
                     infer_schema: bool = False) -> "Tables":
        """Read ``<data_dir>/<name>.parquet`` for each table.

        By default the scan uses the fixed schema, which Parquet binds by
        column name and which spares reading file footers to infer it; other
        stored columns are then not read, but for profiles. With ``infer_schema`` the stored
        schema is read first, so extra columns pass through as strings.
        ``names`` maps a table name to a different file or folder name.
        """
        names = dict(names or {})
        root = data_dir.rstrip("/")

        def reader(n: str) -> Callable[[], DataFrame]:
            path = f"{root}/{names.get(n, n + '.parquet')}"
            if infer_schema:
                return lambda: spark.read.parquet(path)
            return lambda: spark.read.schema(RAW_SCHEMAS[n]).parquet(path)

        tables = cls({n: reader(n) for n in TABLE_NAMES})
        tables._stored = {n: lambda n=n: spark.read.parquet(f"{root}/{names.get(n, n + '.parquet')}")
                          for n in TABLE_NAMES}
        return tables

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Tables":
        """The tables of a catalog database, such as the one the staging load fills."""
        def reader(n: str) -> Callable[[], DataFrame]:
            return lambda: spark.table(f"`{database}`.`{n}`")

        return cls({n: reader(n) for n in TABLE_NAMES})

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        """Build a bundle from DataFrames; absent tables are empty."""
        full = {}
        for n in TABLE_NAMES:
            full[n] = frames[n] if n in frames else spark.createDataFrame([], RAW_SCHEMAS[n])
        return cls(full)

    def replaced(self, name: str, df: DataFrame) -> "Tables":
        """The bundle with ``df`` as table ``name``, taken as it is, further columns included."""
        other = Tables(self._sources)
        other._frames, other._stored = {**self._frames, name: df}, dict(self._stored)
        return other

    def table(self, name: str) -> DataFrame:
        return self._get(name)

    def items(self):
        return [(n, self._get(n)) for n in TABLE_NAMES]

    @property
    def orders(self) -> DataFrame:
        return self._get("shop_orders")

    @property
    def customers(self) -> DataFrame:
        return self._get("customers")

    @property
    def order_items(self) -> DataFrame:
        return self._get("order_items")

    @property
    def payments(self) -> DataFrame:
        return self._get("order_payments")

    @property
    def reviews(self) -> DataFrame:
        return self._get("order_reviews")

    @property
    def products(self) -> DataFrame:
        return self._get("products")

    @property
    def sellers(self) -> DataFrame:
        return self._get("sellers")

    @property
    def geolocations(self) -> DataFrame:
        return self._get("geolocations")

    @property
    def translation(self) -> DataFrame:
        return self._get("category_translation")
