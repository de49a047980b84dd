"""Raw and processed file layers.

Raw exports may be CSV or Parquet. CSV is read as text with quoted line
breaks and doubled quotes allowed, a configurable list of null tokens, and
the header's byte-order mark dropped; then every column is bound to its
fixed type by name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercata.schema import RAW_SCHEMAS, TABLE_NAMES
from mercata.tables import Tables, conform

# Texts that the exports use for a missing value.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
               "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
# Only review comments hold line breaks; the other exports are split and read in parallel.
MULTILINE_TABLES = ("order_reviews",)


def table_glob(data_dir: str, table: str) -> str:
    """A pattern for a stream source that matches a table kept as one file or as a folder of files."""
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def _typed(value: Column, field: T.StructField) -> Column:
    """``value`` as the field's type; a text that does not fit fails the job, with ANSI mode on or off."""
    typed = value.try_cast(field.dataType)
    fault = F.concat(F.lit(f"{field.name} holds a malformed value: "), value)
    return F.when(value.isNotNull() & typed.isNull(), F.raise_error(fault).cast(field.dataType)).otherwise(typed)


def read_csv_table(spark: SparkSession, path: str, table: str, null_tokens: Iterable[str] = NULL_TOKENS,
                   multiline: bool | None = None) -> DataFrame:
    """Read one raw CSV export and bind it to the table's fixed schema by name.

    ``multiline`` allows line breaks inside quotes, at the price of one task
    per file; by default only reviews are read so.
    """
    raw = (spark.read.option("header", True)
           .option("multiLine", table in MULTILINE_TABLES if multiline is None else multiline)
           .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("inferSchema", False).option("mode", "FAILFAST").csv(path))
    tokens = list(null_tokens)
    renamed = {c: c.lstrip("\ufeff").strip() for c in raw.columns}
    known = {f.name: f for f in RAW_SCHEMAS[table].fields}
    cols = []
    for c, name in renamed.items():
        value = F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`"))
        cols.append((_typed(value, known[name]) if name in known else value).alias(name))
    return conform(raw.select(*cols), RAW_SCHEMAS[table])


def read_raw(spark: SparkSession, data_dir: str, fmt: str = "parquet", multiline: bool | None = None) -> Tables:
    """The nine raw tables under ``data_dir`` as ``<name>.parquet`` or ``<name>.csv``."""
    if fmt == "parquet":
        return Tables.from_parquet(spark, data_dir, infer_schema=True)
    if fmt == "csv":
        root = data_dir.rstrip("/")
        return Tables({n: read_csv_table(spark, f"{root}/{n}.csv", n, multiline=multiline) for n in TABLE_NAMES})
    raise ValueError(f"unknown format {fmt!r}")


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet, replacing whatever the folder held."""
    df.write.mode("overwrite").parquet(path)


def read_processed(spark: SparkSession, processed_dir: str) -> dict[str, DataFrame]:
    """The processed layer: one Parquet folder per table, types as written."""
    root = processed_dir.rstrip("/")
    return {n: spark.read.parquet(f"{root}/{n}") for n in TABLE_NAMES}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, quoting text that holds separators or line breaks."""
    (df.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
       .option("encoding", "UTF-8").option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False).option("quoteAll", True).csv(path))
