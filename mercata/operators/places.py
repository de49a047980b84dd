"""City names: one name for all spellings of a city.

City text comes with accents, capitals, stray spaces, state suffixes and
typing errors, which splits every report by city. Spellings are brought to a
standard form, and forms that nearly agree under one zip-code prefix are taken
as one city.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.functions.graphs import connected
from mercata.functions.stats import grouped_medians
from mercata.session import checkpointed
from mercata.tables import Tables

SOURCES = (("customers", "customer"), ("sellers", "seller"), ("geolocations", "geolocation"))


def _accents() -> tuple[str, str]:
    """Accented Latin small letters and their plain forms, by their Unicode decomposition."""
    letters = [(chr(c), unicodedata.normalize("NFD", chr(c))) for c in (*range(0xE0, 0x250), *range(0x1E00, 0x1F00))]
    accented = [(a, d[0]) for a, d in letters if len(d) > 1 and "a" <= d[0] <= "z"]
    return "".join(a for a, _ in accented), "".join(b for _, b in accented)


ACCENTED, PLAIN = _accents()


def plain_text(text: Column) -> Column:
    """Lower case without accents."""
    return F.translate(F.regexp_replace(F.lower(text), "\\p{Mn}", ""), ACCENTED, PLAIN)


def plain_city(city: Column) -> Column:
    """Lower case without accents or surplus white space."""
    return F.trim(F.regexp_replace(plain_text(city), "\\s+", " "))


def standard_city(city: Column, state: Column) -> Column:
    """Lower case without accents, a trailing state code after '-' or '/', or surplus white space."""
    text = plain_city(city)
    code = F.lower(F.trim(state))
    before = F.rtrim(F.left(text, F.length(text) - F.length(code)))
    decorated = (code != "") & text.endswith(code) & F.right(before, F.lit(1)).isin("-", "/")
    return F.when(decorated, F.rtrim(F.left(before, F.length(before) - 1))).otherwise(text)


def city_spellings(t: Tables) -> DataFrame:
    """Rows per spelling, state and zip-code prefix over all tables, with the standard form."""
    parts = []
    for table, name in SOURCES:
        rows = t.table(table).distinct() if table == "geolocations" else t.table(table)
        parts.append(rows.select(F.col(f"{name}_city").alias("spelling"), F.col(f"{name}_state").alias("state"),
                                 F.col(f"{name}_zip_code_prefix").alias("prefix")))
    rows = parts[0].union(parts[1]).union(parts[2])
    return (rows.groupBy("spelling", "state", "prefix").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("form", standard_city(F.col("spelling"), F.col("state"))))


def city_name_matching(t: Tables, chars_per_edit: int = 5) -> DataFrame:
    """Each spelling of a city, as stored with its state, and the city's most frequent standard form.

    Forms of a state are one city if they stand under the same zip-code prefix
    and differ by at most one edit per ``chars_per_edit`` characters of the
    longer one, also through a chain of others. Only the distinct forms of a
    prefix are compared, never its rows.
    """
    counted = checkpointed(city_spellings(t))
    forms = counted.groupBy("state", "prefix", "form").agg(F.length("form").alias("size"))
    a, b = forms.alias("a"), forms.alias("b")
    longer = F.greatest("a.size", "b.size")
    alike = (a.join(b, ["state", "prefix"]).where("a.form < b.form")
             .where(chars_per_edit * F.abs(F.col("a.size") - F.col("b.size")) <= longer)
             .where(chars_per_edit * F.levenshtein("a.form", "b.form") <= longer))
    node = lambda form: F.struct("state", F.col(form).alias("form"))
    groups = connected(alike.select(node("a.form").alias("a"), node("b.form").alias("b")))
    labelled = (counted.groupBy("state", "form").agg(F.sum("n").alias("n"))
                .join(groups.select("node.state", "node.form", F.col("label.form").alias("label")), ["state", "form"], "left")
                .withColumn("label", F.coalesce("label", "form")))
    names = labelled.groupBy("state", "label").agg(F.min(F.struct(-F.col("n"), "form")).alias("top"))
    return (counted.select("spelling", "state", "form").distinct()
            .join(labelled.select("state", "form", "label"), ["state", "form"])
            .join(names.select("state", "label", F.col("top.form").alias("city")), ["state", "label"])
            .select("spelling", "state", "city"))


def dim_places(t: Tables) -> DataFrame:
    """One row per zip-code prefix: its most frequent city and state, centre point and rows per table.

    Identical geolocation rows count once. The centre is the median latitude
    and the median longitude, null without a finite coordinate.
    """
    points = checkpointed(t.geolocations.distinct())
    parts = []
    for table, name in SOURCES:
        rows = points if table == "geolocations" else t.table(table)
        state = F.col(f"{name}_state")
        parts.append(rows.select(F.col(f"{name}_zip_code_prefix").alias("zip_code_prefix"),
                                 standard_city(F.col(f"{name}_city"), state).alias("city"), state.alias("state"),
                                 F.lit(table).alias("source")))
    n = lambda table: F.sum(F.when(F.col("source") == table, F.col("n")).otherwise(0))
    named = (parts[0].union(parts[1]).union(parts[2]).groupBy("zip_code_prefix", "city", "state", "source")
             .agg(F.count(F.lit(1)).alias("n")).groupBy("zip_code_prefix", "city", "state")
             .agg(F.sum("n").alias("n"), *[n(table).alias(table) for table, _ in SOURCES])
             .groupBy("zip_code_prefix").agg(F.min(F.struct(-F.col("n"), "city", "state")).alias("top"),
                                             *[F.sum(table).alias(table) for table, _ in SOURCES]))
    axes = F.explode(F.create_map(F.lit("lat"), F.col("geolocation_lat"), F.lit("lng"), F.col("geolocation_lng")))
    medians = grouped_medians(points.select(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"), axes.alias("axis", "value")),
                              ["zip_code_prefix", "axis"], "value")
    axis = lambda a: F.max(F.when(F.col("axis") == a, F.col("median"))).alias(a)
    centres = medians.groupBy("zip_code_prefix").agg(axis("lat"), axis("lng"))
    return named.join(centres, "zip_code_prefix", "left").select(
        "zip_code_prefix", "top.city", "top.state", "lat", "lng", "customers", "sellers", F.col("geolocations").alias("points"))
