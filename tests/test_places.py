"""City names against a plain search over made-up spellings."""

import collections
import itertools
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from mercata.functions.graphs import connected
from mercata.operators import places
from mercata.tables import Tables


def standard(city, state):
    text = "".join(c for c in unicodedata.normalize("NFD", city.lower()) if not unicodedata.combining(c))
    text = re.sub(r"\s+", " ", text).strip()
    return re.sub(rf" *[-/] *{re.escape(state.lower())}$", "", text)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(rows):
    """(spelling, state) to city, from (city, state, prefix) rows."""
    counts = collections.Counter((s, standard(c, s)) for c, s, _ in rows)
    under = collections.defaultdict(set)
    for c, s, prefix in rows:
        under[s, prefix].add(standard(c, s))
    group = {node: {node} for node in counts}
    for (s, _), forms in under.items():
        for a, b in itertools.combinations(forms, 2):
            if 5 * edits(a, b) <= max(len(a), len(b)) and group[s, a] is not group[s, b]:
                joined = group[s, a] | group[s, b]
                for node in joined:
                    group[node] = joined
    return {(c, s): min(group[s, standard(c, s)], key=lambda n: (-counts[n], n[1]))[1] for c, s, _ in rows}


def source_rows(t):
    found = []
    for table, name in places.SOURCES:
        df = t.table(table).distinct() if table == "geolocations" else t.table(table)
        found += map(tuple, df.select(f"{name}_city", f"{name}_state", f"{name}_zip_code_prefix").collect())
    return found


def test_city_names_of_the_tables(spark, sf001):
    t = Tables.from_parquet(spark, sf001)
    got = [tuple(r) for r in places.city_name_matching(t).collect()]
    want = expected(source_rows(t))
    assert len(got) == len(want) and {(c, s): city for c, s, city in got} == want


def test_spellings_of_one_city(spark):
    rows = [("São Paulo", "SP", "01"), ("sao paulo", "SP", "01"), ("SAO  PAULO - sp", "SP", "02"), ("saopaulo", "SP", "01"),
            ("saopauloo", "SP", "02"), ("saopaulo", "SP", "02"), ("sao paulo/SP ", "SP", "03"), ("santo andré", "SP", "01"),
            ("sao paulo", "RJ", "01"), ("rio-rj", "RJ", "09"), ("- rj", "RJ", "09"), ("itu", "SP", "01"), ("ita", "SP", "01")]
    customers = spark.createDataFrame([(str(i), "p", prefix, city, state) for i, (city, state, prefix) in enumerate(rows)],
                                      "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
                                      "customer_city string, customer_state string")
    got = {(r.spelling, r.state): r.city for r in places.city_name_matching(Tables.from_frames(spark, customers=customers)).collect()}
    assert got == expected(rows)
    assert {got[c, "SP"] for c in ("São Paulo", "saopauloo", "SAO  PAULO - sp")} == {"sao paulo"}
    assert got["itu", "SP"] == "itu" and got["ita", "SP"] == "ita" and got["rio-rj", "RJ"] == "rio"


@pytest.mark.parametrize("n", [2, 9, 40])
def test_long_chains_are_one_group(spark, n):
    links = spark.range(1, n).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(
        spark.createDataFrame([(101, 100), (102, 101)], "a long, b long"))
    labels = dict(map(tuple, connected(links).collect()))
    assert labels == {i: 1 for i in range(1, n + 1)} | {100: 100, 101: 100, 102: 100}
