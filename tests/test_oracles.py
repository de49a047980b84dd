"""Every query with a DuckDB SQL version matches it over the same Parquet tables."""

import pytest

from mercata.plans import jobs, pipelines
from tests.oracle import SQL_DIR, diff, duck, run_sql

SQL_FILES = sorted(SQL_DIR.glob("*.sql"))


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("path", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_matches_duckdb_sql(spark, sf001, con, path):
    job = getattr(jobs, path.stem, None) or getattr(pipelines, path.stem)
    df = job(spark, sf001)
    dc, dr = run_sql(con, path.read_text())
    problems = diff(df.columns, df.collect(), dc, dr)
    assert not problems, "\n".join(problems)


def test_every_sql_file_names_a_job():
    assert SQL_FILES
    for p in SQL_FILES:
        assert hasattr(jobs, p.stem) or hasattr(pipelines, p.stem), p.stem
