"""Test that every job with a DuckDB reference query returns the same rows as that query on edge-case inputs."""

import duckdb
import pytest

from giftpanel import jobs
from giftpanel.crosscheck import load_crosscheck_sql
from tests.support import assert_same_rows

STATEMENTS = load_crosscheck_sql()


@pytest.fixture(scope="module")
def database(odd_dir):
    with duckdb.connect() as connection:
        for file in odd_dir.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        yield connection


def assert_matches_sql(spark, odd_dir, database, name):
    result = getattr(jobs, name)(spark, str(odd_dir))
    columns = ", ".join(f'"{column}"' for column in result.columns)
    expected = database.execute(
        f"SELECT {columns} FROM ({STATEMENTS[name]})"
    ).fetchall()
    assert expected
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, odd_dir, database, name):
    assert_matches_sql(spark, odd_dir, database, name)


@pytest.mark.parametrize(
    "name",
    [
        "amount_outliers",
        "giving_concentration",
        "record_history",
        "per_resident_by_town",
    ],
)
def test_job_matches_reference_sql_with_large_input_plan(
    spark, odd_dir, database, no_broadcasts, uneven_slices, name
):
    assert_matches_sql(spark, odd_dir, database, name)
