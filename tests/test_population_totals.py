"""Tests for the single-pass yearly population aggregation used by the per-capita reports."""

from giftpanel.plans.curated import aggregate_population
from giftpanel.schemas import TEXT, build_schema
from tests.support import assert_same_rows, create_df


def test_aggregates_only_rows_from_latest_month_of_each_year(spark):
    rows = [
        *[("2016-01", "Ontario", str(2**63 - 1))] * 2,
        *[("2016-10", "Ontario", "5")] * 2,
        ("2016-10", "Ontario", ".."),
        ("2017-01", "Ontario", "9"),
        ("2017-04", "Ontario", None),
        (None, "Atlantis", "3"),
        ("2016-10", "Canada", "100"),
    ]
    estimates_df = create_df(
        spark, build_schema(ref_date=TEXT, geo=TEXT, estimate=TEXT), rows
    )
    codes_df = create_df(
        spark, build_schema(province_name=TEXT, province_code=TEXT), [("Ontario", "on")]
    )
    expected = [(2016, "on", 10, 3), (2017, "on", None, 1), (None, "Atlantis", 3, 1)]
    assert_same_rows(aggregate_population(estimates_df, codes_df), expected)
