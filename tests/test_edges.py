"""Hand-computed edge cases for jobs that are otherwise only compared against SQL."""

from datetime import date, datetime

import pytest

from giftpanel import jobs
from giftpanel.schemas import RECORDS_SCHEMA, TEXT, TOWN_ESTIMATES_SCHEMA, build_schema
from giftpanel.sinks.tables import Table
from tests.support import ESTIMATES_SCHEMA, assert_same_rows, gift, write_input

ADA = ("ada example", "A1B2D3")


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, records, *args):
        write_input(tmp_path, "contribution_records", RECORDS_SCHEMA, records)
        return job(spark, str(tmp_path), *args)

    return run_job


def make_dated_gift(
    received_date: str | None, amount: str, **overrides: object
) -> dict:
    return gift(1, received_date=received_date, monetary_amount=amount, **overrides)


def test_four_week_window_spans_year_end_while_year_to_date_resets(run):
    amounts_by_date = {
        "2016-12-05": "1",
        "2017-01-01": "10",
        "2017-01-02": "100",
        "2019-11-21": "5",
        None: "5",
    }
    expected = [
        (date(2016, 12, 5), 1, 1, 1),
        (date(2017, 1, 1), 10, 11, 10),
        (date(2017, 1, 2), 100, 110, 110),
    ]
    pace_df = run(
        jobs.party_daily_pace,
        [make_dated_gift(*entry) for entry in amounts_by_date.items()],
    )
    assert_same_rows(pace_df.drop("recipient_party"), expected)


def test_party_switching_requires_consecutive_years_and_breaks_ties_by_party_name(run):
    gifts = [
        ("2014", "5", "B"),
        ("2014", "5", "A"),
        ("2015", "7", "B"),
        ("2015", "6", "A"),
        ("2017", "9", "B"),
    ]
    records = [
        make_dated_gift(year, amount, recipient_party=party)
        for year, amount, party in [*gifts, ("2015", "-7", "B")]
    ]
    assert_same_rows(run(jobs.party_switching, records), [(2015, "A", "B", 1, 7)])


def test_monthly_giving_run_requires_six_months_and_ends_at_first_gap(run):
    months = [
        "2015-10",
        "2015-11",
        "2015-12",
        "2016-1",
        "2016-1-31",
        "2016-2",
        "2016-3",
    ]
    records = [
        make_dated_gift(month, "20")
        for month in [*months, *(f"2016-{n}" for n in range(5, 10))]
    ]
    runs_df = run(jobs.monthly_giving_runs, [*records, make_dated_gift("2016-4", "21")])
    assert_same_rows(runs_df, [(*ADA, 1, 20, date(2015, 10, 1), date(2016, 3, 1), 6)])


def test_gap_fill_interpolates_latest_estimates_without_extrapolating(spark, tmp_path):
    early = datetime(2018, 1, 1)
    late = datetime(2019, 1, 1)
    estimates = [
        ("2016-10", "99", early),
        ("2016-10", "10", late),
        ("2017-01", "..", late),
        ("2017-07", "13", early),
    ]
    estimates += [
        ("2017-07", "16", early),
        ("2017-10", "..", late),
        ("2018-1", "50", late),
    ]
    write_input(
        tmp_path,
        "town_estimates",
        TOWN_ESTIMATES_SCHEMA,
        [(period, "Eastmere", *rest) for period, *rest in estimates],
    )
    write_input(
        tmp_path,
        "town_codes",
        build_schema(town_name=TEXT, town_code=TEXT),
        [("Eastmere", "e")],
    )
    expected = [
        ("2016-10", 10.0, False),
        ("2017-01", 12.0, True),
        ("2017-04", 14.0, True),
        ("2017-07", 16.0, False),
    ]
    assert_same_rows(
        jobs.estimate_gap_fill(spark, str(tmp_path)).drop("town_code"), expected
    )


def test_province_repair_applies_first_matching_rule(run):
    expected = {
        "O. N.": ("o n", "on", "code"),
        "Québec": ("qubec", "qc", "name"),
        "Sask": ("sask", "sk", "prefix"),
        "Yukn": ("yukn", None, "none"),
        "New": ("new", None, "none"),
        "?": ("", None, "none"),
    }
    repairs_df = run(
        jobs.province_repair,
        [gift(1, contributor_province=text) for text in [*expected, None]],
    )
    assert_same_rows(repairs_df, [(*row, 1) for row in expected.values()])


def test_per_resident_rate_uses_latest_valid_estimate_as_of_month(run, tmp_path):
    estimates = [
        ("2016-04", "400"),
        ("2016-04", "500"),
        ("2016-07", "0"),
        ("2016-8", "1"),
        ("2016-10", "2000"),
    ]
    write_input(
        tmp_path,
        "population_estimates",
        ESTIMATES_SCHEMA,
        [(period, "Ontario", n) for period, n in estimates],
    )
    records = [
        make_dated_gift("2016-03-31", "1"),
        make_dated_gift("2016-09-30", "2"),
        make_dated_gift("2016-10-01", "?"),
        make_dated_gift(None, "4"),
    ]
    expected = [
        ("on", date(2016, 3, 1), 1, None, None, None),
        ("on", date(2016, 9, 1), 2, "2016-04", 500, 4.0),
        ("on", date(2016, 10, 1), None, "2016-10", 2000, None),
    ]
    assert_same_rows(run(jobs.per_resident_by_month, records), expected)


def test_repaired_panel_merges_spelling_variants_and_preserves_unmatched_values(run):
    variant = gift(
        3,
        contributor_province="Ontaro",
        electoral_district="EASTMERE",
        recipient_party="lake party",
    )
    panel_df = run(
        jobs.repaired_panel,
        [gift(1), gift(2), variant, gift(4, contributor_province="zz")],
    )
    province_totals = [("on", 3, 300), ("zz", 1, 100)]
    assert_same_rows(
        panel_df,
        [
            (2016, code, "Eastmere", "Lake Party", n, amount)
            for code, n, amount in province_totals
        ],
    )


def test_refunds_are_offset_by_same_day_gifts_but_not_later_gifts(run):
    transactions = [
        ("2016-01-01", "-50"),
        ("2016-01-01", "50"),
        ("2016-02-01", "-10"),
        ("2016-03-01", "-5"),
        ("2017", "99"),
    ]
    assert_same_rows(
        run(jobs.unbacked_refunds, [make_dated_gift(*txn) for txn in transactions]),
        [(*ADA, 1, date(2016, 2, 1), 15)],
    )


def test_district_province_is_inferred_from_gift_count_not_amount(run):
    gifts = [
        ("2015", "10", "QC"),
        ("2016", "10", "QC"),
        ("2016", "30", "ON"),
        ("2016", "999", "?"),
    ]
    shares_df = run(
        jobs.district_outside_money,
        [make_dated_gift(*row[:2], contributor_province=row[2]) for row in gifts],
    )
    assert_same_rows(
        shares_df,
        [("Eastmere", 2015, "qc", 10, 0, 0.0), ("Eastmere", 2016, "qc", 40, 30, 0.75)],
    )


def test_quarantine_splits_input_into_accepted_and_quarantined_records(
    run, spark, tmp_path
):
    valid_records = [
        gift(1),
        gift(1),
        gift(
            2, monetary_amount="-5", electoral_district=None, received_date="2019-12-31"
        ),
    ]
    invalid_records = [
        gift(3, received_date="2020", recipient_party=" "),
        gift(4, received_date="", contributor_province=None),
    ]
    quarantined_df = run(
        jobs.record_quarantine, valid_records + invalid_records, str(tmp_path)
    )
    assert_same_rows(
        quarantined_df, [(3, "future_year,no_party"), (4, "no_year,unknown_province")]
    )
    accepted_df = Table(
        spark, str(tmp_path / "accepted_records"), RECORDS_SCHEMA
    ).read()
    assert_same_rows(
        accepted_df, [map(row.get, RECORDS_SCHEMA.names) for row in valid_records]
    )
