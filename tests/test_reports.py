"""Tests for the curated tables and standard reports, using synthetic rows with hand-computed expected results."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import ParseException, PySparkException

from giftpanel import jobs
from giftpanel.errors import EmptyTableError, MissingColumnsError, NotPublishedError
from giftpanel.plans.curated import (
    build_panel,
    build_curated_tables,
    get_published_table,
)
from giftpanel.plans.reports.analysts import AnalystSession
from giftpanel.plans.reports.standard import build_standard_reports
from giftpanel.register import CONTRIBUTION_HEADERS, ESTIMATE_HEADERS
from giftpanel.schemas import CONTRIBUTIONS_SCHEMA, POPULATION_SCHEMA, RECORDS_SCHEMA
from giftpanel.sources.inputs import Inputs
from tests.support import (
    ESTIMATES_SCHEMA,
    assert_same_rows,
    csv_text,
    create_df,
    gift,
    read_input,
    collect_rows,
    write_input,
)

AS_OF = date(2017, 6, 30)
COLUMNS = (
    "received_date",
    "contributor_province",
    "electoral_district",
    "recipient_party",
    "monetary_amount",
)
GIFTS = [
    ("2016-05-01", "ON", " Eastmere ", "A", "100.00"),
    ("2016-06-01", " on.", "Westmere", "B", "50.00"),
    (None, "P.E.I.", "Southmere", "B", "50.25"),
    ("not a date", "Québec", None, "B", "10"),
    ("2016-05-01", "Q.C.", "Northmere", "A", "1,234.5"),
    ("2016-05-01", "NT", None, None, "50.5"),
    ("2099-01-01", "ON", "Eastmere", "A", "1.00"),
]
ESTIMATE_ROWS = [
    ("2016-01", "Canada", "9000"),
    ("2016-01", "Ontario", "900"),
    ("2016-10", "Ontario", "1000"),
    ("2016-10", "Quebec", "0"),
    ("2016-10", "Northwest Territories", "10"),
    ("2016-10", "Northwest Territories including Nunavut", "20"),
    ("2016-10", "Atlantis", "3"),
    ("2016-10", None, "4"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("by_hand")
    records = [
        gift(n, fiscal_date="2015-10-19", **dict(zip(COLUMNS, row)))
        for n, row in enumerate(GIFTS)
    ]
    write_input(input_dir, "contribution_records", RECORDS_SCHEMA, records)
    write_input(input_dir, "population_estimates", ESTIMATES_SCHEMA, ESTIMATE_ROWS)
    return str(input_dir)


def test_curated_tables(spark, data_dir):
    tables = build_curated_tables(Inputs(spark, data_dir))
    expected_panel = [
        (2016, "on", "Eastmere", "A", Decimal("100.00")),
        (2016, "on", "Westmere", "B", Decimal("50.00")),
        (2015, "pei", "Southmere", "B", Decimal("50.25")),
        (None, "qubec", None, "B", Decimal("10.00")),
        (2016, "qc", "Northmere", "A", None),
        (2016, "nt", None, None, Decimal("50.50")),
        (2099, "on", "Eastmere", "A", Decimal("1.00")),
    ]
    assert_same_rows(tables["contributions"], expected_panel)
    expected_population = [
        ("on", 1000),
        ("qc", 0),
        ("nt", 10),
        ("nt", 20),
        ("Atlantis", 3),
    ]
    assert_same_rows(
        tables["population"], [(2016, *row) for row in expected_population]
    )


def test_reports_from_records_and_tables_have_same_rows_and_order(spark, data_dir):
    expected = {
        "party_trend": [
            *[(2016, "A", 100), (2099, "A", 1)],
            *[(2015, "B", 50), (2016, "B", 50), (None, "B", 10)],
            (2016, None, 51),
        ],
        "top_districts": [
            ("Northmere", None),
            ("Eastmere", 100),
            (None, 51),
            ("Westmere", 50),
        ],
        "per_capita_by_province": [
            ("qc", None, 0, None),
            ("nt", 101, 30, 3366.7),
            ("on", 150, 2000, 75.0),
        ],
        "per_capita_trend": [(2016, Decimal("251.00"), 2030, 123.6)],
    }
    from_tables = build_standard_reports(
        **build_curated_tables(Inputs(spark, data_dir)), as_of=AS_OF
    )
    from_records = {
        "party_trend": jobs.party_trend(spark, data_dir),
        "top_districts": jobs.top_districts(spark, data_dir, AS_OF),
        "per_capita_by_province": jobs.per_capita_by_province(spark, data_dir),
        "per_capita_trend": jobs.per_capita_trend(spark, data_dir, AS_OF),
    }
    for reports in (from_tables, from_records):
        assert {
            name: collect_rows(report_df) for name, report_df in reports.items()
        } == expected


def test_per_resident_reports_do_not_double_count(spark, data_dir):
    expected_by_province = [
        ("qc", None, 0, None),
        ("nt", 51, 20, 2525.0),
        ("on", 150, 1000, 150.0),
    ]
    assert (
        collect_rows(jobs.per_resident_by_province(spark, data_dir))
        == expected_by_province
    )
    assert collect_rows(jobs.per_resident_trend(spark, data_dir, AS_OF)) == [
        (2016, Decimal("200.50"), 1020, 196.6)
    ]


def test_build_panel_raises_on_missing_column(spark, data_dir):
    with pytest.raises(MissingColumnsError, match="fiscal_date"):
        build_panel(Inputs(spark, data_dir).records().drop("fiscal_date"))


def test_quality_gate_raises_on_empty_table_and_warns_on_future_years(
    spark, tmp_path, caplog
):
    write_input(
        tmp_path,
        "contribution_records",
        RECORDS_SCHEMA,
        [gift(1, received_date="2018"), gift(2)],
    )
    write_input(tmp_path, "population_estimates", ESTIMATES_SCHEMA, ESTIMATE_ROWS[:1])
    with pytest.raises(EmptyTableError, match="table population has no rows"):
        jobs.table_checks(spark, str(tmp_path), AS_OF, gate=True)
    assert "table contributions has 1 rows dated in a future year" in caplog.text

    caplog.clear()
    assert (
        jobs.table_checks(spark, str(tmp_path), AS_OF).filter("NOT passed").count() == 2
    )
    assert (
        "contributions has 1 rows dated in a future year" in caplog.text
        and "population has no rows" in caplog.text
    )


def test_analyst_sql_returns_results_per_analyst(spark, data_dir):
    statements = {
        "first": "SELECT sum(monetary_amount) AS amount FROM contributions WHERE year = :as_of_year - 1",
        "second": "SELECT province_code, NULL AS note FROM population WHERE population = 1000",
    }
    results = collect_rows(
        jobs.analyst_sql(spark, data_dir, as_of=AS_OF, statements=statements)
    )
    expected = {
        "first": {"amount": 200.5},
        "second": {"province_code": "on", "note": None},
    }
    assert {analyst: json.loads(row_json) for analyst, row_json in results} == expected
    assert not spark.catalog.tableExists("contributions")


def test_all_default_analyst_queries_return_rows(spark, data_dir):
    results_df = jobs.analyst_sql(spark, data_dir, as_of=date(2016, 12, 31))
    expected_counts = {"party desk": 1, "district desk": 3, "regional desk": 3}
    assert_same_rows(results_df.groupBy("analyst").count(), expected_counts.items())


def test_analyst_session_is_read_only_and_pins_snapshot_until_refresh(spark, tmp_path):
    with pytest.raises(NotPublishedError):
        AnalystSession(spark, str(tmp_path))
    population_table = get_published_table(spark, str(tmp_path), "population")
    get_published_table(spark, str(tmp_path), "contributions").replace(
        create_df(spark, CONTRIBUTIONS_SCHEMA, [])
    )
    population_table.replace(create_df(spark, POPULATION_SCHEMA, [(2016, "on", 1)]))
    session = AnalystSession(spark, str(tmp_path))
    population_table.replace(create_df(spark, POPULATION_SCHEMA, [(2016, "on", 2)]))

    statement = "SELECT population FROM population WHERE province_code = :code"
    assert collect_rows(session.query(statement, code="on")) == [(1,)]
    session.refresh()
    assert collect_rows(session.query(statement, code="on")) == [(2,)]
    mutating_statements = [
        "DROP VIEW population",
        "SELECT 1; DROP VIEW population",
        "WITH t AS (SELECT 1, 'x', 1) INSERT INTO population SELECT * FROM t",
        "FROM population INSERT INTO population SELECT *",
    ]
    for statement in mutating_statements:
        with pytest.raises(ParseException):
            session.query(statement)


def test_curated_tables_match_for_csv_and_parquet_inputs(spark, data_dir, tmp_path):
    for name, headers in (
        ("contribution_records", CONTRIBUTION_HEADERS),
        ("population_estimates", ESTIMATE_HEADERS),
    ):
        records = [
            ["unused", *map(row.get, headers)]
            for row in read_input(Path(data_dir), name)
        ]
        (tmp_path / f"{name}.csv").write_bytes(
            csv_text([["Extra", *headers.values()], *records]).encode("utf-8-sig")
        )
    from_parquet = build_curated_tables(Inputs(spark, data_dir))
    for name, df in build_curated_tables(Inputs(spark, str(tmp_path))).items():
        assert_same_rows(df, collect_rows(from_parquet[name]))

    (tmp_path / "population_estimates.csv").write_text(
        "REF_DATE,Geo,VALUE\n2016-10,Yukon,1\n"
    )
    with pytest.raises(
        PySparkException, match="population_estimates.csv lacks the headers GEO"
    ):
        Inputs(spark, str(tmp_path)).population_estimates().count()
