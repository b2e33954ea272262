"""File-source streaming tests on synthetic data: late-arriving data, restarts and mid-batch crashes."""

from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from giftpanel import jobs
from giftpanel.errors import InputChangedError
from giftpanel.runtime.paths import SharedPath
from giftpanel.runtime.workspace import get_shared_root
from giftpanel.schemas import (
    AMENDMENTS_SCHEMA,
    ARCHIVES_SCHEMA,
    RECORDS_SCHEMA,
    TEXT,
    TOWN_ESTIMATES_SCHEMA,
    build_schema,
)
from giftpanel.sinks.tables import Table
from giftpanel.streaming.feeds import read_parquet_stream
from giftpanel.streaming.records import DISTINCT_RECORDS_SCHEMA, live_distinct_records
from tests import brute_force
from tests.odd_rows import make_edge_case_amendments, make_edge_case_records
from tests.support import (
    ESTIMATES_SCHEMA,
    assert_same_rows,
    make_download_row,
    make_csv_extract,
    gift,
    read_input,
    write_input,
    make_zip,
)

FILED_RECORDS = make_edge_case_records(300, seed=2)


@contextmanager
def crash_after_commits(monkeypatch, n: int):
    """Raise after the ``n``-th table commit, before Spark commits the micro-batch, and expect the query to fail."""
    original_commit = Table._commit
    remaining_commits = [n]

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        remaining_commits[0] -= 1
        if remaining_commits[0] == 0:
            raise OSError("the process died")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "_commit", commit_then_fail)
        yield


def test_panel_stream_ingests_new_files_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    base_dir = str(tmp_path)
    write_input(
        tmp_path, "contribution_records", RECORDS_SCHEMA, FILED_RECORDS[:100], part="a"
    )
    write_input(
        tmp_path,
        "contribution_records",
        RECORDS_SCHEMA,
        FILED_RECORDS[100:200],
        part="b",
    )
    with crash_after_commits(monkeypatch, 2):
        jobs.stream_panel(spark, base_dir, base_dir)
    write_input(
        tmp_path, "contribution_records", RECORDS_SCHEMA, FILED_RECORDS[200:], part="c"
    )
    expected = brute_force.compute_totals(
        FILED_RECORDS, "year", "code", "district", "party"
    )
    assert_same_rows(jobs.stream_panel(spark, base_dir, base_dir), expected)
    assert (
        len(list((tmp_path / "live_panel" / "_checkpoint" / "commits").glob("[0-9]")))
        == 3
    )


def test_stream_reads_appended_rows_after_crash_and_rejects_other_input_changes(
    spark, tmp_path, monkeypatch
):
    def run_stream(records: list[dict]):
        write_input(tmp_path, "contribution_records", RECORDS_SCHEMA, records)
        return jobs.stream_per_resident(spark, str(tmp_path), str(tmp_path))

    records = [gift(n, monetary_amount=str(10**n)) for n in range(3)]
    write_input(
        tmp_path,
        "population_estimates",
        ESTIMATES_SCHEMA,
        [("2016-01", "Ontario", "1000")],
    )
    with crash_after_commits(monkeypatch, 1):
        run_stream(records[:2])
    assert_same_rows(run_stream(records), [(2016, "on", 111, 1000, 111.0)])
    for changed_records in (records[:2], [gift(9), *records]):
        with pytest.raises(InputChangedError, match="have changed"):
            run_stream(changed_records)
    write_input(
        tmp_path,
        "population_estimates",
        ESTIMATES_SCHEMA,
        [("2016-01", "Ontario", "2000")],
    )
    with pytest.raises(InputChangedError, match="other inputs"):
        run_stream(records)


def test_dedup_stream_appends_exactly_once_after_crash(spark, tmp_path, monkeypatch):
    base_dir = str(tmp_path)
    write_input(tmp_path, "contribution_records", RECORDS_SCHEMA, FILED_RECORDS)
    with crash_after_commits(monkeypatch, 2):
        jobs.stream_dedup(spark, base_dir, base_dir)
    jobs.stream_dedup(spark, base_dir, base_dir)
    stored_df = Table(
        spark, f"{base_dir}/live_distinct_records", DISTINCT_RECORDS_SCHEMA
    ).read()
    assert_same_rows(
        stored_df,
        {tuple(map(row.get, DISTINCT_RECORDS_SCHEMA.names)) for row in FILED_RECORDS},
    )


def test_late_amendments_do_not_overwrite_newer_ones(spark, tmp_path, monkeypatch):
    base_dir = str(tmp_path)
    amendments_desc = sorted(
        make_edge_case_amendments(150, 300, seed=2),
        key=lambda row: row["amended_at"],
        reverse=True,
    )
    write_input(tmp_path, "contribution_records", RECORDS_SCHEMA, FILED_RECORDS)
    write_input(
        tmp_path,
        "contribution_amendments",
        AMENDMENTS_SCHEMA,
        amendments_desc[:90],
        part="a",
    )
    jobs.stream_amended_trend(spark, base_dir, base_dir)
    write_input(
        tmp_path,
        "contribution_amendments",
        AMENDMENTS_SCHEMA,
        amendments_desc[80:],
        part="b",
    )
    with crash_after_commits(monkeypatch, 1):
        jobs.stream_amended_trend(spark, base_dir, base_dir)
    expected = brute_force.compute_totals(
        brute_force.apply_amendments(FILED_RECORDS, amendments_desc), "year", "party"
    )
    assert_same_rows(jobs.stream_amended_trend(spark, base_dir, base_dir), expected)


def test_only_newer_intact_download_replaces_archive_records(
    spark, tmp_path, monkeypatch, caplog
):
    base_dir = str(tmp_path)
    first_batch = [
        make_download_row(
            10 + n, f"{name}.zip", make_zip({"x.csv": make_csv_extract("1", "2")})
        )
        for n, name in enumerate("abcd")
    ]
    second_batch = [
        make_download_row(20, "a.zip", make_zip({"y.csv": make_csv_extract("5")})),
        make_download_row(21, "b.zip", b"cut off"),
        make_download_row(2, "c.zip", make_zip({"x.csv": make_csv_extract("9")})),
        make_download_row(23, "d.zip", make_zip({"x.csv": "Other header\n1\n"})),
    ]
    write_input(
        tmp_path, "contribution_archives", ARCHIVES_SCHEMA, first_batch, part="a"
    )
    jobs.stream_archive_ingest(spark, base_dir, base_dir)
    write_input(
        tmp_path, "contribution_archives", ARCHIVES_SCHEMA, second_batch, part="b"
    )
    with crash_after_commits(monkeypatch, 2):
        jobs.stream_archive_ingest(spark, base_dir, base_dir)
    expected = [
        ("a.zip", 20, 1, 5),
        ("b.zip", 11, 2, 3),
        ("c.zip", 12, 2, 3),
        ("d.zip", 23, 0, None),
    ]
    assert_same_rows(jobs.stream_archive_ingest(spark, base_dir, base_dir), expected)
    assert (
        "archive 21 (b.zip) damaged" in caplog.text
        and "archive 23 (d.zip: x.csv) lacks headers" in caplog.text
    )


def test_archive_stream_ingests_latest_valid_downloads(spark, samples):
    expected = []
    archives = read_input(samples / "sf0.01", "contribution_archives")
    for name, downloads in brute_force.get_valid_downloads(archives).items():
        records = [
            brute_force.cleaned(record)
            for record in brute_force.read_archive_records(downloads[-1])
        ]
        expected.append(
            (
                name,
                downloads[-1]["archive_id"],
                len(records),
                brute_force.sum_amounts(records),
            )
        )
    assert any(isinstance(row[-1], Decimal) for row in expected)
    assert_same_rows(
        jobs.stream_archive_ingest(spark, str(samples / "sf0.01")), expected
    )


def test_revision_overwrites_same_quarter_but_not_later_quarter(
    spark, tmp_path, monkeypatch
):
    base_dir = str(tmp_path)
    initial_ts = datetime(2018, 1, 1)
    revised_ts = datetime(2019, 1, 1)
    town_codes_schema = build_schema(town_name=TEXT, town_code=TEXT)
    write_input(
        tmp_path,
        "town_codes",
        town_codes_schema,
        [("Eastmere", "e"), ("Old Mere", "e")],
    )
    first_batch = [
        ("2016-10", "Eastmere", "50", initial_ts),
        ("2017-10", "Eastmere", "70", initial_ts),
        ("2017", "Isle", "1", revised_ts),
    ]
    second_batch = [
        ("2016-10", "Old Mere", "..", revised_ts),
        ("2017-07", "Eastmere", "99", revised_ts),
        (None, "Eastmere", "5", revised_ts),
    ]
    write_input(
        tmp_path, "town_estimates", TOWN_ESTIMATES_SCHEMA, first_batch, part="a"
    )
    jobs.stream_town_population(spark, base_dir, base_dir)
    write_input(
        tmp_path, "town_estimates", TOWN_ESTIMATES_SCHEMA, second_batch, part="b"
    )
    with crash_after_commits(monkeypatch, 1):
        jobs.stream_town_population(spark, base_dir, base_dir)
    expected = [
        (2016, "e", "10", revised_ts, None),
        (2017, "e", "10", initial_ts, 70),
        (2017, "Isle", "", revised_ts, 1),
    ]
    assert_same_rows(jobs.stream_town_population(spark, base_dir, base_dir), expected)


def test_future_years_warn_without_stopping_the_stream(spark, tmp_path, caplog):
    write_input(
        tmp_path,
        "contribution_records",
        RECORDS_SCHEMA,
        [gift(1, received_date="2018")],
        part="a",
    )
    write_input(
        tmp_path,
        "contribution_records",
        RECORDS_SCHEMA,
        [gift(2, monetary_amount="?")],
        part="b",
    )
    weekly_checks_df = jobs.stream_weekly_checks(spark, str(tmp_path))
    assert_same_rows(weekly_checks_df.drop("week_start"), [(2, 1, 0, 1, True)])
    assert "1 updated weeks hold 1 records dated in a future year" in caplog.text


def test_long_running_stream_processes_new_files_and_cleans_up_scratch(spark, tmp_path):
    write_input(tmp_path, "feed", RECORDS_SCHEMA, [gift(1)], part="a")
    live_table = live_distinct_records(
        read_parquet_stream(spark, str(tmp_path / "feed.parquet"), RECORDS_SCHEMA),
        str(tmp_path / "table"),
    )
    shared_root = SharedPath(spark, get_shared_root(spark))
    initial_entries = shared_root.entry_names()
    query = live_table.writer.start()
    try:
        query.processAllAvailable()
        assert live_table.read().count() == 1
        write_input(tmp_path, "arriving", RECORDS_SCHEMA, [gift(1), gift(2)])
        (tmp_path / "arriving.parquet").rename(tmp_path / "feed.parquet" / "b.parquet")
        # The first call may return based on a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert live_table.read().count() == 2
    finally:
        query.stop()
    assert shared_root.entry_names() == initial_entries
