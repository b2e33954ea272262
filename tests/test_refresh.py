"""End-to-end refresh tests, from downloads to published tables, using synthetic archives and injected failures."""

import logging
from datetime import date, datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from giftpanel import jobs
from giftpanel.errors import EmptyTableError
from giftpanel.plans.curated import get_published_table
from giftpanel.plans.refresh import restart
from giftpanel.schemas import (
    AMENDMENTS_SCHEMA,
    ARCHIVES_SCHEMA,
    CONTRIBUTIONS_SCHEMA,
    LONG,
    RECORDS_SCHEMA,
    TEXT,
    build_schema,
)
from giftpanel.sinks import warehouse
from giftpanel.sinks.tables import Table
from tests import brute_force
from tests.support import (
    make_amendment,
    assert_same_rows,
    make_download_row,
    gift,
    collect_rows,
    write_input,
)

ESTIMATES_CSV = "VALUE,GEO,REF_DATE\n5,Yukon,2016-01\n7,Yukon,2016-10,surplus\n9,Canada,2016-10\n8,Nunavut\n"


def write_downloads(data_dir, contribution_archives, population_archives):
    for name, contents in (
        ("contribution_archives", contribution_archives),
        ("population_archives", population_archives),
    ):
        write_input(
            data_dir,
            name,
            ARCHIVES_SCHEMA,
            [
                make_download_row(n, "a.zip", content)
                for n, content in enumerate(contents)
            ],
        )


def test_restart_after_load_failure_skips_transform(spark, tmp_path, monkeypatch):
    write_input(tmp_path, "contribution_records", RECORDS_SCHEMA, [gift(1)])
    args = (spark, str(tmp_path), str(tmp_path))
    build_panel_spy = Mock(wraps=restart.build_panel)
    monkeypatch.setattr(restart, "build_panel", build_panel_spy)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "publish", Mock(side_effect=KeyboardInterrupt))
        restart.refresh_from_records(*args)
    assert not get_published_table(spark, str(tmp_path), "contributions").exists()
    assert collect_rows(
        restart.refresh_from_records(*args)
    ) == brute_force.compute_panel([gift(1)])
    assert build_panel_spy.call_count == 1


def test_resumed_refresh_publishes_newly_added_records(spark, tmp_path):
    for records, stop_before_load in (
        ([gift(1)], True),
        ([gift(1), gift(2, received_date="2017")], False),
    ):
        write_input(tmp_path, "contribution_records", RECORDS_SCHEMA, records)
        published_df = restart.refresh_from_records(
            spark, str(tmp_path), str(tmp_path), stop_before_load=stop_before_load
        )
    assert_same_rows(published_df, brute_force.compute_panel(records))


def test_curation_reconciles_all_records_and_rejects_empty_output(spark, tmp_path):
    timestamp = datetime(2019, 1, 1)
    null_date = {"received_date": None}
    records = [
        gift(1),
        gift(1, filed_at=timestamp),
        gift(2, monetary_amount="100", postal_code="a1b 2d3"),
    ]
    records += [
        gift(3, **null_date),
        gift(4, **null_date),
        gift(5),
        gift(6, received_date="?"),
        gift(7),
    ]
    amendments = [
        make_amendment(1, 5, "withdraw", timestamp),
        make_amendment(2, 7, "correct", timestamp, received_date="2020"),
    ]
    amendments.append(make_amendment(3, 8, "add", timestamp, monetary_amount="-1"))
    write_input(tmp_path, "contribution_records", RECORDS_SCHEMA, records)
    write_input(tmp_path, "contribution_amendments", AMENDMENTS_SCHEMA, amendments)
    expected = [
        ("filed", 2016, 7, 700),
        ("distinct", 2016, 6, 600),
        ("reviewed", 2016, 5, 399),
    ]
    expected += [(stage, None, 1, 100) for stage in ("filed", "distinct", "reviewed")]
    expected += [
        ("reviewed", 2020, 1, 100),
        ("usable", 2016, 5, 399),
        ("final", 2016, 4, 299),
    ]
    assert_same_rows(
        jobs.register_curation(spark, str(tmp_path), str(tmp_path)), expected
    )

    with pytest.raises(EmptyTableError):
        jobs.register_curation(spark, str(tmp_path), str(tmp_path), date(2010, 1, 1))
    output_dir = str(tmp_path / "vetted_register")
    removed_df = Table(
        spark, f"{output_dir}/removed", build_schema(stage=TEXT, record_id=LONG)
    ).read()
    stages_by_id = {
        1: ["distinct"],
        2: ["final"],
        5: ["reviewed"],
        6: ["usable"],
        7: ["reviewed", "usable"],
    }
    assert_same_rows(
        removed_df,
        [
            (stage, record_id)
            for record_id in stages_by_id
            for stage in stages_by_id[record_id]
        ],
    )
    panel_df = get_published_table(spark, output_dir, "contributions").read()
    assert_same_rows(panel_df, [(2016, "on", "Eastmere", "Lake Party", 299)])


def test_transform_logs_profiles_schema_and_sample_rows(spark, tmp_path, caplog):
    write_input(
        tmp_path,
        "contribution_records",
        RECORDS_SCHEMA,
        [gift(n, electoral_district=str(n)) for n in range(7)],
    )
    caplog.set_level(logging.INFO, "giftpanel")
    jobs.contributions_transform(spark, str(tmp_path))
    assert (
        "profile of raw_contributions.monetary_amount: {'n_filled': 7, 'mean': 100.0, 'stddev': 0.0"
        in caplog.text
    )
    assert (
        caplog.text.count("profile of contributions.")
        == caplog.text.count("row of contributions")
        == 5
    )
    assert (
        f"schema of contributions: {CONTRIBUTIONS_SCHEMA.simpleString()}" in caplog.text
    )


def test_year_filter_on_cleaned_records_prunes_partitions(spark, tmp_path):
    dates = ["2015", "2016", "2016-12", "n/a"]
    write_input(
        tmp_path,
        "contribution_records",
        RECORDS_SCHEMA,
        [gift(n, received_date=d) for n, d in enumerate(dates)],
    )
    filtered_df = jobs.clean_records(spark, str(tmp_path)).filter(F.col("year") == 2016)
    assert_same_rows(filtered_df.select("record_id"), [(1,), (2,)])
    assert (
        "PartitionFilters: [isnotnull(year"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_cluster_requires_warehouse_url(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "is_single_process", lambda _: False)
    with pytest.raises(RuntimeError, match=warehouse.URL_CONF_KEY):
        warehouse.Warehouse.from_session(spark)
