"""Test that curation shuffles only the records a stage can affect and still produces exact results."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from giftpanel import jobs
from giftpanel.errors import EmptyTableError
from giftpanel.operators import sieve
from giftpanel.schemas import (
    AMENDMENTS_SCHEMA,
    INT,
    LONG,
    RECORDS_SCHEMA,
    TEXT,
    build_schema,
)
from giftpanel.sinks.tables import Table
from tests.support import make_amendment, assert_same_rows, create_df, gift, write_input
from tests.workload import N_BULK_ROWS, bulky_gift, measured

N_GIFTS = 2000


def curate_and_compare(spark, folder) -> None:
    day = datetime(2019, 1, 1)
    records = [
        *map(bulky_gift, range(N_GIFTS)),
        bulky_gift(1),
        bulky_gift(1, filed_at=day),
    ]
    records += [
        bulky_gift(2, monetary_amount="7"),
        bulky_gift(N_GIFTS, contributor_name=" GIVER 3"),
    ]
    write_input(folder, "contribution_records", RECORDS_SCHEMA, records)
    write_input(
        folder,
        "contribution_amendments",
        AMENDMENTS_SCHEMA,
        [make_amendment(1, 4, "withdraw", day)],
    )
    count_offsets = {"filed": 3, "distinct": 1, "reviewed": 0, "usable": 0, "final": -1}
    expected = [
        (stage, 2016, N_GIFTS + n + 1, 100 * (N_GIFTS + n) + 7)
        for stage, n in count_offsets.items()
    ]
    assert_same_rows(jobs.register_curation(spark, str(folder), str(folder)), expected)
    removed = Table(
        spark,
        f"{folder}/vetted_register/removed",
        build_schema(stage=TEXT, record_id=LONG),
    ).read()
    assert_same_rows(
        removed, [("distinct", 1), ("distinct", 1), ("reviewed", 4), ("final", N_GIFTS)]
    )


def test_unaffected_records_are_not_shuffled(spark, tmp_path):
    with measured(spark, tmp_path) as metrics:
        curate_and_compare(spark, tmp_path)
    assert 0 < metrics.shuffled_bytes < N_GIFTS * N_BULK_ROWS / 10


def test_register_is_not_rescanned_for_each_stage_and_total(spark, tmp_path):
    with measured(spark, tmp_path) as metrics:
        curate_and_compare(spark, tmp_path)
    assert N_GIFTS < metrics.rows_read < 6.5 * N_GIFTS


def test_totals_are_exact_when_amendments_add_a_year_or_its_only_amount(
    spark, tmp_path
):
    day = datetime(2019, 1, 1)
    null_record = {"record_id": None}
    records = [
        gift(1),
        gift(1),
        gift(1, recipient_party=None),
        null_record,
        null_record,
    ]
    records += [
        gift(2, received_date="2015", monetary_amount=None),
        gift(3, received_date="2013", monetary_amount="0"),
    ]
    amendments = [
        make_amendment(1, 8, "add", day, received_date="2015"),
        make_amendment(2, 3, None, day, received_date="2014"),
    ]
    write_input(tmp_path, "contribution_records", RECORDS_SCHEMA, records)
    write_input(tmp_path, "contribution_amendments", AMENDMENTS_SCHEMA, amendments * 2)
    expected = [
        ("filed", 2016, 3, 300),
        ("filed", None, 2, None),
        ("reviewed", 2015, 2, 100),
    ]
    for stages, rows in {
        ("filed", "distinct"): [(2015, 1, None), (2013, 1, 0)],
        ("distinct", "reviewed"): [(2016, 2, 200), (None, 1, None)],
        ("reviewed", "usable", "final"): [(2014, 1, 100)],
        ("usable", "final"): [(2015, 1, 100), (2016, 1, 100)],
    }.items():
        expected += [(stage, *row) for stage in stages for row in rows]
    assert_same_rows(
        jobs.register_curation(spark, str(tmp_path), str(tmp_path)), expected
    )


def test_empty_input_raises_and_publishes_nothing(spark, tmp_path):
    write_input(tmp_path, "contribution_records", RECORDS_SCHEMA, [])
    write_input(tmp_path, "contribution_amendments", AMENDMENTS_SCHEMA, [])
    with pytest.raises(EmptyTableError):
        jobs.register_curation(spark, str(tmp_path), str(tmp_path))
    assert not (tmp_path / "vetted_register").exists()


def test_saturated_bloom_filter_does_not_change_results(
    spark, tmp_path, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(sieve, "N_WORDS", 1)
    monkeypatch.setattr(sieve, "_BITS_PER_KEY", 1)
    curate_and_compare(spark, tmp_path)


@pytest.mark.parametrize("n_words", [1, sieve.N_WORDS])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(sieve, "N_WORDS", n_words)
    rows = [(key,) for key in [None, *range(-50, 50)] * 2]
    filter_keys = [(key,) for key in [None, *range(-90, 90, 7)]]
    splits = sieve.split_by_bloom_filter(
        create_df(spark, build_schema(key=LONG), rows),
        F.col("key"),
        create_df(spark, build_schema(id=INT), filter_keys),
    )
    unmatched, candidates = ([tuple(row) for row in df.collect()] for df in splits)
    assert_same_rows(unmatched + candidates, rows)
    assert unmatched and set(unmatched).isdisjoint(filter_keys + candidates)
