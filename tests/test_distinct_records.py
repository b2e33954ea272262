"""Test that the cost of streaming deduplication scales with batch size rather than table size."""

from datetime import datetime

from giftpanel import jobs
from giftpanel.schemas import RECORDS_SCHEMA
from giftpanel.sinks.tables import Table
from giftpanel.streaming.records import DISTINCT_RECORDS_SCHEMA
from tests.support import assert_same_rows, gift, write_input
from tests.workload import N_BULK_ROWS, bulky_gift, measured


def test_records_are_shuffled_once_even_with_out_of_order_ids(
    spark, tmp_path, no_broadcasts
):
    records = [bulky_gift(0), *(bulky_gift(n * 77 % 1500) for n in range(1500))]
    records += [
        bulky_gift(0, filed_at=datetime(2019, 1, 1)),
        bulky_gift(77, postal_code=None),
    ]
    write_input(tmp_path, "contribution_records", RECORDS_SCHEMA, records)
    with measured(spark, tmp_path) as metrics:
        jobs.stream_dedup(spark, str(tmp_path), str(tmp_path))
    stored = Table(
        spark, f"{tmp_path}/live_distinct_records", DISTINCT_RECORDS_SCHEMA
    ).read()
    assert_same_rows(
        stored, {tuple(map(row.get, DISTINCT_RECORDS_SCHEMA.names)) for row in records}
    )
    assert 0 < metrics.shuffled_bytes < 1.25 * len(records) * N_BULK_ROWS


def test_record_ids_are_counted_once_per_batch(spark, tmp_path, no_broadcasts):
    n_new = 2000
    write_input(
        tmp_path, "contribution_records", RECORDS_SCHEMA, map(gift, range(10)), part="a"
    )
    jobs.stream_dedup(spark, str(tmp_path), str(tmp_path))
    write_input(
        tmp_path,
        "contribution_records",
        RECORDS_SCHEMA,
        map(gift, [3, 50, *range(n_new)]),
        part="b",
    )
    with measured(spark, tmp_path) as metrics:
        deduplicated = jobs.stream_dedup(spark, str(tmp_path), str(tmp_path))
    assert_same_rows(deduplicated.select("record_id"), [(n,) for n in range(n_new)])
    assert n_new < metrics.rows_read < 6.5 * n_new


def test_duplicate_and_null_ids_are_checked_against_stored_rows(spark, tmp_path):
    null_record = {"record_id": None}
    first_batch = [gift(1), gift(2), gift(2, postal_code=None), gift(3), null_record]
    second_batch = [
        gift(1),
        gift(1),
        gift(1, postal_code=""),
        gift(3, postal_code=None),
        gift(4),
        gift(4),
        null_record,
    ]
    for part, records in {
        "a": first_batch,
        "b": [],
        "c": second_batch,
        "d": [null_record, gift(None)],
    }.items():
        write_input(
            tmp_path, "contribution_records", RECORDS_SCHEMA, records, part=part
        )
        jobs.stream_dedup(spark, str(tmp_path), str(tmp_path))
    stored = Table(
        spark, f"{tmp_path}/live_distinct_records", DISTINCT_RECORDS_SCHEMA
    ).read()
    assert_same_rows(
        stored,
        {
            tuple(map(row.get, DISTINCT_RECORDS_SCHEMA.names))
            for row in [*first_batch, *second_batch, gift(None)]
        },
    )


def test_range_partition_count_scales_with_batch_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Table, "ROWS_PER_RANGE", 10)
    write_input(
        tmp_path,
        "contribution_records",
        RECORDS_SCHEMA,
        map(gift, range(195)),
        part="a",
    )
    deduplicated = jobs.stream_dedup(spark, str(tmp_path), str(tmp_path))
    assert (deduplicated.count(), len(deduplicated.inputFiles())) == (195, 20)
