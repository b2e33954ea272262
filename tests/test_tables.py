"""Tests for table overwrites, appends and upserts."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from giftpanel.errors import MissingColumnsError, NotPublishedError, SchemaMismatchError
from giftpanel.schemas import INT, TEXT, build_schema
from giftpanel.sinks.tables import (
    KeyedTable,
    Table,
    overwrite_accepted_and_rejected,
    find_unreferenced_folders,
)
from tests.support import assert_same_rows, create_df, iter_plan_nodes

SCHEMA = build_schema(key=INT, value=TEXT)


def test_replace_overwrites_all_rows_without_affecting_existing_readers(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), SCHEMA, ["key"])
    snapshot_df = table.replace(
        create_df(spark, SCHEMA, [(1, "a"), (2, ""), (None, None)])
    )
    table.replace(create_df(spark, SCHEMA, [(None, "b")]))
    assert_same_rows(Table(spark, str(tmp_path), SCHEMA).read(), [(None, "b")])
    assert_same_rows(snapshot_df, [(1, "a"), (2, ""), (None, None)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    df = table.replace(create_df(spark, SCHEMA, [(1, "a"), (2, "b")]))
    with pytest.raises(PySparkException):
        table.replace(
            df.withColumn(
                "value", F.when(F.col("key") == 1, "x").otherwise(F.raise_error("lost"))
            )
        )
    with pytest.raises(SchemaMismatchError):
        table.replace(df.withColumn("key", F.col("key").cast("bigint")))
    with pytest.raises(MissingColumnsError):
        table.replace(df.drop("value"))
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])


def test_append_skips_already_committed_batches(spark, tmp_path):
    for batch_id in (0, 1, 1, 0):
        Table(spark, str(tmp_path), SCHEMA).append(
            create_df(spark, SCHEMA, [(batch_id, "a")]), batch_id
        )
    assert_same_rows(Table(spark, str(tmp_path), SCHEMA).read(), [(0, "a"), (1, "a")])


def test_repeated_appends_are_compacted_without_data_loss(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.MAX_FOLDERS = 3
    for batch_id in range(7):
        table.append(
            create_df(spark, SCHEMA, [(batch_id, "a"), (None, None)]), batch_id
        )
    assert_same_rows(
        table.read(), [(batch_id, "a") for batch_id in range(7)] + [(None, None)] * 7
    )
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 3


@pytest.mark.parametrize("rewrite_at_share", [0.0, 1e9], ids=["rewritten", "merged"])
def test_upsert_replaces_or_deletes_all_rows_per_key(spark, tmp_path, rewrite_at_share):
    table, expected_by_key, rng = (
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]),
        {},
        random.Random(0),
    )
    table.MAX_CHANGE_SETS, table.REWRITE_AT_SHARE = 3, rewrite_at_share
    for batch_id in range(6):
        keys = rng.sample([None, *range(8)], 4)
        changes = {key: [(key, f"step {batch_id}")] * rng.randrange(3) for key in keys}
        rows = [
            row
            for key, new_rows in changes.items()
            for row in new_rows or [(key, None)]
        ]
        table.upsert(
            create_df(spark, SCHEMA, rows),
            batch_id,
            delete_where=F.col("value").isNull(),
        )
        expected_by_key |= changes
    table.upsert(create_df(spark, SCHEMA, [(1, "replayed")]), 5)
    assert_same_rows(
        table.read(), [row for rows in expected_by_key.values() for row in rows]
    )
    lookup_df = create_df(spark, SCHEMA, [(key, "") for key in (None, 1, 1, 2, 3, 99)])
    assert_same_rows(
        table.read_matching(lookup_df),
        [row for key in (None, 1, 2, 3) for row in expected_by_key.get(key, [])],
    )


@pytest.mark.parametrize("reader", [KeyedTable.read_near, KeyedTable.read_matching])
def test_small_lookup_on_sorted_table_uses_data_skipping(spark, tmp_path, reader):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], is_sorted=True)
    n_rows = 400_000
    permuted_key = (F.col("id") * 7919 % n_rows).cast("int")
    table.upsert(
        spark.range(n_rows).select(
            permuted_key.alias("key"), F.lit("old").alias("value")
        )
    )
    table.upsert(
        create_df(spark, SCHEMA, [(5, "new"), (None, "new"), (200_000, "new")])
    )
    expected = [(5, "new"), (None, "new"), (399_000, "old")]
    actual_df = reader(table, create_df(spark, SCHEMA, expected))
    scans = [
        node
        for node in iter_plan_nodes(actual_df)
        if node.nodeName().startswith("Scan parquet")
    ]
    assert (
        0
        < sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
        < n_rows / 8
    )
    assert_same_rows(actual_df, expected)


def test_unreferenced_folders_exclude_current_table_data(spark, tmp_path):
    with pytest.raises(NotPublishedError):
        find_unreferenced_folders(spark, str(tmp_path))
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    replaced, current, unpublished = (
        table.stage(create_df(spark, SCHEMA, [(1, value)])) for value in "abc"
    )
    for name in (replaced, current):
        table.publish(name)
    table.upsert(create_df(spark, SCHEMA, [(2, "d")]))
    unreferenced = find_unreferenced_folders(spark, str(tmp_path))
    assert set(unreferenced) == {
        f"{tmp_path}/data/{name}" for name in (replaced, unpublished)
    }
    assert not any(
        folder in file for folder in unreferenced for file in table.read().inputFiles()
    )


def test_split_overwrites_both_tables_even_if_one_is_empty(spark, tmp_path):
    accepted, rejected = (
        Table(spark, str(tmp_path / name), SCHEMA) for name in ("accepted", "rejected")
    )
    df = create_df(spark, SCHEMA, [(1, "a"), (2, "b"), (None, "c")])
    overwrite_accepted_and_rejected(df, F.col("key") > 1, accepted, rejected)
    assert_same_rows(accepted.read(), [(1, "a"), (None, "c")])
    assert_same_rows(rejected.read(), [(2, "b")])
    assert (
        find_unreferenced_folders(spark, accepted.path)
        == find_unreferenced_folders(spark, rejected.path)
        == []
    )
    overwrite_accepted_and_rejected(df, F.col("key") > 2, accepted, rejected)
    assert (accepted.read().count(), rejected.read().count()) == (3, 0)
