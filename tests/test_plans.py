"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftpanel import jobs
from giftpanel.operators.joins import null_safe_join


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def at_scale(spark):
    """Return a session with low size thresholds so that Spark plans small inputs like large ones."""
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(at_scale, how):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = at_scale.range(30_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("value")
    )
    lookup_df = at_scale.range(100).groupBy(F.col("id").alias("key")).count()
    result_df = (
        null_safe_join(skewed_df, lookup_df, ["key"], how)
        .groupBy("key")
        .agg(F.max(F.xxhash64("*")))
    )
    result_df.collect()
    assert "skew=true" in get_executed_plan(result_df)


def test_top_districts_uses_column_pruning_filter_pushdown_and_partial_aggregation(
    at_scale, samples
):
    plan = get_executed_plan(jobs.top_districts(at_scale, str(samples / "sf0.001")))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "electoral_district",
        "fiscal_date",
        "received_date",
        "monetary_amount",
    ]
    assert (
        "PushedFilters: [Or(StringContains(received_date,2018),StringContains(fiscal_date,2018))]"
        in plan
    )
    assert (
        plan.count("Exchange") == 1
        and "partial_sum" in plan
        and "TakeOrderedAndProject" in plan
    )


@pytest.mark.parametrize("name", ["per_capita_trend", "per_capita_by_province"])
def test_per_capita_reports_scan_inputs_once_and_filter_without_parsing_dates(
    at_scale, samples, name
):
    plan = get_executed_plan(getattr(jobs, name)(at_scale, str(samples / "sf0.001")))
    assert plan.count("FileScan") == 3
    assert "coalesce(received_date" in plan and not re.search(
        r"Filter .*coalesce\(received_date", plan
    )


@pytest.mark.parametrize(
    "name", ["top_contributors", "district_leaders", "audit_sample"]
)
def test_top_n_jobs_apply_window_group_limit_before_shuffle(at_scale, samples, name):
    plan = get_executed_plan(getattr(jobs, name)(at_scale, str(samples / "sf0.001")))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
