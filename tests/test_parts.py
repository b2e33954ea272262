"""Tests for writing rows to a few partition directories without sorting them first."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from giftpanel import jobs
from giftpanel.schemas import RECORDS_SCHEMA
from giftpanel.sinks.parts import write_partitioned
from tests.support import assert_same_rows, gift, write_input
from tests.workload import measured


def test_records_are_quarantined_without_a_sort(spark, tmp_path):
    records = [gift(n, monetary_amount="?" if n % 2 else "1") for n in range(6)]
    write_input(tmp_path, "contribution_records", RECORDS_SCHEMA, records)
    with measured(spark, tmp_path) as workload:
        quarantined_df = jobs.record_quarantine(spark, str(tmp_path), str(tmp_path))
    assert_same_rows(quarantined_df, [(n, "no_amount") for n in (1, 3, 5)])
    assert "WriteFiles" in workload.steps and "Sort" not in workload.steps


def test_failed_write_restores_session_config(spark, tmp_path):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(config_key)
    with pytest.raises(PySparkException):
        write_partitioned(
            spark.range(2).withColumn("value", F.raise_error("lost").cast("string")),
            "id",
            2,
            f"{tmp_path}/a",
        )
    assert spark.conf.get(config_key) == original_value
