"""Diff successive downloads of an extract. Each is a full snapshot that replaces the previous one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.functions.money import coalesce_zero, total
from giftpanel.operators.joins import null_safe_join
from giftpanel.operators.ranking import get_top_n_rows
from giftpanel.plans.cleaning import field
from giftpanel.plans.ingest.downloads import extract_records, inspect_extracts
from giftpanel.register import CONTRIBUTION_HEADERS
from giftpanel.runtime.workspace import materialise
from giftpanel.sources.inputs import Inputs


def compare_downloads(archives: DataFrame) -> DataFrame:
    """Count the records added and removed by the latest intact download of each file that has at least two.

    Records are compared on their six required fields, counting duplicates. Row order, quoting and archive
    member are ignored, and an updated record counts as one removal and one addition.
    """
    intact = (
        inspect_extracts(archives)
        .filter(F.col("damage").isNull())
        .select("file_name", "archive_id")
        .distinct()
    )
    archive_pairs = materialise(
        get_top_n_rows(intact, ["file_name"], [F.desc("archive_id")], 2)
        .groupBy("file_name")
        .agg(
            F.min("archive_id").alias("previous_archive_id"),
            F.max("archive_id").alias("archive_id"),
        )
        .filter(F.col("previous_archive_id") < F.col("archive_id"))
    )
    archive_ids = archive_pairs.select(
        F.explode(F.array("previous_archive_id", "archive_id")).alias("archive_id")
    )
    latest_archives = archive_pairs.select("archive_id", F.lit(1).alias("sign"))
    count_delta = F.col("surplus")
    changes = (
        null_safe_join(
            extract_records(archives, archive_ids),
            latest_archives,
            ["archive_id"],
            "left",
        )
        .groupBy("file_name", *CONTRIBUTION_HEADERS)
        .agg(F.sum(F.coalesce("sign", F.lit(-1))).alias("surplus"))
        .groupBy("file_name")
        .agg(
            F.sum(F.when(count_delta > 0, count_delta)).alias("n_added"),
            F.sum(F.when(count_delta < 0, -count_delta)).alias("n_removed"),
            total(field("amount") * count_delta).alias("amount_change"),
        )
    )
    summary = archive_pairs.join(changes, "file_name", "left").fillna(
        {"n_added": 0, "n_removed": 0}
    )
    return summary.withColumn("amount_change", coalesce_zero("amount_change"))


def download_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each file's latest download adds and removes, to help detect truncated extracts."""
    return compare_downloads(Inputs(spark, data_dir).contribution_archives())
