"""Stratified sampling of records for manual audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.operators.joins import null_safe_join
from giftpanel.operators.ranking import get_top_n_rows
from giftpanel.plans.cleaning import clean_records
from giftpanel.sources.inputs import Inputs


def draw_stratified_sample(
    records: DataFrame, per_stratum: int, seed: int
) -> DataFrame:
    """Sample up to ``per_stratum`` record ids per year and party; ``weight`` is the number of ids each represents.

    The ids with the lowest seeded hashes are selected, so the sample depends only on the seed and the ids
    and is deterministic across task retries.
    """
    stratum_keys = ["year", "recipient_party"]
    record_ids = clean_records(records, *stratum_keys, "record_id").distinct()
    sampled = get_top_n_rows(
        record_ids,
        stratum_keys,
        [F.xxhash64(F.lit(seed), *stratum_keys, "record_id"), "record_id"],
        per_stratum,
    )
    stratum_sizes = record_ids.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return null_safe_join(
        sampled.drop("place"), stratum_sizes, stratum_keys
    ).withColumn("weight", weight)


def audit_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of records, stratified by party and year."""
    return draw_stratified_sample(Inputs(spark, data_dir).records(), per_stratum, seed)
