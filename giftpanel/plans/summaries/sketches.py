"""Approximate distinct counts, quantiles and frequent values using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from giftpanel.operators.frequent import heavy_hitters
from giftpanel.plans.cleaning import (
    CONTRIBUTOR_KEY,
    select_complete_gifts,
    filter_valid_provinces,
    select_positive_gifts,
)
from giftpanel.runtime.workspace import resolve_project_dir
from giftpanel.schemas import AMOUNT, INT, TEXT, build_schema, get_string_columns
from giftpanel.sinks.tables import Table
from giftpanel.sources.inputs import Inputs

CONTRIBUTOR_SKETCHES_SCHEMA = build_schema(
    recipient_party=TEXT, year=INT, sketch=BinaryType()
)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 HyperLogLog registers: about 16 KB and a standard error of 0.8%.
_HLL_PRECISION = 14
# A KLL sketch of this size has a rank error below 0.07% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 4096


def sketch_contributors(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the contributors for each party and year."""
    return (
        select_complete_gifts(records, ["recipient_party", "year", *CONTRIBUTOR_KEY])
        .groupBy("recipient_party", "year")
        .agg(
            F.hll_sketch_agg(F.xxhash64(*CONTRIBUTOR_KEY), _HLL_PRECISION).alias(
                "sketch"
            )
        )
    )


def estimate_contributors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct contributors per party and year, plus an all-years rollup per party with a null year."""
    all_years = sketches.groupBy("recipient_party").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(all_years, allowMissingColumns=True).select(
        "recipient_party",
        "year",
        F.hll_sketch_estimate("sketch").alias("n_contributors"),
    )


def estimate_amount_quantiles(
    records: DataFrame, province_codes: DataFrame
) -> DataFrame:
    """Return the exact gift count and approximate quantiles (always observed amounts) per year and province."""
    cents = (F.col("amount") * 100).cast("bigint")
    sketches = (
        filter_valid_provinces(
            select_positive_gifts(records, ["year"], ["province_code"]), province_codes
        )
        .groupBy("year", "province_code")
        .agg(
            F.count("*").alias("n_records"),
            F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantile_columns = {
        name: (
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("decimal(20,0)")
            / 100
        ).cast(AMOUNT)
        for name, q in QUANTILES.items()
    }
    return sketches.withColumns(quantile_columns).drop("sketch")


def approx_contributor_counts(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Store a contributor sketch per party and year, and estimate distinct contributors from the stored sketches."""
    table = Table(
        spark,
        f"{resolve_project_dir(spark, project_dir)}/contributor_sketches",
        CONTRIBUTOR_SKETCHES_SCHEMA,
    )
    return estimate_contributors(
        table.replace(sketch_contributors(Inputs(spark, data_dir).records()))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile gift amount for every province and year."""
    inputs = Inputs(spark, data_dir)
    return estimate_amount_quantiles(inputs.records(), inputs.province_codes())


def frequent_values(spark: SparkSession, data_dir: str, one_in: int = 100) -> DataFrame:
    """Find the heavy hitters in each raw string column, such as placeholders and high-volume recipients."""
    records = Inputs(spark, data_dir).records()
    return heavy_hitters(records, get_string_columns(records), one_in)
