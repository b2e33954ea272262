"""Cube and pivot aggregations of the panel for publication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.functions.money import coalesce_zero, total
from giftpanel.plans.curated import aggregate_totals
from giftpanel.register import PROVINCE_CODES
from giftpanel.runtime.workspace import resolve_project_dir
from giftpanel.schemas import (
    INT,
    LONG,
    PANEL_KEY_TYPES,
    PANEL_KEYS,
    TOTAL,
    build_schema,
)
from giftpanel.sinks.tables import Table
from giftpanel.sources.inputs import Inputs

CUBE_SCHEMA = build_schema(
    rolled_up=INT, **PANEL_KEY_TYPES, n_records=LONG, monetary_amount=TOTAL
)


def build_cube(records: DataFrame) -> DataFrame:
    """Compute totals for every subset of the panel's keys.

    ``rolled_up`` is a bitmask of the rolled-up keys (8 year, 4 province, 2 district, 1 party), which distinguishes
    subtotal nulls from nulls in the data. Records are aggregated first, so the 16x expansion applies only to panel rows.
    """
    return (
        aggregate_totals(records, *PANEL_KEYS)
        .cube(*PANEL_KEYS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("n_records").alias("n_records"),
            total("amount").alias("monetary_amount"),
        )
        .select(*CUBE_SCHEMA.names)
    )


def pivot_by_province(records: DataFrame, province_codes: Sequence[str]) -> DataFrame:
    """Pivot amounts to one row per year and party, with a column per province code and one for all other values."""
    province_code = F.col("province_code")
    pivot_key = F.when(province_code.isin(*province_codes), province_code).otherwise(
        "other"
    )
    agg_exprs = [
        coalesce_zero(total(F.when(F.col("column") == name, F.col("amount")))).alias(
            f"amount_{name}"
        )
        for name in (*province_codes, "other")
    ]
    totals = aggregate_totals(records, "year", "recipient_party", "province_code")
    return (
        totals.withColumn("column", pivot_key)
        .groupBy("year", "recipient_party")
        .agg(*agg_exprs)
    )


def panel_cube(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Store every subtotal of the panel, so that totals can be looked up without scanning records."""
    table = Table(
        spark, f"{resolve_project_dir(spark, project_dir)}/panel_cube", CUBE_SCHEMA
    )
    subtotals = build_cube(Inputs(spark, data_dir).records())
    return table.replace(subtotals.sortWithinPartitions("rolled_up", "year"))


def party_province_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each party's yearly totals with one column per contributor province."""
    return pivot_by_province(
        Inputs(spark, data_dir).records(), sorted(set(PROVINCE_CODES.values()))
    )
