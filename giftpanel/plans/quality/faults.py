"""Quarantine invalid records and audit the amounts excluded from reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from giftpanel.functions.money import total
from giftpanel.operators.projection import select_once
from giftpanel.plans.cleaning import field, flag_valid_provinces
from giftpanel.plans.curated import standardise_estimates, aggregate_totals
from giftpanel.register import AS_OF
from giftpanel.runtime.workspace import resolve_project_dir
from giftpanel.schemas import RECORDS_SCHEMA, TEXT
from giftpanel.sinks.tables import Table, overwrite_accepted_and_rejected
from giftpanel.sources.inputs import Inputs

QUARANTINE_SCHEMA = StructType([*RECORDS_SCHEMA, StructField("reasons", TEXT)])


def validate_records(
    records: DataFrame, province_codes: DataFrame, as_of: date
) -> DataFrame:
    """Add ``reasons`` to raw records: a comma-separated list of failed checks, or an empty string if valid."""
    parsed_records = select_once(
        records,
        *records.columns,
        field("year"),
        field("amount"),
        field("province_code"),
    )
    rejection_rules = {
        "no_year": F.col("year").isNull(),
        "future_year": F.col("year") > as_of.year,
        "no_amount": F.col("amount").isNull(),
        "unknown_province": ~F.col("is_province"),
        "no_party": F.coalesce(field("recipient_party"), F.lit("")) == "",
    }
    reasons = F.concat_ws(
        ",",
        *(F.when(condition, reason) for reason, condition in rejection_rules.items()),
    )
    return flag_valid_provinces(parsed_records, province_codes).select(
        *records.columns, reasons.alias("reasons")
    )


def trace_join_losses(
    records: DataFrame, estimates: DataFrame, province_codes: DataFrame
) -> DataFrame:
    """Sum record counts and amounts by year and population join status: matched, or the reason for no match."""
    join_keys = ["year", "province_code"]
    population_keys = standardise_estimates(
        estimates, province_codes, "province"
    ).select(*join_keys, F.lit(True).alias("covered"))
    join_status = (
        F.when(F.col("year").isNull(), "no_year")
        .when(F.col("covered"), "joined")
        .when(F.coalesce("province_code", F.lit("")) == "", "no_code")
        .when(~F.col("is_province"), "unknown_code")
        .otherwise("no_population")
    )
    return (
        flag_valid_provinces(aggregate_totals(records, *join_keys), province_codes)
        .join(population_keys.distinct(), join_keys, "left")
        .groupBy("year", join_status.alias("fate"))
        .agg(F.sum("n_records").alias("n_records"), total("amount").alias("amount"))
    )


def record_quarantine(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Split raw records into accepted and quarantine tables; return the quarantined IDs and rejection reasons."""
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_project_dir(spark, project_dir)
    accepted_table = Table(spark, f"{output_dir}/accepted_records", RECORDS_SCHEMA)
    quarantine_table = Table(
        spark, f"{output_dir}/record_quarantine", QUARANTINE_SCHEMA
    )
    validated_records = validate_records(
        inputs.records(), inputs.province_codes(), as_of
    )
    overwrite_accepted_and_rejected(
        validated_records, F.col("reasons") != "", accepted_table, quarantine_table
    )
    return quarantine_table.read().select("record_id", "reasons")


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amounts excluded from the per-capita reports, by year and reason."""
    inputs = Inputs(spark, data_dir)
    return trace_join_losses(
        inputs.records(), inputs.population_estimates(), inputs.province_codes()
    )
