"""Build the version history of each record, with validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.operators.ordered import number_rows
from giftpanel.plans.cleaning import clean_records
from giftpanel.runtime.workspace import resolve_project_dir
from giftpanel.schemas import AMOUNT, INT, LONG, TEXT, TIMESTAMP, build_schema
from giftpanel.sinks.tables import Table
from giftpanel.sources.inputs import Inputs

HISTORY_SCHEMA = build_schema(
    record_id=LONG,
    version_no=INT,
    change_kind=TEXT,
    amount=AMOUNT,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)


def build_history(records: DataFrame, amendments: DataFrame) -> DataFrame:
    """Return each record's original filing (version 0) and amendments, each valid until the next version starts."""
    return _build_initial_versions(records, amendments).unionByName(
        _build_amended_versions(amendments)
    )


def _build_initial_versions(records: DataFrame, amendments: DataFrame) -> DataFrame:
    amount = F.col("amount")
    filing_sort_key = F.struct("filed_at", amount.isNull(), (-amount).alias("negated"))
    first_filings = (
        clean_records(records, "record_id", "filed_at", "amount")
        .groupBy("record_id")
        .agg(F.min(filing_sort_key).alias("first"))
    )
    first_amendments = amendments.groupBy("record_id").agg(
        F.min("amended_at").alias("valid_to")
    )
    return first_filings.join(first_amendments, "record_id", "left").select(
        "record_id",
        F.lit(0).alias("version_no"),
        F.lit("filed").alias("change_kind"),
        (-F.col("first.negated")).alias("amount"),
        F.col("first.filed_at").alias("valid_from"),
        "valid_to",
    )


def _build_amended_versions(amendments: DataFrame) -> DataFrame:
    deduplicated = clean_records(
        amendments, "record_id", "amended_at", "amendment_id", "change_kind", "amount"
    ).distinct()
    versions = number_rows(
        deduplicated,
        ["record_id"],
        ["amended_at", "amendment_id"],
        "version_no",
        ["amended_at"],
    )
    return versions.select(
        "record_id",
        F.col("version_no").cast(INT),
        "change_kind",
        "amount",
        F.col("amended_at").alias("valid_from"),
        F.col("next_amended_at").alias("valid_to"),
    )


def record_history(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Overwrite the history table with every record version and its validity interval."""
    inputs = Inputs(spark, data_dir)
    table = Table(
        spark,
        f"{resolve_project_dir(spark, project_dir)}/record_history",
        HISTORY_SCHEMA,
    )
    return table.replace(build_history(inputs.records(), inputs.amendments()))
