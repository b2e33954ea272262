"""Cleaned record-level detail underlying the panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from giftpanel.plans.cleaning import select_complete_gifts
from giftpanel.runtime.workspace import resolve_project_dir
from giftpanel.schemas import (
    AMOUNT,
    LONG,
    PANEL_KEY_TYPES,
    PANEL_KEYS,
    TEXT,
    build_schema,
)
from giftpanel.sinks.tables import Table
from giftpanel.sources.inputs import Inputs

CLEAN_RECORDS_SCHEMA = build_schema(
    record_id=LONG,
    contribution_date=DateType(),
    date_source=TEXT,
    **PANEL_KEY_TYPES,
    monetary_amount=AMOUNT,
)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each record's panel keys, amount and date, and note which field the date came from."""
    typed = select_complete_gifts(
        records,
        [],
        ["record_id", "contribution_date", "date_source", *PANEL_KEYS, "amount"],
    )
    return typed.withColumnRenamed("amount", "monetary_amount")


def clean_records(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned, typed records partitioned by year, for drilling down from a panel row."""
    table = Table(
        spark,
        f"{resolve_project_dir(spark, project_dir)}/clean_records",
        CLEAN_RECORDS_SCHEMA,
        ["year"],
    )
    # Rebalance to split large year partitions and coalesce sparse ones, which would otherwise get a small file per task.
    return table.replace(
        parse_records(Inputs(spark, data_dir).records()).hint("rebalance", "year")
    )
