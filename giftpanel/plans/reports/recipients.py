"""Recipient directory, providing the recipient-level detail that the panel omits."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.functions.money import total
from giftpanel.operators.joins import null_safe_join
from giftpanel.plans.cleaning import CONTRIBUTOR_KEY, select_complete_gifts, field
from giftpanel.runtime.workspace import materialise, resolve_project_dir
from giftpanel.schemas import LONG, TEXT, TIMESTAMP, TOTAL, build_schema
from giftpanel.sinks.tables import Table
from giftpanel.sources.inputs import Inputs

_LABEL_COLUMNS = [
    "recipient_name",
    "political_entity",
    "recipient_party",
    "electoral_district",
]
RECIPIENT_DIRECTORY_SCHEMA = build_schema(
    recipient_id=LONG,
    **dict.fromkeys(_LABEL_COLUMNS, TEXT),
    **dict.fromkeys(("n_records", "n_conflicts", "n_contributors"), LONG),
    amount=TOTAL,
    first_filed_at=TIMESTAMP,
    last_filed_at=TIMESTAMP,
)


def build_recipient_directory(records: DataFrame) -> DataFrame:
    """Build one row per recipient, taking each label's most frequent value as canonical; ties go to the lowest value.

    ``n_conflicts`` counts the records with a non-blank label that differs from the canonical value.
    """
    labels = (F.nullif(F.trim(name), F.lit("")).alias(name) for name in _LABEL_COLUMNS)
    variants = materialise(
        records.filter(F.col("recipient_id").isNotNull())
        .select("recipient_id", *labels, field("amount"), "filed_at")
        .groupBy("recipient_id", *_LABEL_COLUMNS)
        .agg(
            F.count("*").alias("n"),
            total("amount").alias("amount"),
            F.min("filed_at").alias("first"),
            F.max("filed_at").alias("last"),
        )
    )
    sort_key = F.struct(-F.col("n"), "value")
    canonical_labels = (
        variants.unpivot(["recipient_id", "n"], _LABEL_COLUMNS, "label", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("recipient_id", "label", "value")
        .agg(F.sum("n").alias("n"))
        .groupBy("recipient_id")
        .agg(
            *(
                F.min(F.when(F.col("label") == name, sort_key))["value"].alias(name)
                for name in _LABEL_COLUMNS
            )
        )
    )
    source_labels = variants.withColumnsRenamed(
        {name: f"given_{name}" for name in _LABEL_COLUMNS}
    )
    has_conflict = reduce(
        operator.or_, (F.col(f"given_{name}") != F.col(name) for name in _LABEL_COLUMNS)
    )
    contributors = select_complete_gifts(
        records, ["recipient_id", *CONTRIBUTOR_KEY]
    ).distinct()
    return (
        null_safe_join(source_labels, canonical_labels, ["recipient_id"], "left")
        .groupBy("recipient_id", *_LABEL_COLUMNS)
        .agg(
            F.sum("n").alias("n_records"),
            F.sum(F.when(has_conflict, F.col("n")).otherwise(0)).alias("n_conflicts"),
            total("amount").alias("amount"),
            F.min("first").alias("first_filed_at"),
            F.max("last").alias("last_filed_at"),
        )
        .join(
            contributors.groupBy("recipient_id").agg(
                F.count("*").alias("n_contributors")
            ),
            "recipient_id",
            "left",
        )
        .fillna({"n_contributors": 0})
    )


def recipient_directory(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Publish one canonical row for each candidate, association and party office."""
    table = Table(
        spark,
        f"{resolve_project_dir(spark, project_dir)}/recipient_directory",
        RECIPIENT_DIRECTORY_SCHEMA,
    )
    return table.replace(build_recipient_directory(Inputs(spark, data_dir).records()))
