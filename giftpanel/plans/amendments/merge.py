"""Merge amendments into the records and compute the resulting panel changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from giftpanel.functions.money import total
from giftpanel.operators.joins import null_safe_join
from giftpanel.operators.ranking import greatest_row
from giftpanel.plans.cleaning import clean_records
from giftpanel.register import CONTRIBUTION_HEADERS
from giftpanel.runtime.workspace import materialise, resolve_project_dir
from giftpanel.schemas import (
    LONG,
    PANEL_KEYS,
    RECORD_FIELDS,
    RECORDS_SCHEMA,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from giftpanel.sinks.tables import KeyedTable
from giftpanel.sources.inputs import Inputs

# The first two fields determine the order of a record's amendments.
DECISION_SCHEMA = build_schema(
    amended_at=TIMESTAMP, amendment_id=LONG, change_kind=TEXT
)


def is_withdrawal(change_kind: Column) -> Column:
    return change_kind.eqNullSafe("withdraw")


def get_latest_amendments(amendments: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each record's latest amendment with the given ``fields``, using map-side partial aggregation."""
    return greatest_row(amendments, ["record_id"], [*DECISION_SCHEMA.names, *fields])


class RecordStore:
    """Stored records with amendments merged in place.

    A withdrawn record leaves a tombstone, so a late-arriving older correction cannot restore it.
    """

    def __init__(self, spark: SparkSession, project_dir: str):
        self._table = KeyedTable(
            spark,
            f"{project_dir}/records",
            StructType([*RECORDS_SCHEMA, *DECISION_SCHEMA]),
            ["record_id"],
        )

    def load(self, records: DataFrame) -> None:
        """Overwrite the table with the originally filed records."""
        self._table.replace(
            records.withColumns(
                {f.name: F.lit(None).cast(f.dataType) for f in DECISION_SCHEMA}
            )
        )

    def merge(self, amendments: DataFrame) -> None:
        """Insert, update and delete by ``record_id``. Only the amended records are written."""
        columns = ["record_id", *DECISION_SCHEMA.names, *RECORD_FIELDS]
        previously_amended = self._table.read().filter(
            F.col("amendment_id").isNotNull()
        )
        existing = null_safe_join(
            previously_amended,
            amendments.select("record_id").distinct(),
            ["record_id"],
            "left_semi",
        )
        latest_amendments = get_latest_amendments(
            amendments.select(columns).union(existing.select(columns)),
            list(RECORD_FIELDS),
        )
        self._table.upsert(
            latest_amendments.withColumn("filed_at", F.col("amended_at"))
        )

    def read(self) -> DataFrame:
        """Return all records that are not withdrawn; ``amendment_id`` is null for unamended records."""
        return self._table.read().filter(~is_withdrawal(F.col("change_kind")))


def compute_panel_changes(records: DataFrame, amendments: DataFrame) -> DataFrame:
    """Return the panel cells that amendments add, remove or change.

    Each row is flagged as belonging to the old panel, the new panel or both, so one aggregation computes both panels.
    """
    fields = [*PANEL_KEYS, "amount"]
    latest_amendments = materialise(
        get_latest_amendments(
            clean_records(amendments, "record_id", *DECISION_SCHEMA.names, *fields),
            fields,
        )
    )
    filed = null_safe_join(
        clean_records(records, "record_id", *fields),
        latest_amendments.select("record_id", "amendment_id"),
        ["record_id"],
        "left",
    ).select(
        *fields, F.lit(True).alias("old"), F.col("amendment_id").isNull().alias("new")
    )
    amended = latest_amendments.filter(~is_withdrawal(F.col("change_kind"))).select(
        *fields, F.lit(False).alias("old"), F.lit(True).alias("new")
    )
    in_old, in_new = F.col("old"), F.col("new")
    cells = (
        filed.unionByName(amended)
        .groupBy(*PANEL_KEYS)
        .agg(
            F.bool_or(in_old).alias("old"),
            F.bool_or(in_new).alias("new"),
            total(F.when(in_old, F.col("amount"))).alias("old_amount"),
            total(F.when(in_new, F.col("amount"))).alias("new_amount"),
        )
    )
    amount_changed = ~F.col("old_amount").eqNullSafe(F.col("new_amount"))
    change_kind = (
        F.when(~in_old, "added")
        .when(~in_new, "removed")
        .when(amount_changed, "changed")
    )
    changes = cells.select(
        *PANEL_KEYS, change_kind.alias("change_kind"), "old_amount", "new_amount"
    )
    return changes.filter(F.col("change_kind").isNotNull())


def amendments_merge(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Store the records and merge all additions, corrections and withdrawals into them."""
    inputs = Inputs(spark, data_dir)
    store = RecordStore(spark, resolve_project_dir(spark, project_dir))
    store.load(inputs.records())
    store.merge(inputs.amendments())
    return store.read().select("record_id", "amendment_id", *CONTRIBUTION_HEADERS)


def panel_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel cells that differ between the original and amended records."""
    inputs = Inputs(spark, data_dir)
    return compute_panel_changes(inputs.records(), inputs.amendments())
