"""Deduplicate, amend and validate the raw feed, reconciling record counts and amounts at each stage."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.errors import EmptyTableError
from giftpanel.functions.money import total
from giftpanel.operators.joins import null_safe_join
from giftpanel.operators.sieve import mark_candidates, repeated, split_by_bloom_filter
from giftpanel.plans.amendments.merge import get_latest_amendments, is_withdrawal
from giftpanel.plans.cleaning import CONTRIBUTOR_KEY, clean_records, field
from giftpanel.plans.curated import build_panel, get_published_table, aggregate_totals
from giftpanel.plans.quality.amounts import find_duplicate_gifts
from giftpanel.plans.quality.faults import validate_records
from giftpanel.register import AS_OF
from giftpanel.runtime.workspace import (
    materialise,
    materialise_with_count,
    resolve_project_dir,
)
from giftpanel.schemas import PANEL_KEYS, RECORD_FIELDS, RECORDS_SCHEMA
from giftpanel.sinks.parts import PartitionedScratch
from giftpanel.sinks.tables import Table
from giftpanel.sources.inputs import Inputs

_STAGES = ["filed", "distinct", "reviewed", "usable", "final"]
_GIFT_KEYS = (*CONTRIBUTOR_KEY, "recipient_id", "received_on", "amount")
_TYPED_FIELDS = (
    "record_id",
    "recipient_id",
    *CONTRIBUTOR_KEY,
    "contribution_date",
    *PANEL_KEYS,
    "amount",
)

# The output of a stage: (retained raw records, removed raw records).
Split = tuple[DataFrame, DataFrame]


def get_replacement_records(latest_amendments: DataFrame) -> DataFrame:
    """Convert the latest amendments to raw records, excluding withdrawals."""
    upserts = latest_amendments.filter(~is_withdrawal(F.col("change_kind")))
    return upserts.withColumnRenamed("amended_at", "filed_at").select(
        RECORDS_SCHEMA.names
    )


def flag_conflict_candidates(
    records: DataFrame, latest_amendments: DataFrame
) -> DataFrame:
    """Flag record ids as ``may_repeat`` or ``may_be_amended``, and set ``part`` to "contested" on flagged rows."""
    record_id = F.col("record_id")
    flagged = mark_candidates(
        records.select(RECORDS_SCHEMA.names),
        record_id,
        repeated(records, record_id),
        "may_repeat",
    )
    flagged = mark_candidates(
        flagged, record_id, latest_amendments.select(record_id), "may_be_amended"
    )
    return flagged.withColumn(
        "part", F.when(F.col("may_repeat") | F.col("may_be_amended"), "contested")
    )


def classify_validity(
    records: DataFrame, province_codes: DataFrame, as_of: date
) -> DataFrame:
    """Fill a null ``part`` with "sound" (valid) or "faulty" (invalid), and add a ``gift_hash`` to valid rows."""
    status = F.when(F.col("reasons") == "", "sound").otherwise("faulty")
    classified = (
        validate_records(records, province_codes, as_of)
        .withColumn("part", F.coalesce("part", status))
        .drop("reasons")
    )
    return classified.withColumn(
        "gift_hash",
        F.when(F.col("part") == "sound", F.xxhash64(*map(field, _GIFT_KEYS))),
    )


def deduplicate_records(conflict_candidates: DataFrame) -> Split:
    """Deduplicate rows that are identical apart from ``filed_at``, keeping the earliest."""
    dedup_keys = ["record_id", *RECORD_FIELDS, "may_be_amended"]
    candidates = conflict_candidates.filter("may_repeat")
    earliest = materialise(
        candidates.groupBy(dedup_keys).agg(F.min("filed_at").alias("filed_at"))
    )
    unique = conflict_candidates.filter(~F.col("may_repeat")).select(earliest.columns)
    return unique.union(earliest), candidates.select(RECORDS_SCHEMA.names).exceptAll(
        earliest.select(RECORDS_SCHEMA.names)
    )


def apply_latest_amendments(
    conflict_candidates: DataFrame, latest_amendments: DataFrame
) -> DataFrame:
    """Set ``part`` to "replaced" on all rows of amended or withdrawn records, and append the replacement records."""
    unchanged = conflict_candidates.filter(~F.col("may_be_amended"))
    candidates = conflict_candidates.filter("may_be_amended")
    amended_ids = latest_amendments.select("record_id", F.lit(True).alias("is_amended"))
    flagged = null_safe_join(
        candidates.select(RECORDS_SCHEMA.names), amended_ids, ["record_id"], "left"
    )
    flagged = flagged.select(
        *RECORDS_SCHEMA.names, F.when(F.col("is_amended"), "replaced").alias("part")
    )
    retained = unchanged.select(RECORDS_SCHEMA.names).union(
        get_replacement_records(latest_amendments)
    )
    return flagged.unionByName(retained, allowMissingColumns=True)


def drop_invalid_records(classified: DataFrame) -> Split:
    """Split into valid and invalid rows. Valid rows have a non-future year, amount, party and official province code."""
    return classified.filter(F.col("part") == "sound"), classified.filter(
        F.col("part") == "faulty"
    )


def deduplicate_gifts(records: DataFrame) -> Split:
    """Deduplicate gifts filed under multiple record ids, keeping the lowest id."""
    gift_hash = F.col("gift_hash")
    unique, candidates = (
        df.select(RECORDS_SCHEMA.names)
        for df in split_by_bloom_filter(
            records, gift_hash, repeated(records, gift_hash)
        )
    )
    candidates = materialise(candidates)
    duplicates = materialise(
        find_duplicate_gifts(candidates).select(
            F.struct(*_GIFT_KEYS).alias("gift"), "first_record_id"
        )
    )
    joined = null_safe_join(
        candidates.withColumn("gift", F.struct(*map(field, _GIFT_KEYS))),
        duplicates,
        ["gift"],
        "left",
    )
    is_duplicate = (F.col("record_id") > F.col("first_record_id")).eqNullSafe(True)
    flagged = materialise(
        joined.select(*RECORDS_SCHEMA.names, is_duplicate.alias("is_later"))
    )
    return unique.union(
        flagged.filter(~F.col("is_later")).drop("is_later")
    ), flagged.filter("is_later")


def compute_stage_totals(
    panel: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Compute the record count and total amount per stage and year, working backwards from the final ``panel``.

    A stage's totals are the final totals plus the raw rows that later stages removed, minus those they added.
    """
    sign, amount = F.col("sign"), F.col("amount")
    changes = removed.withColumn("sign", F.lit(1)).unionByName(
        added.withColumn("sign", F.lit(-1))
    )
    changes = changes.withColumn("has_amount", field("amount").isNotNull())
    deltas = materialise(
        aggregate_totals(changes, "stage", "year", "sign", "has_amount")
    )
    final = panel.select("year", "n_records", F.col("monetary_amount").alias("amount"))
    final = final.withColumns({"sign": F.lit(1), "has_amount": F.lit(True)})

    stages = F.lit(_STAGES)
    earlier_stages = F.slice(
        stages, 1, F.array_position(stages, F.col("stage")).cast("int") - 1
    )
    exploded = deltas.withColumn("stage", F.explode(earlier_stages)).unionByName(
        final.withColumn("stage", F.explode(stages))
    )
    n_records = sign * F.col("n_records")
    n_amounts = F.sum(F.when(F.col("has_amount"), n_records))
    totals = exploded.groupBy("stage", "year").agg(
        F.sum(n_records).alias("n_records"),
        F.when(n_amounts > 0, total(F.when(sign > 0, amount).otherwise(-amount))).alias(
            "amount"
        ),
    )
    return totals.filter(F.col("n_records") > 0)


def register_curation(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish the deduplicated, amended and validated records, and return the count and amount left at each stage.

    Writes three tables under ``vetted_register``: the typed ``records``, the ``contributions`` panel, and the ``removed``
    rows tagged with the stage that dropped them. If no records remain, the job fails and existing tables are unchanged.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = f"{resolve_project_dir(spark, project_dir)}/vetted_register"
    latest_amendments = materialise(
        get_latest_amendments(inputs.amendments(), list(RECORD_FIELDS))
    )
    scratch = PartitionedScratch(spark, "part")
    province_codes = inputs.province_codes()
    removed_by_stage = {}
    # Validate most of the feed in one pass. Conflict candidates are added after deduplication and amendment.
    filed = scratch.add(
        classify_validity(
            flag_conflict_candidates(inputs.records(), latest_amendments),
            province_codes,
            as_of,
        ),
        n_values=3,
    )
    conflict_candidates, removed_by_stage["distinct"] = deduplicate_records(
        filed.filter(F.col("part") == "contested")
    )
    classified = scratch.add(
        classify_validity(
            apply_latest_amendments(conflict_candidates, latest_amendments),
            province_codes,
            as_of,
        ),
        n_values=3,
    )
    removed_by_stage["reviewed"] = classified.filter(F.col("part") == "replaced")
    records, removed_by_stage["usable"] = drop_invalid_records(classified)
    records, removed_by_stage["final"] = deduplicate_gifts(records)
    panel, n_panel_rows = materialise_with_count(build_panel(records, with_counts=True))
    if not n_panel_rows:
        raise EmptyTableError("no record is left for the vetted register")

    removed = _union_stages(removed_by_stage)
    typed = clean_records(records, *_TYPED_FIELDS)
    removed = Table(spark, f"{output_dir}/removed", removed.schema).replace(removed)
    Table(spark, f"{output_dir}/records", typed.schema).replace(typed)
    get_published_table(spark, output_dir, "contributions").replace(panel)
    return compute_stage_totals(
        panel,
        removed,
        added=_union_stages({"reviewed": get_replacement_records(latest_amendments)}),
    )


def _union_stages(records_by_stage: dict[str, DataFrame]) -> DataFrame:
    tagged = (
        df.select(F.lit(stage).alias("stage"), *RECORDS_SCHEMA.names)
        for stage, df in records_by_stage.items()
    )
    return reduce(DataFrame.union, tagged)
