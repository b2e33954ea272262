"""Streaming jobs that maintain record-level state.

This state grows with the data and never expires, so it is stored in tables rather than in Spark's
state store. Tables track the last committed batch ID, so replaying a batch is idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from giftpanel.operators.joins import null_safe_join
from giftpanel.operators.sieve import (
    repeated,
    split_by_bloom_filter,
    find_singleton_keys,
)
from giftpanel.plans.amendments.incremental import AmendedTotals
from giftpanel.plans.amendments.merge import DECISION_SCHEMA
from giftpanel.plans.cleaning import DATE_AND_AMOUNT_COLUMNS
from giftpanel.plans.curated import aggregate_totals
from giftpanel.plans.ingest.downloads import (
    PROBLEMS,
    RAW_CONTRIBUTIONS,
    extract_records,
    inspect_extracts,
    log_problems,
    newest_intact,
    problems_in,
)
from giftpanel.register import CONTRIBUTION_HEADERS
from giftpanel.runtime.workspace import (
    materialise,
    materialise_with_count,
    resolve_project_dir,
)
from giftpanel.schemas import (
    AMENDMENTS_SCHEMA,
    ARCHIVES_SCHEMA,
    LONG,
    RECORDS_SCHEMA,
    TEXT,
    project_schema,
    create_empty_df,
    build_schema,
)
from giftpanel.sinks.tables import KeyedTable, Table
from giftpanel.sources.inputs import Inputs
from giftpanel.streaming.feeds import (
    StreamingTable,
    build_foreach_batch_writer,
    refresh_streaming_table,
)

DISTINCT_RECORDS_SCHEMA = StructType(
    [column for column in RECORDS_SCHEMA if column.name != "filed_at"]
)
CURRENT_DOWNLOADS_SCHEMA = build_schema(file_name=TEXT, archive_id=LONG)


def live_distinct_records(records: DataFrame, folder: str) -> StreamingTable:
    """Deduplicate a stream of records. Rows that differ only in ``filed_at`` are duplicates.

    IDs are compared first. Full rows are compared only if an ID repeats within a batch or is already stored.
    """
    table = Table(
        records.sparkSession, folder, DISTINCT_RECORDS_SCHEMA, sort_by=["record_id"]
    )

    def append_new_records(batch_df: DataFrame, batch_id: int) -> None:
        record_id = F.col("record_id")
        ids_df, n_rows = materialise_with_count(batch_df.select(record_id))
        existing_df = table.read_near(ids_df)
        # IDs repeated within the batch are duplicate candidates regardless, so only look up the remaining IDs.
        stored_ids_df = null_safe_join(
            existing_df.select(record_id.alias("key")),
            find_singleton_keys(ids_df, record_id),
            ["key"],
            "left_semi",
        )
        # Rebalance the few matches first, or the join and the count would run in one stage and increase its task size.
        stored_ids_df = stored_ids_df.hint(
            "rebalance", batch_df.sparkSession.sparkContext.defaultParallelism
        )
        duplicate_ids_df = materialise(stored_ids_df.union(repeated(ids_df, record_id)))
        combined_df = batch_df.withColumn("stored", F.lit(False)).unionByName(
            existing_df.withColumn("stored", F.lit(True))
        )
        unique_df, candidates_df = split_by_bloom_filter(
            combined_df, record_id, duplicate_ids_df
        )
        deduplicated_df = candidates_df.groupBy(*DISTINCT_RECORDS_SCHEMA.names).agg(
            F.bool_or("stored").alias("stored")
        )
        table.append(
            unique_df.unionByName(deduplicated_df).filter(~F.col("stored")),
            position=batch_id,
            expected_rows=n_rows,
        )

    return StreamingTable(
        build_foreach_batch_writer(
            records.select(*DISTINCT_RECORDS_SCHEMA.names), folder, append_new_records
        ),
        table.read,
    )


def live_amended_trend(
    amendments: DataFrame, folder: str, records: DataFrame
) -> StreamingTable:
    """Maintain totals by year and party, initialised from static ``records`` and updated by streamed amendments."""
    spark = records.sparkSession
    totals = AmendedTotals(spark, folder, ["year", "recipient_party"])
    totals.apply(
        create_empty_df(spark, AMENDMENTS_SCHEMA), position=-1, records=records
    )
    return StreamingTable(
        build_foreach_batch_writer(amendments, folder, totals.apply), totals.read
    )


def live_raw_records(archives: DataFrame, folder: str) -> StreamingTable:
    """Ingest a stream of archives into a raw table holding the records of each file's latest valid download.

    Reading the result returns one row per file: its current download, record count and total amount. The records
    are stored in ``raw_contributions`` under ``folder``, and unusable input is reported in ``problems``.
    """
    spark = archives.sparkSession
    raw_table = KeyedTable(
        spark, f"{folder}/raw_contributions", RAW_CONTRIBUTIONS, ["file_name"]
    )
    downloads_table = KeyedTable(
        spark, f"{folder}/downloads", CURRENT_DOWNLOADS_SCHEMA, ["file_name"]
    )
    problems_table = Table(spark, f"{folder}/problems", PROBLEMS)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        inspection = inspect_extracts(batch_df)
        problems_table.append(problems_in(inspection), position=batch_id)
        log_problems(problems_in(inspection), problems_table)
        current_df = downloads_table.read().withColumnRenamed("archive_id", "held_id")
        candidates_df = newest_intact(inspection).join(current_df, "file_name", "left")
        updates_df = materialise(
            candidates_df.filter(
                F.col("held_id").isNull() | (F.col("archive_id") > F.col("held_id"))
            )
        )
        # A tombstone row per file deletes its old records even if the new download has none.
        replacements_df = extract_records(batch_df, updates_df).unionByName(
            updates_df, allowMissingColumns=True
        )
        raw_table.upsert(
            replacements_df,
            position=batch_id,
            delete_where=F.col("member_name").isNull(),
        )
        downloads_table.upsert(updates_df, position=batch_id)

    def read_summary() -> DataFrame:
        return (
            downloads_table.read()
            .join(aggregate_totals(raw_table.read(), "file_name"), "file_name", "left")
            .fillna({"n_records": 0})
        )

    return StreamingTable(
        build_foreach_batch_writer(archives, folder, ingest_batch), read_summary
    )


def stream_dedup(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Stream contribution records into a deduplicated table."""
    inputs = Inputs(spark, data_dir)
    folder = f"{resolve_project_dir(spark, project_dir)}/live_distinct_records"
    distinct_df = refresh_streaming_table(
        spark,
        inputs.path("contribution_records"),
        DISTINCT_RECORDS_SCHEMA,
        folder,
        live_distinct_records,
    )
    return distinct_df.select("record_id", *CONTRIBUTION_HEADERS)


def stream_amended_trend(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Stream amendments into the stored party totals, retracting the values they supersede."""
    inputs = Inputs(spark, data_dir)
    folder = f"{resolve_project_dir(spark, project_dir)}/live_amended_trend"
    build_table = partial(live_amended_trend, records=inputs.records())
    schema = project_schema(
        AMENDMENTS_SCHEMA,
        "record_id",
        *DECISION_SCHEMA.names,
        "recipient_party",
        *DATE_AND_AMOUNT_COLUMNS,
    )
    records_fingerprint = inputs.fingerprint("contribution_records")
    return refresh_streaming_table(
        spark,
        inputs.path("contribution_amendments"),
        schema,
        folder,
        build_table,
        records_fingerprint,
    )


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Stream archives into a raw table, replacing a file's records when a newer valid download arrives."""
    inputs = Inputs(spark, data_dir)
    folder = f"{resolve_project_dir(spark, project_dir)}/live_raw_records"
    return refresh_streaming_table(
        spark,
        inputs.path("contribution_archives"),
        ARCHIVES_SCHEMA,
        folder,
        live_raw_records,
    )
