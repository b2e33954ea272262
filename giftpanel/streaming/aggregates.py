"""Streaming aggregations that keep one row of state per group and write only the groups that changed."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from giftpanel.functions.periods import week_start
from giftpanel.operators.ranking import greatest_row
from giftpanel.plans.cleaning import DATE_AND_AMOUNT_COLUMNS, select_complete_gifts
from giftpanel.plans.curated import (
    standardise_estimates,
    get_latest_population,
    aggregate_totals,
)
from giftpanel.plans.reports.per_resident import add_per_capita_rate
from giftpanel.register import CONTRIBUTION_HEADERS
from giftpanel.runtime.workspace import materialise, resolve_project_dir
from giftpanel.schemas import (
    INT,
    LONG,
    PANEL_KEYS,
    RECORDS_SCHEMA,
    TEXT,
    TIMESTAMP,
    TOWN_ESTIMATES_SCHEMA,
    project_schema,
    build_schema,
)
from giftpanel.sinks.tables import KeyedTable
from giftpanel.sources.inputs import Inputs
from giftpanel.streaming.feeds import (
    StreamingTable,
    build_foreach_batch_writer,
    refresh_streaming_table,
    upsert_streaming_aggregate,
)

log = logging.getLogger(__name__)

TOWN_POPULATION_SCHEMA = build_schema(
    year=INT, town_code=TEXT, month=TEXT, released_at=TIMESTAMP, population=LONG
)


def live_panel(records: DataFrame, folder: str) -> StreamingTable:
    """Maintain the panel's totals and record counts from a stream of raw records."""
    totals_df = aggregate_totals(records, *PANEL_KEYS).withColumnRenamed(
        "amount", "monetary_amount"
    )
    return upsert_streaming_aggregate(totals_df, folder, list(PANEL_KEYS))


def live_rates(
    records: DataFrame, folder: str, estimates: DataFrame, province_codes: DataFrame
) -> StreamingTable:
    """Maintain amounts per 1,000 residents by year and province, joining streaming totals to static populations."""
    join_keys = ["year", "province_code"]
    population_df = get_latest_population(estimates, province_codes, "province").filter(
        F.col("population") > 0
    )
    joined_df = aggregate_totals(records, *join_keys).join(
        materialise(population_df), join_keys
    )
    return upsert_streaming_aggregate(
        add_per_capita_rate(joined_df.select(*join_keys, "amount", "population")),
        folder,
        join_keys,
    )


def live_town_population(
    estimates: DataFrame, folder: str, town_codes: DataFrame
) -> StreamingTable:
    """Maintain one estimate per town and year, preferring the latest month, latest release, then highest population.

    Spark does not split skewed keys in a stateful stream, and the lookup table may be too large to broadcast.
    Each micro-batch is therefore joined to the town codes as a batch job, then merged with the stored rows.
    """
    table = KeyedTable(
        estimates.sparkSession,
        folder,
        TOWN_POPULATION_SCHEMA,
        ["town_code", "year"],
        is_sorted=True,
    )
    select_latest = partial(
        greatest_row, keys=table.keys, order=["month", "released_at", "population"]
    )

    def merge_latest_estimates(batch: DataFrame, _: int) -> None:
        standardised_df = standardise_estimates(batch, town_codes, "town").filter(
            F.col("year").isNotNull()
        )
        table.merge(materialise(select_latest(standardised_df)), select_latest)

    return StreamingTable(
        build_foreach_batch_writer(estimates, folder, merge_latest_estimates),
        table.read,
    )


def live_weekly_checks(records: DataFrame, folder: str) -> StreamingTable:
    """Maintain invalid record counts per filing week, warning when an updated week has future-year records."""
    year = F.col("year")
    weekly_counts_df = (
        select_complete_gifts(records, [], ["filed_at", "year", "amount"])
        .groupBy(week_start(F.col("filed_at").cast("date")).alias("week_start"))
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(year > F.year("filed_at")).alias("n_future_years"),
            F.count_if(year.isNull()).alias("n_no_year"),
            F.count_if(F.col("amount").isNull()).alias("n_no_amount"),
        )
        .withColumn("warned", F.col("n_future_years") > 0)
    )
    table = KeyedTable(
        records.sparkSession, folder, weekly_counts_df.schema, ["week_start"]
    )

    def upsert_and_warn(batch: DataFrame, _: int) -> None:
        observation = Observation()
        metrics = [
            F.count_if("warned").alias("weeks"),
            F.sum("n_future_years").alias("records"),
        ]
        table.upsert(batch.observe(observation, *metrics))
        if observation.get["weeks"]:
            log.warning(
                "%(weeks)d updated weeks hold %(records)d records dated in a future year",
                observation.get,
            )

    return StreamingTable(
        build_foreach_batch_writer(weekly_counts_df, folder, upsert_and_warn),
        table.read,
    )


def stream_panel(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Stream the records into a stored panel, including all late-arriving data."""
    inputs = Inputs(spark, data_dir)
    folder = f"{resolve_project_dir(spark, project_dir)}/live_panel"
    schema = project_schema(RECORDS_SCHEMA, *CONTRIBUTION_HEADERS)
    return refresh_streaming_table(
        spark, inputs.path("contribution_records"), schema, folder, live_panel
    )


def stream_per_resident(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Stream the records into a stored report of amounts per 1,000 residents by province and year."""
    inputs = Inputs(spark, data_dir)
    folder = f"{resolve_project_dir(spark, project_dir)}/live_rates"
    table_factory = partial(
        live_rates,
        estimates=inputs.population_estimates(),
        province_codes=inputs.province_codes(),
    )
    schema = project_schema(
        RECORDS_SCHEMA, "contributor_province", *DATE_AND_AMOUNT_COLUMNS
    )
    static_fingerprint = inputs.fingerprint("population_estimates", "province_codes")
    return refresh_streaming_table(
        spark,
        inputs.path("contribution_records"),
        schema,
        folder,
        table_factory,
        static_fingerprint,
    )


def stream_town_population(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Stream town releases and revisions, in any order, into a stored table of yearly populations."""
    inputs = Inputs(spark, data_dir)
    folder = f"{resolve_project_dir(spark, project_dir)}/live_town_population"
    table_factory = partial(live_town_population, town_codes=inputs.town_codes())
    return refresh_streaming_table(
        spark,
        inputs.path("town_estimates"),
        TOWN_ESTIMATES_SCHEMA,
        folder,
        table_factory,
        inputs.fingerprint("town_codes"),
    )


def stream_weekly_checks(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Stream the records into weekly counts of future years and unparseable dates and amounts."""
    inputs = Inputs(spark, data_dir)
    folder = f"{resolve_project_dir(spark, project_dir)}/live_weekly_checks"
    schema = project_schema(RECORDS_SCHEMA, "filed_at", *DATE_AND_AMOUNT_COLUMNS)
    return refresh_streaming_table(
        spark, inputs.path("contribution_records"), schema, folder, live_weekly_checks
    )
