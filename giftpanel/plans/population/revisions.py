"""Upsert new and revised population releases into the current estimates table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.functions.parsing import read_integer
from giftpanel.functions.periods import is_in_time_range
from giftpanel.runtime.workspace import resolve_project_dir
from giftpanel.schemas import LONG, TEXT, TIMESTAMP, build_schema
from giftpanel.sinks.tables import KeyedTable
from giftpanel.sources.inputs import Inputs

CURRENT_ESTIMATES_SCHEMA = build_schema(
    geo=TEXT,
    ref_date=TEXT,
    released_at=TIMESTAMP,
    population=LONG,
    first_released_at=TIMESTAMP,
    first_population=LONG,
)
RELEASE_CUTOFFS = (date(2019, 1, 1), date(2019, 7, 1))
_KEYS = ["geo", "ref_date"]


def get_current_estimates_table(spark: SparkSession, project_dir: str) -> KeyedTable:
    """Return the table holding the latest and first estimate for each geography and period."""
    return KeyedTable(
        spark,
        f"{project_dir}/current_estimates",
        CURRENT_ESTIMATES_SCHEMA,
        _KEYS,
        is_sorted=True,
    )


def upsert_releases(table: KeyedTable, estimates: DataFrame) -> None:
    """Upsert raw estimates by geography and period.

    Conflicts are resolved by release time, so the upsert is idempotent and independent of batch order.
    """
    population = read_integer(F.col("estimate"))
    updates = (
        estimates.dropna(subset=_KEYS)
        .select(*_KEYS, "released_at", population.alias("population"))
        .withColumns(
            {
                "first_released_at": F.col("released_at"),
                "first_population": F.col("population"),
            }
        )
    )
    table.merge(updates, _get_latest_and_first_releases)


def _get_latest_and_first_releases(releases: DataFrame) -> DataFrame:
    # Bitwise NOT reverses the population order, so min() picks the earliest release, then the largest population.
    first_population = F.col("first_population")
    sort_key = F.struct(
        "first_released_at",
        first_population.isNull(),
        F.bitwise_not(first_population),
        first_population,
    )
    return (
        releases.groupBy(*_KEYS)
        .agg(
            F.max(F.struct("released_at", "population")).alias("latest"),
            F.min(sort_key).alias("earliest"),
        )
        .select(
            *_KEYS,
            "latest.*",
            "earliest.first_released_at",
            "earliest.first_population",
        )
    )


def estimates_upsert(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    cuts: Sequence[date] = RELEASE_CUTOFFS,
) -> DataFrame:
    """Upsert the town releases, in batches split at ``cuts``, into a table of latest and first estimates."""
    table = get_current_estimates_table(spark, resolve_project_dir(spark, project_dir))
    estimates = Inputs(spark, data_dir).town_estimates()
    for start, end in zip([None, *cuts], [*cuts, None]):
        upsert_releases(
            table, estimates.filter(is_in_time_range(F.col("released_at"), start, end))
        )
    return table.read().drop("first_released_at")
