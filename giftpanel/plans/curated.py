"""Build and read the two curated tables: the yearly contributions panel and the yearly population."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.errors import NotPublishedError
from giftpanel.functions.money import total
from giftpanel.functions.parsing import read_integer
from giftpanel.functions.periods import (
    is_quarter,
    period_month,
    period_year,
    to_quarter_index,
)
from giftpanel.operators.joins import null_safe_join, recode
from giftpanel.operators.projection import select_once
from giftpanel.operators.ranking import greatest_row, get_latest_rows
from giftpanel.plans.cleaning import field
from giftpanel.register import CONTRIBUTION_HEADERS, ESTIMATE_HEADERS, NATIONAL_TOTAL
from giftpanel.schemas import (
    CONTRIBUTIONS_SCHEMA,
    PANEL_KEYS,
    POPULATION_SCHEMA,
    require_columns,
)
from giftpanel.sinks.tables import Table
from giftpanel.sources.inputs import Inputs

CURATED_SCHEMAS = {
    "contributions": CONTRIBUTIONS_SCHEMA,
    "population": POPULATION_SCHEMA,
}
CURATED_MEASURES = {"contributions": "monetary_amount", "population": "population"}


def aggregate_totals(records: DataFrame, *keys: str) -> DataFrame:
    """Group batch or streaming raw records by cleaned fields into a count (``n_records``) and sum (``amount``).

    Null keys form their own groups, and a group with no parseable amount sums to null. Partial aggregation leaves
    one row per group and task before the shuffle, so skew towards a party or district adds no cost.
    """
    gifts = select_once(records, *map(field, [*keys, "amount"]))
    return gifts.groupBy(*keys).agg(
        F.count("*").alias("n_records"), total("amount").alias("amount")
    )


def build_panel(records: DataFrame, with_counts: bool = False) -> DataFrame:
    """Build the ``contributions`` table: total amount per year, contributor province, district and party.

    ``with_counts`` adds ``n_records`` for each cell, a column that is not in the published table.
    """
    require_columns(records, CONTRIBUTION_HEADERS, "the contribution input")
    count_cols = ["n_records"] if with_counts else []
    return aggregate_totals(records, *PANEL_KEYS).select(
        *PANEL_KEYS, F.col("amount").alias("monetary_amount"), *count_cols
    )


def standardise_estimates(
    estimates: DataFrame, codes: DataFrame, level: str
) -> DataFrame:
    """Parse raw estimates and map place names to codes, dropping the national total and rows with a null ``geo``.

    ``level`` is ``"province"`` or ``"town"``; ``codes`` has ``<level>_name`` and ``<level>_code``. The
    result adds ``<level>_code``, ``listed``, ``year``, ``month`` and ``population`` to the raw columns.
    """
    require_columns(estimates, ESTIMATE_HEADERS, "the population input")
    regional_estimates = estimates.filter(F.col("geo") != NATIONAL_TOTAL)
    return _parse_estimates(
        recode(
            regional_estimates,
            "geo",
            _build_code_lookup(codes, level),
            into=f"{level}_code",
        )
    )


def select_matched_estimates(
    estimates: DataFrame, codes: DataFrame, level: str
) -> DataFrame:
    """Like :func:`standardise_estimates`, but keep only rows whose place name has a match in ``codes``."""
    return _parse_estimates(
        null_safe_join(estimates, _build_code_lookup(codes, level), ["geo"])
    )


def select_quarterly_estimates(
    estimates: DataFrame, codes: DataFrame, level: str
) -> DataFrame:
    """Select matched estimates with a valid quarterly period and parseable population, adding a ``quarter`` index."""
    period = F.col("ref_date")
    is_valid = is_quarter(period) & F.col("population").isNotNull()
    return (
        select_matched_estimates(estimates, codes, level)
        .filter(is_valid)
        .withColumn("quarter", to_quarter_index(period))
    )


def _build_code_lookup(codes: DataFrame, level: str) -> DataFrame:
    return codes.select(F.col(f"{level}_name").alias("geo"), f"{level}_code")


def _parse_estimates(estimates: DataFrame) -> DataFrame:
    period = F.col("ref_date")
    estimate = F.col("estimate")
    return estimates.withColumns(
        {
            "year": period_year(period),
            "month": period_month(period),
            "population": read_integer(estimate),
        }
    )


def build_population(estimates: DataFrame, province_codes: DataFrame) -> DataFrame:
    """Build the ``population`` table: the latest estimate per year and province.

    All rows tied for the latest month are kept, so year and province code are not a unique key.
    """
    standardised = standardise_estimates(estimates, province_codes, "province")
    return get_latest_rows(standardised, ["year", "province_code"], "month").select(
        *POPULATION_SCHEMA.names
    )


def aggregate_population(estimates: DataFrame, province_codes: DataFrame) -> DataFrame:
    """Return the sum (``people``) and count (``n_estimates``) of :func:`build_population` rows per year and code.

    Every month is aggregated before the latest is selected, so the input is scanned once. The sums use decimals so
    that extreme values in a discarded month cannot overflow.
    """
    group_keys = ["year", "province_code"]
    by_month = standardise_estimates(estimates, province_codes, "province").groupBy(
        *group_keys, "month"
    )
    monthly_totals = by_month.agg(
        F.sum(F.col("population").cast("decimal(20)")).alias("people"),
        F.count("*").alias("n_estimates"),
    )
    latest = greatest_row(
        monthly_totals, group_keys, ["month", "people", "n_estimates"]
    )
    return latest.select(*group_keys, F.col("people").cast("long"), "n_estimates")


def get_latest_population(
    estimates: DataFrame, codes: DataFrame, level: str
) -> DataFrame:
    """Return one row per year and place, with the latest ``month`` and its highest ``population``.

    Tied rows are revisions or two names for overlapping areas, so summing them would double-count.
    """
    standardised = standardise_estimates(estimates, codes, level)
    return greatest_row(
        standardised, ["year", f"{level}_code"], ["month", "population"]
    )


def build_curated_tables(inputs: Inputs) -> dict[str, DataFrame]:
    """Build both curated tables from the raw records and estimates, keyed by table name."""
    return {
        "contributions": build_panel(inputs.records()),
        "population": build_population(
            inputs.population_estimates(), inputs.province_codes()
        ),
    }


def get_published_table(spark: SparkSession, project_dir: str, name: str) -> Table:
    """Return a handle to the ``contributions`` or ``population`` table in a project directory."""
    return Table(spark, f"{project_dir}/{name}", CURATED_SCHEMAS[name])


def read_published_tables(
    spark: SparkSession, project_dir: str
) -> dict[str, DataFrame]:
    """Read both curated tables as currently published in a project directory, keyed by table name."""
    tables = {
        name: get_published_table(spark, project_dir, name) for name in CURATED_SCHEMAS
    }
    for name, table in tables.items():
        if not table.exists():
            raise NotPublishedError(
                f"table {name} has not been published in {project_dir}"
            )
    return {name: table.read() for name, table in tables.items()}
