"""The four standard reports. Each runs on the published tables or on a panel built on the fly.

Nulls sort as the largest value, matching the SQL warehouse versions of these reports that analysts are used to.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.functions.money import per_thousand_rounded, total, round_to_integer
from giftpanel.plans.cleaning import field, prefilter_by_year
from giftpanel.plans.curated import build_panel, aggregate_population
from giftpanel.register import AS_OF
from giftpanel.sources.inputs import Inputs

TOP_DISTRICTS = 10
TREND_YEARS = 5


def build_standard_reports(
    contributions: DataFrame,
    population: DataFrame,
    as_of: date,
    year: int | None = None,
) -> dict[str, DataFrame]:
    """Return all four reports keyed by name. The two single-year reports default to the last complete ``year``."""
    year = year or as_of.year - 1
    totals = compute_fanout_totals(contributions, population)
    return {
        "party_trend": compute_yearly_party_totals(contributions),
        "top_districts": get_top_funded_districts(contributions, year, TOP_DISTRICTS),
        "per_capita_by_province": compute_rates_by_province(totals, year),
        "per_capita_trend": compute_rates_by_year(totals, as_of.year - TREND_YEARS + 1),
    }


def compute_yearly_party_totals(contributions: DataFrame) -> DataFrame:
    """Compute each party's yearly total in whole dollars, ordered by party and year."""
    return (
        contributions.groupBy("year", "recipient_party")
        .agg(round_to_integer(F.sum("monetary_amount")).alias("amount"))
        .orderBy(F.asc_nulls_last("recipient_party"), F.asc_nulls_last("year"))
    )


def get_top_funded_districts(contributions: DataFrame, year: int, n: int) -> DataFrame:
    """Return the top ``n`` districts by total amount in a year, ranked before rounding, with ties broken by name."""
    return (
        contributions.filter(F.col("year") == year)
        .groupBy("electoral_district")
        .agg(F.sum("monetary_amount").alias("exact"))
        .orderBy(F.desc_nulls_first("exact"), F.asc_nulls_last("electoral_district"))
        .limit(n)
        .select("electoral_district", round_to_integer(F.col("exact")).alias("amount"))
    )


def compute_fanout_totals(contributions: DataFrame, population: DataFrame) -> DataFrame:
    """Compute the totals per year and province that a naive SQL join of the panel and population would produce.

    The join fan-out counts a province's population once per district and party, so the resulting rates are
    far too low. This behaviour is kept to reproduce previously published figures. Each side's sum is
    multiplied by the other side's row count, so the fanned-out rows are never materialised.
    """
    population_totals = population.groupBy("year", "province_code").agg(
        F.sum("population").alias("people"), F.count("*").alias("n_estimates")
    )
    return _scale_by_join_fanout(contributions, population_totals)


def _scale_by_join_fanout(
    contributions: DataFrame, population_totals: DataFrame
) -> DataFrame:
    join_keys = ["year", "contributor_province_code"]
    contribution_totals = contributions.groupBy(*join_keys).agg(
        total("monetary_amount").alias("money"), F.count("*").alias("n_cells")
    )
    return contribution_totals.join(
        population_totals.withColumnRenamed(
            "province_code", "contributor_province_code"
        ),
        join_keys,
    ).select(
        *join_keys,
        (F.col("money") * F.col("n_estimates")).alias("monetary_amount"),
        (F.col("people") * F.col("n_cells")).alias("population"),
    )


def compute_rates_by_province(totals: DataFrame, year: int) -> DataFrame:
    """Rank provinces by amount per 1,000 residents in ``year``, highest first, from yearly province totals."""
    return (
        _compute_rates(
            totals.filter(F.col("year") == year), "contributor_province_code"
        )
        .withColumn("monetary_amount", round_to_integer(F.col("monetary_amount")))
        .orderBy(
            F.desc_nulls_first("monetary_amount_per_1000"), "contributor_province_code"
        )
    )


def compute_rates_by_year(totals: DataFrame, first_year: int) -> DataFrame:
    """Compute the yearly amount per 1,000 residents from ``first_year`` onwards, using yearly province totals."""
    return _compute_rates(totals.filter(F.col("year") >= first_year), "year").orderBy(
        "year"
    )


def _compute_rates(totals: DataFrame, group_key: str) -> DataFrame:
    aggregated = totals.groupBy(group_key).agg(
        total("monetary_amount").alias("monetary_amount"),
        F.sum("population").alias("population"),
    )
    rate = per_thousand_rounded(F.col("monetary_amount"), F.col("population"))
    return aggregated.withColumn("monetary_amount_per_1000", rate)


def _select_panel_columns(records: DataFrame, *keys: str) -> DataFrame:
    """Select record fields under the panel's column names. Summing them gives the same totals as the panel."""
    return records.select(*map(field, keys), field("amount").alias("monetary_amount"))


def party_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each party's total contributions by year."""
    return compute_yearly_party_totals(
        _select_panel_columns(
            Inputs(spark, data_dir).records(), "year", "recipient_party"
        )
    )


def top_districts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, n: int = TOP_DISTRICTS
) -> DataFrame:
    """List the top-funded districts in the last complete year."""
    year = as_of.year - 1
    records = prefilter_by_year(Inputs(spark, data_dir).records(), year)
    return get_top_funded_districts(
        _select_panel_columns(records, "year", "electoral_district"), year, n
    )


def per_capita_by_province(
    spark: SparkSession, data_dir: str, year: int = 2016
) -> DataFrame:
    """Rank provinces by amount per 1,000 residents for the given year, reproducing the fan-out of a naive join."""
    inputs = Inputs(spark, data_dir)
    panel = build_panel(prefilter_by_year(inputs.records(), year))
    population_totals = aggregate_population(
        inputs.population_estimates(), inputs.province_codes()
    )
    return compute_rates_by_province(
        _scale_by_join_fanout(panel, population_totals), year
    )


def per_capita_trend(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, years: int = TREND_YEARS
) -> DataFrame:
    """Report the amount per 1,000 residents over recent years, reproducing the fan-out of a naive join."""
    inputs = Inputs(spark, data_dir)
    population_totals = aggregate_population(
        inputs.population_estimates(), inputs.province_codes()
    )
    return compute_rates_by_year(
        _scale_by_join_fanout(build_panel(inputs.records()), population_totals),
        as_of.year - years + 1,
    )
