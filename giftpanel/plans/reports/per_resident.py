"""Contribution amounts per 1,000 residents, without double-counting population.

Gifts are aggregated to the grain of the population estimates before joining, so both sides of each join
have one row per join key.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.functions.money import per_thousand, total
from giftpanel.functions.periods import to_month_index, month_start
from giftpanel.operators.joins import as_of_join, null_safe_join
from giftpanel.operators.ranking import greatest_row
from giftpanel.plans.cleaning import (
    select_complete_gifts,
    filter_valid_provinces,
    prefilter_by_year,
)
from giftpanel.plans.curated import (
    select_matched_estimates,
    select_quarterly_estimates,
    get_latest_population,
    aggregate_totals,
)
from giftpanel.plans.reports.standard import (
    TREND_YEARS,
    compute_rates_by_province,
    compute_rates_by_year,
)
from giftpanel.register import AS_OF
from giftpanel.sources.inputs import Inputs


def compute_province_totals(
    records: DataFrame, estimates: DataFrame, province_codes: DataFrame
) -> DataFrame:
    """Return the total amount and population for each year and province that has both a record and an estimate."""
    totals = aggregate_totals(records, "year", "province_code")
    population = get_latest_population(estimates, province_codes, "province")
    return totals.join(population, ["year", "province_code"]).select(
        "year",
        F.col("province_code").alias("contributor_province_code"),
        F.col("amount").alias("monetary_amount"),
        "population",
    )


def add_per_capita_rate(df: DataFrame) -> DataFrame:
    """Add the unrounded ``amount_per_1000`` column, computed from ``amount`` and ``population``."""
    return df.withColumn(
        "amount_per_1000", per_thousand(F.col("amount"), F.col("population"))
    )


def compute_town_rates(
    records: DataFrame, town_estimates: DataFrame, town_codes: DataFrame
) -> DataFrame:
    """Compute the yearly amount per 1,000 residents by town. Records must match on both town name and province."""
    join_keys = ["contributor_city", "province_code"]
    grouped = select_complete_gifts(records, ["year"], [*join_keys, "amount"]).groupBy(
        *join_keys, "year"
    )
    towns = town_codes.withColumnRenamed("town_name", "contributor_city")
    totals = (
        null_safe_join(grouped.agg(total("amount").alias("amount")), towns, join_keys)
        .groupBy("town_code", "year")
        .agg(total("amount").alias("amount"))
    )
    estimates = select_matched_estimates(town_estimates, town_codes, "town")
    population = greatest_row(
        estimates, ["town_code", "year"], ["month", "population"]
    ).drop("month")
    return add_per_capita_rate(totals.join(population, ["town_code", "year"], "left"))


def compute_monthly_rates(
    records: DataFrame, estimates: DataFrame, province_codes: DataFrame
) -> DataFrame:
    """Compute the monthly amount per 1,000 residents by province, using the latest estimate as of each month.

    Gifts are assigned to months by receipt date only; falling back to the fiscal date would inflate December.
    """
    gifts = filter_valid_provinces(
        select_complete_gifts(records, ["received_on"], ["province_code", "amount"]),
        province_codes,
    )
    totals = gifts.groupBy(
        "province_code", to_month_index(F.col("received_on")).alias("month")
    ).agg(total("amount").alias("amount"))
    population = (
        select_quarterly_estimates(estimates, province_codes, "province")
        .filter(F.col("population") > 0)
        .groupBy("province_code", (F.col("quarter") * 3).alias("month"), "ref_date")
        .agg(F.max("population").alias("population"))
    )
    joined = as_of_join(totals, population, ["province_code"], "month")
    first_day = month_start(F.col("month")).alias("month_start")
    return add_per_capita_rate(
        joined.select("province_code", first_day, "amount", "ref_date", "population")
    )


def per_resident_by_province(
    spark: SparkSession, data_dir: str, year: int = 2016
) -> DataFrame:
    """Rank provinces by amount per 1,000 residents for the given year."""
    inputs = Inputs(spark, data_dir)
    records = prefilter_by_year(inputs.records(), year)
    return compute_rates_by_province(
        compute_province_totals(
            records, inputs.population_estimates(), inputs.province_codes()
        ),
        year,
    )


def per_resident_trend(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, years: int = TREND_YEARS
) -> DataFrame:
    """Report the amount per 1,000 residents over recent years, across provinces with a known population."""
    inputs = Inputs(spark, data_dir)
    totals = compute_province_totals(
        inputs.records(), inputs.population_estimates(), inputs.province_codes()
    )
    return compute_rates_by_year(
        totals.filter(F.col("population") > 0), as_of.year - years + 1
    )


def per_resident_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each town's yearly amount per 1,000 residents."""
    inputs = Inputs(spark, data_dir)
    return compute_town_rates(
        inputs.records(), inputs.town_estimates(), inputs.town_codes()
    )


def per_resident_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each province's monthly amount per 1,000 residents, using the latest estimate as of each month."""
    inputs = Inputs(spark, data_dir)
    return compute_monthly_rates(
        inputs.records(), inputs.population_estimates(), inputs.province_codes()
    )
