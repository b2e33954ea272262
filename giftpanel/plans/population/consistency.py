"""Internal consistency checks for the population series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.functions.parsing import read_integer
from giftpanel.functions.periods import is_quarter
from giftpanel.operators.joins import null_safe_join
from giftpanel.operators.ranking import greatest_row
from giftpanel.plans.curated import standardise_estimates
from giftpanel.register import NATIONAL_TOTAL
from giftpanel.sources.inputs import Inputs


def find_tied_estimates(
    estimates: DataFrame, geo_codes: DataFrame, level: str
) -> DataFrame:
    """Return each year and geography with multiple rows in its latest month, with the min and max population."""
    stat_cols = ["n_rows", "min_population", "max_population"]
    monthly_stats = (
        standardise_estimates(estimates, geo_codes, level)
        .groupBy("year", F.col(f"{level}_code").alias("geo_code"), "month")
        .agg(F.count("*"), F.min("population"), F.max("population"))
        .toDF("year", "geo_code", "month", *stat_cols)
    )
    latest_stats = greatest_row(
        monthly_stats, ["year", "geo_code"], ["month", *stat_cols]
    )
    return latest_stats.filter(F.col("n_rows") > 1).select(
        F.lit(level).alias("series"), "year", "geo_code", *stat_cols
    )


def reconcile_totals(estimates: DataFrame, province_codes: DataFrame) -> DataFrame:
    """Compare each quarter's national total with the provincial sum, using the maximum estimate per geography."""
    population = F.col("figure")
    code = F.col("province_code")
    valid_estimates = estimates.withColumn(
        "figure", read_integer(F.col("estimate"))
    ).filter(is_quarter(F.col("ref_date")) & population.isNotNull())
    geo_estimates = (
        null_safe_join(
            valid_estimates,
            province_codes.withColumnRenamed("province_name", "geo"),
            ["geo"],
            "left",
        )
        .groupBy("ref_date", code)
        .agg(
            F.max(F.when(F.col("geo") == NATIONAL_TOTAL, population)).alias("national"),
            F.max(F.when(code.isNotNull(), population)).alias("provincial"),
        )
    )
    quarterly_totals = geo_estimates.groupBy("ref_date").agg(
        F.max("national").alias("national_total"),
        F.coalesce(F.sum("provincial"), F.lit(0)).alias("provincial_total"),
        F.count("provincial").cast("int").alias("n_provinces"),
    )
    return quarterly_totals.withColumn(
        "difference", F.col("national_total") - F.col("provincial_total")
    )


def population_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years and geographies whose latest estimate is not unique and would cause join fan-out."""
    inputs = Inputs(spark, data_dir)
    province_ties = find_tied_estimates(
        inputs.population_estimates(), inputs.province_codes(), "province"
    )
    return province_ties.unionByName(
        find_tied_estimates(inputs.town_estimates(), inputs.town_codes(), "town")
    )


def population_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the provincial populations sum to the national total in each quarter."""
    inputs = Inputs(spark, data_dir)
    return reconcile_totals(inputs.population_estimates(), inputs.province_codes())
