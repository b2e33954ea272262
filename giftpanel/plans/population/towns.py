"""Process the town population series. Unlike the provincial data, the series and its lookup table are large."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftpanel.functions.periods import format_quarter
from giftpanel.operators.ranking import greatest_row
from giftpanel.plans.curated import (
    standardise_estimates,
    select_quarterly_estimates,
    get_latest_population,
)
from giftpanel.sources.inputs import Inputs


def interpolate_missing_quarters(
    town_estimates: DataFrame, town_codes: DataFrame
) -> DataFrame:
    """Return every quarter from a town's first estimate to its last, filling gaps by linear interpolation.

    Each observed quarter is exploded into the rows up to the next one, which avoids joining a calendar table.
    """
    quarterly_estimates = select_quarterly_estimates(town_estimates, town_codes, "town")
    latest_estimates = greatest_row(
        quarterly_estimates, ["town_code", "quarter"], ["released_at", "population"]
    )
    town_window = Window.partitionBy("town_code").orderBy("quarter")
    start_population = F.col("population").cast("double")
    step = F.col("step")
    span = F.col("span")
    intervals = latest_estimates.withColumns(
        {
            "span": F.coalesce(
                F.lead("quarter").over(town_window) - F.col("quarter"), F.lit(1)
            ),
            "rise": F.coalesce(
                F.lead(start_population).over(town_window) - start_population,
                F.lit(0.0),
            ),
        }
    )
    return intervals.withColumn(
        "step", F.explode(F.sequence(F.lit(0), span - 1))
    ).select(
        "town_code",
        format_quarter(F.col("quarter") + step).alias("ref_date"),
        (start_population + F.col("rise") * step / span).alias("population"),
        (step > 0).alias("interpolated"),
    )


def town_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw town series into typed rows with town codes, leaving unmatched names unchanged."""
    inputs = Inputs(spark, data_dir)
    estimates = standardise_estimates(
        inputs.town_estimates(), inputs.town_codes(), "town"
    )
    return estimates.select("geo", "town_code", "listed", "year", "month", "population")


def town_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one population per town and year: the maximum estimate in the year's latest month."""
    inputs = Inputs(spark, data_dir)
    return get_latest_population(inputs.town_estimates(), inputs.town_codes(), "town")


def estimate_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each town's quarterly series by interpolating missing and unparseable estimates."""
    inputs = Inputs(spark, data_dir)
    return interpolate_missing_quarters(inputs.town_estimates(), inputs.town_codes())
