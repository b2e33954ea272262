"""Table-level profiling and data quality gates."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from giftpanel.operators.checks import enforce, log_outcomes, run_checks
from giftpanel.operators.profile import profile
from giftpanel.plans.curated import build_curated_tables
from giftpanel.register import AS_OF
from giftpanel.runtime.workspace import materialise
from giftpanel.schemas import get_string_columns
from giftpanel.sources.inputs import Inputs


def table_checks(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, gate: bool = False
) -> DataFrame:
    """Check that both curated tables are non-empty and count their rows in future years.

    Future years log a warning. An empty table logs an error, and also raises an exception if ``gate`` is set.
    """
    tables = build_curated_tables(Inputs(spark, data_dir))
    checks = (run_checks(df, name, as_of) for name, df in tables.items())
    outcomes = materialise(reduce(DataFrame.unionByName, checks))
    if gate:
        enforce(outcomes)
    else:
        log_outcomes(outcomes)
    return outcomes


def profile_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of the raw records and the raw population series."""
    inputs = Inputs(spark, data_dir)
    raw_tables = {
        "contribution_records": inputs.records(),
        "population_estimates": inputs.population_estimates(),
    }
    profiles = (
        profile(df.select(get_string_columns(df)), name)
        for name, df in raw_tables.items()
    )
    return reduce(DataFrame.unionByName, profiles).drop("min_number", "max_number")


def profile_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the two curated tables."""
    tables = build_curated_tables(Inputs(spark, data_dir))
    return reduce(
        DataFrame.unionByName, (profile(df, name) for name, df in tables.items())
    )
