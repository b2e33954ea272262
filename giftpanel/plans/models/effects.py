"""Estimate the effects of year, province, district and party on panel cell amounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.functions.money import total
from giftpanel.operators.ridge import fit_effects
from giftpanel.plans.cleaning import select_complete_gifts, filter_valid_provinces
from giftpanel.register import AS_OF, FIRST_YEAR
from giftpanel.sources.inputs import Inputs

_FACTORS = {
    "year": "year",
    "province_code": "province",
    "electoral_district": "district",
    "recipient_party": "party",
}


def fit_cell_multipliers(
    records: DataFrame, province_codes: DataFrame, last_year: int, penalty: float
) -> DataFrame:
    """Fit each factor level's multiplicative effect on a cell's amount, holding the other factors constant.

    The model is a ridge regression on the log amounts of positive cells. ``penalty`` shrinks the multipliers
    of levels with few cells towards 1.
    """
    cells = (
        filter_valid_provinces(
            select_complete_gifts(records, [*_FACTORS, "amount"]), province_codes
        )
        .filter(F.col("year").between(FIRST_YEAR, last_year))
        .withColumnsRenamed(_FACTORS)
        .groupBy(*_FACTORS.values())
        .agg(total("amount").alias("amount"))
        .filter(F.col("amount") > 0)
    )
    effects = fit_effects(
        cells.withColumn("size", F.log("amount")),
        list(_FACTORS.values()),
        "size",
        penalty,
    )
    return effects.select(
        "factor",
        F.col("value").alias("factor_value"),
        F.col("n").alias("n_cells"),
        F.exp("effect").alias("multiplier"),
    )


def panel_effects(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, penalty: float = 10.0
) -> DataFrame:
    """Estimate how much each year, province, district and party raises or lowers a panel cell's amount."""
    inputs = Inputs(spark, data_dir)
    return fit_cell_multipliers(
        inputs.records(), inputs.province_codes(), as_of.year, penalty
    )
