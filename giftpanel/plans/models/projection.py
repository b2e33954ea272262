"""Project each party's full-year contributions from its year-to-date filings."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.functions.money import safe_divide, total
from giftpanel.operators.joins import null_safe_join
from giftpanel.plans.cleaning import select_positive_gifts
from giftpanel.register import AS_OF, FIRST_YEAR
from giftpanel.runtime.workspace import materialise, materialise_with_metrics
from giftpanel.sources.inputs import Inputs

log = logging.getLogger(__name__)

_GROUP_KEYS = ["year", "recipient_party"]


def project_year_end_totals(
    records: DataFrame, as_of: date, common_weight: float
) -> DataFrame:
    """Return the year-to-date amount, actual total and year-end ``projection`` per year and party.

    Each year's cutoff is the month and day of ``as_of``. The amount filed by then is scaled by the party's
    post-cutoff growth in earlier years, using only filings available at the time. That growth is blended with
    the pooled growth of all parties, whose amounts are weighted by ``common_weight``.
    """
    year = F.col("year")
    known_in = F.col("known_in")
    amount = F.col("amount")
    is_after_cutoff = F.date_format("filed_at", "MM-dd") > f"{as_of:%m-%d}"
    cells = materialise(
        select_positive_gifts(records, _GROUP_KEYS, ["filed_at"])
        .filter(year.between(FIRST_YEAR, as_of.year))
        .groupBy(
            *_GROUP_KEYS,
            (F.year("filed_at") + is_after_cutoff.cast("int")).alias("known_in"),
        )
        .agg(total("amount").alias("amount"))
    )
    cells = cells.withColumn("on_time", F.when(known_in <= year, amount))
    party_history = (
        cells.withColumn("seen_in", F.explode(F.sequence(year, F.lit(as_of.year))))
        .filter((F.col("seen_in") > year) & (F.col("seen_in") >= known_in))
        .groupBy(F.col("seen_in").alias("year"), "recipient_party")
        .agg(total("amount").alias("own_full"), total("on_time").alias("own_early"))
    )
    pooled_history = party_history.groupBy("year").agg(
        total("own_full").alias("all_full"), total("own_early").alias("all_early")
    )
    totals = cells.groupBy(*_GROUP_KEYS).agg(
        total("on_time").alias("known_amount"), total("amount").alias("actual_amount")
    )
    features = null_safe_join(
        null_safe_join(
            totals.dropna(subset="known_amount"), party_history, _GROUP_KEYS, "left"
        ),
        pooled_history,
        ["year"],
        "left",
    )

    def extrapolate(full_year: Column, year_to_date: Column) -> Column:
        return F.col("known_amount") * F.coalesce(
            safe_divide(full_year, year_to_date), F.lit(1.0)
        )

    def blend(suffix: str) -> Column:
        return F.coalesce(f"own_{suffix}", F.lit(0)) + common_weight * F.col(
            f"all_{suffix}"
        )

    def mean_absolute_error(prediction_col: str) -> Column:
        return F.avg(
            F.when(
                year < as_of.year, F.abs(F.col(prediction_col) - F.col("actual_amount"))
            )
        )

    prediction_cols = {
        "projection": extrapolate(blend("full"), blend("early")),
        "baseline": extrapolate(F.col("all_full"), F.col("all_early")),
    }
    predictions = features.withColumns(prediction_cols).select(
        *totals.columns, *prediction_cols
    )
    materialised, metrics = materialise_with_metrics(
        predictions, **{name: mean_absolute_error(name) for name in prediction_cols}
    )
    log.info(
        "mean absolute error for past years: %(projection)s (one growth for all parties: %(baseline)s)",
        metrics,
    )
    return materialised.drop("baseline")


def year_end_projection(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, common_weight: float = 0.5
) -> DataFrame:
    """Project each party's full-year contributions from year-to-date filings, with a backtest on past years."""
    return project_year_end_totals(
        Inputs(spark, data_dir).records(), as_of, common_weight
    )
