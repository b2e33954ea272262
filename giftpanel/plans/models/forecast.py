"""Forecast yearly contributions per district and party from the three preceding years.

Individual series are too noisy to show growth or the election cycle, but their aggregate shows both. The
forecast is therefore top-down: each series keeps its three-year share, and only the grand total is predicted,
as the mean of a subset of the three lagged totals, scaled by a percentage.
"""

import logging
from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.functions.money import coalesce_zero, total
from giftpanel.operators.joins import null_safe_join
from giftpanel.plans.cleaning import select_positive_gifts
from giftpanel.register import AS_OF
from giftpanel.runtime.workspace import materialise, materialise_with_metrics
from giftpanel.sources.inputs import Inputs

log = logging.getLogger(__name__)

_SERIES_KEYS = ["electoral_district", "recipient_party"]
_LAGS = (1, 2, 3)
# Training uses all earlier years, with weights that decay by this factor per year.
_YEARLY_DECAY = 0.8

# Parameter grid: the mean of any non-empty subset of the three lags, scaled by 50% to 150%.
_LAG_COMBINATIONS = [lags for size in (3, 2, 1) for lags in combinations(_LAGS, size)]
_SCALE_PERCENTS = list(range(50, 151, 5))
# When most series are sparse, a near-zero forecast minimises the error but is not useful.
_MIN_FORECAST_SHARE = 0.7


def build_lag_features(records: DataFrame, last_year: int) -> DataFrame:
    """Build ``lag_0`` to ``lag_3`` per ``target_year`` for series with contributions in the three preceding years."""
    yearly_totals = (
        select_positive_gifts(records, [*_SERIES_KEYS, "year"])
        .filter(F.col("year") <= last_year)
        .groupBy(*_SERIES_KEYS, "year")
        .agg(total("amount").alias("amount"))
    )
    lag_cols = [
        coalesce_zero(total(F.when(F.col("lag") == lag, F.col("amount")))).alias(
            f"lag_{lag}"
        )
        for lag in (0, *_LAGS)
    ]
    return (
        yearly_totals.withColumn("lag", F.explode(F.lit([0, *_LAGS])))
        .withColumn("target_year", F.col("year") + F.col("lag"))
        .filter(F.col("target_year") <= last_year)
        .groupBy("target_year", *_SERIES_KEYS)
        .agg(*lag_cols)
        .filter(F.greatest(*(f"lag_{lag}" for lag in _LAGS)) > 0)
    )


def with_levels(features: DataFrame) -> DataFrame:
    """Add ``baseline`` (the series' three-year mean) and ``levels``.

    ``levels`` holds each lag combination's mean grand total divided by the three-year mean grand total.
    """
    grand_totals = features.groupBy("target_year").agg(
        *(F.sum(f"lag_{lag}").alias(f"lag_{lag}") for lag in _LAGS)
    )
    levels = F.array(
        *(_mean_of_lags(lags) / _mean_of_lags(_LAGS) for lags in _LAG_COMBINATIONS)
    ).alias("levels")
    yearly_levels = grand_totals.select("target_year", levels)
    return null_safe_join(
        features.withColumn("baseline", _mean_of_lags(_LAGS)),
        yearly_levels,
        ["target_year"],
    )


def select_forecast_params(
    features: DataFrame, target_years: Sequence[int]
) -> DataFrame:
    """Grid-search ``mix`` and ``percent`` for each target year, minimising weighted absolute error on earlier years."""
    # Whole cents sum exactly in any order, so ties between candidates never depend on the partitioning.
    actual = F.col("cents")
    predicted = F.rint(_predict_amount() * 100)
    trials = (
        features.withColumn("cents", (F.col("lag_0") * 100).cast("double"))
        .withColumn("mix", F.explode(F.lit(list(range(len(_LAG_COMBINATIONS))))))
        .withColumn("percent", F.explode(F.lit(_SCALE_PERCENTS)))
        .groupBy(F.col("target_year").alias("tried_on"), "mix", "percent")
        .agg(
            F.sum(F.abs(predicted - actual)).alias("error"),
            F.sum(predicted).alias("guessed"),
            F.sum(actual).alias("actual"),
        )
    )
    age = F.col("target_year") - F.col("tried_on")

    def weighted_sum(col_name: str) -> Column:
        return F.sum(F.rint(F.col(col_name) * F.pow(F.lit(_YEARLY_DECAY), age - 1)))

    is_too_low = weighted_sum("guessed") < weighted_sum("actual") * _MIN_FORECAST_SHARE
    candidate_scores = (
        trials.withColumn("target_year", F.explode(F.lit(list(target_years))))
        .filter(age > 0)
        .groupBy("target_year", "mix", "percent")
        .agg(is_too_low.alias("too_low"), weighted_sum("error").alias("error"))
    )
    best_params = F.min(F.struct("too_low", "error", "mix", "percent")).alias("best")
    return (
        candidate_scores.groupBy("target_year")
        .agg(best_params)
        .select("target_year", "best.mix", "best.percent")
    )


def forecast_districts(records: DataFrame, backtest_year: int) -> DataFrame:
    """Forecast ``backtest_year`` and the following year, training each on earlier years only.

    Falls back to the three-year mean when there is no training data.
    """
    target_years = [backtest_year, backtest_year + 1]
    features = with_levels(materialise(build_lag_features(records, backtest_year + 1)))
    target_features = features.filter(F.col("target_year").isin(target_years))
    forecasts = null_safe_join(
        target_features,
        select_forecast_params(features, target_years),
        ["target_year"],
        "left",
    ).select(
        "target_year",
        *_SERIES_KEYS,
        F.col("lag_1").alias("previous_amount"),
        F.col("lag_0").alias("actual_amount"),
        F.coalesce(_predict_amount(), "baseline").alias("forecast"),
        "baseline",
    )

    def mean_absolute_error(prediction_col: str) -> Column:
        return F.avg(
            F.when(
                F.col("target_year") == backtest_year,
                F.abs(F.col(prediction_col) - F.col("actual_amount")),
            )
        )

    materialised, metrics = materialise_with_metrics(
        forecasts,
        model=mean_absolute_error("forecast"),
        baseline=mean_absolute_error("baseline"),
    )
    log.info(
        "mean absolute error for %d: %s (three-year mean: %s)",
        backtest_year,
        metrics["model"],
        metrics["baseline"],
    )
    return materialised.drop("baseline")


def _predict_amount() -> Column:
    return F.col("baseline") * F.get("levels", "mix") * F.col("percent") / 100


def _mean_of_lags(lags: Sequence[int]) -> Column:
    return sum(F.col(f"lag_{lag}") for lag in lags).cast("double") / len(lags)


def district_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast this year's contributions per district and party, with a backtest on the last complete year."""
    return forecast_districts(Inputs(spark, data_dir).records(), as_of.year - 1)
