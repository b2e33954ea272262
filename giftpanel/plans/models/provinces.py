"""Impute the province for records where it is missing or invalid."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.functions.periods import is_in_time_range
from giftpanel.functions.text import postal_area
from giftpanel.operators.joins import null_safe_join
from giftpanel.plans.cleaning import select_complete_gifts, flag_valid_provinces
from giftpanel.register import AS_OF
from giftpanel.runtime.workspace import materialise, materialise_with_metrics
from giftpanel.sources.inputs import Inputs

log = logging.getLogger(__name__)

# Pseudo-count added to the confidence denominator to down-weight rare feature values.
_CONFIDENCE_SMOOTHING = 2


def _build_features() -> dict[str, Column]:
    """Return the feature expressions by name. The last is a constant fallback that matches every record."""
    postal_code = F.nullif("postal_code", F.lit(""))
    return {
        "area": postal_area(postal_code),
        "region": F.substring(postal_code, 1, 1),
        "city": F.nullif(F.lower("contributor_city"), F.lit("")),
        "district": F.nullif(F.lower("electoral_district"), F.lit("")),
        "anyone": F.lit(""),
    }


def fit_feature_votes(training_df: DataFrame) -> DataFrame:
    """Return a ``vote`` per feature (``clue``) and ``value``: the most frequent ``known_code`` and its confidence."""
    feature_values = F.array(
        *(
            F.struct(F.lit(name).alias("clue"), F.col(name).alias("value"))
            for name in _build_features()
        )
    )
    counts = (
        training_df.select(F.inline(feature_values), "known_code")
        .filter(F.col("value").isNotNull())
        .groupBy("clue", "value", "known_code")
        .agg(F.count("*").alias("n"))
    )
    confidence = F.max("n") / (F.sum("n") + _CONFIDENCE_SMOOTHING)
    most_frequent_code = F.min_by("known_code", F.struct(-F.col("n"), "known_code"))
    vote = F.struct(confidence.alias("confidence"), most_frequent_code.alias("code"))
    return counts.groupBy("clue", "value").agg(vote.alias("vote"))


def impute_provinces(
    records: DataFrame, province_codes: DataFrame, train_before: date
) -> DataFrame:
    """Predict a province code for each record outside the training set, and log the holdout accuracy.

    The model is trained on records with an official code that were filed before ``train_before``. Each
    feature votes for a code, and the vote with the highest confidence is used.
    """
    fields = [
        "record_id",
        "filed_at",
        "province_code",
        "postal_code",
        "contributor_city",
        "electoral_district",
    ]
    features_df = flag_valid_provinces(
        select_complete_gifts(records, [], fields), province_codes
    ).withColumns(
        {
            "known_code": F.when(F.col("is_province"), F.col("province_code")),
            **_build_features(),
        }
    )
    is_training = F.col("is_province") & is_in_time_range(
        F.col("filed_at"), None, train_before
    )
    votes = materialise(fit_feature_votes(features_df.filter(is_training)))

    scoring_df = features_df.filter(~is_training)
    for feature in _build_features():
        feature_votes = (
            votes.filter(F.col("clue") == feature)
            .select("value", "vote")
            .toDF(feature, f"by_{feature}")
        )
        if feature == "anyone":
            scoring_df = scoring_df.withColumn(
                "by_anyone", feature_votes.select("by_anyone").scalar()
            )
        else:
            scoring_df = null_safe_join(scoring_df, feature_votes, [feature], "left")
    fallback_code = province_codes.agg(F.min("province_code")).scalar()
    prediction = F.coalesce(
        F.greatest(*(f"by_{feature}" for feature in _build_features()))["code"],
        fallback_code,
    )
    baseline = F.coalesce("by_region.code", "by_anyone.code")

    def accuracy(prediction_col: str) -> Column:
        return F.avg((F.col(prediction_col) == F.col("known_code")).cast("int"))

    predictions, metrics = materialise_with_metrics(
        scoring_df.select(
            "record_id",
            "known_code",
            prediction.alias("predicted_code"),
            baseline.alias("baseline_code"),
        ),
        n_held_out=F.count("known_code"),
        accuracy=accuracy("predicted_code"),
        baseline=accuracy("baseline_code"),
    )
    log.info(
        "accuracy on %(n_held_out)d held-out records: %(accuracy)s (postal region alone: %(baseline)s)",
        metrics,
    )
    return predictions.drop("baseline_code")


def province_imputation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Impute missing or invalid provinces, holding out the ``as_of`` year's filings as the test set."""
    inputs = Inputs(spark, data_dir)
    return impute_provinces(
        inputs.records(), inputs.province_codes(), date(as_of.year, 1, 1)
    )
