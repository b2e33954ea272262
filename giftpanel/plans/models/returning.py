"""Predict contributor retention: the probability of giving again in the following year."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftpanel.functions.money import total
from giftpanel.plans.cleaning import CONTRIBUTOR_KEY, select_positive_gifts
from giftpanel.register import AS_OF
from giftpanel.runtime.workspace import materialise_with_metrics
from giftpanel.sources.inputs import Inputs

log = logging.getLogger(__name__)

TRAINING_YEARS = 3

# Number of prior years with their own lag feature. Earlier years are aggregated into a single feature.
_RECENT_YEARS = 4


def build_yearly_features(
    records: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Build point-in-time ``features`` and the ``returned`` label for each contributor and active year."""
    month = F.month("contribution_date")
    yearly_totals = (
        select_positive_gifts(
            records, [*CONTRIBUTOR_KEY, "contribution_date"], ["date_source"]
        )
        .withColumn("year", F.year("contribution_date"))
        .filter(F.col("year") <= last_year + 1)
        .groupBy(*CONTRIBUTOR_KEY, "year")
        .agg(
            F.count("*").alias("n_records"),
            total("amount").alias("amount"),
            F.count_if((month >= 11) & (F.col("date_source") == "received")).alias(
                "n_late_in_year"
            ),
        )
    )

    def count_records_between(start_offset: int, end_offset: int) -> Column:
        year_window = (
            Window.partitionBy(*CONTRIBUTOR_KEY)
            .orderBy("year")
            .rangeBetween(start_offset, end_offset)
        )
        return F.coalesce(F.sum("n_records").over(year_window), F.lit(0))

    n_records = F.col("n_records")
    n_late = F.col("n_late_in_year")
    features = [
        F.log(n_records),
        n_records == 1,
        F.log(F.col("amount") / n_records),
        # Gifts in both November and December suggest an active recurring donation.
        F.log1p(n_late),
        n_late >= 2,
        F.log1p(count_records_between(-1, -1)),
        F.log1p(count_records_between(-_RECENT_YEARS, -2)),
        F.log1p(count_records_between(Window.unboundedPreceding, -_RECENT_YEARS - 1)),
        *(count_records_between(-lag, -lag) > 0 for lag in range(1, _RECENT_YEARS + 1)),
    ]
    return yearly_totals.select(
        *CONTRIBUTOR_KEY,
        "year",
        "n_records",
        (count_records_between(1, 1) > 0).alias("returned"),
        F.array(*(feature.cast("double") for feature in features)).alias("features"),
    ).filter(F.col("year").between(first_year, last_year))


def predict_retention(
    records: DataFrame, year: int, training_years: int = TRAINING_YEARS
) -> DataFrame:
    """Predict the retention ``probability`` for each contributor active in ``year``, and log the ROC AUC.

    A logistic regression is trained on the preceding ``training_years``, whose labels were known by the end of
    ``year``. Features cover each contributor's full history. If the training set is empty or has only one class,
    every contributor gets the same smoothed base rate.
    """
    is_training = F.col("year") < year
    returned = F.col("returned")
    features_df, metrics = materialise_with_metrics(
        build_yearly_features(records, year - training_years, year),
        n_past=F.count_if(is_training),
        n_returned=F.count_if(is_training & returned),
        n_scored=F.count_if(~is_training),
    )
    labelled_df = features_df.withColumn("label", returned.cast("double"))
    if 0 < metrics["n_returned"] < metrics["n_past"]:
        probability = _fit_logistic_regression(labelled_df.filter(is_training))
    else:
        probability = F.lit((metrics["n_returned"] + 1) / (metrics["n_past"] + 2))
    predictions = labelled_df.filter(~is_training).withColumn(
        "probability", probability
    )
    if metrics["n_scored"]:
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            predictions
        )
        log.info("area under the ROC curve for returning in %d: %.4f", year + 1, auc)
    return predictions.select(*CONTRIBUTOR_KEY, "n_records", "returned", "probability")


def _fit_logistic_regression(training_df: DataFrame) -> Column:
    """Fit the model and return it as a column expression, so that scoring uses Spark codegen."""
    model = LogisticRegression(regParam=0.01).fit(
        training_df.withColumn("features", array_to_vector("features"))
    )
    terms = (
        F.col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def contributor_return_model(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    training_years: int = TRAINING_YEARS,
) -> DataFrame:
    """Predict contributor retention and evaluate it against the last complete year.

    The classifier is fitted on the outcomes of the last ``training_years`` years.
    """
    return predict_retention(
        Inputs(spark, data_dir).records(), as_of.year - 2, training_years
    )
