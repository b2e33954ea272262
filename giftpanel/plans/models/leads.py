"""Rank contributors and recipients by anomaly score. A high rank warrants review but does not prove wrongdoing.

Scores are based on three risk indicators that are rare in ordinary gifts:

* ``timing``: the gift was received within a week of New Year, when the yearly limit resets;
* ``size``: the gift alone comes close to the yearly limit;
* ``address``: three or more names at its postal code gave to the same recipient in that year.

Each indicator's score is the log-likelihood ratio of the entity's rate against the overall rate, or zero if
the entity's rate is lower. The score grows with the evidence, so a single outlier does not outrank a pattern,
and a large recipient does not score highly on volume alone.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.functions.money import total
from giftpanel.operators.joins import null_safe_join
from giftpanel.operators.ordered import number_rows
from giftpanel.plans.cleaning import CONTRIBUTOR_KEY, select_positive_gifts
from giftpanel.register import YEARLY_LIMIT
from giftpanel.runtime.workspace import materialise, materialise_with_metrics
from giftpanel.sources.inputs import Inputs

RISK_INDICATORS = ("timing", "size", "address")
_NEAR_LIMIT_RATIO = Decimal("0.9")
_MIN_NAMES_PER_ADDRESS = 3


def count_risk_indicators(records: DataFrame, limit: Decimal) -> DataFrame:
    """Compute ``n_gifts``, total ``amount`` and risk indicator counts per contributor, recipient and year.

    Records delivered more than once are deduplicated before counting.
    """
    group_keys = [*CONTRIBUTOR_KEY, "recipient_id", "year"]
    is_near_new_year = F.dayofyear(F.date_add("received_on", 7)) <= 14
    gift_counts = materialise(
        select_positive_gifts(records, [], ["record_id", *group_keys, "received_on"])
        .replace("", None, list(CONTRIBUTOR_KEY))
        .distinct()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_gifts"),
            total("amount").alias("amount"),
            F.count_if(is_near_new_year).alias("n_timing"),
            F.count_if(F.col("amount") >= limit * _NEAR_LIMIT_RATIO).alias("n_size"),
        )
    )
    address_keys = ["postal_code", "recipient_id", "year"]
    name_counts = (
        gift_counts.dropna(subset=group_keys)
        .groupBy(*address_keys)
        .agg(F.count("*").alias("n_names"))
    )
    joined = null_safe_join(
        gift_counts,
        name_counts.filter(F.col("n_names") >= _MIN_NAMES_PER_ADDRESS),
        address_keys,
        "left",
    )
    return joined.withColumn(
        "n_address", F.when(F.col("n_names").isNotNull(), F.col("n_gifts")).otherwise(0)
    )


def rank_leads(records: DataFrame, limit: Decimal) -> DataFrame:
    """Return one row per contributor and per recipient, with counts, scores and a ``rank`` within its ``kind``."""
    count_cols = ["n_gifts", *(f"n_{indicator}" for indicator in RISK_INDICATORS)]
    entity_keys = [*CONTRIBUTOR_KEY, "recipient_id"]
    entity_type = (
        F.when(
            F.col("contributor_name").isNotNull() & F.col("postal_code").isNotNull(),
            "contributor",
        )
        .when(F.col("recipient_id").isNotNull(), "recipient")
        .alias("kind")
    )
    entities, base_rates = materialise_with_metrics(
        count_risk_indicators(records, limit)
        .groupingSets([CONTRIBUTOR_KEY, ["recipient_id"]], *entity_keys)
        .agg(
            total("amount").alias("amount"),
            *(F.sum(name).alias(name) for name in count_cols),
        ),
        **{
            indicator: F.sum(f"n_{indicator}") / F.sum("n_gifts")
            for indicator in RISK_INDICATORS
        },
    )
    scores = {
        f"{indicator}_score": _log_likelihood_ratio(
            F.col(f"n_{indicator}"), F.col("n_gifts"), base_rates[indicator]
        )
        for indicator in RISK_INDICATORS
    }
    scored = (
        entities.select(entity_type, "*")
        .filter(F.col("kind").isNotNull())
        .withColumns(scores)
        .withColumn("score", sum(F.col(name) for name in scores))
    )
    ranked = number_rows(
        scored.withColumn("usualness", -F.col("score")),
        ["kind"],
        ["usualness", *entity_keys],
        "rank",
    )
    return ranked.select("kind", "rank", *scored.columns[1:])


def _log_likelihood_ratio(
    successes: Column, trials: Column, base_rate: float | None
) -> Column:
    """Return the one-sided binomial log-likelihood ratio for an observed rate above ``base_rate``."""
    if not base_rate or base_rate == 1:
        return F.lit(0.0)

    def log_ratio_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    ratio = log_ratio_term(successes, trials * base_rate) + log_ratio_term(
        trials - successes, trials * (1 - base_rate)
    )
    return F.when(successes > trials * base_rate, ratio).otherwise(0.0)


def unusual_giving_scores(
    spark: SparkSession, data_dir: str, limit: Decimal = YEARLY_LIMIT
) -> DataFrame:
    """Rank contributors and recipients by unusual timing, gift sizes and shared addresses."""
    return rank_leads(Inputs(spark, data_dir).records(), limit)
