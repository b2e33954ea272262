"""Top contributors, contribution limit checks and concentration metrics."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftpanel.functions.money import safe_divide, total
from giftpanel.operators.ordered import with_running_totals
from giftpanel.operators.ranking import get_top_n_rows
from giftpanel.plans.cleaning import (
    CONTRIBUTOR_KEY,
    select_complete_gifts,
    select_positive_gifts,
)
from giftpanel.register import YEARLY_LIMIT
from giftpanel.sources.inputs import Inputs


def find_top_contributors(records: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` contributors by net amount per year and party, including ties."""
    group_keys = ["year", "recipient_party"]
    totals = (
        select_complete_gifts(records, [*group_keys, *CONTRIBUTOR_KEY, "amount"])
        .groupBy(*group_keys, *CONTRIBUTOR_KEY)
        .agg(total("amount").alias("amount"), F.count("*").alias("n_records"))
    )
    return get_top_n_rows(totals, group_keys, [F.desc("amount")], n)


def find_contributors_over_limit(records: DataFrame, limit: Decimal) -> DataFrame:
    """Find contributors whose yearly net total to a party exceeds ``limit``, and the date it first did.

    Gifts are pre-aggregated by day, so each window partition has at most 366 rows.
    """
    group_keys = [*CONTRIBUTOR_KEY, "year", "recipient_party"]
    daily_totals = (
        select_complete_gifts(
            records,
            [*CONTRIBUTOR_KEY, "recipient_party", "contribution_date", "amount"],
        )
        .withColumn("year", F.year("contribution_date"))
        .groupBy(*group_keys, "contribution_date")
        .agg(total("amount").alias("amount"))
    )
    running_total = F.sum("amount").over(
        Window.partitionBy(*group_keys).orderBy("contribution_date")
    )
    return (
        daily_totals.withColumn(
            "over_on", F.when(running_total > limit, F.col("contribution_date"))
        )
        .groupBy(*group_keys)
        .agg(total("amount").alias("amount"), F.min("over_on").alias("crossed_on"))
        .filter(F.col("amount") > limit)
    )


def compute_concentration(records: DataFrame) -> DataFrame:
    """Compute the yearly Gini coefficient of contributor totals and the share of the top one percent.

    Equal totals have consecutive ranks, so both metrics can be computed exactly from a histogram of totals.
    """
    histogram = (
        select_positive_gifts(records, ["year", *CONTRIBUTOR_KEY])
        .groupBy("year", *CONTRIBUTOR_KEY)
        .agg(total("amount").alias("given"))
        .groupBy("year", "given")
        .agg(F.count("*").alias("n"))
    )
    amount = F.col("given")
    n = F.col("n")
    last_rank = F.col("running_n")
    total_n = F.col("total_n")
    n_above = total_n - last_rank
    n_below = last_rank - n
    n_top_percent = F.greatest(F.least(n, F.ceil(total_n / 100) - n_above), F.lit(0))
    total_amount = total(amount * n)
    return (
        with_running_totals(histogram, ["year"], ["given"], ["n"])
        .groupBy("year")
        .agg(
            F.sum(n).alias("n_contributors"),
            total_amount.alias("amount"),
            (
                safe_divide(F.sum(amount * n * (n_below - n_above)), total_amount)
                / F.sum(n)
            ).alias("gini"),
            safe_divide(F.sum(amount * n_top_percent), total_amount).alias(
                "top_percent_share"
            ),
        )
    )


def top_contributors(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """List each party's largest contributors for every year."""
    return find_top_contributors(Inputs(spark, data_dir).records(), n)


def contributor_limit_check(
    spark: SparkSession, data_dir: str, limit: Decimal = YEARLY_LIMIT
) -> DataFrame:
    """List contributors who gave one party more than the yearly limit, with the date they exceeded it."""
    return find_contributors_over_limit(Inputs(spark, data_dir).records(), limit)


def giving_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each year's contributions are among contributors."""
    return compute_concentration(Inputs(spark, data_dir).records())
