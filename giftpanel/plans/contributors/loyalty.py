"""Contributor retention, party switching and recurring gifts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftpanel.functions.money import total
from giftpanel.functions.periods import to_month_index, month_start, previous_year_value
from giftpanel.plans.cleaning import CONTRIBUTOR_KEY, select_positive_gifts
from giftpanel.register import AS_OF, FIRST_YEAR
from giftpanel.sources.inputs import Inputs


def compute_cohort_retention(
    records: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute yearly contributor counts and retention for each cohort (party and year of first gift).

    Each contributor's active years are encoded as a bitmask, so a single aggregation builds all histories.
    """
    if last_year - first_year >= 63:
        raise ValueError("the span must be at most 63 years")
    year_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("year") - first_year
    )
    history_counts = (
        select_positive_gifts(records, [*CONTRIBUTOR_KEY, "recipient_party", "year"])
        .filter(F.col("year").between(first_year, last_year))
        .groupBy(*CONTRIBUTOR_KEY, "recipient_party")
        .agg(F.bit_or(year_bit).alias("history"))
        .groupBy("recipient_party", "history")
        .agg(F.count("*").alias("n"))
    )
    year_range = F.sequence(F.lit(first_year), F.lit(last_year))
    active_years = F.filter(
        year_range, lambda year: F.getbit("history", year - first_year) == 1
    )
    cohorts = (
        history_counts.withColumn("cohort_year", F.array_min(active_years))
        .withColumn("year", F.explode(active_years))
        .groupBy("recipient_party", "cohort_year", "year")
        .agg(F.sum("n").alias("n_contributors"))
    )
    cohort_size = F.max("n_contributors").over(
        Window.partitionBy("recipient_party", "cohort_year")
    )
    return cohorts.withColumn("retention", F.col("n_contributors") / cohort_size)


def count_party_transitions(records: DataFrame) -> DataFrame:
    """Count contributors by their top party by amount in consecutive years, breaking ties by ascending party name."""
    party_totals = (
        select_positive_gifts(records, [*CONTRIBUTOR_KEY, "year", "recipient_party"])
        .groupBy(*CONTRIBUTOR_KEY, "year", "recipient_party")
        .agg(total("amount").alias("amount"))
    )
    # Each contributor now has one row per year and party, so the aggregation and window can share one shuffle.
    sort_key = F.struct(-F.col("amount"), "recipient_party")
    top_parties = (
        party_totals.repartition(*CONTRIBUTOR_KEY)
        .groupBy(*CONTRIBUTOR_KEY, "year")
        .agg(
            F.min(sort_key)["recipient_party"].alias("to_party"),
            F.max("amount").alias("amount"),
        )
    )
    return (
        top_parties.withColumn(
            "from_party", previous_year_value("to_party", CONTRIBUTOR_KEY)
        )
        .filter(F.col("from_party").isNotNull())
        .groupBy("year", "from_party", "to_party")
        .agg(F.count("*").alias("n_contributors"), total("amount").alias("amount"))
    )


def find_recurring_gifts(records: DataFrame, min_months: int) -> DataFrame:
    """Find runs of consecutive months in which a contributor gave one recipient the same amount.

    A single shuffle collects each group's distinct months. The sets stay small because the date range bounds them.
    """
    group_keys = [*CONTRIBUTOR_KEY, "recipient_id", "amount"]
    gift_months = (
        select_positive_gifts(
            records, [*CONTRIBUTOR_KEY, "recipient_id", "received_on"]
        )
        .groupBy(*group_keys)
        .agg(
            F.sort_array(F.collect_set(to_month_index(F.col("received_on")))).alias(
                "months"
            )
        )
        .filter(F.size("months") >= min_months)
    )

    def find_run_boundaries(offset: int) -> Column:
        return F.filter(
            "months",
            lambda month, index: ~F.get("months", index + offset).eqNullSafe(
                month + offset
            ),
        )

    runs = F.arrays_zip(
        find_run_boundaries(-1).alias("first"), find_run_boundaries(1).alias("last")
    )
    run_start, run_end = F.col("first"), F.col("last")
    return (
        gift_months.select(*group_keys, F.inline(runs))
        .filter(run_end - run_start + 1 >= min_months)
        .select(
            *group_keys,
            month_start(run_start).alias("first_month"),
            month_start(run_end).alias("last_month"),
            (run_end - run_start + 1).alias("n_months"),
        )
    )


def contributor_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report how many of each party's first-time contributors are retained in later years."""
    return compute_cohort_retention(
        Inputs(spark, data_dir).records(), FIRST_YEAR, as_of.year
    )


def party_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contributors who keep or switch their party from one year to the next."""
    return count_party_transitions(Inputs(spark, data_dir).records())


def monthly_giving_runs(
    spark: SparkSession, data_dir: str, min_months: int = 6
) -> DataFrame:
    """Detect recurring monthly gifts and report their duration."""
    return find_recurring_gifts(Inputs(spark, data_dir).records(), min_months)
