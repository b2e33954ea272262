"""Measure filing delays and the effect of late-arriving records on previously published totals."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.functions.money import coalesce_zero, total
from giftpanel.operators.ordered import exact_quantiles
from giftpanel.plans.cleaning import select_complete_gifts
from giftpanel.plans.curated import aggregate_totals
from giftpanel.runtime.workspace import materialise_with_metrics
from giftpanel.sources.inputs import Inputs


def compute_filing_delays(records: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile filing delay in days, per year received and recipient type."""
    group_keys = ["year", "political_entity"]
    filed_on = F.col("filed_at").cast("date")
    received_on = F.col("received_on")
    histogram = (
        select_complete_gifts(
            records, ["received_on"], ["political_entity", "filed_at"]
        )
        .withColumns(
            {"year": F.year(received_on), "days": F.datediff(filed_on, received_on)}
        )
        .groupBy(*group_keys, "days")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.year(filed_on) > F.col("year")).alias("n_late"),
        )
    )
    quantiles = {"median_days": Fraction(1, 2), "p90_days": Fraction(9, 10)}
    delays = exact_quantiles(
        histogram,
        group_keys,
        "days",
        quantiles,
        F.sum("n_late").alias("n_after_year_end"),
    )
    return delays.withColumnRenamed("n", "n_records")


def compute_totals_by_vintage(records: DataFrame) -> DataFrame:
    """Compute totals per year and party as of each vintage (the end of each year that has filings)."""
    filing_totals, metrics = materialise_with_metrics(
        aggregate_totals(
            records.withColumn("filed_in", F.year("filed_at")),
            "filed_in",
            "year",
            "recipient_party",
        ),
        vintages=F.collect_set("filed_in"),
    )
    filing_year = F.col("filed_in")
    applicable_vintages = F.filter(
        F.lit(sorted(metrics["vintages"])).cast("array<int>"),
        lambda vintage: vintage >= filing_year,
    )
    return (
        filing_totals.withColumn("vintage", F.explode(applicable_vintages))
        .groupBy("vintage", "year", "recipient_party")
        .agg(
            F.sum("n_records").alias("n_records"),
            coalesce_zero(total("amount")).alias("amount"),
            coalesce_zero(
                total(F.when(filing_year == F.col("vintage"), F.col("amount")))
            ).alias("added_amount"),
        )
    )


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between receipt and filing, which indicates when a year's totals become reliable."""
    return compute_filing_delays(Inputs(spark, data_dir).records())


def party_trend_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct party totals as of each year end, with the amount added by that year's filings."""
    return compute_totals_by_vintage(Inputs(spark, data_dir).records())
