"""Detect amounts likely to distort totals: duplicates, misplaced decimal points and excess refunds."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftpanel.functions.money import total
from giftpanel.operators.joins import null_safe_join
from giftpanel.operators.ordered import exact_quantiles
from giftpanel.plans.cleaning import (
    CONTRIBUTOR_KEY,
    select_complete_gifts,
    select_positive_gifts,
)
from giftpanel.runtime.workspace import materialise
from giftpanel.schemas import TOTAL
from giftpanel.sources.inputs import Inputs


def find_duplicate_gifts(records: DataFrame) -> DataFrame:
    """Return gifts (same contributor, recipient, date and amount) that appear under multiple record IDs."""
    gift_keys = [*CONTRIBUTOR_KEY, "recipient_id", "received_on", "amount"]
    return (
        select_complete_gifts(records, gift_keys, ["record_id"])
        .groupBy(*gift_keys)
        .agg(
            F.min("record_id").alias("first_record_id"),
            F.count_distinct("record_id").alias("n_ids"),
        )
        .filter(F.col("n_ids") > 1)
        .withColumn(
            "excess_amount", (F.col("amount") * (F.col("n_ids") - 1)).cast(TOTAL)
        )
    )


def find_outliers(records: DataFrame, min_gifts: int, factor: int) -> DataFrame:
    """Return gifts of at least ``factor`` times the recipient's median, for recipients with ``min_gifts`` or more.

    Exact medians are computed from counts per distinct amount, to avoid shuffling a recipient's gifts to one task.
    """
    gifts = select_positive_gifts(records, ["recipient_id"])
    histogram = gifts.groupBy("recipient_id", "amount").agg(F.count("*").alias("n"))
    medians = exact_quantiles(
        histogram, ["recipient_id"], "amount", {"median_amount": Fraction(1, 2)}
    )
    eligible_medians = materialise(medians.filter(F.col("n") >= min_gifts).drop("n"))
    return (
        null_safe_join(
            select_positive_gifts(records, ["recipient_id"], ["record_id"]),
            eligible_medians,
            ["recipient_id"],
        )
        .filter(F.col("amount") >= F.col("median_amount") * factor)
        .select("record_id", "recipient_id", "amount", "median_amount")
    )


def find_excess_refunds(records: DataFrame) -> DataFrame:
    """Return contributor-recipient pairs whose end-of-day running balance of gifts and refunds was ever negative.

    Refunds are rare, so daily totals are computed only for pairs with an amount containing a minus sign.
    """
    account_keys = [*CONTRIBUTOR_KEY, "recipient_id"]
    date_col = "contribution_date"
    balance = F.col("balance")
    refunded_accounts = materialise(
        select_complete_gifts(
            records.filter(F.col("monetary_amount").contains("-")), account_keys
        ).distinct()
    )
    return (
        null_safe_join(
            select_complete_gifts(records, [*account_keys, date_col, "amount"]),
            refunded_accounts,
            account_keys,
            "left_semi",
        )
        .groupBy(*account_keys, date_col)
        .agg(total("amount").alias("amount"))
        .withColumn(
            "balance",
            F.sum("amount").over(Window.partitionBy(*account_keys).orderBy(date_col)),
        )
        .filter(balance < 0)
        .groupBy(*account_keys)
        .agg(
            F.min(date_col).alias("overdrawn_on"),
            (-F.min(balance)).cast(TOTAL).alias("shortfall"),
        )
    )


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List suspected duplicate gifts and the amount by which they inflate the totals."""
    return find_duplicate_gifts(Inputs(spark, data_dir).records())


def amount_outliers(
    spark: SparkSession, data_dir: str, min_gifts: int = 10, factor: int = 20
) -> DataFrame:
    """List the amounts that are far above their recipient's median."""
    return find_outliers(Inputs(spark, data_dir).records(), min_gifts, factor)


def unbacked_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List refunds that exceed prior gifts, which suggests a missing or misfiled gift."""
    return find_excess_refunds(Inputs(spark, data_dir).records())
