"""Party comparison reports: shares, district leaders, running totals and gift size distribution.

All window functions here run over yearly or daily aggregates, never raw records, so window size is bounded
by the date range and the number of parties.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftpanel.functions.money import safe_divide, total
from giftpanel.functions.periods import previous_year_value
from giftpanel.operators.ranking import get_top_n_rows
from giftpanel.plans.cleaning import (
    select_complete_gifts,
    filter_valid_provinces,
    select_positive_gifts,
)
from giftpanel.register import AS_OF
from giftpanel.schemas import TOTAL
from giftpanel.sources.inputs import Inputs

BUCKET_EDGES = (0, 20, 200, 500, 1000)


def compute_shares_and_growth(
    records: DataFrame, province_codes: DataFrame
) -> DataFrame:
    """Compute the amount, share of the province total and year-over-year growth per year, province and party."""
    gifts = select_complete_gifts(
        records, ["year", "recipient_party", "amount"], ["province_code"]
    )
    totals = (
        filter_valid_provinces(gifts, province_codes)
        .groupBy("year", "province_code", "recipient_party")
        .agg(total("amount").alias("amount"))
    )
    amount = F.col("amount")
    previous_amount = F.col("previous_amount")
    return (
        totals.withColumn(
            "share",
            safe_divide(
                amount, F.sum(amount).over(Window.partitionBy("year", "province_code"))
            ),
        )
        .withColumn(
            "previous_amount",
            previous_year_value("amount", ["province_code", "recipient_party"]),
        )
        .withColumn(
            "growth",
            F.when(
                previous_amount > 0,
                safe_divide(amount - previous_amount, previous_amount),
            ),
        )
    )


def find_leading_parties(records: DataFrame) -> DataFrame:
    """Find the top-funded party per district and year, its margin over the runner-up, and whether the leader changed."""
    group_keys = ["electoral_district", "year"]
    totals = (
        select_complete_gifts(records, [*group_keys, "recipient_party", "amount"])
        .groupBy(*group_keys, "recipient_party")
        .agg(total("amount").alias("amount"))
    )
    top_two = get_top_n_rows(
        totals, group_keys, [F.desc("amount"), "recipient_party"], 2
    )
    is_leader = F.col("place") == 1
    is_runner_up = F.col("place") == 2
    party = F.col("recipient_party")
    amount = F.col("amount")
    leaders = top_two.groupBy(*group_keys).agg(
        F.max(F.when(is_leader, party)).alias("leader"),
        F.max(amount).alias("leader_amount"),
        F.max(F.when(is_runner_up, party)).alias("runner_up"),
        (F.max(amount) - F.max(F.when(is_runner_up, amount)))
        .cast(TOTAL)
        .alias("margin"),
    )
    return leaders.withColumn(
        "flipped",
        F.col("leader") != previous_year_value("leader", ["electoral_district"]),
    )


def compute_daily_running_totals(records: DataFrame, as_of: date) -> DataFrame:
    """Compute daily, rolling 28-day and year-to-date totals per party and receipt date."""
    daily_totals = (
        select_complete_gifts(records, ["recipient_party", "received_on", "amount"])
        .filter(F.col("received_on") <= as_of)
        .groupBy("recipient_party", "received_on")
        .agg(total("amount").alias("amount"))
    )
    epoch_day = F.unix_date("received_on")
    rolling_window = (
        Window.partitionBy("recipient_party").orderBy(epoch_day).rangeBetween(-27, 0)
    )
    ytd_window = Window.partitionBy("recipient_party", F.year("received_on")).orderBy(
        epoch_day
    )
    return daily_totals.withColumns(
        {
            "amount_28_days": F.sum("amount").over(rolling_window).cast(TOTAL),
            "amount_year_to_date": F.sum("amount").over(ytd_window).cast(TOTAL),
        }
    )


def bucket_gifts_by_amount(records: DataFrame, edges: Sequence[int]) -> DataFrame:
    """Aggregate gifts by year, party and amount bucket. Buckets exclude the lower edge and include the upper."""
    bucket_cases = [
        F.when(F.col("amount") > edge, edge) for edge in sorted(edges, reverse=True)
    ]
    buckets = (
        select_positive_gifts(records, [], ["year", "recipient_party"])
        .groupBy(
            "year", "recipient_party", F.coalesce(*bucket_cases).alias("band_floor")
        )
        .agg(F.count("*").alias("n_records"), total("amount").alias("amount"))
    )
    party_year_total = F.sum("amount").over(
        Window.partitionBy("year", "recipient_party")
    )
    return buckets.withColumn("share", safe_divide(F.col("amount"), party_year_total))


def party_share_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each party's share of contributions and year-over-year growth by province."""
    inputs = Inputs(spark, data_dir)
    return compute_shares_and_growth(inputs.records(), inputs.province_codes())


def district_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top-funded party per district and year, flagging changes from the previous year."""
    return find_leading_parties(Inputs(spark, data_dir).records())


def party_daily_pace(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report each party's daily contributions, with rolling 28-day and year-to-date totals."""
    return compute_daily_running_totals(Inputs(spark, data_dir).records(), as_of)


def contribution_size_bands(
    spark: SparkSession, data_dir: str, edges: Sequence[int] = BUCKET_EDGES
) -> DataFrame:
    """Report each party's yearly contributions by amount bucket."""
    return bucket_gifts_by_amount(Inputs(spark, data_dir).records(), edges)
