"""Out-of-province contributions by electoral district."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftpanel.functions.money import coalesce_zero, safe_divide, total
from giftpanel.plans.cleaning import filter_valid_provinces, select_positive_gifts
from giftpanel.sources.inputs import Inputs


def compute_out_of_province_shares(
    records: DataFrame, province_codes: DataFrame
) -> DataFrame:
    """Compute the total amount from valid provinces and its out-of-province share, per district and year.

    The register has no district-to-province mapping, so ``home_province_code`` is inferred as the province with
    the most gifts to the district across all years; ties go to the lowest code. Ranking by count instead of amount
    stops a few large contributors from skewing it. Each window partition has at most one row per year and province.
    """
    district = "electoral_district"
    province_code = F.col("province_code")
    totals = (
        filter_valid_provinces(
            select_positive_gifts(records, [district, "year"], ["province_code"]),
            province_codes,
        )
        .groupBy(district, "year", province_code)
        .agg(F.count("*").alias("n_gifts"), total("amount").alias("amount"))
    )
    gift_count_window = Window.partitionBy(district).orderBy(
        F.desc("n_in_all_years"), province_code
    )
    outside_amount = F.when(
        province_code != F.col("home_province_code"), F.col("amount")
    )
    return (
        totals.repartition(district)
        .withColumn(
            "n_in_all_years",
            F.sum("n_gifts").over(Window.partitionBy(district, province_code)),
        )
        .withColumn(
            "home_province_code", F.first(province_code).over(gift_count_window)
        )
        .groupBy(district, "year", "home_province_code")
        .agg(
            total("amount").alias("amount"),
            coalesce_zero(total(outside_amount)).alias("outside_amount"),
        )
        .withColumn(
            "outside_share", safe_divide(F.col("outside_amount"), F.col("amount"))
        )
    )


def district_outside_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the out-of-province share of each district's yearly contributions."""
    inputs = Inputs(spark, data_dir)
    return compute_out_of_province_shares(inputs.records(), inputs.province_codes())
