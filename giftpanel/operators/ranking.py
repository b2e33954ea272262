"""Select the latest or top-ranked rows per group without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftpanel.operators.joins import null_safe_join


def get_latest_rows(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return all rows with the maximum ``order`` per key, including ties and duplicates. Nulls sort lowest."""
    max_per_key = rows.groupBy(*keys).agg(F.max(order).alias(order))
    return null_safe_join(rows, max_per_key, [*keys, order], "left_semi")


def greatest_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return one row per key with the lexicographic maximum of the ``order`` columns. Nulls sort lowest."""
    return (
        rows.groupBy(*keys)
        .agg(F.max(F.struct(*order)).alias("_greatest"))
        .select(*keys, "_greatest.*")
    )


def get_top_n_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the rows whose rank (``place``) within their key is at most ``n``. Tied rows share a rank.

    Spark applies the limit in every task before the shuffle, so only candidate rows are shuffled.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", rank).filter(F.col("place") <= n)
