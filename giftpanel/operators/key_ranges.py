"""Build a filter from a batch's keys that can be pushed down to a Parquet scan."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_RANGES = 16


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate that covers every ``key`` value in ``df`` with at most ``N_RANGES`` ranges.

    On files clustered by that key, it lets the scan skip the row groups and pages between the ranges.
    """
    column = F.col(key)
    by_partition = (
        df.select(key)
        .distinct()
        .repartitionByRange(N_RANGES, key)
        .groupBy(F.spark_partition_id())
    )
    ranges = by_partition.agg(
        F.min(key), F.max(key), F.bool_or(column.isNull())
    ).collect()
    conditions = [
        column.between(low, high) for _, low, high, _ in ranges if low is not None
    ]
    conditions += [column.isNull() for *_, has_null in ranges if has_null]
    return reduce(operator.or_, conditions, F.lit(False))
