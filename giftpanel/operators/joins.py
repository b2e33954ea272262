"""Joins that tolerate skewed keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``left`` to ``right`` on same-named key columns using null-safe equality.

    No broadcast is forced: Spark broadcasts ``right`` if it is below the session's threshold, and otherwise
    adaptive query execution (AQE) splits the skewed partitions of ``left``. AQE can only do so when both sides
    come directly from a shuffle. Under plain equality, a side just aggregated by the join keys would not be
    reshuffled. Null-safe keys hash differently, so here it always is.
    """
    aliases = {key: f"_looked_up_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()),
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key across all shuffle partitions, ahead of a step that multiplies the row count.

    AQE sizes partitions by a stage's input, so it would otherwise coalesce a small input into too few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def recode(df: DataFrame, column: str, lookup: DataFrame, into: str) -> DataFrame:
    """Map ``column`` through a two-column (name, code) lookup table and add the code as ``into``.

    Names must match exactly. Unmatched names pass through unchanged, and ``listed`` flags the rows that matched.
    The lookup table can be any size, but its names must be unique.
    """
    joined = null_safe_join(df, lookup.toDF(column, "_code"), [column], "left")
    new_columns = {
        into: F.coalesce("_code", column),
        "listed": F.col("_code").isNotNull(),
    }
    return joined.withColumns(new_columns).drop("_code")


def as_of_join(
    df: DataFrame, series: DataFrame, keys: Sequence[str], period: str
) -> DataFrame:
    """Join each row to the latest ``series`` row with the same key at or before its period.

    Both sides should be aggregated to one row per key and period, so the number of periods bounds the rows per
    key. The sides are unioned in time order and the series is forward-filled, which avoids a range join.
    """
    value_columns = [name for name in series.columns if name not in (*keys, period)]
    points = series.select(*keys, period, F.struct(*value_columns).alias("_point"))
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(period, F.col("_point").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(points, allowMissingColumns=True)
        .withColumn("_in_force", F.last("_point", ignorenulls=True).over(fill_window))
        .filter(F.col("_point").isNull())
        .select(*df.columns, "_in_force.*")
    )
