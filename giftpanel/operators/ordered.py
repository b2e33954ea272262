"""Running sums and exact order statistics over groups of any size.

A plain window function processes each group in a single task. Here, rows are range-partitioned into slices of
roughly equal size, windows are computed within each slice, and per-slice summaries supply the cross-slice offsets.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftpanel.operators.joins import null_safe_join
from giftpanel.runtime.workspace import materialise


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sum_columns: Sequence[str] = (),
    lead_columns: Sequence[str] = (),
) -> DataFrame:
    """Add running totals and lead values per group in ascending ``order``, which must be unique within a group.

    For each column ``x`` in ``sum_columns``, adds ``running_x``, the sum up to and including the current row,
    and ``total_x``, the group total. For each in ``lead_columns``, adds ``next_x``, the value in the next row.
    These columns must not contain nulls. If ``keys`` is empty, all rows form one group.
    """
    # Range boundaries are sampled, so materialise the slices to fix them before anything reads them.
    sliced = materialise(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    running_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    local_exprs, global_exprs = {}, {}
    for name in sum_columns:
        for output, frame in (
            (f"running_{name}", running_frame),
            (f"total_{name}", full_frame),
        ):
            local_exprs[output] = F.sum(name).over(frame)
            global_exprs[output] = F.col(output) + F.coalesce(
                f"_carry.{output}", F.lit(0)
            )
    for name in lead_columns:
        local_exprs[f"next_{name}"] = F.lead(name).over(slice_window)
        global_exprs[f"next_{name}"] = F.coalesce(f"next_{name}", f"_carry.next_{name}")

    # Safe to broadcast: only a slice's first and last groups can span slices, giving at most two rows per partition.
    offsets = F.broadcast(
        _compute_slice_offsets(sliced, keys, order, sum_columns, lead_columns)
    )
    joined = null_safe_join(
        sliced.withColumns(local_exprs), offsets, ["_slice", *keys], "left"
    )
    return joined.withColumns(global_exprs).drop("_slice", "_carry")


def _compute_slice_offsets(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sum_columns: Sequence[str],
    lead_columns: Sequence[str],
) -> DataFrame:
    """For each slice of a multi-slice group, compute the sum offsets and lead values from the group's other slices."""
    summaries = df.groupBy("_slice", *keys).agg(
        *(F.sum(name).alias(f"_sum_{name}") for name in sum_columns),
        *(
            F.min_by(name, F.struct(*order)).alias(f"_first_{name}")
            for name in lead_columns
        ),
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_exprs = [
        F.lead(f"_first_{name}").over(group_window).alias(f"next_{name}")
        for name in lead_columns
    ]
    for name in sum_columns:
        slice_sum = F.col(f"_sum_{name}")
        offset_exprs.append(
            F.sum(slice_sum).over(preceding_frame).alias(f"running_{name}")
        )
        offset_exprs.append(
            (F.sum(slice_sum).over(full_frame) - slice_sum).alias(f"total_{name}")
        )
    return (
        summaries.withColumns(
            {
                "_carry": F.struct(*offset_exprs),
                "_n_slices": F.count("*").over(full_frame),
            }
        )
        .filter(F.col("_n_slices") > 1)
        .select("_slice", *keys, "_carry")
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    into: str,
    lead_columns: Sequence[str] = (),
) -> DataFrame:
    """Number each group's rows from 1 in ascending ``order``. See :func:`with_running_totals` for ``lead_columns``."""
    numbered = with_running_totals(
        df.withColumn("row", F.lit(1)), keys, order, ["row"], lead_columns
    )
    return numbered.withColumnRenamed("running_row", into).drop("row", "total_row")


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, Fraction],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute exact quantiles per key, taking the value at rank ``ceil(q * n)`` of its ``n`` values in ascending order.

    ``histogram`` has one row per key and distinct value, with its count in ``n``. The result has the group's
    ``n``, one column per quantile, and any ``extra_aggs`` computed over the histogram.
    """

    def reaches_quantile(q: Fraction) -> Column:
        return F.col("running_n") * q.denominator >= F.col("total_n") * q.numerator

    return (
        with_running_totals(histogram, keys, [value], ["n"])
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            *(
                F.min(F.when(reaches_quantile(q), F.col(value))).alias(name)
                for name, q in quantiles.items()
            ),
            *extra_aggs,
        )
    )
