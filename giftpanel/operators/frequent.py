"""The frequent values of many text columns, from one pass and with a guaranteed error."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftpanel.runtime.session import register_module_by_value
from giftpanel.runtime.workspace import materialise_with_metrics
from giftpanel.schemas import LONG, TEXT, build_schema

_COUNTS_SCHEMA = build_schema(column_name=TEXT, raw_value=TEXT, n_rows=LONG)
_ERROR_DIVISOR = 4


def heavy_hitters(rows: DataFrame, columns: Sequence[str], one_in: int) -> DataFrame:
    """Every non-null value that fills at least one in ``one_in`` rows of its column, with a count.

    Each Arrow batch reports only the values that fill a quarter of that share of the batch, so rare
    values never reach a hash table or the shuffle. What is left out adds up to at most a quarter of the
    threshold: counts are low by no more than that, and nothing below three quarters of it is reported.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _counts(None, pa.nulls(1, pa.string()), pa.array([len(batch)]))
            negligible = len(batch) // (one_in * _ERROR_DIVISOR)
            for name in columns:
                counted = pc.value_counts(batch[name].drop_null())
                kept = counted.filter(pc.greater(counted.field("counts"), negligible))
                yield _counts(name, kept.field("values"), kept.field("counts"))

    n_rows = F.col("n_rows")
    is_row_count = F.col("column_name").isNull()
    summed = (
        rows.select(*columns)
        .mapInArrow(count_batches, _COUNTS_SCHEMA)
        .groupBy("column_name", "raw_value")
    )
    counts, measured = materialise_with_metrics(
        summed.agg(F.sum(n_rows).alias("n_rows")),
        n_all=F.sum(F.when(is_row_count, n_rows)),
    )
    may_be_frequent = n_rows * one_in * _ERROR_DIVISOR >= (measured["n_all"] or 0) * (
        _ERROR_DIVISOR - 1
    )
    return counts.filter(~is_row_count & may_be_frequent)


def _counts(
    column_name: str | None, values: pa.Array, counts: pa.Array
) -> pa.RecordBatch:
    names = pa.repeat(pa.scalar(column_name, pa.string()), len(values))
    return pa.record_batch([names, values, counts], names=_COUNTS_SCHEMA.names)


register_module_by_value(__name__)
