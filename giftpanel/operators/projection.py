"""Projection helpers for expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_once(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns, evaluating each expression once per row regardless of downstream filters.

    Predicate pushdown inlines a projected expression into every condition that references it, so a date
    or amount can be parsed several times. The optimiser does not push filters through a generator, and
    this one yields exactly one row within the same codegen stage.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))
