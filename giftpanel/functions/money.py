"""Rounding and division helpers for exact monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from giftpanel.schemas import TOTAL


def total(amount: Column | str) -> Column:
    """Return the exact sum cast to ``TOTAL``, so the type stays the same across repeated aggregations."""
    return F.sum(amount).cast(TOTAL)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace null with zero and cast to ``TOTAL``."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def round_to_integer(amount: Column) -> Column:
    """Round to the nearest integer, with ties rounded away from zero."""
    return F.round(amount).cast("bigint")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def per_thousand(amount: Column, population: Column) -> Column:
    """Return the unrounded amount per 1,000 people, or null if the population is zero."""
    return safe_divide(amount * 1000, population)


def per_thousand_rounded(amount: Column, population: Column) -> Column:
    """Return the amount per 1,000 people to one decimal (ties away from zero), or null if the population is zero.

    Uses integer arithmetic, because dividing first would round twice and could misround values close to a tie.
    """
    abs_population = F.abs(population.cast("decimal(20,0)"))
    numerator = (F.abs(amount) * 20_000).cast("decimal(32,0)") + abs_population
    tenths = F.try_divide(
        numerator - F.try_mod(numerator, abs_population * 2), abs_population * 2
    )
    signed_tenths = F.when((amount < 0) != (population < 0), -tenths).otherwise(tenths)
    return (signed_tenths / 10).cast("double")
