"""Parse dates and numbers from raw strings. Invalid values become null, regardless of ANSI mode.

Spark's casts accept more than the register's formats allow (six-digit years, ``NaN``, ``5d``, non-ASCII
digits), so each cast is guarded by a regex for the accepted formats.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from giftpanel.schemas import AMOUNT

_DATE_PATTERN = r"(?s)\A\s*\d{4}(?:-\d\d?(?:-\d\d?(?:[ T].*)?)?)?\s*\z"
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*\z"
_MANTISSA_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER_PATTERN = _MANTISSA_PATTERN + r"\s*\z"
_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?\d++)?\s*\z"


def read_date(text: Column) -> Column:
    """Parse ``YYYY``, ``YYYY-M`` or ``YYYY-M-D`` as a date. The last format may be followed by a time of day."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def read_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def read_number(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double."""
    # Every numeric string sorts before ":", so a one-byte comparison skips the regex for alphabetic values.
    return F.when((text < ":") & text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def read_amount(text: Column) -> Column:
    """Parse a monetary amount as an exact decimal, rounded to cents with ties away from zero."""
    amount = text.try_cast(AMOUNT)
    # With an exponent like e-999999999, the decimal cast would take minutes to round to zero.
    magnitude = F.abs(read_number(text))
    return (
        F.when(text.rlike(_PLAIN_NUMBER_PATTERN), amount)
        .when(magnitude < 0.001, F.lit(0).cast(AMOUNT))
        .when(magnitude < 1e17, amount)
    )
