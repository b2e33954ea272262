"""Cleaning and parsing rules for raw contribution records, shared by every job that reads them."""

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftpanel.functions.parsing import read_amount, read_date
from giftpanel.functions.text import (
    normalise_code,
    normalise_name,
    normalise_postal_code,
)
from giftpanel.operators.joins import null_safe_join
from giftpanel.operators.projection import select_once
from giftpanel.register import PROVINCE_CODES
from giftpanel.schemas import get_string_columns

# The register has no contributor ID, so the normalised name and postal code serve as a composite key.
CONTRIBUTOR_KEY = ("contributor_name", "postal_code")
# Raw columns needed to parse a record's date, year and amount.
DATE_AND_AMOUNT_COLUMNS = ("received_date", "fiscal_date", "monetary_amount")

# Fast path: most records have an official upper-case code, which only needs lower-casing.
_KNOWN_PROVINCE_CODES = sorted({code.upper() for code in PROVINCE_CODES.values()})


def _contribution_date() -> Column:
    """Parse the received date, falling back to the fiscal date when it is null but not when it is malformed."""
    return read_date(F.coalesce("received_date", "fiscal_date"))


def _date_source() -> Column:
    received = F.col("received_date")
    fiscal = F.col("fiscal_date")
    return F.when(received.isNotNull(), "received").when(fiscal.isNotNull(), "fiscal")


def _code() -> Column:
    province = F.col("contributor_province")
    return F.when(province.isin(_KNOWN_PROVINCE_CODES), F.lower(province)).otherwise(
        normalise_code(province)
    )


_FIELD_EXPRESSIONS: dict[str, Callable[[], Column]] = {
    "contribution_date": _contribution_date,
    "date_source": _date_source,
    "year": lambda: F.year(_contribution_date()),
    "received_on": lambda: read_date(F.col("received_date")),
    "amount": lambda: read_amount(F.col("monetary_amount")),
    "contributor_province_code": _code,
    "province_code": _code,
    "electoral_district": lambda: F.trim("electoral_district"),
    "recipient_party": lambda: F.trim("recipient_party"),
    "contributor_city": lambda: F.trim("contributor_city"),
    "contributor_name": lambda: normalise_name(F.col("contributor_name")),
    "postal_code": lambda: normalise_postal_code(F.col("postal_code")),
}


def field(name: str) -> Column:
    """Return the cleaning expression for a field, or the raw column if it has no cleaning rule."""
    return (
        _FIELD_EXPRESSIONS[name]().alias(name)
        if name in _FIELD_EXPRESSIONS
        else F.col(name)
    )


def clean_records(records: DataFrame, *names: str) -> DataFrame:
    """Select and clean the named fields without filtering any records."""
    return records.select(*map(field, names))


def select_complete_gifts(
    records: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Select cleaned fields, dropping records where a ``required`` field is null, unparseable or empty."""
    # Cleaning preserves nulls, so null filters on the raw columns can be pushed down to the scan.
    prefiltered = _where_all(
        records,
        (F.col(name).isNotNull() for name in required if name in records.columns),
    )
    gifts = select_once(prefiltered, *map(field, [*required, *optional]))
    string_cols = get_string_columns(gifts)
    return _where_all(
        gifts,
        (
            F.col(name) != "" if name in string_cols else F.col(name).isNotNull()
            for name in required
        ),
    )


def _where_all(df: DataFrame, conditions: Iterable[Column]) -> DataFrame:
    return df.filter(reduce(operator.and_, conditions, F.lit(True)))


def select_positive_gifts(
    records: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`select_complete_gifts` and require a positive ``amount``, which excludes refunds."""
    return select_complete_gifts(records, [*required, "amount"], optional).filter(
        F.col("amount") > 0
    )


def prefilter_by_year(records: DataFrame, year: int) -> DataFrame:
    """Keep raw records where either date string contains ``year``, a superset of that year's records.

    Unlike a filter on the cleaned year, this predicate is pushed down to the Parquet scan and needs no parsing.
    """
    year_str = f"{year:04d}"
    return records.filter(
        F.col("received_date").contains(year_str)
        | F.col("fiscal_date").contains(year_str)
    )


def filter_valid_provinces(df: DataFrame, province_codes: DataFrame) -> DataFrame:
    """Keep rows with an official ``province_code``."""
    return null_safe_join(
        df, province_codes.select("province_code"), ["province_code"], "left_semi"
    )


def flag_valid_provinces(df: DataFrame, province_codes: DataFrame) -> DataFrame:
    """Add an ``is_province`` flag that is true for rows with an official ``province_code``."""
    valid_codes = province_codes.select(
        "province_code", F.lit(True).alias("is_province")
    ).distinct()
    return null_safe_join(df, valid_codes, ["province_code"], "left").fillna(
        {"is_province": False}
    )
