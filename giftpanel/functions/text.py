"""Normalise the codes, labels and names that filers enter manually."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from giftpanel.schemas import TEXT


def normalise_code(text: Column) -> Column:
    """Lower-case, drop punctuation and accented letters, and trim spaces: ``" O.N. "`` gives ``"on"``."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\w\s]", ""))


def normalise_name(text: Column) -> Column:
    """Trim spaces and lower-case, keeping accents."""
    return F.lower(F.trim(text))


def normalise_postal_code(text: Column) -> Column:
    """Remove all spaces and upper-case: ``"a1b 2d3"`` gives ``"A1B2D3"``."""
    return F.upper(F.replace(text, F.lit(" ")))


def postal_area(postal_code: Column) -> Column:
    """Return the forward sortation area (first three characters) of a normalised postal code."""
    return F.substring(postal_code, 1, 3)


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace."""
    return F.regexp_replace(text, r"\s", "")


def fold_label(text: Column) -> Column:
    """Reduce a label to unaccented lower-case letters and digits, so that spelling variants compare equal.

    Spark has no Unicode normalisation, so that step runs in a pandas UDF; apply this to distinct values.
    """

    @F.pandas_udf(TEXT)
    def decompose(labels: pd.Series) -> pd.Series:
        return labels.str.normalize("NFD")

    return F.regexp_replace(F.lower(decompose(text)), "[^a-z0-9]", "")
