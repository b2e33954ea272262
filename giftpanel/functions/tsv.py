r"""Lossless encoding and decoding of rows as tab-separated text.

Uses the text format of PostgreSQL's ``COPY``: ``\N`` is null, and backslashes, tabs and line breaks
in values are escaped. Unlike quoted CSV, it distinguishes null from the empty string and keeps each
row on one line, so files can be split across tasks and compared with ``diff``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL = r"\N"
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
_OCTAL_BACKSLASH = r"\134"


def encode_field(value: Column) -> Column:
    """Encode a value of any type as an escaped TSV field."""
    escaped = _replace_in_order(value.cast("string"), {"\\": "\\\\"} | _ESCAPES)
    return F.coalesce(escaped, F.lit(NULL))


def decode_field(field: Column) -> Column:
    """Decode an escaped TSV field to a string or null."""
    # Replace escaped backslashes with a placeholder first, so a following "t" is not decoded as a tab.
    replacements = (
        {"\\\\": _OCTAL_BACKSLASH}
        | {v: k for k, v in _ESCAPES.items()}
        | {_OCTAL_BACKSLASH: "\\"}
    )
    return F.when(~field.contains("\\"), field).when(
        field != NULL, _replace_in_order(field, replacements)
    )


def _replace_in_order(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
