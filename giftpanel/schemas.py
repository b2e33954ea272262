"""Schemas for the input feeds and the two published tables, plus schema validation helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from giftpanel.errors import MissingColumnsError, SchemaMismatchError

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def project_schema(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named columns."""
    return StructType([schema[name] for name in names])


RECORD_FIELDS = {
    "recipient_id": LONG,
    "political_entity": TEXT,
    "recipient_name": TEXT,
    "recipient_party": TEXT,
    "electoral_district": TEXT,
    "fiscal_date": TEXT,
    "contributor_type": TEXT,
    "contributor_name": TEXT,
    "contributor_city": TEXT,
    "contributor_province": TEXT,
    "postal_code": TEXT,
    "received_date": TEXT,
    "monetary_amount": TEXT,
}

RECORDS_SCHEMA = build_schema(record_id=LONG, **RECORD_FIELDS, filed_at=TIMESTAMP)
AMENDMENTS_SCHEMA = build_schema(
    amendment_id=LONG,
    record_id=LONG,
    change_kind=TEXT,
    amended_at=TIMESTAMP,
    **RECORD_FIELDS,
)
ARCHIVES_SCHEMA = build_schema(
    archive_id=LONG, file_name=TEXT, fetched_at=TIMESTAMP, zip_bytes=BinaryType()
)
TOWN_ESTIMATES_SCHEMA = build_schema(
    ref_date=TEXT, geo=TEXT, estimate=TEXT, released_at=TIMESTAMP
)

PANEL_KEY_TYPES = {
    "year": INT,
    "contributor_province_code": TEXT,
    "electoral_district": TEXT,
    "recipient_party": TEXT,
}
PANEL_KEYS = tuple(PANEL_KEY_TYPES)
CONTRIBUTIONS_SCHEMA = build_schema(**PANEL_KEY_TYPES, monetary_amount=TOTAL)
POPULATION_SCHEMA = build_schema(year=INT, province_code=TEXT, population=LONG)


def require_columns(df: DataFrame, names: Iterable[str], source: str) -> None:
    """Raise if ``df`` is missing any of the named columns; ``source`` identifies the input in the error message."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the needed columns {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate and select the schema's columns by name. Nothing is cast, so values are written unchanged."""
    require_columns(df, schema.names, "the result")
    actual_types = dict(df.dtypes)
    for field in schema:
        expected_type = field.dataType.simpleString()
        if actual_types[field.name] != expected_type:
            raise SchemaMismatchError(
                f"column {field.name} is {actual_types[field.name]} but must be {expected_type}"
            )
    return df.select(*schema.names)


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if field.dataType == TEXT]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so joins and unions with it are optimised away."""
    return (
        spark.range(1)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )
