"""Read headerless tab-separated files into typed rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from giftpanel.functions.tsv import NULL, decode_field
from giftpanel.operators.projection import select_once
from giftpanel.runtime.workspace import materialise


def read_tsv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read every file in a folder, mapping fields to the schema by position.

    The job fails if a line has the wrong number of fields, or a value that cannot be cast losslessly
    to its column's type.
    """
    return _parse_lines(spark.read.text(folder, lineSep="\n"), schema)


def read_numbered_tsv(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Like :func:`read_tsv`, but add ``row_no``, the 1-based line number across files ordered by name.

    Lines are counted within their input partitions. Only one count per file split is sorted and summed.
    """
    split_keys = ["file_name", "file_block_start"]
    lines_df = spark.read.text(folder, lineSep="\n").select(
        "value",
        *(f"_metadata.{name}" for name in split_keys),
        F.monotonically_increasing_id().alias("serial"),
    )
    # The generated IDs depend on how files are packed into tasks, so materialise them to keep both uses consistent.
    lines_df = materialise(lines_df)
    cumulative_window = Window.orderBy(*split_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(F.count("*").alias("n_lines"), F.max("serial").alias("last_serial"))
        .select(
            *split_keys,
            (F.sum("n_lines").over(cumulative_window) - F.col("last_serial")).alias(
                "offset"
            ),
        )
    )
    numbered_df = lines_df.join(offsets_df, split_keys).select(
        (F.col("serial") + F.col("offset")).alias("row_no"), "value"
    )
    return _parse_lines(numbered_df, schema)


def _parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Replace the ``value`` column with the typed columns parsed from it."""
    passthrough_cols = [name for name in lines.columns if name != "value"]
    split_df = select_once(
        lines, *lines.columns, F.split("value", "\t").alias("fields")
    )
    matches_schema = F.size("fields") == len(schema)
    values = []
    for index, field in enumerate(schema):
        value, is_valid = _cast_and_validate(F.get("fields", index), field)
        values.append(value.alias(field.name))
        matches_schema &= is_valid
    error_message = F.concat(
        F.lit(f"line does not fit {schema.simpleString()}: "), F.col("value")
    )
    row = F.when(matches_schema, F.struct(*values)).otherwise(
        F.raise_error(error_message)
    )
    return split_df.select(*passthrough_cols, F.inline(F.array(row)))


def _cast_and_validate(raw_value: Column, field: StructField) -> tuple[Column, Column]:
    """Return the value cast to the field's type, and a flag indicating whether the cast was lossless."""
    if isinstance(field.dataType, StringType):
        return decode_field(raw_value), F.lit(True)
    value = F.when(raw_value != NULL, raw_value.try_cast(field.dataType))
    is_lossless = value.isNotNull()
    if isinstance(field.dataType, DecimalType):
        is_lossless &= raw_value.rlike(
            rf"\A[+-]?\d*(?:\.\d{{0,{field.dataType.scale}}}0*)?\z"
        )
    return value, (raw_value == NULL) | is_lossless
