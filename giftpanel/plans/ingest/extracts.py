"""Validate and load unzipped CSV extracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.register import CONTRIBUTION_HEADERS
from giftpanel.runtime.workspace import (
    resolve_project_dir,
    create_scratch_folder,
    scratch_scope,
)
from giftpanel.schemas import LONG, TEXT, build_schema
from giftpanel.sinks.files import write_text_files
from giftpanel.sinks.tables import Table, overwrite_accepted_and_rejected
from giftpanel.sources.csv_files import (
    read_csv_blocks,
    parse_blocks,
    split_text_into_blocks,
)
from giftpanel.sources.inputs import Inputs

EXTRACT_RECORDS_SCHEMA = build_schema(
    file_id=LONG, **dict.fromkeys(CONTRIBUTION_HEADERS, TEXT)
)
EXTRACT_QUARANTINE_SCHEMA = build_schema(file_id=LONG, reason=TEXT, record=TEXT)


def validate_extracts(files: DataFrame) -> DataFrame:
    """Return one row per file with header and record statistics and an overall validation ``status``."""
    n_fields = F.col("n_fields")
    n_columns = F.col("n_columns")
    file_stats = (
        parse_blocks(
            split_text_into_blocks(files, "file_id", "csv_text"), CONTRIBUTION_HEADERS
        )
        .groupBy("file_id", "n_columns", F.size("missing_headers").alias("n_missing"))
        .agg(
            F.count("record").alias("n_records"),
            F.count_if(n_fields < n_columns).alias("n_short"),
            F.count_if(n_fields > n_columns).alias("n_long"),
        )
    )
    status = (
        F.when(F.col("n_records") == 0, "empty")
        .when(F.col("n_missing") > 0, "missing_headers")
        .when(F.col("n_short") + F.col("n_long") > 0, "ragged")
        .otherwise("ok")
    )
    return file_stats.withColumn("status", status)


def land_extracts(files: DataFrame, folder: str) -> None:
    """Write each extract to ``folder/<file_id>.csv``."""
    # Spark does not list zero-byte files. A blank line parses the same and lets the file be rejected by name.
    content = F.when(F.col("csv_text") == "", "\n").otherwise(F.col("csv_text"))
    write_text_files(
        files, F.concat(F.col("file_id").cast("string"), F.lit(".csv")), content, folder
    )


def load_extract_folder(
    spark: SparkSession, folder: str, project_dir: str
) -> DataFrame:
    """Load a folder of ``<file_id>.csv`` files into ``extract_records`` and ``extract_quarantine``.

    A record is accepted if its file has the required headers and its field count matches the header.
    All other records are quarantined verbatim. A rejected file with no records also gets a quarantine row.
    """
    file_id = F.regexp_extract("path", r"(-?\d+)\.csv\z", 1).try_cast(LONG)
    blocks = read_csv_blocks(spark, folder).withColumn("file_id", file_id).drop("path")
    validated = (
        parse_blocks(blocks, CONTRIBUTION_HEADERS)
        .filter(F.col("record").isNotNull() | (F.size("missing_headers") > 0))
        .withColumn("reason", _rejection_reason())
    )
    is_rejected = F.col("reason").isNotNull()
    rows = validated.select(
        *EXTRACT_RECORDS_SCHEMA.names,
        "reason",
        F.when(is_rejected, F.col("record")).alias("record"),
    )
    accepted_table = Table(
        spark, f"{project_dir}/extract_records", EXTRACT_RECORDS_SCHEMA
    )
    overwrite_accepted_and_rejected(
        rows,
        is_rejected,
        accepted_table,
        Table(spark, f"{project_dir}/extract_quarantine", EXTRACT_QUARANTINE_SCHEMA),
    )
    return accepted_table.read()


def _rejection_reason() -> Column:
    header_error = F.concat(
        F.lit("file lacks headers: "), F.array_join("missing_headers", ", ")
    )
    field_count_error = F.format_string(
        "record has %d fields, header has %d", "n_fields", "n_columns"
    )
    return F.when(F.size("missing_headers") > 0, header_error).when(
        F.col("n_fields") != F.col("n_columns"), field_count_error
    )


def csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every CSV extract for missing headers and field count mismatches, without loading it."""
    return validate_extracts(Inputs(spark, data_dir).extract_files())


def csv_ingest(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Write the CSV extracts to a landing folder and load them by header name, quarantining malformed records."""
    with scratch_scope():
        landing_dir = str(create_scratch_folder(spark))
        land_extracts(Inputs(spark, data_dir).extract_files(), landing_dir)
        return load_extract_folder(
            spark, landing_dir, resolve_project_dir(spark, project_dir)
        )
