"""Export the curated tables to TSV staging files, and load those files into the published tables."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.operators.profile import SAMPLE_ROWS, log_profile, log_sample, profiled
from giftpanel.plans.curated import (
    CURATED_SCHEMAS,
    build_panel,
    build_population,
    get_published_table,
)
from giftpanel.register import AS_OF
from giftpanel.runtime.session import run_concurrently
from giftpanel.runtime.workspace import resolve_project_dir
from giftpanel.schemas import CONTRIBUTIONS_SCHEMA, conform_to_schema
from giftpanel.sinks.tsv import write_tsv
from giftpanel.sources.inputs import Inputs
from giftpanel.sources.tsv import read_numbered_tsv, read_tsv

EXPORT_ORDER = (
    "year",
    "electoral_district",
    "recipient_party",
    "contributor_province_code",
)


def get_staging_dir(project_dir: str, table_name: str) -> str:
    """Return the staging directory for a curated table."""
    return f"{project_dir}/handoff/{table_name}"


def write_staging_files(
    table_name: str,
    raw: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    project_dir: str,
    sample_rows: int,
) -> DataFrame:
    """Transform raw rows, write them to the table's staging files, and return the data read back from those files.

    Logs input and output profiles, the output schema, and a sample of output rows.
    """
    spark = raw.sparkSession
    schema = CURATED_SCHEMAS[table_name]
    staging_dir = get_staging_dir(project_dir, table_name)
    curated = conform_to_schema(transform(raw), schema)

    def write() -> None:
        with profiled(curated, table_name) as df:
            write_tsv(df, staging_dir)

    run_concurrently(spark, write, lambda: log_profile(raw, f"raw_{table_name}"))
    staged = read_tsv(spark, staging_dir, schema)
    log_sample(staged, table_name, sample_rows)
    return staged


def load_staging_files(
    spark: SparkSession, project_dir: str, table_name: str
) -> DataFrame:
    """Overwrite a published table from its staging files. If any line is malformed, the table is left unchanged."""
    table = get_published_table(spark, project_dir, table_name)
    return table.replace(
        read_tsv(spark, get_staging_dir(project_dir, table_name), table.schema)
    )


def _load_versions_sequentially(
    table_name: str, versions: Sequence[DataFrame], project_dir: str
) -> DataFrame:
    spark = versions[0].sparkSession
    table = get_published_table(spark, project_dir, table_name)
    table.create()
    for df in versions:
        write_tsv(
            conform_to_schema(df, table.schema),
            get_staging_dir(project_dir, table_name),
        )
        load_staging_files(spark, project_dir, table_name)
    return table.read()


def contributions_transform(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Clean and aggregate the raw records into the yearly panel, and write it as TSV files."""
    records = Inputs(spark, data_dir).records()
    return write_staging_files(
        "contributions",
        records,
        build_panel,
        resolve_project_dir(spark, project_dir),
        sample_rows,
    )


def population_transform(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Select the latest quarterly estimate per year and province, and write the result as TSV files."""
    inputs = Inputs(spark, data_dir)
    return write_staging_files(
        "population",
        inputs.population_estimates(),
        lambda estimates: build_population(estimates, inputs.province_codes()),
        resolve_project_dir(spark, project_dir),
        sample_rows,
    )


def contributions_load(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    as_of: date = AS_OF,
    rehearse: bool = True,
) -> DataFrame:
    """Load the panel into its typed table via staging files, overwriting the previous load.

    With ``rehearse``, a panel of the records filed by the previous year end is loaded first, to show that each
    load fully replaces the last. Disable this for a table that has readers.
    """
    records = Inputs(spark, data_dir).records()
    year_end_records = records.filter(F.col("filed_at") < date(as_of.year, 1, 1))
    versions = [year_end_records, records] if rehearse else [records]
    return _load_versions_sequentially(
        "contributions",
        [build_panel(df) for df in versions],
        resolve_project_dir(spark, project_dir),
    )


def population_load(
    spark: SparkSession, data_dir: str, project_dir: str | None = None
) -> DataFrame:
    """Load the yearly population into its typed table via staging files."""
    inputs = Inputs(spark, data_dir)
    population = build_population(
        inputs.population_estimates(), inputs.province_codes()
    )
    return _load_versions_sequentially(
        "population", [population], resolve_project_dir(spark, project_dir)
    )


def panel_sorted_export(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the panel in a deterministic global sort order, so that weekly exports can be diffed line by line.

    Returns the rows read back from the files, each with its position in the export.
    """
    export_dir = f"{resolve_project_dir(spark, project_dir)}/export/contributions"
    write_tsv(
        build_panel(Inputs(spark, data_dir).records()),
        export_dir,
        EXPORT_ORDER,
        single_file,
    )
    return read_numbered_tsv(spark, export_dir, CONTRIBUTIONS_SCHEMA)
