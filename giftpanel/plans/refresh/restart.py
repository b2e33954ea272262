"""Recovery drill: interrupt a refresh, resume it, and report the table state visible to readers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.functions.money import total
from giftpanel.plans.curated import build_panel, get_published_table
from giftpanel.plans.refresh.publishing import refreshing
from giftpanel.register import AS_OF
from giftpanel.runtime.workspace import resolve_project_dir
from giftpanel.sources.inputs import Inputs


def refresh_from_records(
    spark: SparkSession,
    data_dir: str,
    project_dir: str,
    as_of: date = AS_OF,
    stop_before_load: bool = False,
) -> DataFrame:
    """Refresh ``contributions`` from the raw records, and return the currently published table.

    A run that was stopped or failed before the load step resumes without rerunning the transform,
    unless the source records have changed.
    """
    inputs = Inputs(spark, data_dir)
    source = f"the records in {data_dir} ({inputs.fingerprint('contribution_records')})"
    with refreshing(spark, project_dir, "contributions", source, as_of) as refresh:
        staged = refresh.transform(lambda: build_panel(inputs.records()))
        if not stop_before_load:
            refresh.load(staged)
    return get_published_table(spark, project_dir, "contributions").read()


def refresh_restart(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Stop a refresh before its load step and restart it; return the yearly totals before and after the restart.

    The drill runs in an isolated directory, on a table seeded from the records filed by the previous year end.
    """
    drill_dir = f"{resolve_project_dir(spark, project_dir)}/restart_drill"
    year_end_records = (
        Inputs(spark, data_dir)
        .records()
        .filter(F.col("filed_at") < date(as_of.year, 1, 1))
    )
    get_published_table(spark, drill_dir, "contributions").replace(
        build_panel(year_end_records)
    )
    stopped = refresh_from_records(
        spark, data_dir, drill_dir, as_of, stop_before_load=True
    )
    restarted = refresh_from_records(spark, data_dir, drill_dir, as_of)
    return _compute_yearly_totals(stopped, "stopped").unionByName(
        _compute_yearly_totals(restarted, "restarted")
    )


def _compute_yearly_totals(panel: DataFrame, phase: str) -> DataFrame:
    return panel.groupBy(F.lit(phase).alias("moment"), "year").agg(
        F.count("*").alias("n_rows"), total("monetary_amount").alias("monetary_amount")
    )
