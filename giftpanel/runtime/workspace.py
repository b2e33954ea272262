"""Manage working directories and intermediate results on shared cluster storage."""

import logging
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from giftpanel.runtime.paths import ScratchFolder
from giftpanel.runtime.session import is_single_process

log = logging.getLogger(__name__)

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """A folder below ``spark.checkpoint.dir``. A single-process session that leaves it unset uses its warehouse."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_single_process(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/giftpanel"


def resolve_project_dir(spark: SparkSession, project_dir: str | None) -> str:
    """Return the directory for a job's tables: ``project_dir`` if given, otherwise a new path on shared storage."""
    if project_dir:
        return str(project_dir).rstrip("/")
    default_dir = f"{get_shared_root(spark)}/project-{uuid4().hex}"
    log.info("no project folder was given, so tables go to %s", default_dir)
    return default_dir


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create a directory on shared storage that is deleted when the :func:`scratch_scope` or application exits."""
    scratch_dir = ScratchFolder(spark, get_shared_root(spark))
    if scope := _scope.get():
        scope.callback(scratch_dir.remove)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate results created inside the block on exit.

    Intended for work that repeats indefinitely and writes its results to tables, such as streaming
    micro-batches. A DataFrame materialised inside the block cannot be read after it exits.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialise(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed only once.

    This truncates the lineage and tolerates executor loss. It also gives the optimiser
    the actual size of the result, so a later join broadcasts it only if it really is small.
    ``compression`` overrides the session's Parquet codec, which is useful for large results.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def materialise_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialise`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    materialised_df = materialise(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialised_df, observation.get


def materialise_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialise`, but also return the row count."""
    materialised_df, metrics = materialise_with_metrics(df, n_rows=F.count("*"))
    return materialised_df, metrics["n_rows"]
