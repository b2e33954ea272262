"""Write rows partitioned by a low-cardinality column in a single pass."""

import threading

from pyspark.sql import DataFrame, SparkSession

from giftpanel.runtime.workspace import create_scratch_folder

_MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# The setting is session-wide, so each write holds this lock from overriding it until it is restored.
_write_lock = threading.Lock()


def write_partitioned(
    df: DataFrame, column: str, n_values: int, output_dir: str, **options: object
) -> None:
    """Write Parquet partitioned by a ``column`` that has only ``n_values`` distinct values.

    By default, each task first sorts by the partition column and spills if its rows do not fit in memory.
    This avoids the sort by keeping one file writer open per partition value.
    """
    conf = df.sparkSession.conf
    with _write_lock:
        previous_max_writers = conf.get(_MAX_WRITERS_CONF_KEY)
        # Add one because Spark falls back to sorting as soon as the limit is reached.
        conf.set(_MAX_WRITERS_CONF_KEY, n_values + 1)
        try:
            df.write.options(**options).partitionBy(column).parquet(output_dir)
        finally:
            conf.set(_MAX_WRITERS_CONF_KEY, previous_max_writers)


class PartitionedScratch:
    """Intermediate results on shared storage, partitioned by ``column`` to enable partition pruning."""

    def __init__(self, spark: SparkSession, column: str):
        self._folder = f"{create_scratch_folder(spark)}/rows"
        self._column = column
        self._n_additions = 0

    def add(self, df: DataFrame, n_values: int) -> DataFrame:
        """Append ``df`` and return all rows written so far, read with the schema of ``df``."""
        self._n_additions += 1
        write_partitioned(
            df, self._column, n_values, f"{self._folder}/addition={self._n_additions}"
        )
        return (
            df.sparkSession.read.schema(df.schema)
            .parquet(self._folder)
            .select(df.columns)
        )
