"""DataFrame utilities shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# IDs may be null or duplicated, so results are joined back to documents on both ID and content hash.
DOCUMENT_KEY = ("doc_id", "text_hash")
SPANS_TYPE = "array<struct<start:int,end:int>>"
SLICE_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_with_document_key(docs: DataFrame, *cols: Column | str) -> DataFrame:
    """Select the :data:`DOCUMENT_KEY` columns, followed by ``cols``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        *cols
    )


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions. Unpack it with ``select("row.*")``."""
    return F.struct("*").alias("row")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    text: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to Arrow batches of whole rows, each holding about ``slice_bytes`` of the ``text`` column.

    ``func`` must return the columns of ``schema``. Task memory depends on the longest text rather than the partition
    size. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch[text]).fill_null(0).to_numpy(), dtype=np.int64
            )
            slice_starts = np.flatnonzero(
                np.diff(cumulative_bytes // slice_bytes, prepend=-1)
            )
            for start, stop in pairwise([*slice_starts, len(batch)]):
                yield pa.RecordBatch.from_pydict(
                    func(batch.slice(start, stop - start)), arrow_schema
                )

    return df.withColumn(text, F.make_valid_utf8(text)).mapInArrow(
        process_batches, output_schema
    )


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, so executors do not need the class installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each document's ``start`` to ``end`` intervals into a sorted ``spans`` array of disjoint intervals."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    n_gaps = F.count_if(F.col("start") > F.col("reach")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.select(*keys, "start", "end")
        .distinct()
        .withColumn("reach", prev_max_end)
        .withColumn("n_gaps", n_gaps)
        .groupBy(*keys, "n_gaps")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a result is materialised, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
