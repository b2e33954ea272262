"""Split ordered rows into contiguous, size-balanced shards by global prefix sums, using only built-in expressions.

Rows are range-partitioned. Per-partition totals give each partition's starting offset, so a task only computes the
running sum within its partition and never has to hold a whole shard. Only keys and sizes are used in this step;
the full rows are joined to their shard assignments at the end.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftpanel.llm.frames import row_struct
from giftpanel.runtime.workspace import materialise, materialise_with_metrics

N_SHARDS = 24
RECORD_OVERHEAD_BYTES = 8


def stored_size(text: Column) -> Column:
    """Return a document's size in a shard: its UTF-8 byte length (0 if null) plus a fixed record overhead."""
    return (
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_OVERHEAD_BYTES
    )


def shard_documents(
    docs: DataFrame, n_shards: int = N_SHARDS, carried: Column | None = None
) -> DataFrame:
    """Shard documents with :func:`assign_shards`, balanced by :func:`stored_size` and ordered by text hash, then id.

    This ordering interleaves sources and keeps duplicate texts adjacent. Null ids sort first among duplicates.
    """
    return assign_shards(
        docs,
        stored_size(F.col("text")),
        F.xxhash64("text"),
        ["doc_id"],
        n_shards,
        carried,
    )


def assign_shards(
    df: DataFrame,
    size: Column,
    group_key: Column,
    order: Sequence[Column | str] = (),
    n_shards: int = N_SHARDS,
    carried: Column | None = None,
) -> DataFrame:
    """Return ``row`` (the ``carried`` payload, or all columns), ``size``, ``shard`` and ``slot`` for each input row.

    Rows are sorted by ``group_key`` and then ``order``, nulls first, and split at equal fractions of their total size.
    Each row is assigned to the shard containing its midpoint, so shard sizes differ from the mean by at most the
    largest row's size. A group no larger than that row stays in one shard; a larger group may cross a shard boundary.
    ``slot`` is the zero-based row index within a shard. Duplicate rows get separate slots. Sizes must be positive.

    If there are fewer rows than shards, some shards are empty. Empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    order_keys = (
        (F.col(key) if isinstance(key, str) else key).alias(f"key_{i}")
        for i, key in enumerate(order)
    )
    # The generated id breaks ties, so that any number of duplicate rows can be spread across range partitions.
    with_sizes, size_metrics = materialise_with_metrics(
        df.select(
            (row_struct() if carried is None else carried).alias("row"),
            size.cast("long").alias("size"),
            F.struct(group_key).alias("group"),
            F.struct(*order_keys, F.monotonically_increasing_id().alias("id")).alias(
                "order"
            ),
        ),
        total=F.sum("size"),
        largest=F.max("size"),
    )

    def compute_shard_id(offset_col: str, size_col: str) -> Column:
        doubled_midpoint = f"(2 * CAST({offset_col} AS DECIMAL(20)) + {size_col})"
        return F.expr(
            f"CAST({doubled_midpoint} * {n_shards} DIV {2 * (size_metrics['total'] or 1)} AS INT)"
        )

    with_offsets = materialise(_with_prefix_sums(with_sizes.drop("row")))
    boundary_groups = (
        with_offsets.withColumn("shard", compute_shard_id("size_before", "size"))
        .groupBy("group")
        .agg(
            F.min("size_before").alias("size_before"),
            F.sum("size").alias("size"),
            (F.min("shard") < F.max("shard")).alias("is_cut"),
        )
        .filter(F.col("is_cut") & (F.col("size") <= (size_metrics["largest"] or 0)))
        .select("group", compute_shard_id("size_before", "size").alias("group_shard"))
    )
    # Both broadcast tables have at most one row per shard.
    with_shards = with_offsets.join(
        F.broadcast(boundary_groups), "group", "left"
    ).withColumn(
        "shard", F.coalesce("group_shard", compute_shard_id("size_before", "size"))
    )
    shard_starts = with_shards.groupBy("shard").agg(
        F.min("rows_before").alias("first_row")
    )
    slot = F.col("rows_before") - F.col("first_row")
    assignments = with_shards.join(F.broadcast(shard_starts), "shard").select(
        "id", "size", "shard", slot.alias("slot")
    )
    return with_sizes.select("row", "order.id").join(assignments, "id").drop("id")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write :func:`assign_shards` output to new ``shard=N`` Parquet partitions whose file names sort in slot order."""
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(output_dir)


def _with_prefix_sums(df: DataFrame) -> DataFrame:
    """Add the global exclusive prefix sums ``size_before`` and ``rows_before``."""
    # Range boundaries are sampled, so materialise the partitioning to keep it stable before computing totals.
    partitioned = materialise(
        df.repartitionByRange("group", "order").withColumn(
            "range", F.spark_partition_id()
        )
    )

    def sum_preceding(value: Column, window: Window) -> Column:
        return (
            F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - value
        )

    totals = partitioned.groupBy("range").agg(
        F.sum("size").alias("size"), F.count("*").alias("n_rows")
    )
    global_window = Window.orderBy("range")
    partition_window = Window.partitionBy("range").orderBy("group", "order")
    # One row per partition.
    partition_offsets = totals.select(
        "range",
        sum_preceding(F.col("size"), global_window).alias("size_base"),
        sum_preceding(F.col("n_rows"), global_window).alias("row_base"),
    )
    return partitioned.join(F.broadcast(partition_offsets), "range").select(
        "order.id",
        "size",
        "group",
        (F.col("size_base") + sum_preceding(F.col("size"), partition_window)).alias(
            "size_before"
        ),
        (F.col("row_base") + sum_preceding(F.lit(1), partition_window)).alias(
            "rows_before"
        ),
    )
