"""Pack tokenized documents into training sequences with little padding and few document splits.

Only the histogram of chunk lengths is collected to the driver. A cutting-stock plan determines which lengths share a
sequence and how often each pattern is used. Chunks of each length are then assigned to slots in rank order.
"""

from collections import Counter
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftpanel.llm.cutting_stock import Pattern, plan_patterns
from giftpanel.llm.frames import map_slices, broadcast_by_value, row_struct
from giftpanel.llm.tokens import TextEncoder
from giftpanel.llm.words import concat_ranges, lengths_to_offsets
from giftpanel.operators.ordered import number_rows
from giftpanel.runtime.workspace import materialise

SEQUENCE_TOKENS = 2048
# For planning, lengths are rounded up into this many equal-width buckets to bound the size of the linear program.
LENGTH_CLASSES = 512
MAX_WASTE = 0.02

_ID_BYTES = 4
_SLICE_BYTES = 4 << 20


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    max_waste: float = MAX_WASTE,
    shape: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Assign each chunk from :func:`cut_pieces` a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Documents are split only when longer than a sequence, unless the best plan wastes more than ``max_waste``. In that
    case, each document's final chunk is split once more, at the coarsest granularity that meets the target.

    Chunks of the same length are ranked by document ID (nulls first) and start; duplicates each get their own slot.
    ``shape`` may add columns to the chunks before they are materialised, or drop ``ids`` if only the plan is needed.
    """
    n_classes = min(LENGTH_CLASSES, capacity)

    def materialise_chunks(granularity: int) -> tuple[DataFrame, dict[int, int]]:
        size = F.expr(f"(length * {n_classes} + {capacity - 1}) DIV {capacity}").alias(
            "size"
        )
        chunks_df = shape(cut_pieces(docs, encoder, eos_id, capacity, granularity))
        indexed_df = chunks_df.select(
            row_struct(), size, F.monotonically_increasing_id().alias("id")
        )
        materialised_df = materialise(indexed_df, compression="zstd")
        return materialised_df, dict(materialised_df.groupBy("size").count().collect())

    materialised_df, demand = materialise_chunks(capacity)
    max_sequences = (
        sum(size * n for size, n in demand.items()) / n_classes * (1 + max_waste) + 1
    )
    plan, n_parts = plan_patterns(demand, n_classes), 1
    while (
        sum(n_uses for _, n_uses in plan) > max_sequences and 2 * n_parts <= n_classes
    ):
        n_parts *= 2
        plan = plan_patterns(
            _split_length_histogram(demand, n_classes // n_parts), n_classes
        )
    if n_parts > 1:
        materialised_df, demand = materialise_chunks(capacity // n_parts)
        plan = plan_patterns(demand, n_classes)
    return _assign_pieces_to_sequences(materialised_df, plan)


def cut_pieces(
    docs: DataFrame, encoder: TextEncoder, eos_id: int, capacity: int, granularity: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the tokens into chunks.

    Documents are split every ``capacity`` tokens, and the remainder is split at its last multiple of ``granularity``.
    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    encoded as little-endian uint32. Null or empty text yields only ``eos_id``. Every row is tokenized, including
    those with null or duplicate IDs. Empty input yields no chunks.
    """
    encoder_bc = broadcast_by_value(docs.sparkSession, encoder)

    def tokenize_and_split(batch: pa.RecordBatch) -> dict:
        ids, counts = encoder_bc.value.encode(batch["text"])
        ids = np.insert(ids, np.cumsum(counts), eos_id).astype("<u4", copy=False)
        doc_lengths = counts + 1
        doc_offsets = lengths_to_offsets(doc_lengths)
        n_chunks = -(-doc_lengths // capacity)
        capacity_splits = (
            np.repeat(doc_offsets[:-1], n_chunks)
            + concat_ranges(np.zeros_like(n_chunks), n_chunks) * capacity
        )
        splits = np.unique(
            np.concatenate(
                [
                    doc_offsets,
                    capacity_splits,
                    doc_offsets[1:] - doc_lengths % capacity % granularity,
                ]
            )
        )
        doc_indices = np.searchsorted(doc_offsets, splits[:-1], "right") - 1
        buffers = [None, pa.py_buffer(splits * _ID_BYTES), pa.py_buffer(ids)]
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": splits[:-1] - doc_offsets[doc_indices],
            "length": np.diff(splits),
            "doc_tokens": doc_lengths[doc_indices],
            "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_indices), buffers),
        }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_slices(
        docs.select("doc_id", "text"),
        tokenize_and_split,
        schema,
        slice_bytes=_SLICE_BYTES,
    )


def padded_length(n_tokens: Column, capacity: int = SEQUENCE_TOKENS) -> Column:
    """Return ``n_tokens`` if it is a power of two, which can be batched without padding, and ``capacity`` otherwise."""
    return F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Build one row per sequence with ``sequence_id``, ``n_tokens``, chunk ``offsets`` and padded ``ids``."""
    n_tokens = F.col("n_tokens")
    n_padding = (padded_length(n_tokens, capacity) - n_tokens).cast("int")
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(_ID_BYTES, "little").hex()), n_padding)
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    return (
        packed_df.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.offset").alias("offsets"),
            F.concat(ids, padding).alias("ids"),
        )
    )


def _split_length_histogram(
    demand: Mapping[int, int], granularity: int
) -> Counter[int]:
    """Return the length histogram after splitting each chunk at its last multiple of ``granularity``."""
    histogram: Counter[int] = Counter()
    for size, n in demand.items():
        histogram.update(
            {
                part: n
                for part in (size - size % granularity, size % granularity)
                if part
            }
        )
    return histogram


def _assign_pieces_to_sequences(
    chunks_df: DataFrame, plan: list[tuple[Pattern, int]]
) -> DataFrame:
    """Compute sequence IDs and offsets from the key columns only, then join them back to the full chunks."""
    keys_df = chunks_df.select("id", "size", "row.doc_id", "row.start", "row.length")
    # Safe to broadcast: the plan has only a few patterns per length class, regardless of the number of chunks.
    placements_df = F.broadcast(
        chunks_df.sparkSession.createDataFrame(_build_placement_table(plan))
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    assignments_df = (
        number_rows(keys_df, ["size"], ["doc_id", "start", "length", "id"], "rank")
        .join(placements_df, "size")
        .filter(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        )
        .select(
            "id",
            "sequence_id",
            (F.sum("length").over(sequence_window) - F.col("length")).alias("offset"),
        )
    )
    chunk_struct = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        chunks_df.join(assignments_df, "id")
        .select(chunk_struct.alias("row"))
        .select("row.*")
    )


def _build_placement_table(plan: list[tuple[Pattern, int]]) -> pa.Table:
    """Build a lookup table with the rank range and first sequence ID for each size in each pattern."""
    columns = ("size", "first_rank", "last_rank", "first_sequence", "per_sequence")
    rows, n_assigned, n_sequences = [], Counter(), 0
    for pattern, n_uses in plan:
        for size, per_sequence in Counter(pattern).items():
            rows.append(
                (
                    size,
                    n_assigned[size] + 1,
                    n_assigned[size] + n_uses * per_sequence,
                    n_sequences,
                    per_sequence,
                )
            )
            n_assigned[size] += n_uses * per_sequence
        n_sequences += n_uses
    return pa.table(
        dict(zip(columns, np.array(rows, np.int64).reshape(-1, len(columns)).T))
    )
