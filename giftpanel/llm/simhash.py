"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, SODA 2016).

For a Hamming radius ``r``, each bit position is assigned a non-zero vector of ``r + 1`` bits. Each such vector ``v``
defines a mask: the positions whose vector has an odd inner product with ``v``. Any ``r`` positions are all orthogonal
to some ``v``, so two fingerprints differing only at those positions match under its mask. There are no false negatives.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from giftpanel.llm.frames import (
    DOCUMENT_KEY,
    select_with_document_key,
    map_slices,
    row_struct,
)
from giftpanel.llm.words import as_bytes, lengths_to_offsets
from giftpanel.operators.components import connected_components
from giftpanel.operators.joins import null_safe_join
from giftpanel.runtime.workspace import materialise, materialise_with_metrics

SHINGLE_WORDS = 3
RADIUS = 3
BUCKET_SIZE = 1024

_SEED = 42
_BUCKET_KEYS = ["mask", "masked"]


def find_simhash_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and the group's ``component_id`` for each input row.

    Groups are connected components of fingerprints within Hamming distance ``radius``. Each is labelled with its
    smallest id, or null if all its ids are null. A text shorter than a shingle is treated as one shingle. Null and
    empty texts have fingerprint zero and are matched like any other. Empty input returns an empty result.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    grouped = null_safe_join(
        fingerprints,
        _select_representatives(fingerprints, radius),
        ["fingerprint"],
        "left",
    )
    return grouped.select(
        "doc_id",
        "fingerprint",
        F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Deduplicate to one row per :func:`find_simhash_groups` group, keeping the smallest id (nulls last).

    Ties on id, including duplicate rows, are broken by a content hash. Documents are joined only to the keys that
    have rows to drop, which avoids shuffling the documents as long as those keys are few enough to broadcast.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    is_representative = F.col("doc_id").eqNullSafe(F.col("leader.doc_id")) & (
        F.col("text_hash") == F.col("leader.text_hash")
    )
    members = null_safe_join(
        fingerprints, _select_representatives(fingerprints, radius), ["fingerprint"]
    ).groupBy(*DOCUMENT_KEY, is_representative.alias("leads"))
    duplicate_keys, metrics = materialise_with_metrics(
        members.count().filter("NOT leads OR count > 1").drop("count"),
        n_repeated=F.count_if("leads"),
    )
    rows = select_with_document_key(docs, row_struct())
    unique_rows = null_safe_join(
        rows, duplicate_keys, DOCUMENT_KEY, "left_anti"
    ).select("row.*")
    if not metrics["n_repeated"]:
        return unique_rows
    tied_rows = null_safe_join(
        rows, materialise(duplicate_keys.filter("leads")), DOCUMENT_KEY, "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(
            F.xxhash64(F.col("row").cast("string"))
        )
    )
    return unique_rows.union(
        tied_rows.withColumn("place", row_number).filter("place = 1").select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the text's XXH64 shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def build_covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Build signed masks that all include ``fixed_bits``, such that any ``radius`` other bits are excluded by one."""
    n_vectors = 2 ** (radius + 1) - 1
    free_bits = [bit for bit in range(64) if not fixed_bits >> bit & 1]
    masks = (
        fixed_bits
        | sum(
            1 << bit
            for i, bit in enumerate(free_bits)
            if ((i % n_vectors + 1) & vector).bit_count() % 2
        )
        for vector in range(1, n_vectors + 1)
    )
    return sorted({(mask + 2**63) % 2**64 - 2**63 for mask in masks})


def find_hamming_edges(
    fingerprints: DataFrame, radius: int = RADIUS, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) giving distinct fingerprints the same connectivity as all pairs within ``radius``.

    Buckets larger than ``bucket_size`` are split using covering masks over the remaining free bits. Each level roughly
    halves the free bits, and a bucket with ``f`` free bits has at most ``2 ** f`` members, so few levels are needed.
    """
    if bucket_size < 2 ** (2**radius):
        raise ValueError(
            f"a radius of {radius} needs buckets of at least {2 ** (2**radius)} members"
        )
    members = fingerprints.select(
        "fingerprint", F.lit(build_covering_masks(radius)).alias("finer")
    )
    levels = []
    while True:
        entries = members.select("fingerprint", F.explode("finer").alias("mask"))
        # Deduplicate, because two oversized buckets may produce the same refined mask.
        entries = (entries.distinct() if levels else entries).withColumn(
            "masked", F.expr("fingerprint & mask")
        )
        sizes = entries.groupBy(*_BUCKET_KEYS).count()
        oversized, metrics = materialise_with_metrics(
            sizes.filter(F.col("count") > bucket_size), masks=F.collect_set("mask")
        )
        buckets = entries.join(oversized, _BUCKET_KEYS, "left_anti").groupBy(
            *_BUCKET_KEYS
        )
        levels.append(
            buckets.agg(F.collect_list("fingerprint").alias("members")).select(
                "members"
            )
        )
        if not metrics["masks"]:
            break
        # Safe to broadcast: the number of masks depends only on the radius.
        refined_masks = pa.Table.from_pylist(
            [
                {"mask": mask, "finer": build_covering_masks(radius, mask)}
                for mask in metrics["masks"]
            ]
        )
        refinements = F.broadcast(
            fingerprints.sparkSession.createDataFrame(refined_masks)
        )
        members = entries.join(oversized, _BUCKET_KEYS, "left_semi").join(
            refinements, "mask"
        )
    candidate_buckets = reduce(DataFrame.union, levels).filter(F.size("members") > 1)
    return candidate_buckets.mapInArrow(
        partial(_link_buckets, radius=radius), "a long, b long"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return the document key and ``fingerprint`` for each row."""

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        fingerprints = [
            fingerprint(text, shingle_words) for text in as_bytes(batch["text"])
        ]
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "fingerprint": fingerprints,
        }

    return materialise(
        map_slices(
            select_with_document_key(docs, "text"),
            fingerprint_batch,
            "doc_id long, text_hash long, fingerprint long",
        )
    )


def _select_representatives(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row group to ``leader``, the group's lowest document key (null ids last)."""
    min_key = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY))
    nodes = materialise(
        fingerprints.groupBy("fingerprint").agg(
            min_key.alias("first"), (F.count("*") > 1).alias("shared")
        )
    )
    components = connected_components(find_hamming_edges(nodes, radius)).toDF(
        "fingerprint", "component"
    )
    members = materialise(
        nodes.join(components, "fingerprint", "left")
        .filter(F.col("shared") | F.col("component").isNotNull())
        .select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    return materialise(
        null_safe_join(members, representatives, ["component"], "left").select(
            "fingerprint", "leader"
        )
    )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints pairwise within each bucket and yield a spanning forest instead of every matching pair."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        members = batch["members"].flatten().to_numpy()
        bits = members.view(np.uint64)
        bucket_ends = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
        nodes, node_ids = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        left = np.arange(len(members))
        offset = 1
        while len(left := left[left + offset < bucket_ends[left]]):
            matches = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
            roots = _union_trees(roots, node_ids[matches], node_ids[matches + offset])
            offset += 1
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def _union_trees(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each (``a``, ``b``) pair and return every node's root."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
