"""Remove duplicate passages from a corpus using matching statistics against a per-shard FM-index.

Querying every shard with every document would take quadratic time, so the corpus is sharded by content:

1. The *anchor* of a window is its minimum-hash shingle, so identical windows have the same anchor. Consecutive
   windows with the same anchor form a *passage*. Passages with a unique anchor cannot match and are not shuffled.
2. Passages are deduplicated and partitioned by anchor. Passages with a skewed anchor (one shared by many distinct
   passages) are split into single windows and partitioned by window hash instead, which keeps every shard small.
3. Each shard indexes its passages in corpus order, then uses backward search to find how much of each passage
   matches earlier text. Matches at least one window long are reported as intervals.

Hashes are only used to route passages. The index compares the actual words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftpanel.llm.fm_index import FMIndex
from giftpanel.llm.frames import (
    DOCUMENT_KEY,
    SPANS_TYPE,
    freeing_shuffles,
    select_with_document_key,
    map_slices,
    merge_spans,
    total_span_length,
)
from giftpanel.llm.words import WordBatch, concat_ranges
from giftpanel.operators.joins import null_safe_join
from giftpanel.runtime.workspace import materialise, materialise_with_count

WINDOW_WORDS = 20
SHARD_PASSAGES = 16384

_PASSAGE_KEYS = ["anchor", "digest"]
_LOCATION_TYPE = "struct<unnamed:boolean,doc_id:long,text_hash:long,start:int>"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_passages: int = SHARD_PASSAGES,
) -> DataFrame:
    """Remove repeated passages from each document, keeping the first occurrence.

    Returns one row per input row: ``doc_id``, ``n_words``, the removed ``spans``, the remaining ``text`` and
    ``n_removed``.

    Words are delimited by ASCII whitespace. A word is removed if it is in a window that also occurs earlier in the
    input, either under a smaller id or in the same document. The remaining text keeps its formatting.

    Null texts and texts shorter than a window are returned unchanged. Null ids sort last, and different texts with
    the same id are ordered by hash. Rows with the same id and text are treated as one document and get identical
    results. Empty input returns an empty result.
    """
    texts = select_with_document_key(docs, "text")
    with freeing_shuffles(docs.sparkSession):
        passages = _split_skewed_anchors(
            _find_candidate_passages(texts, window_words),
            window_words,
            shard_passages // 16,
        )
        spans = materialise(
            merge_spans(
                _find_repeated_intervals(passages, window_words, shard_passages),
                DOCUMENT_KEY,
            )
        )
    with_spans = null_safe_join(texts, spans, DOCUMENT_KEY, "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    deduplicated = map_slices(
        with_spans,
        _remove_spans,
        f"doc_id long, n_words long, spans {SPANS_TYPE}, text string",
    )
    return deduplicated.withColumn("n_removed", total_span_length("spans"))


def _winnow_passages(
    words: WordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's anchor and its start and end word offsets (winnowing; Schleimer et al., SIGMOD 2003).

    Ties go to the leftmost shingle, so identical windows have the same anchor offset and never share a passage.
    """
    shingle_size = max(window * 2 // 5, 1)
    shingles = words.shingle_hashes(shingle_size)
    rolling_min = shingles >> 32 << 32 | np.arange(len(shingles), dtype=np.uint64)
    width = 1
    while step := min(width, window - shingle_size + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    window_starts = concat_ranges(
        words.first[:-1], np.maximum(words.counts - window + 1, 0)
    )
    anchor_idx = (rolling_min[window_starts] & 0xFFFFFFFF).view(np.int64)
    first = np.flatnonzero(np.diff(anchor_idx, prepend=-1))
    last = np.flatnonzero(np.diff(anchor_idx, append=-1))
    return (
        shingles[anchor_idx[first]].view(np.int64),
        window_starts[first],
        window_starts[last] + window,
    )


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return every occurrence of a passage whose anchor appears more than once in the corpus."""

    def extract_anchors(batch: pa.RecordBatch) -> dict:
        words = WordBatch(batch["text"])
        anchors, starts, _ = _winnow_passages(words, window)
        return {
            "text_hash": batch["text_hash"].take(words.owner[starts]),
            "anchor": anchors,
        }

    def extract_passages(batch: pa.RecordBatch) -> dict:
        words = WordBatch(batch["text"])
        anchors, starts, ends = _winnow_passages(words, window)
        is_candidate = np.isin(anchors, batch["anchors"].flatten().to_numpy())
        text_indices = words.owner[starts[is_candidate]]
        return {
            "doc_id": batch["doc_id"].take(text_indices),
            "text_hash": batch["text_hash"].take(text_indices),
            "anchor": anchors[is_candidate],
            "start": starts[is_candidate] - words.first[text_indices],
            "phrase": words.phrases(starts[is_candidate], ends[is_candidate]),
        }

    all_anchors = materialise(
        map_slices(texts.drop("doc_id"), extract_anchors, "text_hash long, anchor long")
    )
    repeated_anchors = materialise(
        all_anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    by_text = all_anchors.join(repeated_anchors, "anchor", "left_semi").groupBy(
        "text_hash"
    )
    candidate_anchors = materialise(
        by_text.agg(F.collect_set("anchor").alias("anchors"))
    )
    schema = "doc_id long, text_hash long, anchor long, start int, phrase string"
    passages = map_slices(
        texts.join(candidate_anchors, "text_hash"), extract_passages, schema
    )
    return materialise(passages.withColumn("digest", F.xxhash64("phrase")))


def _split_skewed_anchors(passages: DataFrame, window: int, limit: int) -> DataFrame:
    """Add the ``route`` shard key. If an anchor has over ``limit`` distinct passages, split them into windows."""
    counts = passages.select(*_PASSAGE_KEYS).distinct().groupBy("anchor").count()
    skewed = materialise(
        counts.filter(F.col("count") > limit).select(
            "anchor", F.lit(True).alias("crowded")
        )
    )
    is_skewed = F.col("crowded")
    flagged = passages.join(skewed, "anchor", "left").withColumn(
        "words", F.when(is_skewed, F.split("phrase", " "))
    )
    offsets = F.sequence(F.lit(0), F.coalesce(F.array_size("words") - window, F.lit(0)))
    window_phrase = F.when(
        is_skewed, F.concat_ws(" ", F.slice("words", F.col("step") + 1, window))
    )
    digest = F.when(is_skewed, F.xxhash64(window_phrase))
    return flagged.withColumn("step", F.explode(offsets)).select(
        *DOCUMENT_KEY,
        "anchor",
        (F.col("start") + F.col("step")).alias("start"),
        F.coalesce(window_phrase, "phrase").alias("phrase"),
        F.coalesce(digest, "digest").alias("digest"),
        F.coalesce(digest, "anchor").alias("route"),
    )


def _find_repeated_intervals(
    passages: DataFrame, window: int, shard_passages: int
) -> DataFrame:
    """Return each document's intervals that match earlier text for at least one window. Intervals may overlap."""
    location = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY, "start"
    )
    distinct_passages, n_passages = materialise_with_count(
        passages.groupBy("digest", "anchor", "route").agg(
            F.first("phrase").alias("phrase"),
            F.min(location).alias("first"),
            (F.count("*") > 1).alias("copied"),
        )
    )
    shard = F.pmod(F.xxhash64("route"), F.lit(n_passages // shard_passages + 1))

    def search(table: pa.Table) -> pa.Table:
        return _search_shard(table, window)

    matches = materialise(
        distinct_passages.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(
            search,
            f"anchor long, digest long, first {_LOCATION_TYPE}, in_copies boolean, low int, high int",
        )
    )
    return (
        passages.drop("phrase")
        .join(matches, _PASSAGE_KEYS)
        .filter(F.col("in_copies") == (location > F.col("first")))
        .select(
            *DOCUMENT_KEY, F.expr("start + low AS start"), F.expr("start + high AS end")
        )
    )


def _search_shard(passages: pa.Table, window: int) -> pa.Table:
    """Index a shard's passages, then query each once for its first occurrence and once for any later duplicates."""
    passages = passages.sort_by("first").combine_chunks()
    words = WordBatch(passages["phrase"].chunk(0))
    symbols, _ = words.numbered()
    get_match_lengths = partial(
        FMIndex(symbols, words.counts).matching_statistics, symbols
    )

    queries = np.concatenate(
        [np.arange(len(passages)), np.flatnonzero(passages["copied"].to_numpy())]
    )
    is_duplicate = np.arange(len(queries)) >= len(passages)
    starts = words.first[queries]
    ends = words.first[queries + 1]
    n_earlier = queries + is_duplicate
    lengths = get_match_lengths(starts, ends, n_earlier)

    # A full-passage match covers all of its windows. Otherwise, search backward from the end of each remaining window.
    n_unresolved = np.where(lengths < ends - starts, ends - starts - window, 0)
    requery_idx = np.repeat(np.arange(len(queries)), n_unresolved)
    inner_ends = concat_ranges(starts + window, n_unresolved)
    lengths = np.concatenate(
        [
            lengths,
            get_match_lengths(starts[requery_idx], inner_ends, n_earlier[requery_idx]),
        ]
    )

    is_match = lengths >= window
    query_idx = np.concatenate([np.arange(len(queries)), requery_idx])[is_match]
    match_ends = np.concatenate([ends, inner_ends])[is_match] - starts[query_idx]
    passage_columns = {
        name: passages[name].take(queries[query_idx])
        for name in (*_PASSAGE_KEYS, "first")
    }
    interval = {
        "low": (match_ends - lengths[is_match]).astype(np.int32),
        "high": match_ends.astype(np.int32),
    }
    return pa.table(passage_columns | {"in_copies": is_duplicate[query_idx]} | interval)


def _remove_spans(batch: pa.RecordBatch) -> dict:
    words = WordBatch(batch["text"])
    texts = np.where(batch["text"].is_valid(), words.texts, None)
    for i in np.flatnonzero(batch["spans"].value_lengths()):
        bounds = [
            bound for span in batch["spans"][i].as_py() for bound in span.values()
        ]
        byte_offsets = [0, *words.byte_starts(i)[bounds], None]
        texts[i] = b"".join(
            texts[i][start:end]
            for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
        )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "spans": batch["spans"],
        "text": texts,
    }
