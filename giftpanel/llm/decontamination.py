"""Find benchmark passages in documents by a prefix-filtered set join (Chaudhuri, Ganti and Kaushik, ICDE 2006).

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A document that
contains the window contains all of them, so the prefix only needs the rarest shingle. That token is the join key
between documents and windows, and candidates that pass the length and position filters are verified in full.

Neither side is collected. A size-capped Bloom filter is used only to drop non-matching shingles before the shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftpanel.llm.frames import (
    DOCUMENT_KEY,
    SPANS_TYPE,
    select_with_document_key,
    map_slices,
    merge_spans,
    total_span_length,
    row_struct,
)
from giftpanel.llm.words import (
    LOWER_ALPHANUMERIC_TRANSLATION,
    WordBatch,
    concat_ranges,
    lengths_to_offsets,
)
from giftpanel.operators.joins import null_safe_join
from giftpanel.runtime.workspace import materialise, materialise_with_metrics

# Caps the Bloom filter at 32 MB. A saturated filter sends more false positives to the join; the result is unchanged.
MAX_SIEVE_CELLS = 1 << 22


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark windows cover at least ``1 / one_word_in`` of its words."""

    window_words: int = 13
    one_word_in: int = 20
    shingle_words: int = 5


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``spans``, ``item_ids``, ``n_hit`` and ``contaminated`` for each input row.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A to Z lower-cased. An item shorter than a window counts as one window. ``spans`` holds the word ranges
    covered by matching windows, ``n_hit`` counts those words, and ``item_ids`` lists the distinct matching items.

    Null and empty texts have no words in either input. An item with a null id counts towards ``n_hit`` but is not
    listed. Each document row is evaluated on its own text, regardless of its id. An empty benchmark matches nothing.
    """
    windows, word_counts, matches = _find_window_matches(docs, benchmark, rule)
    phrase_items = windows.select("phrase", "item_id").distinct()
    matched_items = (
        null_safe_join(
            matches.select(*DOCUMENT_KEY, "phrase").distinct(), phrase_items, ["phrase"]
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    matches_by_doc = null_safe_join(
        merge_spans(matches, DOCUMENT_KEY), matched_items, DOCUMENT_KEY
    )
    doc_spans = null_safe_join(
        word_counts, matches_by_doc, DOCUMENT_KEY, "left"
    ).withColumns(
        {
            "spans": F.coalesce("spans", F.array().cast(SPANS_TYPE)),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
    )
    return _flag_contaminated(doc_spans, rule).drop("text_hash")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows that :func:`find_contamination` does not flag, preserving duplicates.

    Only documents with a match are evaluated, and the item id lookup is skipped.
    """
    _, _, matches = _find_window_matches(docs, benchmark, rule)
    scored = _flag_contaminated(merge_spans(matches, [*DOCUMENT_KEY, "n_words"]), rule)
    flagged_keys = materialise(scored.filter("contaminated").select(*DOCUMENT_KEY))
    return null_safe_join(
        select_with_document_key(docs, row_struct()),
        flagged_keys,
        DOCUMENT_KEY,
        "left_anti",
    ).select("row.*")


def _flag_contaminated(doc_spans: DataFrame, rule: ContaminationRule) -> DataFrame:
    n_hit = F.col("n_hit")
    is_contaminated = (n_hit > 0) & (rule.one_word_in * n_hit >= F.col("n_words"))
    return doc_spans.withColumn("n_hit", total_span_length("spans")).withColumn(
        "contaminated", is_contaminated
    )


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the benchmark windows, each document row's ``n_words``, and every window match in the documents."""
    windows, metrics = materialise_with_metrics(
        _build_benchmark_windows(benchmark, rule),
        n_tokens=F.sum(F.size("tokens")),
        sizes=F.collect_set(F.least("length", F.lit(rule.shingle_words))),
    )
    sizes = sorted(metrics["sizes"])
    n_cells = min(2 << (metrics["n_tokens"] or 0).bit_length(), MAX_SIEVE_CELLS)

    tokens = windows.select(
        "phrase", "length", F.posexplode("tokens").alias("offset", "token")
    )
    frequencies = _count_shingles(
        docs.select("text"), _build_bloom_filter(tokens, n_cells), sizes
    )
    rarest_token = F.min(
        F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token", "offset")
    )
    prefixes = materialise(
        null_safe_join(tokens, frequencies, ["token"], "left")
        .groupBy("phrase", "length")
        .agg(rarest_token.alias("prefix"))
        .select("phrase", "length", "prefix.*")
        .filter("n > 0")
    )

    doc_probes = materialise(
        _build_probes(
            select_with_document_key(docs, "text"),
            _build_bloom_filter(prefixes, n_cells),
            sizes,
            rule,
        )
    )
    matches = materialise(
        _verify_candidates(
            doc_probes.select(*DOCUMENT_KEY, "n_words", F.inline("probes")), prefixes
        )
    )
    return windows, doc_probes.drop("probes"), matches


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one row per window of each item, with its words as ``phrase`` and its shingle hashes as ``tokens``."""

    def extract_windows(batch: pa.RecordBatch) -> dict:
        words = WordBatch(batch["text"], LOWER_ALPHANUMERIC_TRANSLATION)
        n_windows = np.maximum(words.counts - rule.window_words + 1, words.counts > 0)
        starts = concat_ranges(words.first[:-1], n_windows)
        lengths = np.minimum(words.counts, rule.window_words)[words.owner[starts]]
        n_tokens = np.maximum(lengths - rule.shingle_words + 1, 1)
        positions = concat_ranges(starts, n_tokens)
        sizes = np.repeat(np.minimum(lengths, rule.shingle_words), n_tokens)
        tokens = np.zeros(len(positions), np.uint64)
        for size in np.unique(sizes):
            tokens[sizes == size] = words.shingle_hashes(size)[positions[sizes == size]]
        return {
            "item_id": batch["item_id"].take(words.owner[starts]),
            "phrase": words.phrases(starts, starts + lengths),
            "length": lengths,
            "tokens": pa.ListArray.from_arrays(
                lengths_to_offsets(n_tokens), tokens.view(np.int64)
            ),
        }

    items = benchmark.select("item_id", "text")
    return map_slices(
        items,
        extract_windows,
        f"item_id {items.dtypes[0][1]}, phrase string, length int, tokens array<long>",
    )


def _build_bloom_filter(tokens: DataFrame, n_cells: int) -> Broadcast:
    """Broadcast a blocked Bloom filter. A token's middle bits select a 64-bit cell; its top bits set two bits in it."""
    cell = F.shiftrightunsigned("token", 20).bitwiseAND(n_cells - 1).alias("cell")
    bitmask = F.expr(
        "shiftleft(1L, int(token >>> 58)) | shiftleft(1L, int((token >>> 52) & 63))"
    )
    nonzero_cells = tokens.groupBy(cell).agg(F.bit_or(bitmask).alias("bits")).toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return tokens.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def _filter_shingles(
    words: WordBatch, bloom_filter: np.ndarray, sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """Return position, size and token arrays for the shingles that pass the Bloom filter, sorted by position."""
    chunks = [np.zeros((3, 0), np.int64)]
    for size in sizes:
        tokens = words.shingle_hashes(size)
        cell = bloom_filter[(tokens >> 20).view(np.int64) & (len(bloom_filter) - 1)]
        positions = np.flatnonzero(
            cell >> (tokens >> 58) & cell >> (tokens >> 52 & 63) & 1
        )
        positions = positions[words.fits(positions, size)]
        chunks.append(
            np.stack(
                [
                    positions,
                    np.full(len(positions), size),
                    tokens[positions].view(np.int64),
                ]
            )
        )
    candidates = np.concatenate(chunks, axis=1)
    return iter(candidates[:, np.argsort(candidates[0], kind="stable")])


def _count_shingles(
    texts: DataFrame, bloom_filter: Broadcast, sizes: Sequence[int]
) -> DataFrame:
    """Count the occurrences of each benchmark shingle across the corpus."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        _, _, tokens = _filter_shingles(
            WordBatch(batch["text"], LOWER_ALPHANUMERIC_TRANSLATION),
            bloom_filter.value,
            sizes,
        )
        return dict(zip(("token", "n"), np.unique(tokens, return_counts=True)))

    return (
        map_slices(texts, count_batch, "token long, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )


def _build_probes(
    texts: DataFrame,
    bloom_filter: Broadcast,
    sizes: Sequence[int],
    rule: ContaminationRule,
) -> DataFrame:
    """Return each document's candidate prefix shingles, with enough surrounding words to verify a window match."""

    def extract_probes(batch: pa.RecordBatch) -> dict:
        words = WordBatch(batch["text"], LOWER_ALPHANUMERIC_TRANSLATION)
        positions, size, tokens = _filter_shingles(words, bloom_filter.value, sizes)
        doc_start = words.first[words.owner[positions]]
        doc_end = words.first[words.owner[positions] + 1]
        margin = np.where(size == rule.shingle_words, rule.window_words - size, 0)
        ctx_start = np.maximum(positions - margin, doc_start)
        ctx_end = np.minimum(positions + size + margin, doc_end)
        fields = [
            tokens,
            positions - doc_start,
            ctx_start - doc_start,
            words.phrases(ctx_start, ctx_end),
        ]
        probes = pa.StructArray.from_arrays(
            fields, ["token", "position", "context_start", "context"]
        )
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_words": words.counts,
            "probes": pa.ListArray.from_arrays(
                np.searchsorted(positions, words.first), probes
            ),
        }

    probe_type = "struct<token:long,position:int,context_start:int,context:string>"
    return map_slices(
        texts,
        extract_probes,
        f"doc_id long, text_hash long, n_words long, probes array<{probe_type}>",
    )


def _verify_candidates(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join probes to prefixes on ``token`` and return every exact occurrence of a window in a document."""
    start = F.col("position") - F.col("offset")
    length = F.col("length")
    within_bounds = (
        (length <= F.col("n_words"))
        & (start >= 0)
        & (start + length <= F.col("n_words"))
    )
    candidate_phrase = F.concat_ws(
        " ",
        F.slice(F.split("context", " "), start - F.col("context_start") + 1, length),
    )
    return (
        probes.join(prefixes, "token")
        .filter(F.when(within_bounds, candidate_phrase) == F.col("phrase"))
        .select(
            *DOCUMENT_KEY,
            "n_words",
            "phrase",
            start.alias("start"),
            (start + length).alias("end"),
        )
    )
