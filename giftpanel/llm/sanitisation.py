"""Mask personal identifiers and the terms that could re-identify them (Sánchez and Batet, JASIST 2016).

Masking an address is not enough if the associated name remains. A document's protected entities are the identifiers
it contains. An entity ``e`` has information content ``-log p(e)``, of which a term ``t`` reveals the pointwise mutual
information (PMI) ``log p(e, t) / (p(e) p(t))``. The term's *disclosure* is PMI divided by information content: 0 if it
is independent of the entity, 1 if it occurs only in the entity's documents. Probabilities are relative document
frequencies over the whole corpus. A document's terms are all its words outside identifiers, regardless of distance.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from giftpanel.llm.frames import map_slices, row_struct
from giftpanel.llm.identifiers import (
    IDENTIFIER_PREFILTER_PATTERN,
    Span,
    find_identifiers,
)
from giftpanel.llm.words import LOWER_ALPHANUMERIC_TRANSLATION, WordBatch
from giftpanel.operators.joins import null_safe_join
from giftpanel.runtime.workspace import materialise

# Matches the same words as LOWER_ALPHANUMERIC_TRANSLATION, but with offsets in code points.
_TERM_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
_COUNTING_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for deciding whether a term reveals an entity.

    The term must co-occur with the entity in at least ``min_texts`` distinct texts. The default is 1, because a rare
    name that appears with only one address identifies it. A single text cannot distinguish such a name from an
    unrelated rare word, so both are masked; a higher value leaves both unmasked. A term is replaced by its class, such
    as ``[NAME]``, if its disclosure is at least ``generalise_at``, and removed if it is at least ``remove_at``.
    """

    min_texts: int = 1
    generalise_at: float = 0.8
    remove_at: float = 0.95


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return ``doc_id``, the masked ``text`` and the masked ``spans`` of the original text for each input row.

    Each span has a ``kind`` (an identifier kind or ``term``) and ``start`` and ``end`` offsets in code points. A
    revealing term is masked throughout each document containing its entity; those without identifiers are unchanged.

    A null text stays null and has no spans. Each row is masked based on its text, even if its id is null or duplicated.
    Empty input returns an empty result.
    """
    return _mask_documents(docs.select("doc_id", "text"), policy).select(
        "row.doc_id", "masked.*"
    )


def sanitise_documents(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return all input rows and columns, with ``text`` masked as in :func:`sanitise`."""
    masked_row = F.col("row").withField("text", F.col("masked.text"))
    return _mask_documents(docs, policy).select(masked_row.alias("row")).select("row.*")


def find_revealing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """For each ``text_hash``, return every ``term`` revealing one of its entities, with the maximum ``disclosure``."""
    texts = docs.select("text")
    matches_prefilter = _may_contain_identifier(F.col("text"))
    parsed_texts = materialise(
        _extract_entities_and_terms(texts.where(matches_prefilter))
    )
    terms = parsed_texts.select("text_hash", "copies", F.explode("terms").alias("term"))
    partial_counts = _count_document_frequencies(texts.where(~matches_prefilter)).union(
        terms.select("term", "copies")
    )
    term_counts = null_safe_join(
        terms, partial_counts.groupBy("term").agg(F.sum("n").alias("n_term")), ["term"]
    )

    # Add one to the document count so that an entity present in every document has non-zero information content.
    information_content = F.log((texts.count() + 1) / F.col("n_entity"))

    def compute_disclosure(n_both: Column) -> Column:
        return (
            information_content + F.log(n_both / F.col("n_term"))
        ) / information_content

    # The co-occurrence count is at most min(n_entity, n_term), so overly frequent terms can be pruned before counting.
    can_reveal = (
        compute_disclosure(F.least("n_entity", "n_term")) >= policy.generalise_at
    )
    candidates = materialise(
        null_safe_join(term_counts, _group_entities(parsed_texts), ["text_hash"]).where(
            can_reveal
        )
    )
    revealing_pairs = (
        candidates.groupBy("group", "term", "n_entity", "n_term")
        .agg(F.sum("copies").alias("n_both"), F.count("*").alias("n_texts"))
        .withColumn("disclosure", compute_disclosure(F.col("n_both")))
        .where(
            (F.col("n_texts") >= policy.min_texts)
            & (F.col("disclosure") >= policy.generalise_at)
        )
    )
    matches = null_safe_join(
        candidates,
        revealing_pairs.select("group", "term", "disclosure"),
        ["group", "term"],
    )
    return matches.groupBy("text_hash", "term").agg(
        F.max("disclosure").alias("disclosure")
    )


def _mask_documents(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return each ``row`` with its ``masked`` text and spans, shuffling only texts that may contain an identifier."""
    removed_term = F.when(F.col("disclosure") >= policy.remove_at, F.col("term"))
    terms_to_mask = materialise(
        find_revealing_terms(docs, policy)
        .groupBy("text_hash")
        .agg(
            F.collect_list("term").alias("revealing"),
            F.collect_list(removed_term).alias("removed"),
        )
    )

    @F.pandas_udf(f"text string, spans {_SPANS_TYPE}")
    def mask(
        texts: pd.Series, revealing: pd.Series, removed: pd.Series
    ) -> pd.DataFrame:
        actions = (
            dict.fromkeys(to_mask, False) | dict.fromkeys(to_remove, True)
            for to_mask, to_remove in zip(revealing, removed)
        )
        return pd.DataFrame(map(_mask_text, texts, actions), columns=["text", "spans"])

    rows = docs.select(row_struct(), F.xxhash64("text").alias("text_hash"))
    text = F.col("row.text")
    term_cols = (F.coalesce(name, F.array()) for name in ("revealing", "removed"))
    candidates = rows.where(_may_contain_identifier(text)).join(
        terms_to_mask, "text_hash", "left"
    )
    unchanged = F.struct(text.alias("text"), F.array().cast(_SPANS_TYPE).alias("spans"))
    return candidates.select(
        "row", mask(F.make_valid_utf8(text), *term_cols).alias("masked")
    ).union(rows.where(~_may_contain_identifier(text)).select("row", unchanged))


def _may_contain_identifier(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).rlike(IDENTIFIER_PREFILTER_PATTERN)


def _count_document_frequencies(texts: DataFrame) -> DataFrame:
    """Return each ``term`` and its document frequency ``n`` per slice. Expects texts without identifiers."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        words = WordBatch(batch["text"], LOWER_ALPHANUMERIC_TRANSLATION)
        term_ids, vocabulary = words.numbered()
        doc_term_pairs = np.sort(words.owner << 32 | term_ids)
        deduplicated_term_ids = (
            doc_term_pairs[np.diff(doc_term_pairs, prepend=-1) != 0] & 0xFFFFFFFF
        )
        return {
            "term": pc.ascii_rtrim(vocabulary, " "),
            "n": np.bincount(deduplicated_term_ids),
        }

    return map_slices(
        texts, count_batch, "term string, n long", slice_bytes=_COUNTING_SLICE_BYTES
    )


def _extract_entities_and_terms(texts: DataFrame) -> DataFrame:
    """Return each distinct text's count (``copies``), unique ``terms`` and unique ``entities`` (as hashes only)."""

    def extract_batch(batch: pa.RecordBatch) -> dict:
        entities, terms = [], []
        for text in batch["text"].to_pylist():
            identifiers = find_identifiers(text)
            entities.append(
                sorted({_canonicalise_entity(text, span) for span in identifiers})
            )
            terms.append(
                sorted(
                    set(
                        map(
                            _normalise_term,
                            _find_words_outside_identifiers(text, identifiers),
                        )
                    )
                )
            )
        return {
            "text_hash": batch["text_hash"],
            "copies": batch["copies"],
            "entities": entities,
            "terms": terms,
        }

    distinct_texts = (
        texts.groupBy("text")
        .agg(F.count("*").alias("copies"))
        .withColumn("text_hash", F.xxhash64("text"))
    )
    return map_slices(
        distinct_texts,
        extract_batch,
        "text_hash long, copies long, entities array<binary>, terms array<string>",
    )


def _group_entities(parsed_texts: DataFrame) -> DataFrame:
    """For each ``text_hash``, return every entity ``group`` it contains and that group's document count ``n_entity``.

    Entities that occur in exactly the same texts have identical counts, so they form one group. This avoids pairing
    every term in a long address list with every address that is unique to that list.
    """
    mentions = parsed_texts.select(
        "text_hash", "copies", F.explode("entities").alias("entity")
    )
    entities = mentions.groupBy("entity").agg(
        F.bit_xor("text_hash").alias("group"), F.sum("copies").alias("n_entity")
    )
    return (
        null_safe_join(mentions, entities, ["entity"])
        .select("text_hash", "group", "n_entity")
        .distinct()
    )


def _canonicalise_entity(text: str, span: Span) -> bytes:
    """Normalise and hash an identifier so that its formatting variants map to the same value."""
    identifier = text[span.start : span.end].lower()
    normalised = (
        re.sub("[^0-9]", "", identifier)
        if span.kind in ("card", "phone")
        else identifier
    )
    return xxh3_128_digest(f"{span.kind}:{normalised}".encode())


def _normalise_term(word: re.Match) -> str:
    return word[0].encode().lower().decode()


def _find_words_outside_identifiers(
    text: str, identifiers: list[Span]
) -> list[re.Match]:
    words, position = [], 0
    for span in identifiers:
        words += _TERM_PATTERN.finditer(text, position, span.start)
        position = max(position, span.end)
    return [*words, *_TERM_PATTERN.finditer(text, position)]


def _mask_text(text: str, is_removed: Mapping[str, bool]) -> tuple[str, list[dict]]:
    identifiers = find_identifiers(text)
    labels = {span: span.kind.upper() for span in identifiers}
    for word in (
        _find_words_outside_identifiers(text, identifiers) if is_removed else ()
    ):
        if (term := _normalise_term(word)) in is_removed:
            labels[Span("term", *word.span())] = (
                "REMOVED" if is_removed[term] else _classify_word(word[0])
            )
    spans = sorted(labels, key=lambda span: span.start)
    parts, position = [], 0
    for span in spans:
        if span.end > position:
            parts += [text[position : span.start], f"[{labels[span]}]"]
            position = span.end
    return "".join([*parts, text[position:]]), [span._asdict() for span in spans]


def _classify_word(word: str) -> str:
    if word.isdigit():
        return "NUMBER"
    if any(map(str.isdigit, word)):
        return "CODE"
    return "NAME" if word[0].isupper() else "WORD"
