"""Queries that run each corpus operator over full tables, summarising texts and spans as counts and digests.

The data directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``pages.parquet`` (page_id,
url, html) and ``benchmark.parquet`` (item_id, text). The results are small enough to store and compare across runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.llm.decontamination import find_contamination
from giftpanel.llm.extraction import extract_main_text
from giftpanel.llm.identifiers import IDENTIFIER_KINDS
from giftpanel.llm.language import fit_languages, identify_languages
from giftpanel.llm.packing import pack_documents
from giftpanel.llm.quality import evaluate_quality
from giftpanel.llm.sanitisation import sanitise
from giftpanel.llm.sharding import shard_documents
from giftpanel.llm.simhash import find_simhash_groups
from giftpanel.llm.substrings import remove_repeated_passages
from giftpanel.llm.tokens import WordEncoder
from giftpanel.llm.url_filter import ALLOW, BLOCK, evaluate_urls, create_rules_df

# Each rule is (verdict, host, path).
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training.

    ``lang_pred`` is the nearest language even if the text is ``rejected``. Documents with null ids are not held out.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    return identify_languages(docs, fit_languages(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        F.col("cosine").alias("score"),
        "rejected",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the rule matching its URL, falling back to the rules matching its aliases."""
    verdicts = evaluate_urls(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )
    return verdicts.drop("url")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, with a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    digest = F.sha2(
        F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","), 256
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        digest.alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that duplicate earlier text, with a digest of the remaining words."""
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and a slot within it, balancing the shards by size in bytes.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would move every boundary.
    """
    payload = F.struct(
        "doc_id", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    )
    return shard_documents(
        read_table(spark, data_dir, "documents"), carried=payload
    ).select(
        "row.doc_id",
        "size",
        "row.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise all documents and return the position of each piece in the packed training sequences."""
    return build_packed_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir, with_ids=False
    )


def build_packed_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Return the packed document pieces, each with a checksum of its token ids and optionally the ``ids`` column.

    ``tokenizer_dir`` must contain :data:`TOKENIZER_FILE` and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    encoder = WordEncoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    token_id_cols = ["ids"] if with_ids else []

    def with_checksum(pieces: DataFrame) -> DataFrame:
        return pieces.select(
            "doc_id",
            "start",
            "length",
            F.crc32("ids").alias("ids_crc32"),
            "doc_tokens",
            *token_id_cols,
        )

    packed = pack_documents(docs, encoder, END_ID, shape=with_checksum)
    return packed.select(*packed.drop("ids").columns, *token_id_cols)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's personal identifiers by kind, and list the spans of identifiers and revealing terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the document-level and host-level quality checks."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    reason_cols = ("failed", "host", "host_failure_rate", "host_rejected")
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *metric_cols, "base_failed", "kept", *reason_cols)


QUERIES = (
    document_languages,
    url_verdicts,
    benchmark_contamination,
    repeated_passages,
    balanced_shards,
    near_duplicate_groups,
    packing_plan,
    personal_data,
    main_texts,
    quality_verdicts,
)
