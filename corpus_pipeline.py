"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, sanitise and pack.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last preserve
their input columns, regardless of column names. Texts are never truncated, and every stage accepts an empty
DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.llm.decontamination import drop_contaminated
from giftpanel.llm.quality import filter_by_quality
from giftpanel.llm.queries import build_packed_pieces, read_table
from giftpanel.llm.sanitisation import sanitise_documents
from giftpanel.llm.simhash import drop_near_duplicates
from giftpanel.runtime.workspace import create_scratch_folder, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) and sources where most documents fail."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Exact duplicates belong to the same cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the benchmark in ``sf_dir``. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that reveal them, then recompute ``n_chars``. No rows are dropped."""
    return sanitise_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, treating null text as empty, and return each piece's token ids and sequence position."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the pieces of the packed sequences.

    Each stage's output is checkpointed to shared storage as Parquet, so losing an executor recomputes at most part
    of one stage. A stage's input and intermediate tables are released as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.parquet(f"{folder}/{name}")
        previous_folder = folder
    return docs
