"""Pre-filter the few rows that a join or aggregation can affect, so the remaining rows avoid a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftpanel.runtime.workspace import materialise
from giftpanel.schemas import INT, LONG

N_WORDS = 1 << 20
_BITS_PER_KEY = 4


def split_by_bloom_filter(
    df: DataFrame, key: Column, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches on ``key`` and the candidates flagged by :func:`mark_candidates`."""
    flagged = mark_candidates(df, key, lookup_keys, "_is_candidate")
    is_candidate = F.col("_is_candidate")
    return flagged.filter(~is_candidate).select(df.columns), flagged.filter(
        is_candidate
    ).select(df.columns)


def mark_candidates(
    df: DataFrame, key: Column, lookup_keys: DataFrame, into: str
) -> DataFrame:
    """Add a flag ``into`` that is false only if the integer ``key`` is absent from the single-column ``lookup_keys``.

    Rows with equal keys get the same flag, and matching is null-safe. The lookup keys are broadcast as a Bloom filter
    of at most :data:`N_WORDS` 64-bit words, regardless of their number. A fuller filter only produces more false
    positives, so callers must verify the candidates with an exact comparison.
    """
    word_index, mask = _bloom_position(F.col("_hash"))
    hashes = lookup_keys.toDF("key").select(
        F.xxhash64(F.col("key").cast(LONG)).alias("_hash")
    )
    bloom_filter = materialise(
        hashes.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    probed = df.withColumn("_hash", F.xxhash64(key.cast(LONG)))
    probed = probed.join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    return probed.select(
        *df.columns, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask).alias(into)
    )


def repeated(df: DataFrame, key: Column) -> DataFrame:
    """Return the duplicated values of ``key``. Only the key is shuffled."""
    return _count_by_key(df, key).filter(F.col("count") > 1).select("key")


def find_singleton_keys(df: DataFrame, key: Column) -> DataFrame:
    """Return the values of ``key`` that occur exactly once. Shares its counts with :func:`repeated` within a query."""
    return _count_by_key(df, key).filter(F.col("count") == 1).select("key")


def _count_by_key(df: DataFrame, key: Column) -> DataFrame:
    return df.groupBy(key.alias("key")).count()


def _bloom_position(key_hash: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for a hash."""
    bit_offsets = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast(INT)
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast(LONG), offset)
        for offset in bit_offsets
    )
    return F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(N_WORDS)), reduce(
        Column.bitwiseOR, bits
    )
