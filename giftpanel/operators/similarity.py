"""Link strings in the same block that are within edit distance two, with exact results at any block size.

Strings are compared pairwise only in small groups. In a large group, the common prefix and suffix are stripped, which
preserves edit distances. Short remainders are linked by deletion variants, without pairwise comparison. Long ones are
split into subgroups in which only a quarter of the string can differ, and the process repeats on those.
"""

from collections.abc import Callable
from functools import reduce
from itertools import combinations, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftpanel.operators.joins import null_safe_join, repartition_by_keys
from giftpanel.runtime.workspace import (
    materialise,
    materialise_with_count,
    materialise_with_metrics,
)

MAX_EDIT_DISTANCE = 2

# Up to this group size, pairwise comparison is cheaper than generating signatures.
SMALL_BLOCK_SIZE = 48
_MAX_SHORT_TEXT_LENGTH = 40
_N_SEGMENTS = 8
# Segments are separated by three Unicode noncharacters, which differ at each depth. Two edits cannot change all
# three, so the segments are compared independently.
_FIRST_SENTINEL_CODE_POINT = 0xFDD0

# In each row, ``name`` is the full string and ``text`` is the part that can differ within its group.
_GROUP_KEYS = ["group", "block"]


def find_edit_distance_edges(
    df: DataFrame, block: str, text: str, small_block_size: int = SMALL_BLOCK_SIZE
) -> DataFrame:
    """Return ``(block, text, other)`` edges with the same connected components as the graph of all matching pairs.

    Two strings in a block match if their Levenshtein distance is at most two. ``df`` must be deduplicated
    and is scanned several times; the result may contain duplicate edges. ``small_block_size`` only selects
    between exact algorithms and does not affect connectivity.
    """
    texts = df.select(F.lit(0).cast("long"), block, text, text).toDF(
        *_GROUP_KEYS, "name", "text"
    )
    edges = []
    for depth in count():
        large_groups, n_large_groups = materialise_with_count(
            _find_large_groups(texts, small_block_size)
        )
        edges.append(
            _pairs_within(
                null_safe_join(texts, large_groups, _GROUP_KEYS, "left_anti"), depth
            ).filter(_is_near())
        )
        if not n_large_groups:
            break
        middle = F.substr(
            "text",
            F.col("n_before") + 1,
            F.length("text") - F.col("n_before") - F.col("n_after"),
        )
        trimmed = null_safe_join(texts, large_groups, _GROUP_KEYS).select(
            *_GROUP_KEYS, "name", middle.alias("text")
        )
        large_group_texts, metrics = materialise_with_metrics(
            trimmed, longest=F.max(F.length("text"))
        )
        edges.append(_link_by_deletions(repartition_by_keys(large_group_texts, "name")))
        if metrics["longest"] <= _MAX_SHORT_TEXT_LENGTH:
            break
        texts = materialise(
            _split_groups_by_segments(
                repartition_by_keys(large_group_texts, "name"), depth
            )
        )
    return reduce(DataFrame.union, edges).toDF(block, text, "other")


def _is_near() -> Column:
    return F.levenshtein("name", "other", MAX_EDIT_DISTANCE) > 0


def _find_large_groups(texts: DataFrame, small_block_size: int) -> DataFrame:
    """Return groups larger than ``small_block_size``, with their common prefix and suffix lengths."""

    def common_prefix_length(key: Callable[[str], Column]) -> Column:
        min_text = F.min(key("text"))
        max_text = F.max(key("text"))
        lengths = F.sequence(F.lit(0), F.length(min_text))
        return F.array_max(
            F.filter(lengths, lambda n: F.left(min_text, n) == F.left(max_text, n))
        )

    large_groups = (
        texts.groupBy(*_GROUP_KEYS).count().filter(F.col("count") > small_block_size)
    )
    prefix_length = common_prefix_length(F.col)
    suffix_length = F.least(
        common_prefix_length(F.reverse), F.min(F.length("text")) - prefix_length
    )
    members = null_safe_join(texts, large_groups, _GROUP_KEYS, "left_semi")
    return members.groupBy(*_GROUP_KEYS).agg(
        prefix_length.alias("n_before"), suffix_length.alias("n_after")
    )


def _pairs_within(texts: DataFrame, depth: int) -> DataFrame:
    """Pair the names in each group. Deduplicate below the top level, where two names can share several groups."""
    groups = (
        texts.groupBy(*_GROUP_KEYS)
        .agg(F.collect_list("name").alias("names"))
        .filter(F.size("names") > 1)
    )
    pairs = (
        groups.withColumn("name", F.explode("names"))
        .select("block", "name", F.explode("names").alias("other"))
        .filter(F.col("name") < F.col("other"))
    )
    return pairs.distinct() if depth else pairs


def _link_by_deletions(texts: DataFrame) -> DataFrame:
    """Link short strings by deletion variants, with work linear in their number even if they all match.

    Two strings match if they share a deletion variant with at most two distinct deletion positions (``gaps``).
    Within a variant, all strings with identical gaps match each other, as do all strings with fewer than
    two gaps. Each such group is linked to its minimum name. A string that shares a gap with the second
    kind of group is also linked to that group's minimum name.
    """
    name = F.col("name")
    gaps = F.col("gaps")
    has_few_gaps = F.col("has_few_gaps")
    variant_keys = ["signature", *_GROUP_KEYS, "rest"]
    gaps_window = Window.partitionBy(*variant_keys, "gaps")
    variant_window = Window.partitionBy(*variant_keys)
    has_shared_gap = (
        gaps.bitwiseAND(F.bit_or(F.when(has_few_gaps, gaps)).over(variant_window)) != 0
    )
    return (
        _find_shared_deletion_variants(
            texts.filter(F.length("text") <= _MAX_SHORT_TEXT_LENGTH + MAX_EDIT_DISTANCE)
        )
        .withColumn("least_alike", F.min(name).over(gaps_window))
        .withColumn(
            "least_with_few",
            F.when(
                has_shared_gap, F.min(F.when(has_few_gaps, name)).over(variant_window)
            ),
        )
        .select(
            "block",
            "name",
            F.explode(F.array("least_alike", "least_with_few")).alias("other"),
        )
        .filter(name != F.col("other"))
    )


def _find_shared_deletion_variants(texts: DataFrame) -> DataFrame:
    """Generate variants (``rest``) with up to two characters deleted, and a bitmask of deletion positions (``gaps``).

    Most variants occur once and produce no edges. They are filtered out by a hash ``signature`` that is cheap to sort.
    """
    text = F.col("text")
    length = F.length("text")
    i = F.col("i")
    j = F.col("j")

    def to_bitmask(position: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    # Positions past the end delete nothing. A variant with no deletions is compatible with any gap, so all bits are set.
    variant = F.concat(
        F.left(text, i - 1), F.substr(text, i + 1, j - i - 1), F.substr(text, j + 1)
    )
    gaps = (
        F.when(j <= length, to_bitmask(i).bitwiseOR(to_bitmask(j - 1)))
        .when(i <= length, to_bitmask(i))
        .otherwise(-1)
    )
    return (
        texts.withColumn("i", F.explode(F.sequence(F.lit(1), length + 1)))
        .withColumn("j", F.explode(F.sequence(i + 1, F.greatest(length, i) + 1)))
        .withColumn("signature", F.xxhash64(*_GROUP_KEYS, variant))
        .withColumn("n_alike", F.count("*").over(Window.partitionBy("signature")))
        .filter(F.col("n_alike") > 1)
        .withColumns({"rest": variant, "gaps": gaps, "has_few_gaps": j > length})
    )


def _split_groups_by_segments(texts: DataFrame, depth: int) -> DataFrame:
    """Split long strings into subgroups, given that two edits affect at most two segments of the shorter string.

    Each subgroup is keyed on a string with two segments removed; the longer string enumerates every possible length
    change of those two. A subgroup is kept only if it has multiple members, including one with no length change.
    """
    length_deltas = [
        [a, b]
        for a in range(-1, 3)
        for b in range(-1, 3)
        if a + b >= 0 and abs(a) + abs(b) <= MAX_EDIT_DISTANCE
    ]
    segment_pairs = [list(pair) for pair in combinations(range(_N_SEGMENTS), 2)]
    first = F.col("segments")[0]
    second = F.col("segments")[1]
    first_delta = F.col("growths")[0]
    total_delta = F.col("growths")[0] + F.col("growths")[1]
    base_length = F.length("text") - total_delta
    boundaries = [
        (0, 0),
        (first, 0),
        (first + 1, first_delta),
        (second, first_delta),
        (second + 1, total_delta),
    ]
    offsets = [
        *(
            F.floor(base_length * n / _N_SEGMENTS).cast("int") + shift
            for n, shift in boundaries
        ),
        F.length("text"),
    ]
    prefix, first_segment, middle, second_segment, suffix = (
        F.substr("text", a + 1, b - a) for a, b in zip(offsets, offsets[1:])
    )
    separator = "".join(
        chr(_FIRST_SENTINEL_CODE_POINT + 3 * depth + n) for n in range(3)
    )
    candidates = materialise(
        texts.filter(F.length("text") > _MAX_SHORT_TEXT_LENGTH)
        .withColumn("segments", F.explode(F.lit(segment_pairs)))
        .withColumn("growths", F.explode(F.lit(length_deltas)))
        .select(
            F.xxhash64(
                "group", base_length, first, second, prefix, middle, suffix
            ).alias("group"),
            "block",
            "name",
            F.concat(first_segment, F.lit(separator), second_segment).alias("text"),
            (F.col("growths") == F.lit([0, 0])).alias("is_own"),
        )
    )
    groups = candidates.groupBy(*_GROUP_KEYS).agg(
        ((F.count("*") > 1) & F.bool_or("is_own")).alias("matters")
    )
    return null_safe_join(
        candidates.drop("is_own"), groups.filter("matters"), _GROUP_KEYS, "left_semi"
    )
