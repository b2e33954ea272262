"""Compute the exact top-N most similar sets for each set by Jaccard similarity.

Counting shared members requires pairing all sets that contain each member, which is quadratic for a *hub*
(a high-degree member). Only non-hub members are paired directly; hubs are handled as follows.

Sort each set's hubs by descending degree. If two sets share only hubs, their intersection is determined by
their *hub paths* (the ``trail`` column): their hubs up to the last shared one. Among sets with the same
path, a smaller set is always at least as similar to any third set. At each hub, only the ``n + 1`` smallest
sets per path are therefore candidates, and a set's first hub can be skipped because one shared member is
below the minimum. The full intersection size, including hubs, is then computed for every candidate pair.

Pairs that share non-hub members, plus a few neighbours at each set's rarest hub, are scored first. This gives each
set a *threshold* (the ``floor`` column): its ``n``-th best score so far. The shorter path's length is an upper bound
on the intersection size, so hubs and candidate sizes that cannot reach the threshold are pruned.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftpanel.operators.joins import null_safe_join, repartition_by_keys
from giftpanel.operators.ordered import with_running_totals, number_rows
from giftpanel.operators.ranking import get_top_n_rows
from giftpanel.runtime.workspace import materialise, materialise_with_count

MIN_SHARED = 2
HUB_DEGREE = 64


def find_most_similar_sets(
    df: DataFrame, n: int, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Return each set's ``n`` most similar sets that share at least two members, given ``(set, member)`` rows.

    The result has ``set``, ``other``, ``n_shared``, ``jaccard`` and ``place``; ties are broken by ascending
    ``other``. ``hub_degree`` only selects between two exact algorithms and does not affect the result.
    """
    memberships = materialise(df.toDF("set", "member").distinct())
    sizes = materialise(
        memberships.groupBy("set")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= MIN_SHARED)
    )
    degrees = memberships.groupBy("member").agg(F.count("*").alias("degree"))
    hubs, n_hubs = materialise_with_count(degrees.filter(F.col("degree") > hub_degree))

    pair_counts = _count_shared_members(
        null_safe_join(memberships, hubs, ["member"], "left_anti")
    )
    if n_hubs:
        ranked_hubs = number_rows(
            hubs.withColumn("rarity", -F.col("degree")), [], ["rarity", "member"], "hub"
        )
        hub_paths = _with_hub_path_hashes(
            null_safe_join(
                null_safe_join(memberships, ranked_hubs, ["member"]), sizes, ["set"]
            ),
            hub_degree,
        )
        hub_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
        masks = materialise(
            hub_paths.groupBy("set", "word").agg(F.bit_or(hub_bit).alias("mask"))
        )
        pair_counts = materialise(
            _add_shared_hubs(
                _sum_shared_counts(
                    pair_counts.union(
                        _with_zero_counts(_find_neighbour_candidates(hub_paths, n))
                    )
                ),
                masks,
            )
        )
        thresholds = (
            _top_n_by_jaccard(pair_counts, sizes, n)
            .filter(F.col("place") == n)
            .select("set", F.col("jaccard").alias("floor"))
        )
        candidates = _sum_shared_counts(
            _with_zero_counts(_hub_candidates(hub_paths, masks, thresholds, n))
        )
        pair_counts = pair_counts.union(
            _add_shared_hubs(
                candidates.join(pair_counts, ["set", "other"], "left_anti"), masks
            )
        )
    return _top_n_by_jaccard(pair_counts, sizes, n)


def _top_n_by_jaccard(pair_counts: DataFrame, sizes: DataFrame, n: int) -> DataFrame:
    with_sizes = null_safe_join(
        pair_counts.filter(F.col("n_shared") >= MIN_SHARED), sizes, ["set"]
    )
    with_sizes = null_safe_join(
        with_sizes, sizes.toDF("other", "other_size"), ["other"]
    )
    jaccard = F.col("n_shared") / (
        F.col("size") + F.col("other_size") - F.col("n_shared")
    )
    both_directions = F.array(
        F.struct("set", "other"),
        F.struct(F.col("other").alias("set"), F.col("set").alias("other")),
    )
    pairs = with_sizes.select(
        F.inline(both_directions), "n_shared", jaccard.alias("jaccard")
    )
    return get_top_n_rows(pairs, ["set"], [F.desc("jaccard"), "other"], n)


def _count_shared_members(memberships: DataFrame) -> DataFrame:
    """Count shared members per pair of sets, with ``set < other``. Assumes every member has a small, bounded degree."""
    return (
        memberships.groupBy("member")
        .agg(F.collect_list("set").alias("sets"))
        .select(F.explode("sets").alias("set"), "sets")
        .select("set", F.explode("sets").alias("other"))
        .filter(F.col("set") < F.col("other"))
        .groupBy("set", "other")
        .agg(F.count("*").alias("n_shared"))
    )


def _with_hub_path_hashes(hub_memberships: DataFrame, bucket_size: int) -> DataFrame:
    """Add each hub's ``depth`` in its set, the set's ``n_hubs``, and a 128-bit hash of the hub path (``trail``).

    Each hub maps to one ``bit`` of a 64-bit ``word``. Its sets are salted into buckets (``lot``) to avoid skew.
    """
    hashes = {
        half: F.xxhash64(F.lit(half), "member").cast("decimal(20,0)")
        for half in ("high", "low")
    }
    running_totals = with_running_totals(
        hub_memberships.withColumns({"one": F.lit(1), **hashes}),
        ["set"],
        ["hub"],
        ["one", *hashes],
    )
    n_buckets = F.ceil(F.col("degree") / bucket_size)
    new_columns = {
        "trail": F.struct("running_high", "running_low"),
        "depth": F.col("running_one"),
        "n_hubs": F.col("total_one"),
        "word": F.shiftright("hub", 6),
        "bit": (F.col("hub") % 64).cast("int"),
        "n_lots": n_buckets,
        "lot": F.pmod(F.xxhash64("set"), n_buckets),
    }
    return materialise(
        running_totals.withColumns(new_columns).select(
            "set", "size", "hub", *new_columns
        )
    )


def _find_neighbour_candidates(hub_paths: DataFrame, n: int) -> DataFrame:
    """Find likely matches by pairing each set with the next sets by size that have the same rarest hub."""
    next_n_window = (
        Window.partitionBy("hub", "lot")
        .orderBy("size", "trail", "set")
        .rowsBetween(1, n)
    )
    rarest_hubs = hub_paths.filter(F.col("depth") == F.col("n_hubs")).withColumn(
        "others", F.collect_list("set").over(next_n_window)
    )
    return rarest_hubs.select("set", F.explode("others").alias("other"))


def _hub_candidates(
    hub_paths: DataFrame, masks: DataFrame, thresholds: DataFrame, n: int
) -> DataFrame:
    """Find pairs that could reach the threshold on hubs alone, matching only on the rarest shared hub per mask word."""
    eligible = null_safe_join(
        hub_paths.filter(F.col("depth") >= MIN_SHARED), masks, ["set", "word"]
    )
    probes = null_safe_join(eligible, thresholds, ["set"], "left").filter(
        _may_reach_threshold(F.col("depth"), F.col("depth"))
    )
    candidates = get_top_n_rows(
        eligible, ["hub", "trail"], ["size", "set"], n + 1
    ).select(
        "hub",
        F.col("set").alias("other"),
        *(F.col(name).alias(f"other_{name}") for name in ("size", "depth", "mask")),
        F.explode(F.sequence(F.lit(0), F.col("n_lots") - 1)).alias("lot"),
    )
    return (
        repartition_by_keys(probes, "hub", "lot")
        .join(candidates.hint("merge"), ["hub", "lot"])
        .filter(
            F.expr("(mask & other_mask) >>> bit = 1") & (F.col("set") != F.col("other"))
        )
        .filter(
            _may_reach_threshold(F.least("depth", "other_depth"), F.col("other_size"))
        )
        .select("set", "other")
    )


def _may_reach_threshold(max_shared: Column, other_size: Column) -> Column:
    return max_shared / (F.col("size") + other_size - max_shared) >= F.coalesce(
        "floor", F.lit(0.0)
    )


def _add_shared_hubs(pairs: DataFrame, masks: DataFrame) -> DataFrame:
    """Add shared hubs to each pair's count, joining from the set with fewer mask words."""
    pairs = materialise(pairs)
    word_counts = masks.groupBy("set").count()
    with_counts = null_safe_join(
        null_safe_join(pairs, word_counts, ["set"]),
        word_counts.toDF("other", "other_count"),
        ["other"],
    )
    has_fewer_words = F.col("count") <= F.col("other_count")
    oriented_pairs = with_counts.select(
        F.when(has_fewer_words, F.col("set")).otherwise(F.col("other")).alias("set"),
        F.when(has_fewer_words, F.col("other")).otherwise(F.col("set")).alias("other"),
    )
    with_masks = null_safe_join(
        null_safe_join(oriented_pairs, masks, ["set"]),
        masks.toDF("other", "word", "other_mask"),
        ["other", "word"],
    )
    return _sum_shared_counts(
        pairs.union(
            _canonicalise_pairs(with_masks, F.expr("bit_count(mask & other_mask)"))
        )
    )


def _with_zero_counts(pairs: DataFrame) -> DataFrame:
    return _canonicalise_pairs(pairs, F.lit(0))


def _canonicalise_pairs(pairs: DataFrame, n_shared: Column) -> DataFrame:
    return pairs.select(
        F.least("set", "other"), F.greatest("set", "other"), n_shared
    ).toDF("set", "other", "n_shared")


def _sum_shared_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("set", "other").agg(F.sum("n_shared").alias("n_shared"))
