"""Compare generic operators with brute-force references, covering key skew and every exact execution strategy."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate as running
from itertools import product

import numpy as np
import pytest
from pyspark.sql.types import DoubleType

from giftpanel.operators import overlap, similarity
from giftpanel.operators.components import connected_components
from giftpanel.operators.frequent import heavy_hitters
from giftpanel.operators.joins import as_of_join, recode
from giftpanel.operators.ordered import with_running_totals, exact_quantiles
from giftpanel.operators.overlap import find_most_similar_sets
from giftpanel.operators.ridge import fit_effects
from giftpanel.operators.similarity import find_edit_distance_edges
from giftpanel.schemas import INT, LONG, TEXT, build_schema
from tests import brute_force
from tests.support import assert_same_rows, create_df, collect_rows

HISTOGRAM_SCHEMA = build_schema(key=TEXT, value=INT, n=LONG)


@pytest.fixture(scope="module")
def histograms():
    rng = random.Random(0)
    sizes = {"hot": 600, None: 150, "": 1} | {
        f"k{i}": rng.randint(1, 9) for i in range(40)
    }
    return {
        key: [
            (value, rng.randint(1, 5))
            for value in sorted(rng.sample(range(-999, 999), size))
        ]
        for key, size in sizes.items()
    }


def create_histogram_df(spark, histograms):
    return create_df(
        spark,
        HISTOGRAM_SCHEMA,
        [(key, *entry) for key, entries in histograms.items() for entry in entries],
    )


def test_running_totals_carry_across_partitions(spark, histograms, uneven_slices):
    expected = []
    for key, entries in histograms.items():
        values, counts = zip(*entries)
        for value, n, running_total, next_value in zip(
            values, counts, running(counts), [*values[1:], None]
        ):
            expected.append((key, value, n, running_total, sum(counts), next_value))
    totals_df = with_running_totals(
        create_histogram_df(spark, histograms), ["key"], ["value"], ["n"], ["value"]
    )
    assert_same_rows(
        totals_df.select(*HISTOGRAM_SCHEMA.names, "running_n", "total_n", "next_value"),
        expected,
    )


def test_quantiles_are_exact(spark, histograms, uneven_slices):
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    expected = []
    for key, entries in histograms.items():
        values = [value for value, n in entries for _ in range(n)]
        expected.append(
            (
                key,
                len(values),
                *(values[math.ceil(q * len(values)) - 1] for q in quantiles.values()),
            )
        )
    assert_same_rows(
        exact_quantiles(
            create_histogram_df(spark, histograms), ["key"], "value", quantiles
        ),
        expected,
    )


def test_recode_matches_exactly_and_does_not_chain_mappings(spark, no_broadcasts):
    df = create_df(
        spark,
        build_schema(name=TEXT),
        [("a",), ("a",), ("b",), ("A",), (" a",), (None,)],
    )
    lookup_df = create_df(
        spark, build_schema(name=TEXT, code=TEXT), [("a", "b"), ("b", "c")]
    )
    expected_matches = [("a", "b", True), ("a", "b", True), ("b", "c", True)]
    assert_same_rows(
        recode(df, "name", lookup_df, "code"),
        expected_matches + [(n, n, False) for n in ("A", " a", None)],
    )


def test_as_of_join_matches_latest_row_at_or_before_time(spark):
    df = create_df(
        spark,
        build_schema(key=TEXT, month=INT),
        [("a", 0), ("a", 1), ("a", 3), ("a", 99), ("b", 3)],
    )
    series_df = create_df(
        spark,
        build_schema(key=TEXT, month=INT, figure=INT),
        [("a", 1, 10), ("a", 4, 40), ("c", 0, 7)],
    )
    expected = [
        ("a", 0, None),
        ("a", 1, 10),
        ("a", 3, 10),
        ("a", 99, 40),
        ("b", 3, None),
    ]
    assert_same_rows(as_of_join(df, series_df, ["key"], "month"), expected)


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(300, n) for n in range(301, 500)]
        + [(7, 7), (1, 0)]
    )
    edges += [(rng.randrange(600, 700), rng.randrange(700, 800)) for _ in range(80)]
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(create_df(spark, build_schema(a=INT, b=INT), edges))
    ):
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == brute_force.find_components({n for e in edges for n in e}, edges)


def test_small_graph_writes_fewer_files_than_shuffle_partitions(spark):
    session = spark.newSession()
    n_cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 5 * n_cores)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    components_df = connected_components(
        session.range(1000).selectExpr("id", "id % 10")
    )
    assert (
        collect_rows(components_df.groupBy("component").count().select("count"))
        == [(100,)] * 10
    )
    assert 0 < len(components_df.inputFiles()) <= n_cores


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    for _ in range(n_edits):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", "a", "b", "𝒜"])
            + text[index + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("small_block", [0, 1000], ids=["signatures", "direct"])
def test_edit_distance_edges_yield_same_components_as_brute_force(spark, small_block):
    rng, blocks = random.Random(0), {}
    for block_id in range(400):
        original = "".join(
            rng.choices(
                "abc", k=rng.choice([1, 2, 3, 5, 9, 14, 39, 40, 41, 42, 43, 60])
            )
        )
        blocks[f"block {block_id}"] = {
            original,
            *(apply_random_edits(original, rng.randint(1, 4), rng) for _ in range(3)),
        }
    df = create_df(
        spark,
        build_schema(place=TEXT, name=TEXT),
        [(b, text) for b, texts in blocks.items() for text in texts],
    )
    edges_by_block = defaultdict(list)
    for block, *pair in collect_rows(
        find_edit_distance_edges(df, "place", "name", small_block)
    ):
        edges_by_block[block].append(pair)
    for block, texts in blocks.items():
        expected = brute_force.find_components(
            texts, brute_force.find_similar_pairs(texts)
        )
        assert brute_force.find_components(texts, edges_by_block[block]) == expected


def test_edge_count_is_not_quadratic_in_block_size(spark):
    block_rows = [
        ("one place", "x" + "".join(pair))
        for pair in product(map(chr, range(0x100, 0x128)), repeat=2)
    ]
    edges_df = find_edit_distance_edges(
        create_df(spark, build_schema(place=TEXT, name=TEXT), block_rows),
        "place",
        "name",
    )
    assert len(block_rows) - 1 <= edges_df.count() < 15 * len(block_rows)


def spy_on_row_counts(monkeypatch, module, function_name: str) -> list[int]:
    """Patch a function so that each call appends its output row count to the returned list."""
    original = getattr(module, function_name)
    counts = []

    def wrapper(*args):
        counts.append((df := original(*args)).count())
        return df

    monkeypatch.setattr(module, function_name, wrapper)
    return counts


def test_long_names_with_common_prefix_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    prefix = "international brotherhood of electrical workers local "
    suffixes = {str(rng.randrange(10**7)) for _ in range(250)}
    suffixes |= {apply_random_edits(suffix, 2, rng) for suffix in sorted(suffixes)[:50]}
    names = {prefix + suffix for suffix in suffixes} | {
        f"x{prefix}{min(suffixes)}",
        "z" * 70,
    }
    comparison_counts = spy_on_row_counts(monkeypatch, similarity, "_pairs_within")
    df = create_df(
        spark,
        build_schema(place=TEXT, name=TEXT),
        [("one place", name) for name in names],
    )
    edges = collect_rows(find_edit_distance_edges(df, "place", "name").drop("place"))
    assert brute_force.find_components(names, edges) == brute_force.find_components(
        names, brute_force.find_similar_pairs(names)
    )
    assert sum(comparison_counts) < 5 * len(names)


@pytest.mark.parametrize(
    "hub_degree", [1, 12, 1000], ids=["all hubs", "some hubs", "no hubs"]
)
def test_most_similar_sets(spark, hub_degree):
    rng = random.Random(0)
    weights = [1 / (member + 1) for member in range(120)]
    sets = {
        set_id: set(rng.choices(range(120), weights, k=rng.randint(1, 12)))
        for set_id in range(150)
    }
    check_most_similar_sets(spark, sets, hub_degree)


def test_hub_candidates_are_deduplicated_and_pruned_by_similarity_bound(
    spark, monkeypatch
):
    rng = random.Random(0)
    exclusive_members = {
        n: range(1000 * n, 1000 * n + rng.choice([0, 0, 4, 16, 64, 256]))
        for n in range(1, 201)
    }
    sets = {
        n: {*rng.sample(range(20), 10), *members}
        for n, members in exclusive_members.items()
    }
    candidate_counts = spy_on_row_counts(monkeypatch, overlap, "_hub_candidates")
    check_most_similar_sets(spark, sets, overlap.HUB_DEGREE)
    assert 0 < sum(candidate_counts) < 0.7 * len(sets) ** 2


def check_most_similar_sets(spark, sets: dict[int, set[int]], hub_degree: int) -> None:
    expected = []
    for set_id, members in sets.items():
        candidates = [
            (-len(members & m) / len(members | m), other_id, len(members & m))
            for other_id, m in sets.items()
        ]
        top_matches = sorted(
            entry for entry in candidates if entry[1] != set_id and entry[2] >= 2
        )[:3]
        expected += [
            (set_id, other_id, n, -neg_jaccard, rank)
            for rank, (neg_jaccard, other_id, n) in enumerate(top_matches, 1)
        ]
    df = create_df(
        spark,
        build_schema(a=LONG, b=LONG),
        [(set_id, m) for set_id in sets for m in sets[set_id]] * 2,
    )
    assert_same_rows(find_most_similar_sets(df, 3, hub_degree), expected)


@pytest.mark.parametrize(
    "dense_values", [0, 3, 1000], ids=["diagonal", "corner", "whole inverse"]
)
def test_fit_effects_matches_closed_form_ridge_solution(spark, dense_values):
    rng = random.Random(0)
    rows = [(rng.choice("aab"), rng.choice("axy"), rng.gauss(3, 1)) for _ in range(60)]
    levels = sorted(
        {(factor, row[index]) for row in rows for index, factor in enumerate("fg")}
    )
    design = np.array(
        [
            [row["fg".index(factor)] == value for factor, value in levels]
            for row in rows
        ],
        float,
    )
    response = np.array([row[2] for row in rows])
    effects = np.linalg.solve(
        design.T @ design + 2 * np.eye(len(levels)),
        design.T @ (response - response.mean()),
    )
    expected = [
        (*level, int(n), float(effect))
        for level, n, effect in zip(levels, design.sum(0), effects)
    ]
    df = create_df(spark, build_schema(f=TEXT, g=TEXT, y=DoubleType()), rows)
    assert_same_rows(fit_effects(df, ["f", "g"], "y", 2.0, dense_values), expected)


def test_heavy_hitter_estimates_are_within_error_bound(spark):
    rng, n = random.Random(0), 40_000
    frequent_values = (
        ["a"] * (n // 3)
        + [""] * (n // 100)
        + ["just too rare"] * (n // 200 - 1)
        + [None] * (n // 5)
    )
    values = frequent_values + [
        str(rng.randrange(n)) for _ in range(n - len(frequent_values))
    ]
    rows = list(zip(values, rng.sample(values, n)))
    actual = collect_rows(
        heavy_hitters(
            create_df(spark, build_schema(sorted=TEXT, mixed=TEXT), rows),
            ["sorted", "mixed"],
            100,
        )
    )
    counts = Counter(values)
    assert {row[:2] for row in actual} == set(product(["sorted", "mixed"], ["a", ""]))
    assert all(
        0 <= counts[value] - estimate <= n / 400 for _, value, estimate in actual
    )
