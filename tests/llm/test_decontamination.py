"""Test benchmark contamination detection against a brute-force n-gram lookup."""

import random
import re
from collections import defaultdict

import pytest

from giftpanel.llm import decontamination
from giftpanel.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    lower_ascii,
    make_edge_case_texts,
    generate_text,
    create_texts_df,
    add_colliding_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows


def tokenise(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def compute_expected(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram, expected = defaultdict(set), []
    for item_id, text in items:
        words = tokenise(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[words[start : start + 13]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenise(text), set(), set()
        for start, ngram in (
            (start, words[start : start + length])
            for start in range(len(words))
            for length in lengths
        ):
            if ngram in item_ids_by_ngram:
                hit_positions.update(range(start, start + len(ngram)))
                matched_ids |= item_ids_by_ngram[ngram] - {None}
        expected.append(
            (
                doc_id,
                len(words),
                sorted(matched_ids),
                len(hit_positions),
                20 * len(hit_positions) >= len(words) > 0,
            )
        )
    return expected


@pytest.mark.parametrize(
    "sieve_cells",
    [decontamination.MAX_SIEVE_CELLS, 1],
    ids=["roomy sieve", "overfull sieve"],
)
def test_contamination_matches_brute_force(spark, monkeypatch, sieve_cells):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_CELLS", sieve_cells)
    rng = random.Random(0)
    items = [
        (n, generate_text(length, 500 + n))
        for n, length in enumerate([2, 4, 5, 6, 12, 13, 14, 30, 60])
    ]
    items += [
        (10, items[7][1]),
        (10, "ONE!"),
        (None, generate_text(20, 77)),
        (11, None),
        (12, "?!"),
    ]
    items += [(13, "ha " * 15), items[8]]
    rows = make_edge_case_texts() + [
        (200, "ha " * 40),
        (201, "ha " * 12),
        (202, "ha"),
        (203, "one" + " x" * 19),
    ]
    rows.append((204, "one" + " x" * 20))
    for n in range(150):
        words = (rng.choice(items)[1] or "").split()[rng.choice([0, 0, 1, 9]) :][
            : rng.choice([12, 13, 20, 99])
        ]
        excerpt = rng.choice([" ", ", ", "_\n"]).join(
            word.capitalize() for word in words
        )
        rows.append(
            (
                n,
                f"{generate_text(rng.choice([0, 3, 400]), n)} {excerpt} {generate_text(rng.choice([0, 30]), -n)}",
            )
        )
    expected = compute_expected(rows, items)
    assert {(row[3] > 0, row[4]) for row in expected} == {
        (False, False),
        (True, False),
        (True, True),
    }
    docs_df = create_texts_df(spark, rows)
    benchmark_df = add_colliding_columns(create_df(spark, BENCHMARK_SCHEMA, items))
    assert_same_rows(find_contamination(docs_df, benchmark_df).drop("spans"), expected)
    clean_rows = [
        row for row, expected_row in zip(rows, expected) if not expected_row[4]
    ]
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df).select("doc_id", "text"), clean_rows
    )


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        create_texts_df(spark, [(1, "some words")]),
        create_df(spark, BENCHMARK_SCHEMA, []),
    )
    assert collect_rows(result_df) == [(1, 2, [], [], 0, False)]
