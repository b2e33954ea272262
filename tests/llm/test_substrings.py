"""Test the FM-index and repeated passage removal against brute-force implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from giftpanel.llm.fm_index import CompressedSequence, FMIndex
from giftpanel.llm.substrings import SHARD_PASSAGES, remove_repeated_passages
from tests.llm.corpus import (
    make_edge_case_texts,
    generate_text,
    create_texts_df,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def compute_expected(rows: list[tuple]) -> list[tuple]:
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed = split_words(row[1]), set()
        for start in range(len(words) - 19):
            if (window := tuple(words[start : start + 20])) in seen:
                removed.update(range(start, start + 20))
            seen.add(window)
        results[row] = (
            row[0],
            len(words),
            len(removed),
            [word for i, word in enumerate(words) if i not in removed],
        )
    return [results[row] for row in rows]


@settings(deadline=None, database=None, max_examples=50)
@given(
    st.lists(st.text("abc", min_size=1, max_size=70), min_size=1, max_size=6),
    st.text("abc", min_size=1),
)
def test_matching_statistics_returns_longest_matches_in_earlier_texts(texts, query):
    texts = [*texts, "abc"]
    symbols, query_symbols = (
        np.array(["abc".index(letter) for letter in text])
        for text in ("".join(texts), query)
    )
    index = FMIndex(symbols, np.array([len(text) for text in texts]))
    ends = np.arange(1, len(query_symbols) + 1)
    for n_texts in (0, 1, len(texts)):
        earlier_texts = "|".join(texts[:n_texts])
        expected = [
            max(n for n in range(end + 1) if query[end - n : end] in earlier_texts)
            for end in ends
        ]
        assert (
            index.matching_statistics(
                query_symbols, 0 * ends, ends, np.full(len(ends), n_texts)
            ).tolist()
            == expected
        )


def test_skewed_sequence_is_compressed_and_supports_rank_queries():
    rng = np.random.default_rng(0)
    symbols = np.concatenate([np.arange(6000), rng.zipf(1.5, 200_000) % 6000])
    sequence = CompressedSequence(symbols)
    query_symbols = np.arange(0, 6000, 50)
    intervals = rng.integers(len(symbols) + 1, size=(2, len(query_symbols)))
    expected = [
        [
            np.count_nonzero(symbols[:end] == symbol)
            for symbol, end in zip(query_symbols, ends)
        ]
        for ends in intervals
    ]
    assert sequence.rank(query_symbols, intervals).tolist() == expected
    assert 8 * sequence.nbytes < 13 * len(symbols)


@pytest.mark.parametrize(
    "shard_passages",
    [SHARD_PASSAGES, 64],
    ids=["one shard", "many shards, crowded anchors"],
)
def test_removed_words_match_brute_force(spark, shard_passages):
    rng = random.Random(0)
    shared_words = generate_text(120, 1000).split()
    rows = make_edge_case_texts() + [
        (-5, "la " * 20),
        (-4, "la " * 21),
        (-3, "li lo " * 11),
        (-2, "la " * 500),
    ]
    rows += [
        (None, " ".join(shared_words)),
        (
            500,
            f"{generate_text(25, 5000)} and again {generate_text(25, 5000)}\n\nThe  end.\n",
        ),
    ]
    for n in range(150):
        start = rng.randrange(60)
        length = rng.choice([12, 19, 20, 21, 35, 60])
        passage = rng.choice([" ", "\n", " \t"]).join(
            shared_words[start : start + length]
        )
        rows.append(
            (
                rng.randrange(3) * 1000 + n,
                f"{generate_text(n % 4 * 9, n)} {passage} {generate_text(n % 3 * 14, n + 150)}",
            )
        )
    rows += [(4000 + n, generate_text(60, 6000)) for n in range(80)]
    rows += [(5000 + n, " ".join(rng.choices("aaaaaab", k=80))) for n in range(10)]
    deduplicated = remove_repeated_passages(
        create_texts_df(spark, rows), shard_passages=shard_passages
    )
    actual = collect_rows(deduplicated.select("doc_id", "n_words", "n_removed", "text"))
    assert_same_rows(
        [(*row[:3], split_words(row[3])) for row in actual], compute_expected(rows)
    )
    assert (
        500,
        54,
        25,
        f"{generate_text(25, 5000)} and again The  end.\n",
    ) in actual and (None, 0, 0, None) in actual
