"""Test quality metrics against a brute-force reference, and host-level quality filtering."""

import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from giftpanel.llm.quality import evaluate_quality, filter_by_quality
from giftpanel.llm.queries import read_table
from giftpanel.schemas import LONG, TEXT, build_schema
from tests.llm.corpus import (
    make_edge_case_texts,
    generate_text,
    add_colliding_columns,
    split_words,
)
from tests.support import assert_same_rows, create_df, collect_rows

SOURCED_TEXTS_SCHEMA = build_schema(doc_id=LONG, text=TEXT, source=TEXT)


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    n_consecutive_repeats = sum(previous == word for previous, word in pairwise(words))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        n_consecutive_repeats,
        failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "a\n", "a\r\n", " \n", "#<é𝒜>\t"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 70))) for n in range(210)
    ] + make_edge_case_texts()
    rows += [
        (
            300 + n,
            f"{generate_text(15, 1)} {generate_text(70 - n, 2)} {generate_text(15, 1)}",
        )
        for n in (0, 1)
    ]
    quality_df = evaluate_quality(
        add_colliding_columns(
            create_df(spark, SOURCED_TEXTS_SCHEMA, [(*row, None) for row in rows])
        )
    )
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words n_echo_words base_failed".split()
    assert [compute_expected_metrics(text)[-1] for _, text in rows[-2:]] == [
        False,
        True,
    ]
    assert_same_rows(
        quality_df.select(columns),
        [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows],
    )


def test_rejects_consecutive_word_repeats_without_duplicate_ngrams(spark):
    def make_text_with_repeats(n_doubled: int, n_single: int) -> str:
        return " ".join(
            [
                *(f"twin{n} twin{n}" for n in range(n_doubled)),
                *(f"lone{n}" for n in range(n_single)),
            ]
        )

    texts = [
        " ".join(f"word{n // 5}" for n in range(40)),
        make_text_with_repeats(13, 14),
        make_text_with_repeats(12, 16),
        generate_text(40, 1),
    ]
    docs_df = create_df(
        spark, SOURCED_TEXTS_SCHEMA, [(n, text, None) for n, text in enumerate(texts)]
    )
    quality_df = evaluate_quality(docs_df).select("doc_id", "base_failed", "kept")
    assert_same_rows(
        quality_df,
        [(0, False, False), (1, False, False), (2, False, True), (3, False, True)],
    )
    assert_same_rows(filter_by_quality(docs_df).select("doc_id"), [(2,), (3,)])


def test_additional_rules_drop_low_quality_texts_without_false_positives(
    spark, samples
):
    docs_df, labels_df = (
        read_table(spark, str(samples / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    quality_df = (
        evaluate_quality(docs_df).filter("NOT base_failed").join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(collect_rows(quality_df.select("quality", "kept")))
    assert confusion_matrix[1, False] == 0 < confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 20 * confusion_matrix[0, True]


def test_rejects_host_only_with_sufficient_evidence(spark):
    counts_by_host = {f"good {n}": (40, n) for n in range(5)} | {
        "spam": (5, 45),
        "small": (1, 2),
        None: (1, 30),
    }
    texts = [
        (generate_text(40 if n < n_good else 5, 100 * host_index + n), host)
        for host_index, (host, (n_good, n_bad)) in enumerate(counts_by_host.items())
        for n in range(n_good + n_bad)
    ]
    texts += [("page not found", "good 0")] * 200 + [
        (generate_text(40, 7).replace(" ", " | "), "good 1")
    ]
    quality_df = evaluate_quality(
        create_df(
            spark, SOURCED_TEXTS_SCHEMA, [(n, *row) for n, row in enumerate(texts)]
        )
    )
    rows = collect_rows(quality_df.select("host", "kept", "host_failure_rate"))
    kept_counts = Counter(host for host, is_kept, _ in rows if is_kept)
    assert kept_counts == {
        host: n_good for host, (n_good, _) in counts_by_host.items() if host != "spam"
    }
    failure_rates = {host: rate for host, _, rate in rows}
    # Failure rates vary so much across these hosts that the prior has its minimum weight, equivalent to two texts.
    prior = 2 * (1 / 41 + 2 / 42 + 2 / 42 + 3 / 43 + 4 / 44 + 45 / 50 + 2 / 3) / 7
    assert (
        failure_rates["small"],
        failure_rates["spam"],
        failure_rates[None],
    ) == pytest.approx(((2 + prior) / 5, (45 + prior) / 52, None))
