"""Test detection and masking of PII and quasi-identifiers. All names, addresses and numbers are synthetic."""

import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from giftpanel.llm.identifiers import IDENTIFIER_PREFILTER_PATTERN, find_identifiers
from giftpanel.llm.sanitisation import DisclosurePolicy, find_revealing_terms, sanitise
from tests.llm.corpus import make_edge_case_texts, generate_text, create_texts_df
from tests.support import assert_same_rows, collect_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a_@.+- (é0",
    "a@b.c",
    "1.2",
    ".255",
    ".256",
    ".0001",
    "+1 (555) ",
    "555-0100",
    "4111 1111 ",
    "11111111",
]


def is_valid(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "card":
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    return kind == "email" or 9 <= len(digits) <= 15


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=4, max_size=20).map("".join))
def test_identifiers_equal_validated_reference_matches(text):
    expected = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    assert find_identifiers(text) == sorted(expected, key=lambda span: span[1])
    assert not expected or re.search(IDENTIFIER_PREFILTER_PATTERN, text)


def test_scans_long_character_runs_in_linear_time():
    assert (
        find_identifiers(
            f"{'a' * 300_000}@ {'1' * 300_000}.1.1 x {'9' * 9000}.1.1.1 x +1{'(' * 300_000}"
        )
        == []
    )


@pytest.mark.parametrize(
    ("min_texts", "copied_text"),
    [(1, "[REMOVED] [IP] [REMOVED] [CARD]"), (2, "Onceling [IP] pays [CARD]")],
)
def test_masks_identifiers_and_revealing_terms(spark, min_texts, copied_text):
    clean_rows = [
        (100 + n, f"write to or call 𝒜 {generate_text(20, n)}") for n in range(200)
    ] + make_edge_case_texts()
    clean_rows += [
        (50, "Quillfeather is a village"),
        (51, "version 1.2.3.400, order 4111 1111 1111 1112"),
    ]
    padding = " or" * 12
    masked_by_row = {
        (
            1,
            "write to Zorbina Quillfeather: zq@mail.example",
        ): "write to [REMOVED] [NAME]: [EMAIL]",
        (2, f"𝒜 ZQ@mail.example or Quillfeather, ZORBINA{padding} zorbina"): (
            f"𝒜 [EMAIL] or [NAME], [REMOVED]{padding} [REMOVED]"
        ),
        (3, "call Quillfeather +1 (555) 555-0100"): "call Quillfeather [PHONE]",
        (4, "Onceling 192.0.2.7 pays 4111-1111-1111-1111"): copied_text,
        (None, "Onceling 192.0.2.7 pays 4111-1111-1111-1111"): copied_text,
        (5, "to 192.0.2.9@mail.example"): "to [EMAIL]",
    }
    actual = collect_rows(
        sanitise(
            create_texts_df(spark, [*clean_rows, *masked_by_row]),
            DisclosurePolicy(min_texts=min_texts),
        )
    )
    assert_same_rows(
        [row[:2] for row in actual],
        clean_rows + [(row[0], text) for row, text in masked_by_row.items()],
    )
    spans = {
        doc_id: [tuple(span.values()) for span in doc_spans]
        for doc_id, _, doc_spans in actual
        if doc_spans
    }
    assert set(spans) == {doc_id for doc_id, _ in masked_by_row}
    assert spans[2][:2] == [("email", 2, 17), ("term", 21, 33)] and spans[5] == [
        ("email", 3, 25),
        ("ip", 3, 12),
    ]


def test_masks_revealing_terms_at_any_distance_from_identifier(spark):
    padding = " or" * 500
    clean_rows = [(100 + n, "to or from") for n in range(200)]
    masked_by_row = {
        (1, f"Zorbina{padding} zq@mail.example"): f"[REMOVED]{padding} [EMAIL]",
        (2, "Onceling onceling@mail.example"): "[REMOVED] [EMAIL]",
        (3, "from 无名氏wms@mail.example"): "from [REMOVED][EMAIL]",
        **{
            (
                10 + n,
                f"Onceling{padding * n} onceling@mail.example",
            ): f"[REMOVED]{padding * n} [EMAIL]"
            for n in range(1, 10)
        },
        **{(20 + n, "to onceling@mail.example"): "to [EMAIL]" for n in range(20)},
    }
    result_df = sanitise(create_texts_df(spark, [*clean_rows, *masked_by_row])).select(
        "doc_id", "text"
    )
    assert_same_rows(
        result_df, clean_rows + [(row[0], text) for row, text in masked_by_row.items()]
    )


@pytest.mark.parametrize(("min_texts", "threshold"), [(1, 0.8), (2, 0.8), (1, 0.4)])
def test_disclosure_scores_match_brute_force(
    spark, no_broadcasts, min_texts, threshold
):
    rng = random.Random(0)
    texts = []
    for _ in range(300):
        person_ids = [
            int(rng.paretovariate(0.5)) for _ in range(rng.choice([0, 0, 1, 2]))
        ]
        words = [f"w{int(rng.paretovariate(0.6))}x" for _ in range(40)]
        words += [f"name{n}x" for n in person_ids if rng.random() < 0.7] + [
            f"name{rng.randrange(40)}x"
        ]
        texts.append(
            " ".join(
                [
                    *words,
                    *(
                        f"p{n}@{host}.example"
                        for n in person_ids
                        for host in ("home", "work")
                    ),
                ]
            )
        )
    texts += rng.choices(texts, k=60)
    inverted_index = {}
    for doc_id, text in enumerate(texts):
        for word in text.split():
            inverted_index.setdefault(word, set()).add(doc_id)

    expected = {}
    for entity, term in (
        (e, t)
        for e in inverted_index
        if "@" in e
        for t in inverted_index
        if "@" not in t
    ):
        cooccurrences = [
            texts[doc_id] for doc_id in inverted_index[entity] & inverted_index[term]
        ]
        if len(set(cooccurrences)) >= min_texts:
            prior = len(inverted_index[entity]) / (len(texts) + 1)
            disclosure = math.log(
                len(cooccurrences) / len(inverted_index[term]) / prior
            ) / -math.log(prior)
            for text in cooccurrences if disclosure >= threshold else ():
                expected[text, term] = max(disclosure, expected.get((text, term), 0))

    docs_df = create_texts_df(spark, list(enumerate(texts)))
    text_by_hash = dict(collect_rows(docs_df.select(F.xxhash64("text"), "text")))
    actual = collect_rows(
        find_revealing_terms(
            docs_df, DisclosurePolicy(min_texts=min_texts, generalise_at=threshold)
        )
    )
    assert expected and {
        (text_by_hash[text_hash], term): score for text_hash, term, score in actual
    } == pytest.approx(expected)


def test_fully_masks_long_address_list(spark):
    address_list = " ".join(f"Name{n}x p{n}@mail.example" for n in range(20_000))
    result_df = sanitise(
        create_texts_df(
            spark, [(1, address_list), (2, f"{address_list} ."), (3, "other")]
        )
    ).select("doc_id", "text")
    masked_text = " ".join(["[REMOVED] [EMAIL]"] * 20_000)
    assert_same_rows(
        result_df, [(1, masked_text), (2, f"{masked_text} ."), (3, "other")]
    )
