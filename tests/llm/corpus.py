"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.schemas import LONG, TEXT, build_schema
from tests.support import create_df

TEXTS_SCHEMA = build_schema(doc_id=LONG, text=TEXT)
DOCUMENTS_SCHEMA = build_schema(
    doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG
)
PAGES_SCHEMA = build_schema(page_id=LONG, url=TEXT, html=TEXT)
BENCHMARK_SCHEMA = build_schema(item_id=LONG, text=TEXT)

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row text_hash count size group order range shard slot host path rule verdict address kept failed n_words "
    "fingerprint leader place spans start length anchor masked term rank a.b"
).split()

_SYLLABLES = "ba ke lin mor tu ve sha ro qué ßen".split()


def generate_text(
    n_words: int, seed: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_texts(first_id: int = 9000) -> list[tuple]:
    """Return rows covering null and duplicate IDs, duplicate rows, and null, blank, unusual and very long texts."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "İ 𝒜\u00a0b\x00c \x85 \x1c É",
        "x" * 200_000,
        generate_text(30_000, 9000),
    ]
    duplicate_id = first_id + len(texts)
    return [
        *enumerate(texts, first_id),
        (None, None),
        (None, generate_text(40, 9001)),
        *[(duplicate_id, generate_text(40, 9002))] * 2,
        (duplicate_id, generate_text(40, 9003)),
    ]


def add_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in COLLIDING_COLUMNS))


def create_texts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return add_colliding_columns(create_df(spark, TEXTS_SCHEMA, rows))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
