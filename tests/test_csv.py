"""Test CSV extract parsing and ingestion. All files are synthetic, and many are deliberately malformed."""

import io
import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from giftpanel.jobs import csv_ingest, csv_validation
from giftpanel.plans.ingest.extracts import EXTRACT_QUARANTINE_SCHEMA
from giftpanel.register import CONTRIBUTION_HEADERS
from giftpanel.schemas import LONG, TEXT, build_schema
from giftpanel.sinks.tables import Table
from giftpanel.sources import csv_blocks
from giftpanel.sources.csv_blocks import split_into_blocks
from giftpanel.sources.csv_files import (
    parse_block_values,
    parse_blocks,
    split_text_into_blocks,
)
from tests.brute_force import map_fields_by_header, csv_records
from tests.support import (
    HEADER,
    assert_same_rows,
    csv_text,
    make_csv_extract,
    create_df,
    read_input,
    collect_rows,
    write_input,
)

CSV_FILES_SCHEMA = build_schema(file_id=LONG, file_name=TEXT, csv_text=TEXT)
FIELDS = [
    "",
    " ",
    "plain",
    "é𝒜",
    "a,b",
    'say "no"',
    '"',
    "two\nlines",
    "two\r\nlines",
    "\n\n",
    "back\\",
    "\\N",
    "#x",
]


def make_random_csv(rng: random.Random) -> str:
    header = rng.sample(HEADER, rng.choice([5, 6, 6, 6]))
    header += rng.choices(["Extra", "", HEADER[0]], k=rng.randrange(3))
    lengths = rng.choices(
        [0, 1, len(header) - 1, len(header) + 1] + [len(header)] * 8,
        k=rng.randrange(30),
    )
    text = csv_text(
        [header, *(rng.choices(FIELDS, k=n) for n in lengths)],
        rng.choice(["\n", "\r\n"]),
    )
    return rng.choice(["", "\ufeff", "\n"]) + (
        text if rng.random() < 0.5 else text.removesuffix("\n").rstrip("\r")
    )


@pytest.fixture(scope="module")
def files(samples):
    rng = random.Random(0)
    texts = [
        "",
        "\ufeff",
        "\r\n\n",
        csv_text([HEADER]),
        *(make_random_csv(rng) for _ in range(40)),
    ]
    texts += [
        row["csv_text"] for row in read_input(samples / "sf0.001", "extract_files")
    ]
    return dict(enumerate(texts, -2))


@pytest.fixture(scope="module")
def data_dir(files, tmp_path_factory):
    folder = tmp_path_factory.mktemp("extracts")
    write_input(
        folder,
        "extract_files",
        CSV_FILES_SCHEMA,
        [(file_id, "same.csv", text) for file_id, text in files.items()],
    )
    return str(folder)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FIELDS), min_size=2, max_size=4), min_size=1),
    st.integers(1, 40),
)
def test_blocks_contain_complete_records(records, block_bytes):
    blocks = list(
        split_into_blocks(io.BytesIO(csv_text(records).encode()), block_bytes)
    )
    parsed = [csv_records(f"{header}\n{block}") for _, header, block in blocks]
    assert all(header == records[0] for header, _ in parsed)
    assert [
        record for _, block_records in parsed for record in block_records
    ] == records[1:]


def test_large_blocks_split_on_record_boundaries_despite_nearby_quotes():
    rng = random.Random(0)
    fields = [
        '"a,b"',
        '"a\n,b\n"',
        '"say ""no"",\nx"',
        '",\n"',
        '""',
        '""""',
        '5" nail',
        'end"',
        "plain",
        "",
    ]
    text = "".join(
        ",".join(rng.choices(fields, k=3)) + rng.choice(["\n", "\r\n"])
        for _ in range(40_000)
    )
    blocks = list(split_into_blocks(io.BytesIO(text.encode()), 2000))
    assert len(blocks) >= len(text) // 2000
    actual = [
        record
        for _, header, block in blocks
        for record in csv_records(f"{header}\n{block}")[1]
    ]
    assert actual == csv_records(text)[1]


@pytest.mark.parametrize(
    "ending", ["", 'far too late"\n'], ids=["never closed", "closed beyond the limit"]
)
def test_unclosed_quote_does_not_produce_oversized_blocks(monkeypatch, ending):
    monkeypatch.setattr(csv_blocks, "MAX_RECORD_BYTES", 16_000)
    records = 'x,"open\n' + "x,y\n" * 50_000 + ending
    blocks = [
        block
        for _, _, block in split_into_blocks(
            io.BytesIO(f"a,b\n{records}".encode()), 1000
        )
    ]
    assert max(map(len, blocks)) <= 1000 and "".join(blocks) == f"\n{records}"


def test_parses_fully_quoted_records(spark):
    records = list(product([*FIELDS, '","', ",", '",'], repeat=2))
    text = "a,b\n" + "".join(
        ",".join('"' + field.replace('"', '""') + '"' for field in row) + "\n"
        for row in records
    )
    blocks = split_text_into_blocks(
        create_df(spark, CSV_FILES_SCHEMA, [(1, "", text)]), "file_id", "csv_text"
    )
    parsed = parse_blocks(blocks, {"a": "a", "b": "b"})
    assert_same_rows(
        parsed.select("a", "b", "n_fields"),
        [(a or None, b or None, 2) for a, b in records],
    )


def test_fields_are_mapped_by_header_across_blocks(spark, files):
    blocks = split_text_into_blocks(
        create_df(
            spark, CSV_FILES_SCHEMA, [(n, "", text) for n, text in files.items()]
        ),
        "file_id",
        "csv_text",
        64,
    )
    parsed = parse_blocks(blocks, CONTRIBUTION_HEADERS).filter(
        "record IS NOT NULL AND size(missing_headers) = 0"
    )
    expected = [
        (
            file_id,
            *map_fields_by_header(header, record, CONTRIBUTION_HEADERS).values(),
            len(record),
        )
        for file_id, (header, records) in zip(files, map(csv_records, files.values()))
        if set(HEADER) <= set(header)
        for record in records
    ]
    assert_same_rows(
        parsed.select("file_id", *CONTRIBUTION_HEADERS, "n_fields"), expected
    )
    assert_same_rows(
        parse_block_values(blocks, CONTRIBUTION_HEADERS), [row[:-1] for row in expected]
    )


def test_parsers_agree_on_unbalanced_quotes_and_special_characters(spark):
    fields = ["", '5" nail', '"open', "a\rb", "\ufeffx", "NULL", "\x00"]
    headers = {"a": "a", "b": "b"}
    texts = [
        template.format(field)
        for field in fields
        for template in ("a,b\n{},x\ny,z\n", "a,b\nx,{}\ny,z")
    ]
    blocks = split_text_into_blocks(
        create_df(
            spark, CSV_FILES_SCHEMA, [(n, "", text) for n, text in enumerate(texts)]
        ),
        "file_id",
        "csv_text",
    )
    assert_same_rows(
        parse_block_values(blocks, headers),
        collect_rows(parse_blocks(blocks, headers).select("file_id", "a", "b")),
    )


def test_validation_reports_counts_and_status_per_file(spark, files, data_dir):
    expected = []
    for file_id, text in files.items():
        header, records = csv_records(text)
        n_missing = len(set(HEADER) - set(header))
        n_short = sum(len(record) < len(header) for record in records)
        n_long = sum(len(record) > len(header) for record in records)
        status_conditions = {
            "empty": not records,
            "missing_headers": n_missing,
            "ragged": n_short + n_long,
            "ok": True,
        }
        status = next(name for name, applies in status_conditions.items() if applies)
        expected.append(
            (file_id, len(header), n_missing, len(records), n_short, n_long, status)
        )
    assert {row[-1] for row in expected} == {"empty", "missing_headers", "ragged", "ok"}
    assert_same_rows(csv_validation(spark, data_dir), expected)


def test_ingest_accepts_or_quarantines_every_record(spark, files, data_dir, tmp_path):
    accepted, rejected = [], []
    for file_id, text in files.items():
        header, records = csv_records(text)
        if not set(HEADER) <= set(header):
            rejected += [(file_id, "file")] * max(len(records), 1)
            continue
        valid_records = [record for record in records if len(record) == len(header)]
        accepted += [
            (
                file_id,
                *map_fields_by_header(header, record, CONTRIBUTION_HEADERS).values(),
            )
            for record in valid_records
        ]
        rejected += [(file_id, "record")] * (len(records) - len(valid_records))

    assert_same_rows(csv_ingest(spark, data_dir, str(tmp_path)), accepted)
    quarantine = collect_rows(
        Table(
            spark, str(tmp_path / "extract_quarantine"), EXTRACT_QUARANTINE_SCHEMA
        ).read()
    )
    assert_same_rows(
        [(file_id, reason.split()[0]) for file_id, reason, _ in quarantine], rejected
    )


def test_ingest_tolerates_malformed_quoting_and_very_long_fields(spark, tmp_path):
    long_field = 'a "quoted" part, and a line\n' * 100_000
    texts = [
        make_csv_extract("1") + '"never closed,\n' + "x,y\n" * 1000,
        make_csv_extract("2") + 'a"b,"c"d\r\r\n',
        make_csv_extract(long_field),
    ]
    write_input(
        tmp_path,
        "extract_files",
        CSV_FILES_SCHEMA,
        [(file_id, "", text) for file_id, text in enumerate(texts)],
    )
    amounts = csv_ingest(spark, str(tmp_path)).select("monetary_amount")
    assert_same_rows(amounts, [("1",), ("2",), (long_field,)])
