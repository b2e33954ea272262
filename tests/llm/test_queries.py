"""End-to-end tests for the corpus queries and pipeline. All personal data is synthetic."""

import zlib

import duckdb
import pytest

import corpus_pipeline
from giftpanel.llm import __main__ as command_line
from giftpanel.llm import crosscheck, queries
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    PAGES_SCHEMA,
    make_edge_case_texts,
    generate_text,
    add_colliding_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows, write_input

LEADING_COLUMNS = {
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.benchmark_contamination: (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    ),
    queries.repeated_passages: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    queries.balanced_shards: (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    ),
    queries.near_duplicate_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.personal_data: (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    ),
    queries.main_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.quality_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
} | dict.fromkeys(
    (queries.packing_plan, corpus_pipeline.run),
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint",
)


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_empty_inputs_return_empty_result_with_expected_schema(spark, tmp_path, query):
    for name, schema in (
        ("documents", DOCUMENTS_SCHEMA),
        ("pages", PAGES_SCHEMA),
        ("benchmark", BENCHMARK_SCHEMA),
    ):
        write_input(tmp_path, name, schema, [])
    result_df = query(spark, str(tmp_path))
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(LEADING_COLUMNS[query])
    assert collect_rows(result_df) == []


@pytest.mark.parametrize("query", queries.QUERIES)
def test_all_null_rows_are_preserved(spark, tmp_path, query):
    for name, schema in (
        ("documents", DOCUMENTS_SCHEMA),
        ("pages", PAGES_SCHEMA),
        ("benchmark", BENCHMARK_SCHEMA),
    ):
        write_input(tmp_path, name, schema, [{}, {}])
    assert [row[0] for row in collect_rows(query(spark, str(tmp_path)))] == [None, None]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, crosscheck.BENCHMARK_CONTAMINATION_SQL),
        (queries.repeated_passages, crosscheck.REPEATED_PASSAGES_SQL),
    ],
    ids=["contamination", "repeats"],
)
def test_query_matches_reference_sql(spark, samples, no_broadcasts, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{samples}/sf0.001/{name}.parquet'"
            )
        expected = connection.execute(statement).fetchall()
    assert any(row[2] for row in expected)
    assert_same_rows(query(spark, str(samples / "sf0.001")), expected)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    question = generate_text(30, 1)
    long_text = generate_text(2000, 2)
    rows = [
        (1, long_text),
        (2, f"{long_text} more"),
        (3, "spam " * 50),
        (4, f"{generate_text(100, 3)} {question}"),
        (5, f"{generate_text(1000, 4)} {question}"),
        (6, f"{generate_text(50, 5)} ada@mail.example"),
    ]
    write_input(tmp_path, "benchmark", BENCHMARK_SCHEMA, [(1, question)])
    docs_df = add_colliding_columns(
        create_df(
            spark,
            DOCUMENTS_SCHEMA,
            [(*row, None, None, None) for row in rows + make_edge_case_texts()],
        )
    )
    columns, ids_by_stage = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage_input_df = docs_df
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append(
            sorted(doc_id or 0 for (doc_id,) in collect_rows(docs_df.select("doc_id")))
        )
    assert ids_by_stage[0] == [0, 1, 2, 4, 5, 6, 9006, 9007, 9007, 9007]
    assert ids_by_stage[1] == [0, 1, 4, 5, 6, 9006, 9007, 9007]
    assert ids_by_stage[2] == ids_by_stage[3] == [0, 1, 5, 6, 9006, 9007, 9007] and set(
        ids_by_stage[4]
    ) == set(ids_by_stage[3])
    masked_text = f"{generate_text(50, 5)} [EMAIL]"
    assert collect_rows(
        stage_input_df.filter("doc_id = 6").select("text", "n_chars")
    ) == [(masked_text, len(masked_text))]
    chunks = collect_rows(docs_df.select("length", "ids_crc32", "ids"))
    assert all(
        (4 * length, checksum) == (len(token_bytes), zlib.crc32(token_bytes))
        for length, checksum, token_bytes in chunks
    )


def test_cli_writes_query_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    write_input(tmp_path, "pages", PAGES_SCHEMA, [(1, "u", "<p>Some 𝒜")])
    command_line.main(
        ["main_texts", "--data-dir", str(tmp_path), "--output", str(tmp_path / "out")]
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (1, "u", "Some 𝒜", 6)
    ]
