"""Test language identification on held-out texts in the sample's languages and in synthetic ones."""

import zlib

import numpy as np

from giftpanel.llm.language import fit_languages, identify_languages
from giftpanel.llm.queries import document_languages
from giftpanel.schemas import TEXT, build_schema
from tests.llm.corpus import (
    make_edge_case_texts,
    generate_text,
    create_texts_df,
    add_colliding_columns,
)
from tests.support import create_df, read_input, collect_rows

LABELLED_SCHEMA = build_schema(lang=TEXT, text=TEXT)
LATIN, CYRILLIC, OTHER, UNSEEN = map(
    str.split, ("do bre ni ko ja", "до бре ни ко ја", "thu wi gha sel", "αν το μη")
)


def test_identifies_language_of_held_out_documents(spark, samples):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_input(samples / "sf0.01", "documents")
    }
    predictions = collect_rows(document_languages(spark, str(samples / "sf0.01")))
    assert sorted(row[:2] for row in predictions) == [
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in sorted(labels)
    ]
    assert (
        np.mean(
            [
                labels[doc_id] == lang_pred
                for doc_id, held_out, lang_pred, *_ in predictions
                if held_out
            ]
        )
        >= 0.98
    )
    assert (
        all(0 <= row[3] <= 1 for row in predictions)
        and np.mean([row[4] for row in predictions]) < 0.1
    )


def test_fits_centroid_per_script_and_rejects_unseen_language(spark):
    scripts = [("two", LATIN), ("two", CYRILLIC), ("one", OTHER)]
    training_rows = [
        (lang, generate_text(40 + n, n, syllables))
        for lang, syllables in scripts
        for n in range(40)
    ]
    training_rows += [training_rows[0]] * 60 + [
        (None, generate_text(60, 0, UNSEEN)),
        ("none", None),
        ("none", "12 34"),
    ]
    model = fit_languages(
        add_colliding_columns(create_df(spark, LABELLED_SCHEMA, training_rows)),
        n_centroids=2,
        texts_per_language=30,
    )
    assert model.languages == ["one", "one", "two", "two"]

    rows = [
        (n, generate_text(60, 99, syllables).upper())
        for n, syllables in enumerate([LATIN, CYRILLIC, OTHER, UNSEEN])
    ]
    rows += [(4, "12 + 34 = ?"), *make_edge_case_texts()]
    predictions = collect_rows(identify_languages(create_texts_df(spark, rows), model))
    by_id = {doc_id: rest for doc_id, *rest in predictions}
    assert len(predictions) == len(rows)
    assert [by_id[n][3] for n in range(4)] == ["two", "two", "one", "und"]
    assert min(by_id[n][1] for n in range(3)) > 0.85 and by_id[3][0] in model.languages
    assert (
        by_id[4]
        == by_id[9000]
        == by_id[9001]
        == by_id[9002]
        == ["und", 0.0, True, "und"]
    )


def test_language_is_undetermined_without_training_labels(spark):
    model = fit_languages(create_df(spark, LABELLED_SCHEMA, [(None, "some words")]))
    assert collect_rows(
        identify_languages(create_texts_df(spark, [(1, "some words")]), model)
    ) == [(1, "und", 0.0, True, "und")]
