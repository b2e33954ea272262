"""Tests for reading and writing TSV staging files."""

from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import PySparkException

from giftpanel.plans.curated import get_published_table
from giftpanel.plans.refresh.handoff import get_staging_dir, load_staging_files
from giftpanel.schemas import CONTRIBUTIONS_SCHEMA, INT, TEXT, build_schema
from giftpanel.sinks.tsv import write_tsv
from giftpanel.sources.tsv import read_numbered_tsv, read_tsv
from tests.support import assert_same_rows, create_df, collect_rows

LABELS_SCHEMA = build_schema(number=INT, label=TEXT)


def test_round_trip_preserves_special_characters_and_nulls(spark, tmp_path):
    tokens = [
        "",
        "\\",
        "\t",
        "\n",
        "\r",
        "N",
        "t",
        "134",
        '"',
        " ",
        "é",
        "\ufeff",
        "\x00",
    ]
    rows = list(
        enumerate([None, *{"".join(parts) for parts in product(tokens, repeat=3)}])
    )
    write_tsv(
        create_df(spark, LABELS_SCHEMA, rows).repartition(3), str(tmp_path / "out")
    )
    assert_same_rows(read_tsv(spark, str(tmp_path / "out"), LABELS_SCHEMA), rows)


@pytest.mark.parametrize("single_file", [False, True])
def test_rows_are_globally_sorted_across_part_files(
    spark, tmp_path, uneven_slices, single_file
):
    rows = [(None, "first"), *((number, "x") for number in range(500))]
    write_tsv(
        create_df(spark, LABELS_SCHEMA, rows[::-1]).repartition(4),
        str(tmp_path),
        ["number"],
        single_file,
    )
    files = sorted(tmp_path.glob("part-*"))
    assert (len(files) == 1) == single_file
    assert "".join(file.read_text() for file in files) == "\\N\tfirst\n" + "".join(
        f"{n}\tx\n" for n in range(500)
    )
    numbered_rows = [(line_number, *row) for line_number, row in enumerate(rows, 1)]
    assert_same_rows(
        read_numbered_tsv(spark, str(tmp_path), LABELS_SCHEMA), numbered_rows
    )


def test_export_overwrites_previous_export_but_not_unrelated_files(spark, tmp_path):
    write_tsv(
        create_df(spark, LABELS_SCHEMA, [(1, "a"), (2, "b")]).repartition(2),
        str(tmp_path),
    )
    write_tsv(create_df(spark, LABELS_SCHEMA, [(3, "c")]), str(tmp_path))
    (tmp_path / "notes.md").write_text("someone else's file")
    with pytest.raises(FileExistsError):
        write_tsv(create_df(spark, LABELS_SCHEMA, [(4, "d")]), str(tmp_path))
    assert (tmp_path / "notes.md").exists()
    assert collect_rows(read_tsv(spark, f"{tmp_path}/part-*", LABELS_SCHEMA)) == [
        (3, "c")
    ]


@pytest.mark.parametrize(
    "line",
    [
        "2016\ton\tA\tB",
        "2016\ton\tA\tB\t1\t2",
        "x\ton\tA\tB\t1",
        "2016\ton\tA\tB\t1.005",
    ],
)
def test_malformed_line_fails_load_and_leaves_table_unchanged(spark, tmp_path, line):
    existing_rows = [(2015, "on", None, "", Decimal("1.00"))]
    table = get_published_table(spark, str(tmp_path), "contributions")
    table.replace(create_df(spark, CONTRIBUTIONS_SCHEMA, existing_rows))
    staging_dir = tmp_path / get_staging_dir(".", "contributions")
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-0.txt").write_text(f"2016\ton\tA\tB\t1.50\n{line}\n")
    with pytest.raises(PySparkException, match="line does not fit"):
        load_staging_files(spark, str(tmp_path), "contributions")
    assert collect_rows(table.read()) == existing_rows
