"""Test ZIP download handling. All archives are synthetic, and many are deliberately corrupt or malicious."""

import hashlib
import io
import os
import random
import zipfile
from collections import Counter
from decimal import Decimal

import pytest

from giftpanel.jobs import download_changes
from giftpanel.register import CONTRIBUTION_HEADERS
from giftpanel.schemas import ARCHIVES_SCHEMA
from giftpanel.sinks.files import sanitise_member_paths
from giftpanel.sinks.tables import Table
from giftpanel.sources.archives import (
    detect_corruption,
    read_zip_folder,
    select_archives,
)
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_download_row,
    make_csv_extract,
    iter_plan_nodes,
    read_input,
    collect_rows,
    write_input,
    make_zip,
)


def make_zip_with_bad_checksum() -> bytes:
    return make_zip(
        {"a.csv": make_csv_extract("1"), "b.csv": make_csv_extract("777")},
        zipfile.ZIP_STORED,
    ).replace(b"777", b"778")


def make_zip_with_duplicate_name() -> bytes:
    buffer = io.BytesIO(make_zip({"a.csv": make_csv_extract("1")}))
    with zipfile.ZipFile(buffer, "a") as archive, pytest.warns(UserWarning):
        archive.writestr("a.csv", make_csv_extract("2"))
    return buffer.getvalue()


@pytest.fixture(scope="module")
def data_dir(samples, tmp_path_factory):
    unsafe_members = {
        "../up.csv": make_csv_extract("3"),
        "/root.txt": "x",
        "dir": "x",
        "dir/in.txt": "y",
        "é ?%20#.txt": "",
        "e/": "",
    }
    mixed_members = {
        "x/a.csv": make_csv_extract("4", "4"),
        "b.CSV": make_csv_extract("5"),
        "c.csv": "Monetary amount\n6\n",
        "d.csv": "",
    }
    edge_case_rows = [
        make_download_row(
            -9,
            "changed.zip",
            make_zip({"a.csv": make_csv_extract("7", "8", "8", "junk")}),
        ),
        make_download_row(
            -8,
            "changed.zip",
            make_zip({"b.csv": make_csv_extract("8", "9.5", "7")}, zipfile.ZIP_BZIP2),
        ),
        make_download_row(-7, "changed.zip", make_zip_with_bad_checksum()),
        make_download_row(
            -6, "emptied.zip", make_zip({"a.csv": make_csv_extract("10")})
        ),
        make_download_row(-5, "emptied.zip", make_zip({})),
        make_download_row(-4, "repeated.zip", make_zip_with_duplicate_name()),
        make_download_row(-3, "hostile.zip", make_zip(unsafe_members)),
        make_download_row(
            -2,
            "mixed.zip",
            make_zip(
                mixed_members | {"latin.csv": make_csv_extract("é").encode("latin-1")}
            ),
        ),
        make_download_row(-1, "never.zip", b"<html>Not found</html>"),
    ]
    folder = tmp_path_factory.mktemp("archives")
    sample_rows = read_input(samples / "sf0.01", "contribution_archives")
    write_input(
        folder, "contribution_archives", ARCHIVES_SCHEMA, edge_case_rows + sample_rows
    )
    return folder


@pytest.fixture(scope="module")
def archives(data_dir):
    return read_input(data_dir, "contribution_archives")


def test_corruption_is_reported_without_raising():
    valid_zip = make_zip({"a.csv": make_csv_extract(*map(str, range(50)))})
    assert detect_corruption(valid_zip) is None
    assert all(
        detect_corruption(corrupt_zip)
        for corrupt_zip in (
            b"",
            valid_zip[:-1],
            valid_zip[:100],
            make_zip_with_bad_checksum(),
        )
    )
    rng = random.Random(0)
    for _ in range(2000):
        mutated = bytearray(valid_zip)
        mutated[rng.randrange(len(mutated))] = rng.randrange(256)
        assert (detect_corruption(bytes(mutated)) is None) == (
            brute_force.read_archive_members(bytes(mutated)) is not None
        )


def test_sanitised_member_paths_prevent_traversal_and_collisions():
    names = [
        "a/b.csv",
        "a",
        "../x",
        "/x",
        "a/../../x",
        "a//b.csv",
        "./a",
        "..\\x",
        "x" * 300,
        "_renamed/y",
        "",
    ]
    paths = sanitise_member_paths(names)
    assert paths["a/b.csv"] == "a/b.csv"
    assert len(set(paths.values())) == len(names)
    assert all(
        os.path.normpath(f"/inside/{path}") == f"/inside/{path}"
        for path in paths.values()
    )


def test_batched_archive_selection_does_not_shuffle_zip_bytes(
    spark, data_dir, archives, no_broadcasts
):
    archives_df = spark.read.parquet(str(data_dir / "contribution_archives.parquet"))
    selected = select_archives(
        archives_df, archives_df.filter("archive_id % 2 = 0"), max_ids=10
    )
    assert_same_rows(
        selected.select("archive_id"),
        [(n,) for row in archives if (n := row["archive_id"]) % 2 == 0],
    )
    exchange_outputs = [
        node.output().toString()
        for node in iter_plan_nodes(selected)
        if node.nodeName().endswith("Exchange")
    ]
    assert len(exchange_outputs) > 1 and not any(
        "zip_bytes" in columns for columns in exchange_outputs
    )


def test_zip_is_opened_by_path_and_missing_file_raises(spark, tmp_path):
    (tmp_path / "a b.zip").write_bytes(make_zip({"a.csv": make_csv_extract("1")}))
    ((*_, path),) = collect_rows(read_zip_folder(spark, str(tmp_path)))
    assert path.endswith("/a b.zip") and detect_corruption(path) is None
    with pytest.raises(FileNotFoundError):
        detect_corruption(f"{path}.gone")


def test_download_changes_compares_last_two_valid_downloads(spark, data_dir, archives):
    def count_records(archive: dict) -> Counter:
        return Counter(
            tuple(map(record.get, CONTRIBUTION_HEADERS))
            for record in brute_force.read_archive_records(archive)
        )

    def sum_amounts(records: Counter) -> Decimal:
        return sum(
            (brute_force.to_amount(record[-1]) or 0 for record in records.elements()),
            Decimal("0.00"),
        )

    expected = []
    for name, downloads in brute_force.get_valid_downloads(archives).items():
        if len(downloads) > 1:
            ids, (old, new) = [row["archive_id"] for row in downloads[-2:]], map(
                count_records, downloads[-2:]
            )
            expected.append(
                (
                    name,
                    *ids,
                    (new - old).total(),
                    (old - new).total(),
                    sum_amounts(new) - sum_amounts(old),
                )
            )
    assert ("changed.zip", -9, -8, 1, 2, Decimal("1.50")) in expected
    assert_same_rows(download_changes(spark, str(data_dir)), expected)
