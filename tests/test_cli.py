"""Test the command-line interface."""

import inspect
from datetime import date
from decimal import Decimal

import pytest

from giftpanel import cli, jobs
from giftpanel.schemas import RECORDS_SCHEMA
from giftpanel.sinks.warehouse import Warehouse
from tests.support import assert_same_rows, gift, write_input


@pytest.fixture(autouse=True)
def with_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.mark.parametrize("name", jobs.__all__)
def test_every_job_has_subcommand_with_help_text(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["run", name, "--help"])
    assert (
        " ".join(inspect.getdoc(getattr(jobs, name)).split()[:3])
        in capsys.readouterr().out
    )


def test_run_passes_options_to_job_and_writes_output(spark, tmp_path):
    write_input(tmp_path, "contribution_records", RECORDS_SCHEMA, [gift(1)])
    options = [
        "--data-dir",
        str(tmp_path),
        "--limit",
        "99.99",
        "--output",
        str(tmp_path / "out"),
    ]
    assert cli.main(["run", "contributor_limit_check", *options]) == 0
    expected = [
        (
            "ada example",
            "A1B2D3",
            2016,
            "Lake Party",
            Decimal("100.00"),
            date(2016, 5, 1),
        )
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected)


def test_missing_input_is_reported_without_traceback(tmp_path, caplog):
    assert cli.main(["run", "party_trend", "--data-dir", str(tmp_path)]) == 1
    assert "contribution_records.parquet" in caplog.text
