"""Tests for column expressions on hand-picked and randomly generated strings."""

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from giftpanel.functions.money import per_thousand_rounded, round_to_integer
from giftpanel.functions.parsing import (
    read_amount,
    read_date,
    read_integer,
    read_number,
)
from giftpanel.functions.periods import (
    period_month,
    period_year,
    to_quarter_index,
    format_quarter,
    week_start,
)
from giftpanel.functions.text import fold_label, normalise_code
from giftpanel.schemas import LONG, TEXT, TOTAL, build_schema
from tests import brute_force
from tests.support import create_df, collect_rows


def apply_to_texts(spark, function, texts):
    df = create_df(spark, build_schema(text=TEXT), [(text,) for text in texts])
    return dict(collect_rows(df.select("text", function(F.col("text")))))


def assert_function_outputs(spark, function, expected):
    assert apply_to_texts(spark, function, expected) == expected


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_date_parsing(spark, either_ansi_mode):
    valid_cases = {
        "2016": date(2016, 1, 1),
        "2016-5": date(2016, 5, 1),
        "\t2016-5-7 ": date(2016, 5, 7),
        "2016-02-29T10:00": date(2016, 2, 29),
        "2016-05-01 any\nthing": date(2016, 5, 1),
        "0216-05-01": date(216, 5, 1),
    }
    invalid_inputs = [
        None,
        "",
        "05/01/2016",
        "20160501",
        "2016-02-30",
        "+2016-01-01",
        "20160-1-1",
        "2016-05T1",
        "٢٠١٦",
    ]
    assert_function_outputs(
        spark, read_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_amount_parsing(spark, either_ansi_mode):
    valid_cases = {
        " 5. ": "5",
        ".5": "0.5",
        "2.005": "2.01",
        "-2.005": "-2.01",
        "1E3": "1000",
        "1e-999999999": "0",
    }
    valid_cases["9999999999999999.99"] = "9999999999999999.99"
    invalid_inputs = [
        None,
        "",
        ".",
        "1,234.5",
        "$5",
        "NaN",
        "Infinity",
        "5d",
        "1e",
        "1e16",
        "1e999999999",
        "٥",
    ]
    assert_function_outputs(
        spark,
        read_amount,
        {text: Decimal(value) for text, value in valid_cases.items()}
        | dict.fromkeys(invalid_inputs),
    )


def test_integer_and_number_parsing(spark, either_ansi_mode):
    assert_function_outputs(
        spark,
        read_integer,
        {" +7 ": 7, "-0": 0, "1.0": None, "1,234": None, str(2**63): None, "..": None},
    )
    assert_function_outputs(
        spark,
        read_number,
        {"20160501": 20160501.0, " -.5e1": -5.0, "NaN": None, "5f": None, "0x10": None},
    )


@pytest.mark.parametrize(
    ("function", "definition", "pieces"),
    [
        (
            read_date,
            brute_force.to_date,
            ["2016", "2019-", "-", "0", "1", "2-", "31", "29", " ", "T", "\n", "+"],
        ),
        (
            read_amount,
            brute_force.to_amount,
            ["0", "5", "005", "99", ".", "-", "+", "e", " ", "\t", ",", "\x00"],
        ),
        (
            read_integer,
            brute_force.to_integer,
            ["0", "7", "922337203685477580", "8", "-", "+", " ", ".", "\x1f"],
        ),
        (
            normalise_code,
            brute_force.to_code,
            ["O", "n", ".", " ", "\t", "é", "_", "9", "İ", "\u212a", "\u00a0"],
        ),
    ],
    ids=["date", "amount", "integer", "code"],
)
def test_parsing_matches_reference_on_random_strings(
    spark, function, definition, pieces
):
    rng = random.Random(0)
    texts = {"".join(rng.choices(pieces, k=rng.randint(1, 5))) for _ in range(6000)}
    assert_function_outputs(spark, function, {text: definition(text) for text in texts})


def test_normalise_code_removes_punctuation_and_accented_letters(spark):
    codes = {
        " O.N. ": "on",
        "P.E.I.": "pei",
        "Québec": "qubec",
        "\tON": "\ton",
        "?": "",
        None: None,
    }
    assert_function_outputs(spark, normalise_code, codes)
    assert_function_outputs(
        spark, normalise_code, {code: code for code in codes.values()}
    )


def test_fold_label_normalises_to_lowercase_alphanumerics(spark):
    assert_function_outputs(
        spark,
        fold_label,
        {
            "Rivière—Est 2": "riviereest2",
            "RIVIE\u0300RE": "riviere",
            "—": "",
            None: None,
        },
    )


def test_period_functions(spark):
    assert_function_outputs(
        spark,
        period_year,
        {"2016-10": 2016, "20161": 2016, "201": None, " 2016": None, None: None},
    )
    assert_function_outputs(
        spark,
        period_month,
        {
            "2016-10": "10",
            "2016-7": "7",
            "2016": "",
            "1990-04-01 00": "04-01 0",
            None: None,
        },
    )
    assert_function_outputs(
        spark,
        lambda text: format_quarter(to_quarter_index(text) + 1),
        {"2016-01": "2016-04", "0999-10": "1000-01"},
    )
    week_starts = {"2019-11-16": date(2019, 11, 10), "2019-11-17": date(2019, 11, 17)}
    assert_function_outputs(
        spark, lambda text: week_start(read_date(text)), week_starts
    )


def test_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = [
        ("2.50", 10_000, 3, 0.3),
        ("-2.50", 10_000, -3, -0.3),
        ("2.49", -10_000, 2, -0.2),
        ("49999999999.99", 1_000_000_000_000_000, 50_000_000_000, 0.0),
        ("5.00", 0, 5, None),
    ]
    df = create_df(
        spark,
        build_schema(amount=TOTAL, people=LONG),
        [(Decimal(case[0]), case[1]) for case in cases],
    )
    amount = F.col("amount")
    population = F.col("people")
    assert collect_rows(
        df.select(round_to_integer(amount), per_thousand_rounded(amount, population))
    ) == [c[2:] for c in cases]
