"""Generate synthetic edge-case rows with nulls, malformed values, duplicates and boundary values."""

import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

from giftpanel.schemas import AMENDMENTS_SCHEMA, RECORDS_SCHEMA, TOWN_ESTIMATES_SCHEMA
from tests.support import (
    ESTIMATES_SCHEMA,
    make_amendment,
    gift,
    read_input,
    write_input,
)

_DATES = [
    None,
    "",
    "n/a",
    "2016",
    " 2018-3 ",
    "2016-2-29",
    "2018-02-30",
    "2017-12-31T23:59",
    "20160501",
    "2031-01-01",
]
_DATES += [
    f"{year}-{month:02d}-15"
    for year in (2015, 2016, 2017, 2018, 2019)
    for month in (1, 6, 12)
]
_VALUES = {
    "recipient_id": [None, 1, 1, 2, 3, -4],
    "political_entity": [None, "", "candidate"],
    "recipient_party": [
        None,
        "",
        "  ",
        "Lake Party",
        " Lake Party ",
        "LAKE PARTY",
        "\tHill",
        'Say "no"\\n',
        "\\N",
    ],
    "electoral_district": [
        None,
        "",
        "Rivière—Est",
        "Riviere-Est",
        "RIVIÈRE EST",
        "a\tb\nc\r",
        "—",
        "𝒜",
        "\uffee",
    ],
    "fiscal_date": _DATES,
    "received_date": _DATES,
    "contributor_name": [
        None,
        " ",
        "Ada Example",
        " ADA EXAMPLE",
        "Adá Example",
        "Bo Sample",
        "Name withheld",
    ],
    "contributor_city": [None, "", "Nowhere"],
    "contributor_province": [
        None,
        "",
        "ON",
        " o.n. ",
        "Québec",
        "P.E.I.",
        "\tON",
        "N T",
        "nt",
        "Nor",
        "Nunavt",
        "?",
    ],
    "postal_code": [None, " ", "A1B2D3", "a1b 2d3", "A1B9Z9", "Z"],
    "monetary_amount": [
        None,
        "",
        "0",
        "-20",
        "20",
        "200.00",
        "2.005",
        " 5. ",
        ".5",
        "1e3",
        "1,234.5",
        "$5",
        "NaN",
    ],
}
_PERIODS = [
    None,
    "",
    "n/a",
    "2016",
    "2016-7",
    "2016-10",
    "2016-10-01",
    "2016-01",
    "2018-10",
    "2019-04",
    "2031-01",
]
_ESTIMATE_VALUES = [
    None,
    "",
    "0",
    "..",
    "1,234",
    "-5",
    " 700 ",
    "+800",
    "900",
    "1.5",
    "99999999999999999999",
]


def make_edge_case_records(n: int, seed: int = 0) -> list[dict]:
    """Return random combinations of edge-case values. A third share one record ID, and some are duplicates."""
    rng = random.Random(seed)
    rows = [
        gift(
            rng.choice([-1, -rng.randrange(n), -rng.randrange(n)]),
            filed_at=_random_boundary_timestamp(rng),
            **_fields(rng),
        )
        for _ in range(n)
    ]
    return (
        rows
        + rows[: n // 10]
        + [
            row | {"filed_at": _random_boundary_timestamp(rng)}
            for row in rows[: n // 10]
        ]
    )


def make_edge_case_amendments(n: int, n_records: int, seed: int = 0) -> list[dict]:
    """Return amendments with tied timestamps, duplicates, one hot record ID and IDs that match no filed record."""
    rng = random.Random(seed)
    rows = [
        make_amendment(
            -number,
            rng.choice([-2, -rng.randrange(n_records * 2), -rng.randrange(n_records)]),
            rng.choice(["add", "correct", "correct", "withdraw", "other"]),
            _random_boundary_timestamp(rng),
            **_fields(rng),
        )
        for number in range(1, n + 1)
    ]
    return rows + rows[: n // 5]


def copy_inputs_with_edge_cases(source: Path, target: Path) -> None:
    """Copy a data folder's inputs, appending edge-case rows to the records, amendments and estimates."""
    rng = random.Random(0)
    towns = read_input(source, "town_codes")

    def make_estimates(places: list[str]) -> list[dict]:
        names = [None, "", "Canada", "Atlantis", *places, f" {places[0]}"]
        return [
            {
                "ref_date": rng.choice(_PERIODS),
                "geo": rng.choice(names),
                "estimate": rng.choice(_ESTIMATE_VALUES),
            }
            for _ in range(300)
        ]

    recurring_gifts = [
        gift(-9000 - month, received_date=f"2016-{month}-1")
        for month in (*range(1, 8), 9, 10)
    ]
    outlier_gifts = [
        gift(-9100 - n, monetary_amount=amount)
        for n, amount in enumerate(["9999999999999.99", "1e17", "-3000"])
    ]
    town_rows = [
        row | {"released_at": _random_boundary_timestamp(rng)}
        for row in make_estimates([town["town_name"] for town in towns[:2]])
    ]
    edge_cases = {
        "contribution_records": (
            RECORDS_SCHEMA,
            make_edge_case_records(1500) + recurring_gifts + outlier_gifts,
        ),
        "contribution_amendments": (
            AMENDMENTS_SCHEMA,
            make_edge_case_amendments(400, 1500),
        ),
        "population_estimates": (
            ESTIMATES_SCHEMA,
            make_estimates(
                ["Ontario", "Northwest Territories including Nunavut", "on"]
            ),
        ),
        "town_estimates": (TOWN_ESTIMATES_SCHEMA, town_rows),
    }
    for name, (schema, rows) in edge_cases.items():
        write_input(target, name, schema, read_input(source, name) + rows)
    for name in (
        "contribution_archives",
        "population_archives",
        "extract_files",
        "province_codes",
        "town_codes",
    ):
        shutil.copyfile(source / f"{name}.parquet", target / f"{name}.parquet")


def _fields(rng: random.Random) -> dict:
    return {name: rng.choice(values) for name, values in _VALUES.items()}


def _random_boundary_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp at or just before one of the cutoff dates the jobs use to split their input."""
    cutoff = rng.choice(
        [
            datetime(2016, 1, 3),
            datetime(2019, 1, 1),
            datetime(2019, 10, 1),
            datetime(2019, 11, 1),
        ]
    )
    return cutoff - timedelta(microseconds=rng.randrange(2))
