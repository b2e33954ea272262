"""Compare contributor record linkage with a brute-force reference. All names and addresses are synthetic."""

import random
from decimal import Decimal
from itertools import combinations

import pytest

from giftpanel import jobs
from giftpanel.schemas import RECORDS_SCHEMA
from tests import brute_force
from tests.brute_force import cleaned, group_rows, sum_amounts
from tests.odd_rows import make_edge_case_records
from tests.support import assert_same_rows, gift, write_input


@pytest.fixture(scope="module")
def records():
    """Return edge cases plus names similar enough to link transitively; a third of the records share a postal code."""
    rng = random.Random(0)
    names = ["".join(rng.choices("abcé ", k=rng.randint(4, 9))) for _ in range(150)]
    names += ["joint name\n" * 200 + suffix for suffix in ("a", "abc", "xyzxyz")]
    postal_codes = ["A1B2D3"] * 10 + [
        f"{prefix}{n}" for prefix in ("a1b ", "C4E", "") for n in range(7)
    ]
    similar_records = [
        gift(
            record_id,
            contributor_name=rng.choice(names),
            postal_code=rng.choice(postal_codes),
        )
        for record_id in range(500)
    ]
    return [cleaned(record) for record in make_edge_case_records(200) + similar_records]


@pytest.fixture(scope="module")
def data_dir(records, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("names")
    write_input(input_dir, "contribution_records", RECORDS_SCHEMA, records)
    return str(input_dir)


@pytest.fixture(scope="module")
def persons(records):
    contributors = {row["contributor"] for row in records} - {None}
    edges = [
        (a, b)
        for a, b in combinations(contributors, 2)
        if (a[1] == b[1] and brute_force.find_similar_pairs([a[0], b[0]]))
        or (a[0] == b[0] and a[1][:3] == b[1][:3])
    ]
    return brute_force.find_components(contributors, edges)


def test_links_contributors_across_typos_and_address_changes(spark, data_dir, persons):
    expected = [
        (*member, *min(person), len(person)) for person in persons for member in person
    ]
    assert_same_rows(jobs.contributor_linkage(spark, data_dir), expected)


def test_limit_applies_to_combined_total_of_linked_contributors(
    spark, records, data_dir, persons
):
    limit = Decimal("200.00")
    person_by_contributor = {
        member: min(person) for person in persons for member in person
    }
    valid_records = [
        row | {"person": person_by_contributor[row["contributor"]]}
        for row in records
        if row["contributor"]
        and row["year"]
        and row["party"]
        and row["amount"] is not None
    ]
    expected = []
    for (person, year, party), gifts in group_rows(
        valid_records, "person", "year", "party"
    ).items():
        totals = [
            sum_amounts(rows) for rows in group_rows(gifts, "contributor").values()
        ]
        if max(totals) <= limit < sum(totals):
            expected.append(
                (*person, year, party, len(totals), sum(totals), max(totals))
            )
    assert expected
    assert_same_rows(jobs.linked_limit_check(spark, data_dir, limit), expected)


def test_detects_limit_exceeded_only_across_spelling_variants(spark, tmp_path):
    # Synthetic cases: over the limit combined, exactly at it, over it alone, split across years, and offset by a refund.
    contributions = [
        ("Ada Example", "A1B2D3", "2016", "900"),
        ("Ada Exampel", "A1B2D3", "2016", "500"),
        ("ADA EXAMPLE", "a1b 9z9", "2016", "100.01"),
        ("Ada Example", "C4E5F6", "2016", "1000"),
        ("Ada Example", None, "2016", "1000"),
        ("Ada Exampl", "A1B2D3", "2016", "junk"),
        *(("Bo Sample", code, "2016", "750") for code in ("A1B2D3", "A1B2D4")),
        *(
            ("Cy Specimen", code, "2016", amount)
            for code, amount in [("A1B2D3", "1501"), ("A1B2D4", "5")]
        ),
        *(
            ("Di Instance", code, year, "1000")
            for code, year in [("A1B2D3", "2016"), ("A1B2D4", "2017")]
        ),
        *(
            ("Ed Placeholder", f"A1B2D{n}", "2016", amount)
            for n, amount in enumerate(["900", "900", "-400"])
        ),
    ]
    columns = ["contributor_name", "postal_code", "received_date", "monetary_amount"]
    records = [
        gift(record_id, **dict(zip(columns, row)))
        for record_id, row in enumerate(contributions)
    ]
    write_input(tmp_path, "contribution_records", RECORDS_SCHEMA, records)
    expected = [
        (
            "ada exampel",
            "A1B2D3",
            2016,
            "Lake Party",
            3,
            Decimal("1500.01"),
            Decimal("900.00"),
        )
    ]
    assert_same_rows(jobs.linked_limit_check(spark, str(tmp_path)), expected)
