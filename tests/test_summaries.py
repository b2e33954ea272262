"""Tests that compare sketches and samples with exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from giftpanel import jobs
from giftpanel.plans.summaries.sampling import draw_stratified_sample
from giftpanel.plans.summaries.sketches import QUANTILES
from giftpanel.register import PROVINCE_CODES
from giftpanel.schemas import RECORDS_SCHEMA, TEXT
from tests.brute_force import cleaned, group_rows
from tests.odd_rows import make_edge_case_records
from tests.support import assert_same_rows, create_df, gift, collect_rows, write_input


@pytest.fixture(scope="module")
def records():
    """Return edge-case records plus a group of synthetic contributions too large for the sketches to be exact."""
    rng = random.Random(0)
    bulk_records = [
        gift(
            record_id,
            contributor_name=f"Giver {rng.randrange(30_000)}",
            received_date=rng.choice(["2015", "2016", "2016"]),
            monetary_amount=f"{rng.lognormvariate(4, 1):.2f}",
        )
        for record_id in range(45_000)
    ]
    return [cleaned(record) for record in make_edge_case_records(2000) + bulk_records]


@pytest.fixture(scope="module")
def data_dir(records, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("many")
    write_input(input_dir, "contribution_records", RECORDS_SCHEMA, records)
    return str(input_dir)


def test_approx_contributor_counts_are_within_five_percent(spark, records, data_dir):
    valid_rows = [
        row
        for row in records
        if row["contributor"] and row["year"] is not None and row["party"]
    ]
    groups = group_rows(
        valid_rows + [row | {"year": None} for row in valid_rows], "party", "year"
    )
    exact_counts = {
        key: len({row["contributor"] for row in rows}) for key, rows in groups.items()
    }
    approx_counts = {
        (party, year): n
        for party, year, n in collect_rows(
            jobs.approx_contributor_counts(spark, data_dir)
        )
    }
    assert approx_counts.keys() == exact_counts.keys()
    assert all(
        abs(approx_counts[key] - n) <= max(n * 0.05, 2)
        for key, n in exact_counts.items()
    )


def test_approx_quantiles_are_observed_amounts_within_rank_error(
    spark, records, data_dir
):
    valid_rows = [
        r
        for r in records
        if r["year"] and (r["amount"] or 0) > 0 and r["code"] in PROVINCE_CODES.values()
    ]
    groups = {
        key: sorted(row["amount"] for row in rows)
        for key, rows in group_rows(valid_rows, "year", "code").items()
    }
    actual = collect_rows(jobs.approx_amount_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, len(amounts)) for key, amounts in groups.items()],
    )
    for year, code, n, *estimates in actual:
        for q, estimate in zip(QUANTILES.values(), estimates):
            min_rank = bisect_left(groups[year, code], estimate) + 1
            max_rank = bisect_right(groups[year, code], estimate)
            assert min_rank <= max_rank and min_rank - (
                n / 500 + 1
            ) <= q * n <= max_rank + (n / 500 + 1)


def test_frequent_values_are_within_error_bounds_for_all_string_columns(
    spark, records, data_dir
):
    columns = [field.name for field in RECORDS_SCHEMA if field.dataType == TEXT]
    n = len(records)
    exact_counts = Counter(
        (name, row[name])
        for row in records
        for name in columns
        if row.get(name) is not None
    )
    approx_counts = {
        (name, value): count
        for name, value, count in collect_rows(jobs.frequent_values(spark, data_dir))
    }
    assert {
        key for key, count in exact_counts.items() if count >= n / 100
    } <= approx_counts.keys()
    assert all(
        exact_counts[key] >= n / 200 and abs(exact_counts[key] - count) <= n / 200
        for key, count in approx_counts.items()
    )


def test_stratified_sample_is_uniform_and_deterministic_per_seed(
    spark, records, data_dir
):
    strata = {
        key: sorted({r["record_id"] for r in rows})
        for key, rows in group_rows(records, "year", "party").items()
    }
    sample = collect_rows(jobs.audit_sample(spark, data_dir))
    assert Counter(row[:2] for row in set(sample)) == {
        key: min(len(ids), 25) for key, ids in strata.items()
    }
    assert all(
        row[3:] == (len(strata[row[:2]]), row[3] / min(row[3], 25)) for row in sample
    )
    relative_ranks = [(strata[row[:2]].index(row[2]) + 0.5) / row[3] for row in sample]
    assert abs(sum(relative_ranks) / len(sample) - 0.5) <= 1.5 / math.sqrt(len(sample))

    reordered_df = create_df(spark, RECORDS_SCHEMA, records[::-1] + records[:500])
    assert_same_rows(draw_stratified_sample(reordered_df, 25, seed=0), sample)
    assert set(collect_rows(draw_stratified_sample(reordered_df, 25, seed=1))) != set(
        sample
    )
