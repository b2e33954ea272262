"""Evaluate models against simple baselines on held-out data and check for data leakage."""

import logging
import math
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from giftpanel import jobs
from giftpanel.plans.models.forecast import forecast_districts
from giftpanel.plans.models.projection import project_year_end_totals
from giftpanel.plans.models.returning import predict_retention
from giftpanel.plans.models.segments import segment_districts
from giftpanel.register import PROVINCE_CODES
from giftpanel.schemas import RECORDS_SCHEMA
from tests.brute_force import cleaned, group_rows, sum_amounts, to_date
from tests.odd_rows import make_edge_case_records
from tests.support import (
    assert_same_rows,
    create_df,
    gift,
    read_input,
    collect_rows,
    write_input,
)

CODES = set(PROVINCE_CODES.values())


@pytest.fixture(scope="module")
def records(samples):
    return [
        cleaned(row)
        for row in read_input(samples / "sf0.01", "contribution_records")
        + make_edge_case_records(600)
    ]


@pytest.fixture(scope="module")
def gifts(records):
    return [row for row in records if (row["amount"] or 0) > 0]


@pytest.fixture(scope="module")
def data_dir(records, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("models")
    write_input(input_dir, "contribution_records", RECORDS_SCHEMA, records)
    return str(input_dir)


@pytest.fixture(autouse=True)
def with_info_log(caplog):
    caplog.set_level(logging.INFO, "giftpanel")


def test_panel_effects_match_closed_form_ridge_solution(spark, records, data_dir):
    valid_records = [
        r
        for r in records
        if 2004 <= (r["year"] or 0) <= 2019 and r["code"] in CODES and r["district"]
    ]
    totals = {
        key: sum_amounts(rows)
        for key, rows in group_rows(
            valid_records, "year", "code", "district", "party"
        ).items()
        if key[3]
    }
    factors = ("year", "province", "district", "party")
    log_totals = {
        tuple(zip(factors, map(str, key))): math.log(s)
        for key, s in totals.items()
        if s is not None and s > 0
    }
    index_by_level = {
        level: index
        for index, level in enumerate({level for cell in log_totals for level in cell})
    }
    design = np.zeros((len(log_totals), len(index_by_level)))
    for row, cell in zip(design, log_totals):
        row[[index_by_level[level] for level in cell]] = 1
    response = np.array(list(log_totals.values()))
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(index_by_level)),
        design.T @ (response - response.mean()),
    )
    expected = [
        (*level, int(design[:, index].sum()), math.exp(effects[index]))
        for level, index in index_by_level.items()
    ]
    assert_same_rows(jobs.panel_effects(spark, data_dir), expected)


def test_province_imputation_is_at_least_as_accurate_as_postal_region_baseline(
    spark, records, data_dir, caplog
):
    rows = [
        row
        | {
            "known": row["code"] if row["code"] in CODES else None,
            "region": (row["postal_code"] or "").strip()[:1],
        }
        for row in records
    ]
    training_rows = [
        row for row in rows if row["known"] and row["filed_at"] < datetime(2019, 1, 1)
    ]
    scoring_rows = [
        row
        for row in rows
        if not row["known"] or row["filed_at"] >= datetime(2019, 1, 1)
    ]
    province_by_region = {
        region: Counter(row["known"] for row in group).most_common(1)[0][0]
        for (region,), group in group_rows(
            [row | {"region": row["region"].upper()} for row in training_rows], "region"
        ).items()
    }
    baseline_accuracy = np.mean(
        [
            province_by_region.get(row["region"].upper()) == row["known"]
            for row in scoring_rows
            if row["known"]
        ]
    )

    predictions = collect_rows(jobs.province_imputation(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in predictions],
        [(row["record_id"], row["known"]) for row in scoring_rows],
    )
    assert {row[2] for row in predictions} <= CODES
    assert (
        np.mean([label == predicted for _, label, predicted in predictions if label])
        >= baseline_accuracy - 0.005
    )
    assert "held-out records" in caplog.text


def test_province_imputation_predicts_without_training_data(spark, tmp_path):
    write_input(
        tmp_path,
        "contribution_records",
        RECORDS_SCHEMA,
        [gift(1, contributor_province=None)],
    )
    assert collect_rows(jobs.province_imputation(spark, str(tmp_path))) == [
        (1, None, "ab")
    ]


def test_forecasts_beat_mean_baseline_without_target_year_leakage(
    spark, records, gifts, data_dir, caplog
):
    valid_gifts = [row for row in gifts if row["district"] and row["party"]]
    totals = Counter(
        {
            key: sum_amounts(rows)
            for key, rows in group_rows(
                valid_gifts, "year", "district", "party"
            ).items()
        }
    )
    expected_keys = {
        (target_year, *key[1:])
        for key in totals
        for target_year in (2018, 2019)
        if 1 <= target_year - (key[0] or 0) <= 3
    }
    forecasts = collect_rows(jobs.district_forecast(spark, data_dir))
    expected = [
        (year, *series_key, totals[year - 1, *series_key], totals[year, *series_key])
        for year, *series_key in expected_keys
    ]
    assert_same_rows([row[:5] for row in forecasts], expected)

    backtest = [row for row in forecasts if row[0] == 2018]
    actual, predicted = (
        np.array([float(row[index]) for row in backtest]) for index in (4, 5)
    )
    baseline = np.array(
        [
            float(sum(totals[year, *row[1:3]] for year in (2015, 2016, 2017))) / 3
            for row in backtest
        ]
    )
    assert predicted.min() >= 0 and 1 / 3 < predicted.sum() / actual.sum() < 3
    assert np.abs(predicted - actual).mean() <= np.abs(baseline - actual).mean()
    assert "mean absolute error for 2018" in caplog.text

    history_df = create_df(
        spark, RECORDS_SCHEMA, [row for row in records if (row["year"] or 0) < 2018]
    )
    point_in_time_df = (
        forecast_districts(history_df, 2018)
        .filter("target_year = 2018")
        .drop("actual_amount")
    )
    assert_same_rows(point_in_time_df, [(*row[:4], row[5]) for row in backtest])


def test_forecasts_of_dense_series_capture_trend_and_election_cycle(spark):
    rng = np.random.default_rng(0)
    years = range(2006, 2019)
    totals = {
        (district, year): round(
            1000
            * 1.08 ** (year - 2006)
            * (1.6 if year % 3 == 0 else 1)
            * rng.uniform(0.9, 1.1)
        )
        for district in map(str, range(40))
        for year in years
    }
    rows = [
        gift(1, electoral_district=d, received_date=str(y), monetary_amount=str(amount))
        for (d, y), amount in totals.items()
    ]
    backtest_df = forecast_districts(
        create_df(spark, RECORDS_SCHEMA, rows), 2018
    ).filter("target_year = 2018")
    forecasts = dict(collect_rows(backtest_df.select("electoral_district", "forecast")))
    error = sum(
        abs(predicted - totals[district, 2018])
        for district, predicted in forecasts.items()
    )
    assert error < 0.07 * sum(totals[district, 2018] for district in forecasts)


def test_forecasts_train_on_older_history(spark):
    years = [*range(1990, 2000), 2015, 2016, 2017]
    rows = [
        gift(1, received_date=str(year), monetary_amount=str(2 ** (year % 1990 % 25)))
        for year in years
    ]
    recent_history_forecasts, full_history_forecasts = (
        dict(
            collect_rows(
                forecast_districts(
                    create_df(spark, RECORDS_SCHEMA, history), 2015
                ).select("target_year", "forecast")
            )
        )
        for history in (rows[-3:], rows)
    )
    assert (
        recent_history_forecasts[2016]
        == pytest.approx(1 / 3)
        != full_history_forecasts[2016]
    )


def test_projections_are_close_to_pooled_growth_baseline_without_leakage(
    spark, records, gifts, data_dir, caplog
):
    def sum_before_cutoff(rows: list[dict], cutoff_year: int | None = None) -> float:
        return float(
            sum_amounts(
                r
                for r in rows
                if r["filed_at"] < datetime(cutoff_year or r["year"], 11, 21)
            )
            or 0
        )

    valid_gifts = [
        row for row in gifts if row["party"] and 2004 <= (row["year"] or 0) <= 2019
    ]
    gifts_by_year_party = {
        key: rows
        for key, rows in group_rows(valid_gifts, "year", "party").items()
        if sum_before_cutoff(rows)
    }
    projections = [
        (*row[:2], *map(float, row[2:]))
        for row in collect_rows(jobs.year_end_projection(spark, data_dir))
    ]
    expected = [
        (*key, sum_before_cutoff(rows), sum_before_cutoff(rows, 9999))
        for key, rows in gifts_by_year_party.items()
    ]
    assert_same_rows([row[:4] for row in projections], expected)
    assert (
        all(row[4] >= row[2] for row in projections)
        and "mean absolute error for past years" in caplog.text
    )

    history_by_year = {
        year: [row for row in valid_gifts if row["year"] < year]
        for year in range(2010, 2019)
    }
    growth_factors = {
        year: sum_before_cutoff(rows, year) / sum_before_cutoff(rows)
        for year, rows in history_by_year.items()
    }
    backtest = [row for row in projections if row[0] in growth_factors]
    baseline_error = sum(
        abs(filed_amount * growth_factors[year] - actual)
        for year, _, filed_amount, actual, _ in backtest
    )
    assert sum(abs(row[4] - row[3]) for row in backtest) <= 1.1 * baseline_error

    history_df = create_df(
        spark,
        RECORDS_SCHEMA,
        [row for row in records if row["filed_at"] < datetime(2016, 11, 21)],
    )
    point_in_time_df = project_year_end_totals(
        history_df, date(2019, 11, 20), 0.5
    ).filter("year = 2016")
    assert_same_rows(
        point_in_time_df["recipient_party", "projection"],
        [(row[1], row[4]) for row in projections if row[0] == 2016],
    )


def area_under_curve(scores: list, labels: list[bool]) -> float:
    positive, negative = (
        np.array(scores)[np.array(labels) == label] for label in (True, False)
    )
    return float(np.mean(np.sign(positive[:, None] - negative[None, :])) / 2 + 0.5)


def test_retention_auc_beats_count_baseline_without_label_leakage(
    spark, records, gifts, data_dir, caplog
):
    counts = Counter(
        (row["contributor"], row["year"]) for row in gifts if row["contributor"]
    )
    expected = [
        (*contributor, n, (contributor, 2018) in counts)
        for (contributor, year), n in counts.items()
        if year == 2017
    ]
    scores = collect_rows(jobs.contributor_return_model(spark, data_dir))
    assert_same_rows([row[:4] for row in scores], expected)
    n_records, labels, probabilities = (
        list(column) for column in list(zip(*scores))[2:]
    )
    assert 0 <= min(probabilities) and max(probabilities) <= 1
    assert area_under_curve(probabilities, labels) >= area_under_curve(
        n_records, labels
    )
    assert "area under the ROC curve for returning in 2018" in caplog.text

    history_df = create_df(
        spark, RECORDS_SCHEMA, [row for row in records if (row["year"] or 0) < 2018]
    )
    point_in_time_scores = {
        row[:2]: row[4] for row in collect_rows(predict_retention(history_df, 2017))
    }
    assert point_in_time_scores == pytest.approx(
        {row[:2]: row[4] for row in scores}, abs=1e-4
    )


def test_retention_probability_defaults_to_half_without_history(spark):
    scored_df = predict_retention(create_df(spark, RECORDS_SCHEMA, [gift(1)]), 2016)
    assert collect_rows(scored_df) == [("ada example", "A1B2D3", 1, False, 0.5)]


def test_segment_inertia_does_not_exceed_leading_party_baseline(spark, gifts, data_dir):
    valid_gifts = [row for row in gifts if row["district"] and row["party"]]
    districts = {
        name: rows
        for (name,), rows in group_rows(valid_gifts, "district").items()
        if len(rows) >= 10
    }
    parties = sorted({row["party"] for row in valid_gifts})
    totals = np.zeros((len(districts), len(parties)))
    for amounts, rows in zip(totals, districts.values()):
        for (party,), party_rows in group_rows(rows, "party").items():
            amounts[parties.index(party)] = sum_amounts(party_rows)
    shares = totals / totals.sum(1, keepdims=True)

    def compute_centroid_distances(segments: np.ndarray) -> np.ndarray:
        return np.linalg.norm(
            shares - [shares[segments == segment].mean(0) for segment in segments],
            axis=1,
        )

    actual = {
        row[0]: row for row in collect_rows(jobs.district_segments(spark, data_dir))
    }
    segments = np.array([actual[name][2] for name in districts])
    expected = zip(
        districts,
        map(len, districts.values()),
        segments.tolist(),
        compute_centroid_distances(segments).tolist(),
    )
    assert_same_rows(actual.values(), expected)
    assert set(segments) <= set(range(5))
    baseline_segments = shares[:, np.sort(np.argsort(-totals.sum(0))[:5])].argmax(1)
    assert (compute_centroid_distances(segments) ** 2).sum() <= (
        compute_centroid_distances(baseline_segments) ** 2
    ).sum() + 1e-9


def test_segments_separate_districts_that_differ_only_in_minor_parties(spark):
    rows = [
        gift(
            1,
            electoral_district="big",
            recipient_party=f"party {n}",
            monetary_amount="999",
        )
        for n in range(40)
    ]
    rows += [
        gift(1, electoral_district=f"{party} {n}", recipient_party=party)
        for party in "xy"
        for n in range(3)
    ]
    actual = collect_rows(
        segment_districts(
            create_df(spark, RECORDS_SCHEMA, rows), n_segments=3, min_gifts=1, seed=0
        )
    )
    assert (
        len({(name[0], segment) for name, _, segment, _ in actual})
        == len({row[2] for row in actual})
        == 3
    )


def test_anomaly_scores_sum_log_likelihood_ratios_of_indicators(
    spark, records, tmp_path
):
    input_records = records[-3000:]
    write_input(tmp_path, "contribution_records", RECORDS_SCHEMA, input_records)
    distinct_gifts = {
        (
            row["record_id"],
            (row["contributor_name"] or "").strip(" ").lower() or None,
            (row["postal_code"] or "").replace(" ", "").upper() or None,
            row["recipient_id"],
            row["year"],
            to_date(row["received_date"]),
            row["amount"],
        )
        for row in input_records
        if (row["amount"] or 0) > 0
    }
    name_counts = Counter(
        key[1:] for key in {row[1:5] for row in distinct_gifts} if None not in key
    )
    counts = defaultdict(lambda: np.zeros(4, int))
    for _, name, postal_code, recipient, year, received_date, amount in distinct_gifts:
        around_new_year = received_date is not None and not (1, 7) < (
            received_date.month,
            received_date.day,
        ) < (12, 25)
        indicators = [
            1,
            around_new_year,
            amount >= 1350,
            name_counts[postal_code, recipient, year] >= 3,
        ]
        for entity in (
            ("all",),
            ("contributor", name, postal_code),
            ("recipient", recipient),
        ):
            counts[entity] += indicators
    base_rates = counts["all",][1:] / counts.pop(("all",))[0]

    def log_likelihood_ratio(n: int, hits: int, base_rate: float) -> float:
        outcomes = [(hits, n * base_rate), (n - hits, n * (1 - base_rate))]
        return (
            sum(
                n_observed * math.log(n_observed / n_expected)
                for n_observed, n_expected in outcomes
                if n_observed
            )
            if hits > n * base_rate
            else 0.0
        )

    expected = [
        (
            entity,
            *map(int, (n, *hits)),
            float(
                sum(
                    log_likelihood_ratio(n, *indicator_stats)
                    for indicator_stats in zip(hits, base_rates)
                )
            ),
        )
        for entity, (n, *hits) in counts.items()
        if None not in entity
    ]
    columns = "kind contributor_name postal_code recipient_id n_gifts n_timing n_size n_address score".split()
    scores = collect_rows(
        jobs.unusual_giving_scores(spark, str(tmp_path)).select(columns)
    )
    assert base_rates.all()
    assert_same_rows(
        [
            (tuple(part for part in row[:4] if part is not None), *row[4:])
            for row in scores
        ],
        expected,
    )


def test_injected_anomalies_rank_first(spark, tmp_path):
    normal_gifts = [
        gift(n, contributor_name=f"Giver {n}", postal_code=f"P{n}", recipient_id=n % 5)
        for n in range(300)
    ]
    # Synthetic anomalies: gifts near the limit around New Year, and many names at one address.
    dates = [date(year, 12, 30).isoformat() for year in (2014, 2015, 2016)]
    year_end_gifts = [
        gift(400 + n, received_date=day, monetary_amount="1500")
        for n, day in enumerate(dates)
    ]
    same_address_gifts = [
        gift(
            500 + n, contributor_name=f"Staff {n}", postal_code="Z9Z9Z9", recipient_id=9
        )
        for n in range(20)
    ]
    unnamed_gifts = [
        gift(600, contributor_name=None, recipient_id=None),
        gift(601, contributor_name=" ", recipient_id=0),
    ]
    write_input(
        tmp_path,
        "contribution_records",
        RECORDS_SCHEMA,
        normal_gifts
        + year_end_gifts
        + year_end_gifts
        + same_address_gifts
        + unnamed_gifts,
    )

    scores_by_kind = group_rows(
        (
            row.asDict()
            for row in jobs.unusual_giving_scores(spark, str(tmp_path)).collect()
        ),
        "kind",
    )
    contributors, recipients = (
        sorted(scores_by_kind[kind], key=lambda row: row["rank"])
        for kind in sorted(scores_by_kind)
    )
    for ranked, n in ((contributors, 321), (recipients, 6)):
        assert [row["rank"] for row in ranked] == list(range(1, n + 1))
        assert [row["score"] for row in ranked] == sorted(
            (row["score"] for row in ranked), reverse=True
        )
    assert (contributors[0]["contributor_name"], contributors[0]["n_gifts"]) == (
        "ada example",
        3,
    )
    assert contributors[0]["score"] == pytest.approx(2 * 3 * math.log(325 / 3))
    assert (
        recipients[0]["recipient_id"],
        recipients[0]["n_address"],
        contributors[-1]["score"],
    ) == (9, 20, 0)
