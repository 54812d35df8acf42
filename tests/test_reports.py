"""Tests for report edge cases: band boundaries, rounding, ties, empty groups and histogram bins."""

from collections import Counter

import pytest

from cohortwise.functions.bands import age_band, age_group
from cohortwise.functions.rates import percent, percent_half_even, percent_half_up
from cohortwise.operators import privacy, profiling, reports, stratification, trends
from cohortwise.operators.selection import Selection, apply_selection, compute_kpis
from cohortwise.plans.frames import create_local_dataframe
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import cohort, observation_row, table


def test_age_band_and_age_group_differ_at_boundaries(spark):
    expected = {
        10: ("18-29", None),
        18: ("18-29", None),
        19: ("18-29", "18-29"),
        30: ("30-44", "18-29"),
        75: ("75+", "60-74"),
        120: ("75+", "75+"),
        121: ("75+", None),
        None: ("75+", None),
    }
    cohort_df = cohort(spark, [{"age": age} for age in expected])
    assert collect_rows(cohort_df.select(age_band(), age_group())) == list(
        expected.values()
    )


def test_percentages_round_from_exact_fraction(spark):
    fractions = [(25, 80), (23, 80), (57, 20_000), (10**12 // 16 + 1, 10**12), (0, 0)]
    counts_df = create_local_dataframe(spark, fractions, {"k": "bigint", "n": "bigint"})
    actual = collect_rows(
        counts_df.select(
            percent_half_up("k", "n"), percent_half_even("k", "n"), percent("k", "n")
        )
    )
    assert [row[:2] for row in actual] == [
        (31.3, 31.2),
        (28.8, 28.8),
        (0.3, 0.3),
        (6.3, 6.3),
        (None, None),
    ]
    assert actual[0][2] == 31.25 and actual[-1][2] is None


def test_high_risk_cities_breaks_ties_by_name_and_excludes_small_cities(spark):
    tied_cities = [None, *(f"city {i:02}" for i in range(16))]
    patients = [{"city": city} for city in tied_cities for _ in range(10)] + [
        {"city": "A", "risk_category": "élevé"}
    ] * 9
    assert [
        row[0]
        for row in collect_rows(reports.high_risk_cities(cohort(spark, patients)))
    ] == tied_cities[1:16]


def test_empty_category_is_included_in_shares_but_not_in_summary(spark):
    cohort_df = cohort(
        spark, [{"risk_category": "modéré"}] * 3 + [{"risk_category": "faible"}]
    )
    shares = collect_rows(stratification.risk_category_share(cohort_df))
    assert shares == [("modéré", 3, 75.0), ("faible", 1, 25.0), ("élevé", 0, 0.0)]
    assert [
        row[:3] for row in collect_rows(reports.risk_category_summary(cohort_df))
    ] == [("faible", 1, 25), ("modéré", 3, 75)]


@pytest.mark.parametrize(
    ("ages", "filled"),
    [
        ([0, 5, 99, 100], {1: 1, 2: 1, 20: 2}),
        ([-3, 18, 67], {1: 1, 7: 1, 20: 1}),
        ([40, 40, None], {11: 2}),
    ],
)
def test_histogram_bin_edges(spark, ages, filled):
    bins = collect_rows(
        profiling.compute_age_histogram(cohort(spark, [{"age": age} for age in ages]))
    )
    assert sorted(row[0] for row in bins) == list(range(1, 21))
    assert {bin_number: count for bin_number, _, _, count in bins if count} == filled


def test_quartiles_are_interpolated_and_constant_column_has_zero_stddev(spark):
    patients = [{"bmi": bmi, "hba1c": 0.1} for bmi in (10.0, 1.0, 3.0)] + [
        {"bmi": 2.0, "age": 7}
    ]
    actual = collect_rows(
        profiling.describe_numeric_columns(
            cohort(spark, patients), ["bmi", "hba1c", "age", "glucose"]
        )
    )
    expected = [
        ("bmi", 4, 4.0, (50 / 3) ** 0.5, 1.0, 1.75, 2.5, 4.75, 10.0),
        ("hba1c", 3, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1),
        ("age", 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
        ("glucose", 0, *[None] * 7),
    ]
    assert_same_rows(actual, expected)
    assert {row[0]: row[3] for row in actual}["hba1c"] == 0


def test_correlation_is_null_for_constant_column(spark):
    cohort_df = cohort(
        spark,
        [{"age": age, "bmi": age**3 / 1e4, "hba1c": 0.1} for age in (20, 30, 30, 70)],
    )
    actual = {
        row[:2]: row[3:]
        for row in collect_rows(
            profiling.compute_correlations(cohort_df, ["hba1c", "bmi", "age"])
        )
    }
    assert actual["age", "hba1c"] == actual["bmi", "hba1c"] == (None, None)
    assert 0.9 < actual["age", "bmi"][0] < 1 and actual["age", "bmi"][
        1
    ] == pytest.approx(1)


def test_selection_and_kpis_skip_missing_columns(spark):
    cohort_df = cohort(
        spark, [{"age": 40}, {"age": 50, "hypertension": True}, {"hypertension": True}]
    )
    pruned_df = cohort_df.drop("diabetes", "risk_score")
    kpis_df = compute_kpis(apply_selection(pruned_df, Selection(only_diabetes=True)))
    assert kpis_df.columns == ["n", "hypertension_pct"] and collect_rows(kpis_df) == [
        (2, 50.0)
    ]
    assert collect_rows(
        compute_kpis(apply_selection(cohort_df, Selection(age_min=50, age_max=40)))
    ) == [(0, None, None, None)]


def test_trend_truncates_dates_to_grain_and_rejects_unknown_grain(spark):
    observations = table(
        spark,
        "observations",
        [observation_row("p", "bmi", 20.0, "2024-05-19T23:59:59")],
    )
    period_starts = {
        grain: str(
            collect_rows(trends.compute_indicator_trend(observations, grain))[0][0]
        )
        for grain in trends.GRAINS
    }
    assert list(period_starts.values()) == [
        "2024-05-19",
        "2024-05-13",
        "2024-05-01",
        "2024-04-01",
        "2024-01-01",
    ]
    with pytest.raises(ValueError, match="grain"):
        trends.compute_indicator_trend(observations, "fortnight")


def test_release_generalizes_locations_hierarchically(spark):
    locations = (
        [("N", "big")] * 20_001
        + [("N", city) for city in "abcde"]
        + [(state, "x") for state in "PQRST"]
    )
    patients = [
        {"gender": "female", "state": state, "city": city} for state, city in locations
    ] + [{"gender": "male"}] * 4
    released_rows = collect_rows(
        privacy.expand_counts_for_release(
            privacy.compute_generalized_counts(cohort(spark, patients))
        )
    )
    group_sizes = Counter(
        (level, state, city) for level, _, _, state, city, *_ in released_rows
    )
    assert group_sizes == {
        ("city", "N", "big"): 20_001,
        ("state", "N", None): 5,
        ("none", None, None): 5,
    }
