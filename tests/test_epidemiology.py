"""Tests for prevalence, risk factors, comorbidity and risk category transitions, using hand-computed values."""

import math
from datetime import date, datetime

from cohortwise.models.projection import risk_projection
from cohortwise.operators import (
    backtest,
    comorbidity,
    encounters,
    history,
    outreach,
    prevalence,
    stratification,
)
from cohortwise.operators.trends import compute_patient_indicator_slopes
from cohortwise.plans.frames import create_local_dataframe
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import at, cohort, observation_row, table

LOW = "faible"
MODERATE = "modéré"
HIGH = "élevé"
BOTH_CONDITIONS = {"diabetes": True, "hypertension": True}
HIGH_RISK = {"risk_score": 8, "risk_category": HIGH}
FOUR_PATIENTS = [
    {"age": 29, "gender": "female", "state": "North", "city": "Alpha", "bmi": 20.0},
    {
        "age": 30,
        "gender": "female",
        "state": "North",
        "city": "Alpha",
        "bmi": 34.0,
        **BOTH_CONDITIONS,
        **HIGH_RISK,
    },
    {
        "age": 44,
        "gender": "female",
        "city": "",
        "bmi": 27.0,
        "diabetes": True,
        "risk_score": 3,
    },
    {"age": None, **BOTH_CONDITIONS, **HIGH_RISK},
]
HISTORY_SCHEMA = {
    "patient_id": "string",
    "year": "int",
    "risk_score": "bigint",
    "risk_category": "string",
    "diabetes": "boolean",
    "hypertension": "boolean",
}


def test_prevalence_assigns_age_30_to_second_band_and_null_age_to_last(spark):
    cohort_df = cohort(spark, FOUR_PATIENTS)
    by_gender = [
        ("18-29", "female", 1, 0.0, 0.0),
        ("30-44", "female", 2, 100.0, 50.0),
        ("75+", None, 1, 100.0, 100.0),
    ]
    assert_same_rows(
        collect_rows(prevalence.compute_prevalence_by_age_gender(cohort_df)), by_gender
    )
    gradient_df = (
        prevalence.prevalence_age_gradient(cohort_df)
        .filter("disease = 'hypertension'")
        .drop("disease")
    )
    assert_same_rows(
        collect_rows(gradient_df),
        [("18-29", 0.0, None), ("30-44", 50.0, 50.0), ("75+", 100.0, 50.0)],
    )


def test_risk_distribution_by_score_and_demographics(spark):
    cohort_df = cohort(spark, FOUR_PATIENTS)
    assert collect_rows(stratification.risk_score_distribution(cohort_df)) == [
        (0, 1, 25.0),
        (3, 1, 25.0),
        (8, 2, 50.0),
    ]
    by_demographics = [
        ("age_band", "18-29", 1, 0.0, 0.0),
        ("age_band", "30-44", 2, 5.5, 50.0),
        ("age_band", "75+", 1, 8.0, 100.0),
        ("gender", "female", 3, 11 / 3, 100 / 3),
        ("gender", None, 1, 8.0, 100.0),
        ("state", "North", 2, 4.0, 50.0),
        ("state", None, 2, 5.5, 50.0),
    ]
    assert_same_rows(
        collect_rows(stratification.risk_by_demographics(cohort_df)), by_demographics
    )


def test_executive_report_metrics(spark):
    cohort_df = cohort(spark, FOUR_PATIENTS)
    assert collect_rows(stratification.key_figures(cohort_df)) == [
        (4, 75.0, 50.0, 50.0, 50.0)
    ]
    assert collect_rows(prevalence.comorbid_bmi_gap(cohort_df)) == [(34.0, 27.0, 7.0)]
    expected_excess_risk = [("Alpha", 2, 50.0, 50.0, 0.0), ("", 1, 0.0, 50.0, -50.0)]
    assert_same_rows(
        collect_rows(stratification.city_excess_risk(cohort_df)), expected_excess_risk
    )


def test_followup_thresholds_are_inclusive_for_age_and_exclusive_for_bmi_and_bp(spark):
    patients = [
        {"patient_id": "at-limits", "age": 59, "bmi": 28.0, "systolic_bp": 141.0},
        {"patient_id": "sixty", "age": 60, "bmi": 28.1, "systolic_bp": 140.0},
        {
            "patient_id": "two-reasons",
            "bmi": 28.1,
            "systolic_bp": 140.1,
            **BOTH_CONDITIONS,
        },
    ]
    expected = [
        ("sixty", "age_60_plus"),
        ("two-reasons", "high_bmi_and_pressure"),
        ("two-reasons", "comorbid"),
    ]
    assert_same_rows(
        collect_rows(outreach.build_followup_lists(cohort(spark, patients))), expected
    )


def test_odds_ratio_treats_age_55_as_exposed_and_is_null_for_zero_cell(spark):
    groups = {
        (55, True): 4,
        (55, False): 2,
        (54, True): 1,
        (54, False): 4,
        (None, True): 3,
    }
    patients = [
        {"age": age, "diabetes": diabetic, "gender": "male"}
        for (age, diabetic), n in groups.items()
        for _ in range(n)
    ]
    odds_df = (
        prevalence.risk_factor_odds(cohort(spark, patients))
        .filter("disease = 'diabetes'")
        .drop("disease")
    )
    ci_factor = math.exp(1.96 * math.sqrt(2))
    expected = [
        ("age", 4, 2, 1, 4, 8.0, 8 / ci_factor, 8 * ci_factor),
        ("male", 8, 6, 0, 0, None, None, None),
    ]
    assert_same_rows(
        collect_rows(odds_df.filter("factor IN ('age', 'male')")), expected
    )


def test_standardized_prevalence_adjusts_for_age_distribution(spark):
    # Diabetes prevalence is 1/3 for patients under 30 and 1/2 for patients aged 30.
    rows = [
        ("A", 29, True),
        ("A", 29, False),
        ("A", 30, True),
        (None, 29, False),
        (None, 30, False),
        ("A", None, True),
    ]
    cohort_df = cohort(
        spark, [dict(zip(["state", "age", "diabetes"], row)) for row in rows]
    )
    expected = [
        ("A", "diabetes", 3, 2, 7 / 6, 40 * 12 / 7),
        (None, "diabetes", 2, 0, 5 / 6, 0.0),
    ]
    expected += [
        ("A", "hypertension", 3, 0, 0.0, None),
        (None, "hypertension", 2, 0, 0.0, None),
    ]
    assert_same_rows(
        collect_rows(prevalence.compute_standardized_prevalence(cohort_df)), expected
    )


def test_min_support_is_five_patients_for_itemsets_and_one_for_pairs(spark):
    codes = ["ABC"] * 4 + ["ABB", "A", "C", "", "", ""]
    patients = table(
        spark, "patients", [{"patient_id": f"p{n}"} for n in [0, *range(10)]]
    )
    codes_by_id = {
        **{f"p{n}": patient_codes for n, patient_codes in enumerate(codes)},
        "unregistered": "ABC",
    }
    conditions = table(
        spark,
        "conditions",
        [
            {"patient_id": p, "condition_code": c}
            for p in codes_by_id
            for c in codes_by_id[p]
        ],
    )

    pairs = [
        ("A", "B", 6, 5, 5, 50.0, 5 / 3),
        ("A", "C", 6, 5, 4, 40.0, 4 / 3),
        ("B", "C", 5, 5, 4, 40.0, 1.6),
    ]
    assert_same_rows(
        collect_rows(comorbidity.compute_comorbidity_pairs(patients, conditions)), pairs
    )
    assert collect_rows(
        comorbidity.mine_comorbidity_itemsets(patients, conditions)
    ) == [("A+B", 2, 5, 50.0)]


def test_incidence_at_year_boundary(spark):
    birth_dates = {
        "early": None,
        "on-time": None,
        "undated": None,
        "baby": date(2021, 1, 1),
    }
    onsets = {
        "early": at("2019-12-31T23:59:59"),
        "on-time": at("2020-01-01"),
        "undated": None,
    }
    patients = table(
        spark,
        "patients",
        [{"patient_id": p, "birth_date": day} for p, day in birth_dates.items()],
    )
    rows = [
        {"patient_id": p, "condition_label": "Diabetes", "onset_date": onset}
        for p, onset in onsets.items()
    ]
    actual_df = history.compute_disease_incidence(
        patients, table(spark, "conditions", rows), 2020, 2021
    )
    expected = [
        ("diabetes", 2020, 3, 2, 1, 50.0, 200 / 3),
        ("diabetes", 2021, 4, 2, 0, 0.0, 50.0),
    ]
    assert_same_rows(collect_rows(actual_df.filter("disease = 'diabetes'")), expected)


def test_risk_transitions_and_projection(spark):
    rows = [
        ("a", 2024, 3, LOW),
        ("a", 2025, 4, MODERATE),
        ("b", 2024, 2, LOW),
        ("b", 2025, 0, LOW),
    ]
    history_df = create_local_dataframe(
        spark, [*rows, ("c", 2025, 8, HIGH)], HISTORY_SCHEMA
    )
    transitions = [(2025, LOW, MODERATE, 1, 50.0, 1.0), (2025, LOW, LOW, 1, 50.0, -2.0)]
    assert_same_rows(collect_rows(history.risk_transitions(history_df)), transitions)
    projected = {2026: (0.5, 1.5, 1.0), 2027: (0.25, 1.75, 1.0)}
    expected = [
        (year, *pair)
        for year, counts in projected.items()
        for pair in zip((LOW, MODERATE, HIGH), counts)
    ]
    assert_same_rows(
        collect_rows(risk_projection(history_df, 2025, years_ahead=2)), expected
    )


def test_backtest_gives_ties_half_weight_and_uses_only_next_year_outcomes(spark):
    # patient_id -> (risk score, has diabetes in 2024, has diabetes in 2025)
    patients = {
        "a": (2, False, False),
        "b": (5, False, False),
        "c": (5, False, True),
        "ill": (9, True, True),
    }
    rows = [
        (p, 2024 + n, score, None, diabetic[n], False)
        for p, (score, *diabetic) in patients.items()
        for n in (0, 1)
    ]
    history_df = create_local_dataframe(spark, rows, HISTORY_SCHEMA)
    admissions = [
        ("a", at("2024-12-31T23:59:59")),
        ("ill", at("2025-01-01")),
        ("ill", at("2025-06-01")),
    ]
    stays_df = create_local_dataframe(
        spark, admissions, {"patient_id": "string", "stay_start": "timestamp"}
    )

    actual = {
        row[:2]: row[2:]
        for row in collect_rows(backtest.risk_score_backtest(history_df, stays_df))
    }

    assert len(actual) == 51
    assert actual["diabetes", 5] == (2, 1, 50.0, 100.0, 50.0, 0.75)
    assert actual["diabetes", 9] == (0, 0, None, 0.0, 100.0, 0.75)
    assert actual["hypertension", 5] == (2, 0, 0.0, None, 25.0, None)
    assert actual["admission", 9] == (1, 1, 100.0, 100.0, 100.0, 1.0)


def test_slope_requires_full_year_and_deduplicates_readings(spark):
    series = {
        "year": [
            (20.0, "2021-01-01"),
            (20.0, "2021-01-01"),
            (30.0, "2021-07-02T12:00"),
            (22.0, "2022-01-01"),
        ],
        "less": [(20.0, "2021-01-01"), (22.0, "2021-12-31T23:59:59")],
    }
    readings = table(
        spark,
        "observations",
        [observation_row(p, "bmi", *reading) for p in series for reading in series[p]],
    )
    expected = [("year", "bmi", 3, datetime(2021, 1, 1), datetime(2022, 1, 1), 2.0)]
    assert_same_rows(collect_rows(compute_patient_indicator_slopes(readings)), expected)


def test_screening_rank_requires_ten_living_patients_and_ties_share_rank(spark):
    def make_group(state, n_high, n_others):
        tested = {"state": state, "age": 50, "hba1c": 6.5, "systolic_bp": 140.0}
        return [{**tested, **HIGH_RISK}] * n_high + [
            {"state": state, "age": 50}
        ] * n_others

    patients = (
        make_group("A", 2, 8)
        + make_group("B", 4, 16)
        + make_group("C", 1, 9)
        + make_group("D", 9, 0)
    )
    actual_df = outreach.rank_screening_targets(
        cohort(spark, [*patients, {"state": "D", "age": 50, "deceased": True}])
    )
    expected = [
        ("A", 10, 2, 8, 2, 1),
        ("B", 20, 4, 16, 4, 1),
        ("C", 10, 1, 9, 1, 3),
        ("D", 9, 9, 0, 9, None),
    ]
    assert_same_rows(collect_rows(actual_df.drop("age_band")), expected)


def test_encounter_utilization_counts_each_patient_once_in_highest_risk_category(spark):
    cohort_df = cohort(
        spark,
        [
            {"patient_id": "a"},
            {"patient_id": "a", **HIGH_RISK},
            {"patient_id": "b", **HIGH_RISK},
        ],
    )
    visits = [
        ("a", "home", "03"),
        ("a", "HOME", "03"),
        ("a", "home", "02"),
        ("a", "home", "01"),
        ("x", "home", "09"),
    ]
    rows = [
        {
            "patient_id": pid,
            "encounter_class": kind,
            "start_date": at("2024-01-02"),
            "end_date": at(f"2024-01-{end}"),
        }
        for pid, kind, end in visits
    ]
    actual_df = encounters.encounter_use_by_risk(
        cohort_df, table(spark, "encounters", rows)
    )
    assert collect_rows(actual_df) == [(HIGH, "home", 3, 1, 150.0, 12.0)]
