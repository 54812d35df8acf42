"""Tests for patient timeline analyses against hand-computed expected results."""

import random
from datetime import date, datetime

import pytest

from cohortwise.operators import (
    cascade,
    encounters,
    harmonization,
    history,
    identity,
    outreach,
    trends,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import AS_OF, at, observation_row, table


def make_patients_df(spark, *patient_ids):
    return table(
        spark, "patients", [{"patient_id": patient_id} for patient_id in patient_ids]
    )


def make_diabetes_conditions_df(spark, **onsets):
    rows = [
        {"patient_id": pid, "condition_label": "Diabetes", "onset_date": ts and at(ts)}
        for pid, ts in onsets.items()
    ]
    return table(spark, "conditions", rows)


def make_encounters_df(spark, *periods):
    base_row = {"patient_id": "p", "encounter_class": "inpatient"}
    return table(
        spark,
        "encounters",
        [
            {**base_row, "start_date": at(start), "end_date": at(end)}
            for start, end in periods
        ],
    )


def test_adjacent_and_nested_encounters_merge_into_one_stay(spark):
    encounters_df = make_encounters_df(
        spark,
        ("2024-01-01", "2024-01-20"),
        ("2024-01-02", "2024-01-03"),
        ("2024-01-02", "2024-01-03"),
        ("2024-01-20", "2024-01-31"),
        ("2024-03-01", "2024-03-01"),
        ("2024-03-31T00:00:01", "2024-04-02"),
        ("2024-04-05", "2024-04-04"),
    )
    assert sorted(
        row[1:6]
        for row in collect_rows(
            encounters.flag_inpatient_readmissions(
                encounters_df, make_diabetes_conditions_df(spark)
            )
        )
    ) == [
        (datetime(2024, 1, 1), datetime(2024, 1, 31), 3, True, False),
        (datetime(2024, 3, 1), datetime(2024, 3, 1), 1, False, False),
        (datetime(2024, 3, 31, 0, 0, 1), datetime(2024, 4, 2), 1, False, False),
    ]


def test_coverage_counts_readings_in_each_overlapping_encounter_with_inclusive_bounds(
    spark,
):
    encounters_df = make_encounters_df(
        spark,
        ("2024-01-01", "2024-06-01"),
        ("2024-03-01", "2024-03-01"),
        ("2024-07-01", "2024-07-02"),
    )
    timestamps = [
        "2023-12-31T23:59:59",
        "2024-01-01",
        "2024-03-01",
        "2024-03-01",
        "2024-06-01",
        "2024-06-01T00:00:01",
    ]
    observations_df = table(
        spark,
        "observations",
        [observation_row("p", "bmi", 25.0, ts) for ts in timestamps],
    )
    assert [
        row[3]
        for row in sorted(
            collect_rows(
                encounters.encounter_measure_coverage(encounters_df, observations_df)
            )
        )
    ] == [4, 2, 0]


def test_coverage_matches_brute_force_count_for_duplicate_incomplete_and_overnight_rows(
    spark,
):
    rng = random.Random(1)
    days = ["1969-12-31", "1970-01-01", *(f"2024-03-{day:02}" for day in range(1, 29))]
    timestamps = [
        f"{day}T{time}"
        for day in days
        for time in ("00:00:00", "09:00:00", "09:30:00", "23:59:59.999999")
    ]
    patient_ids = ["p", "P", "", None]
    metrics = ["bmi", "systolic_bp", "hba1c", "glucose"]
    visits = [
        ("p", None, timestamps[9]),
        ("p", timestamps[9], None),
        ("unmeasured", timestamps[0], timestamps[-1]),
    ]
    for i, start in enumerate(timestamps):
        visits.append(
            (
                rng.choice(patient_ids),
                start,
                timestamps[(i + rng.choice([-1, 0, 1, 1, 2, 40])) % len(timestamps)],
            )
        )
    visits += visits[::3]
    readings = [
        (rng.choice(patient_ids), rng.choice(metrics), rng.choice([None, *timestamps]))
        for _ in range(2000)
    ]

    expected = []
    for pid, start, end in {
        visit for visit in visits if all(visit) and visit[1] <= visit[2]
    }:
        matched_metrics = [
            metric
            for reading_pid, metric, ts in readings
            if reading_pid == pid and ts and start <= ts <= end
        ]
        expected.append(
            (
                pid,
                *map(datetime.fromisoformat, (start, end)),
                len(matched_metrics),
                *map(matched_metrics.count, metrics[:3]),
            )
        )
    encounter_rows = [
        {
            "patient_id": pid,
            "start_date": start and at(start),
            "end_date": end and at(end),
        }
        for pid, start, end in visits
    ]
    observation_rows = [
        observation_row(pid, metric, 1.0, ts) for pid, metric, ts in readings
    ]
    tables = table(spark, "encounters", encounter_rows), table(
        spark, "observations", observation_rows
    )
    assert_same_rows(
        collect_rows(encounters.encounter_measure_coverage(*tables)), expected
    )


def test_history_starts_at_birth_and_carries_facts_forward(spark):
    patients_df = table(
        spark, "patients", [{"patient_id": "p", "birth_date": date(2020, 12, 31)}]
    )
    observation_rows = [
        observation_row("p", "bmi", 25.0, "2001-01-01"),
        observation_row("p", "bmi", 35.0, "2023-01-01"),
    ]
    observations_df = table(
        spark,
        "observations",
        [*observation_rows, observation_row("p", "bmi", 50.0, None)],
    )
    history_df = history.build_risk_history(
        patients_df,
        make_diabetes_conditions_df(spark, p="2021-12-31T23:59:59"),
        observations_df,
        2019,
        2024,
    )
    scores = sorted(collect_rows(history_df.select("year", "risk_score")))
    assert scores == [(2020, 1), (2021, 3), (2022, 3), (2023, 5), (2024, 5)]
    with pytest.raises(ValueError, match="after the last"):
        history.compute_disease_incidence(
            patients_df, make_diabetes_conditions_df(spark), 2024, 2019
        )


def test_reading_at_diagnosis_time_is_used_as_before_value(spark):
    readings = [
        (6.0, "2020-01-01"),
        (7.0, "2021-01-01"),
        (5.0, "2021-02-01"),
        (5.5, "2021-02-01"),
        (9.0, "2022-01-01"),
    ]
    observations_df = table(
        spark,
        "observations",
        [observation_row("p", "hba1c", *reading) for reading in readings],
    )
    result_df = trends.get_measures_at_diagnosis(
        make_diabetes_conditions_df(spark, p="2021-01-01", untested="2021-01-01"),
        observations_df,
    )
    expected = [("p", 7.0, 5.5), ("untested", None, None)]
    assert_same_rows(
        collect_rows(result_df.select("patient_id", "before_value", "after_value")),
        expected,
    )


def test_hba1c_followup_is_overdue_after_180_days(spark):
    hba1c_dates = {
        "due": ["2025-01-01", "2025-01-01T12:00", "2026-02-19"],
        "late": ["2026-02-18", "2026-08-19", None],
    }
    observation_rows = [
        observation_row(pid, "hba1c", 6.0, day)
        for pid in hba1c_dates
        for day in hba1c_dates[pid]
    ]
    observation_rows += [
        observation_row(pid, *measure, None)
        for pid in hba1c_dates
        for measure in [("bmi", 29.0), ("systolic_bp", 141.0)]
    ]
    result_df = outreach.find_hba1c_followup_gaps(
        make_patients_df(spark, *hba1c_dates),
        table(spark, "observations", observation_rows),
        AS_OF,
    )
    expected = [
        ("due", 2, date(2026, 2, 19), 180, 414, False),
        ("late", 1, date(2026, 2, 18), 181, None, True),
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_care_cascade_counts_attrition_at_each_stage(spark):
    latest_readings = {
        "unknown": (7.0, "2020-01-01"),
        "lost": (6.0, "2025-08-17"),
        "high": (6.5, "2025-08-18"),
    }
    latest_readings |= {
        "controlled": (6.4, "2026-08-18"),
        "healthy": (5.0, "2026-01-01"),
    }
    observations_df = table(
        spark,
        "observations",
        [
            observation_row(pid, "hba1c", *reading)
            for pid, reading in latest_readings.items()
        ],
    )
    conditions_df = make_diabetes_conditions_df(
        spark, lost="2019-01-01", high=None, controlled="2019-01-01"
    )
    actual = collect_rows(
        cascade.compute_care_cascade(
            make_patients_df(spark, *latest_readings),
            conditions_df,
            observations_df,
            AS_OF,
        )
    )
    assert actual == [
        ("diabetes", 4, 3, 2, 1, 25.0),
        ("hypertension", 0, 0, 0, 0, None),
    ]


def test_diagnosis_delay_right_censors_undiagnosed_patients(spark):
    elevated_dates = {
        "a": "2026-01-01",
        "b": "2026-01-01",
        "c": "2026-01-01",
        "waiting": "2026-07-29",
        "known": "2026-01-01",
    }
    observations_df = table(
        spark,
        "observations",
        [
            observation_row(pid, "hba1c", 7.0, day)
            for pid, day in elevated_dates.items()
        ],
    )
    conditions_df = make_diabetes_conditions_df(
        spark, a="2026-01-11", b="2026-01-31", c="2026-02-10", known="2025-12-31"
    )
    survival_curve = collect_rows(
        cascade.compute_diagnosis_delay(
            make_patients_df(spark, *elevated_dates),
            conditions_df,
            observations_df,
            AS_OF,
        )
    )
    assert_same_rows(
        [row[1:] for row in survival_curve],
        [(10, 4, 1, 75.0), (30, 2, 1, 37.5), (40, 1, 1, 0.0)],
    )


def test_care_cascade_counts_diagnosis_from_onset_date(spark):
    conditions_df = make_diabetes_conditions_df(
        spark, old="2020-01-01T23:59:59", new="2020-01-02", undated=None
    )
    tables = (
        make_patients_df(spark, "old", "new", "undated"),
        conditions_df,
        table(spark, "observations"),
    )
    as_of_dates = [date(2019, 12, 31), date(2020, 1, 1), date(2020, 1, 2)]
    assert [
        cascade.compute_care_cascade(*tables, as_of).first().n_diagnosed
        for as_of in as_of_dates
    ] == [1, 2, 3]


def test_diagnosis_delay_and_cascade_exclude_deceased_patients_and_normal_ifcc_values(
    spark,
):
    hba1c_values = {"ill": 53.0, "later": 53.0, "dead": 53.0, "healthy": 35.0}
    observation_rows = [
        observation_row(pid, "hba1c", value, "2026-01-01", unit="mmol/mol")
        for pid, value in hba1c_values.items()
    ]
    patients_df = make_patients_df(spark, *hba1c_values).union(
        table(spark, "patients", [{"patient_id": "dead", "deceased": True}])
    )
    tables = (
        patients_df,
        make_diabetes_conditions_df(spark, ill="2026-01-11", later="2026-08-19"),
        table(spark, "observations", observation_rows),
    )

    assert_same_rows(
        collect_rows(cascade.compute_diagnosis_delay(*tables, AS_OF)),
        [("diabetes", 10, 2, 1, 50.0)],
    )
    assert collect_rows(cascade.compute_care_cascade(*tables, AS_OF))[0] == (
        "diabetes",
        2,
        1,
        1,
        0,
        0.0,
    )


def test_harmonization_converts_units_and_drops_implausible_readings(spark):
    observation_rows = [
        observation_row("ifcc", "hba1c", 48.0, "2024-01-01", unit="mmol/mol"),
        observation_row("molar", "glucose", 7.0, "2024-01-01", unit="mmol/L"),
        observation_row(
            "pascal", "systolic_bp", 16.0, "2024-01-01", unit="kPa", obs_code="8480-6 "
        ),
        observation_row("tenfold", "bmi", 250.0, "2024-01-01"),
        observation_row("future", "bmi", 25.0, "2026-08-19"),
    ]
    harmonized_df = harmonization.harmonize_readings(
        table(spark, "observations", observation_rows), AS_OF
    )
    expected = {"ifcc": 6.5, "molar": 126, "pascal": 120}
    assert dict(
        collect_rows(harmonized_df.select("patient_id", "value"))
    ) == pytest.approx(expected, rel=0.01)


def test_identity_clusters_link_ids_transitively_across_name_change(spark):
    dob = date(1980, 1, 1)
    records = [
        ("c", "Noa Varno", dob),
        ("b", "NOA VARNO", dob),
        ("b", "Noa Tovo", dob),
        ("a", "Noa Tovo", dob),
    ]
    records += [
        ("d", "Noa Tovo", None),
        ("e", "Noa Tovo", None),
        ("f", "", dob),
        ("g", "", dob),
    ]
    patients_df = table(
        spark,
        "patients",
        [dict(zip(["patient_id", "full_name", "birth_date"], r)) for r in records],
    )
    expected = [(pid, "a", 3) for pid in "abc"] + [(pid, pid, 1) for pid in "defg"]
    assert_same_rows(
        collect_rows(identity.build_identity_clusters(patients_df)), expected
    )
