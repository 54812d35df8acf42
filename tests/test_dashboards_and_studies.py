"""Tests for dashboards and studies, using hand-computed values. All patients and files are synthetic."""

import math
from unittest.mock import Mock

import pytest

from cohortwise.jobs import studies
from cohortwise.jobs.dashboard import DashboardSession
from cohortwise.jobs.ingest import MalformedBundleError, NoPatientsError
from cohortwise.operators import profiling, selection
from cohortwise.operators.selection import Selection
from cohortwise.sources.cohort_csv import write_cohort_csv
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import (
    AS_OF,
    bundle,
    cohort,
    fact_resource,
    patient_resource,
    table,
    write_bundle_folder,
)

HIGH_RISK = {"risk_score": 8, "risk_category": "élevé"}
PATIENTS = [
    {
        "gender": "female",
        "age": 30,
        "city": "Beta",
        "bmi": 20.0,
        "systolic_bp": 120.0,
        "diabetes": True,
        **HIGH_RISK,
    },
    {"gender": "female", "age": 31, "city": "Alpha", "bmi": 30.0, **HIGH_RISK},
    {
        "gender": None,
        "age": 50,
        "city": "Beta",
        "diabetes": True,
        "hypertension": True,
        "risk_score": 2,
    },
    {"gender": "male", "age": None},
]
FILTER_CHOICES = [
    {"choice_id": 1, "genders": []},
    {
        "choice_id": 2,
        "genders": ["female", "female", None],
        "age_min": 30,
        "age_max": 30,
    },
    {"choice_id": 3, "age_min": 31, "age_max": 30},
    {"choice_id": 4, "only_diabetes": True, "only_hypertension": True},
]


def figures(df):
    return {
        (section, item): value
        for section, item, value, *_ in collect_rows(
            df.select("section", "item", "value")
        )
    }


def test_kpis_by_saved_selection(spark):
    actual_df = selection.compute_kpis_by_selection(
        cohort(spark, PATIENTS), table(spark, "filter_choices", FILTER_CHOICES)
    )
    expected = [(1, 3, 200 / 3, 100 / 3, 6.0), (2, 1, 100.0, 0.0, 8.0)]
    expected += [(3, 0, None, None, None), (4, 1, 100.0, 100.0, 2.0)]
    assert_same_rows(collect_rows(actual_df), expected)


def test_filter_cube_distinguishes_null_gender_from_rollup(spark):
    cube_df = selection.build_filter_cube(cohort(spark, PATIENTS)).filter(
        "rolled_up IN (7, 15)"
    )
    actual_df = cube_df.select(
        "rolled_up", "gender", "n", "n_high_risk", "risk_score_sum"
    )
    assert_same_rows(
        collect_rows(actual_df),
        [(7, "female", 2, 2, 16), (7, None, 1, 0, 2), (15, None, 3, 2, 18)],
    )


def test_session_ignores_export_overwrite_and_computes_bins_per_selection(
    spark, tmp_path
):
    write_cohort_csv(cohort(spark, PATIENTS), tmp_path / "export")
    session = DashboardSession(spark, tmp_path / "export")
    write_cohort_csv(cohort(spark, []), tmp_path / "export")

    actual = collect_rows(
        session.panels_by_choice(table(spark, "filter_choices", FILTER_CHOICES))
    )

    nonempty_bins = {
        (choice, item, series)
        for choice, panel, item, series, n in actual
        if panel == "age" and n
    }
    unfiltered_bins = {(1, "1", "female"), (1, "2", "female"), (1, "20", None)}
    assert nonempty_bins == {*unfiltered_bins, (2, "11", "female"), (4, "11", None)}
    assert {choice: n for choice, panel, *_, n in actual if panel == "points"} == {
        1: 1,
        2: 1,
        3: 0,
        4: 0,
    }
    assert {panel for choice, panel, *_ in actual if choice == 3} == {
        "kpi",
        "risk",
        "points",
    }
    female_selection = Selection(genders=["female"])
    assert (
        session.patients(female_selection).count(),
        session.points(female_selection).count(),
    ) == (2, 1)


def test_high_risk_profile_breaks_mode_ties_by_smallest_value(spark):
    profile_df = profiling.profile_high_risk_patients(cohort(spark, PATIENTS)).filter(
        "n_unique IS NOT NULL"
    )
    actual_df = profile_df.select("attribute", "n", "n_unique", "top", "freq")
    assert_same_rows(
        collect_rows(actual_df),
        [("gender", 2, 1, "female", 2), ("city", 2, 2, "Alpha", 1)],
    )


def test_demographic_figures(spark):
    expected = {
        ("age_bin", str(number)): int(number in (1, 2, 20)) for number in range(1, 21)
    }
    expected |= {
        ("size", "patients"): 4,
        ("gender", "female"): 2,
        ("gender", "male"): 1,
    }
    expected |= {
        ("age", "mean"): 37,
        ("age", "min"): 30,
        ("age", "max"): 50,
        ("city", "Beta"): 2,
        ("city", "Alpha"): 1,
    }
    assert figures(studies.demographic_figures(cohort(spark, PATIENTS))) == expected


def test_clinical_figures_assign_age_30_to_first_age_group(spark):
    actual = figures(studies.clinical_figures(cohort(spark, PATIENTS)))
    assert [
        actual["prevalence", name]
        for name in ("diabetes", "hypertension", "comorbidity")
    ] == [50, 25, 25]
    assert [
        actual["diabetes_by_age", group] for group in ("18-29", "30-44", "45-59", "75+")
    ] == [100, 0, 100, None]
    assert [
        actual["bmi", item] for item in ("n", "mean", "std", "p25")
    ] == pytest.approx([2, 25, math.sqrt(50), 22.5])


def test_risk_figures(spark):
    actual = figures(studies.risk_figures(cohort(spark, PATIENTS)))
    assert [
        actual["category_pct", label] for label in ("faible", "modéré", "élevé")
    ] == [50, 0, 50]
    assert (
        actual["high_risk", "n"],
        actual["age", "p50"],
        actual["city", "n_unique"],
    ) == (2, 30.5, 2)


@pytest.mark.parametrize(
    ("body", "strict", "error"),
    [
        (bundle(patient_resource("p1")), True, MalformedBundleError),
        ("{}", False, NoPatientsError),
    ],
    ids=["strict", "no-patient"],
)
def test_failed_suite_records_all_rejected_files_and_no_figures(
    spark, tmp_path, body, strict, error
):
    malformed = {f"{number:02}.json": "{" for number in range(12)} | {
        "_cut.json": "{",
        "empty.json": "",
    }
    input_dir = write_bundle_folder(tmp_path / "in", {"sound.json": body, **malformed})
    with pytest.raises(error, match="00.json|No Patient"):
        studies.run_study_suite(spark, input_dir, tmp_path / "out", AS_OF, strict)
    expected = [("rejected_files", "malformed", name, None, None) for name in malformed]
    assert_same_rows(
        collect_rows(studies.read_study_suite(spark, tmp_path / "out")), expected
    )


def test_strict_and_lenient_runs_reuse_parsed_delivery(spark, tmp_path, monkeypatch):
    diabetes_bundle = bundle(
        patient_resource("p1"),
        fact_resource("Condition", "p1", code={"text": "Diabetes"}),
    )
    files = {
        "a.json": diabetes_bundle,
        "_copy.json": diabetes_bundle,
        "no-id.json": bundle(patient_resource(None)),
    }
    input_dir = write_bundle_folder(
        tmp_path / "in", {**files, "cut.json": "{", "empty.json": ""}
    )
    studies.run_study_suite(spark, input_dir, tmp_path / "alone", AS_OF)

    monkeypatch.setattr(
        studies, "parse_delivery", parse_spy := Mock(wraps=studies.parse_delivery)
    )
    delivery = studies.parse_study_folder(spark, input_dir)
    with pytest.raises(MalformedBundleError, match="cut.json"):
        studies.run_study_suite(
            spark, input_dir, tmp_path / "strict", AS_OF, strict=True, delivery=delivery
        )
    studies.run_study_suite(
        spark, input_dir, tmp_path / "lenient", AS_OF, delivery=delivery
    )

    outputs = {
        run: collect_rows(studies.read_study_suite(spark, tmp_path / run))
        for run in ("alone", "strict", "lenient")
    }
    rejected = [
        ("rejected_files", "malformed", name, None, None)
        for name in ("cut.json", "empty.json")
    ]
    assert parse_spy.call_count == 1
    assert ("demographics_study", "size", "patients", 3.0, None) in outputs["lenient"]
    assert_same_rows(outputs["lenient"], outputs["alone"])
    assert_same_rows(outputs["strict"], rejected)
