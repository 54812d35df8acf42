"""Tests for the data quality audits against hand-computed values. All patients and corrupt files are synthetic."""

import math
from datetime import date

from pyspark.sql import functions as F

from cohortwise.operators import harmonization, identity, quality
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import (
    AS_OF,
    at,
    bundle,
    fact_resource,
    patient_resource,
    observation_row,
    table,
)


def test_bundle_audit_assigns_first_matching_status(spark):
    valid_bundle = bundle(
        patient_resource("p1"),
        fact_resource("Condition", "p1"),
        {"resourceType": "Location"},
    )
    bodies = {
        "0.bak": valid_bundle,
        "a.json": valid_bundle,
        "B.json": valid_bundle,
        "c.json": '{"entry": 5}',
        "d.json": "",
        "e.json": "",
    }
    files_df = table(
        spark,
        "bundle_files",
        [{"file_name": name, "body": body} for name, body in bodies.items()],
    )
    expected = [
        ("0.bak", "ignored", None, None, None, None),
        ("a.json", "ok", 3, 1, 1, "B.json"),
        ("B.json", "ok", 3, 1, 1, None),
        ("c.json", "no_patient", 0, 0, 0, None),
        ("d.json", "malformed", None, None, None, None),
        ("e.json", "malformed", None, None, None, None),
    ]
    assert_same_rows(collect_rows(quality.audit_bundles(files_df)), expected)


def test_counts_duplicates_orphans_and_dates_after_load_time(spark):
    rows_by_table = {
        "patients": [
            {"patient_id": "p", "birth_date": date(2025, 1, 1)},
            {"birth_date": date(2025, 1, 2)},
        ],
        "observations": [
            observation_row("p", "bmi", math.nan, "2025-01-01"),
            observation_row(
                "p", "bmi", math.nan, "2025-01-01", loaded_at=at("2024-12-31T23:59:59")
            ),
            observation_row("p", "bmi", None, "2025-01-01"),
            observation_row("P", "bmi", 1.0, None),
            observation_row("", "bmi", 1.0, None),
        ],
    }
    audit_df = quality.entity_quality_audit(
        {
            name: table(spark, name, rows_by_table.get(name, ()))
            for name in quality.EVENT_DATE_COLUMNS
        }
    )
    expected = [("patients", 2, 0, 1, 0, 0, 1), ("observations", 5, 1, 1, 1, 2, 1)]
    assert_same_rows(
        collect_rows(audit_df),
        expected + [(name, 0, 0, 0, 0, 0, 0) for name in ("conditions", "encounters")],
    )


def run_quality_audit(spark, **rows_by_table):
    tables = {
        name: table(spark, name, rows_by_table.get(name, ()))
        for name in quality.EVENT_DATE_COLUMNS
    }
    return {
        name: tuple(counts)
        for name, *counts in collect_rows(quality.entity_quality_audit(tables))
    }


def test_duplicate_check_is_null_safe_and_distinguishes_empty_ids(spark):
    rows = [{"patient_id": patient_id} for patient_id in (None, None, "", "p", "p")]
    audit = run_quality_audit(
        spark,
        patients=rows,
        conditions=rows,
        encounters=[*rows, *[{"patient_id": "p "}] * 2],
    )
    assert audit["patients"] == audit["conditions"] == (5, 2, 3, 0, 5, 0)
    assert audit["encounters"] == (7, 3, 3, 2, 7, 0)


def test_distinguishes_ids_on_hash_collision(spark):
    known_id = "patient-00000001"
    orphan_id = "p218938-FTDf0jXD"
    assert (
        spark.range(1)
        .select(F.xxhash64(F.lit(known_id)) == F.xxhash64(F.lit(orphan_id)))
        .first()[0]
    )
    readings = [
        observation_row(patient_id, "bmi", 25.0, "2024-01-01")
        for patient_id in (known_id, known_id, orphan_id)
    ]
    audit = run_quality_audit(
        spark, patients=[{"patient_id": known_id}], observations=readings
    )
    assert audit["observations"] == (3, 1, 0, 1, 0, 0)


def test_dominant_unit_excludes_null_and_breaks_ties_by_code_point(spark):
    readings_by_unit = {
        "kg/m2": [("a", 20.0), ("a", 23.0)],
        "KG/M2": [("a", 5.0), ("b", 5.0)],
    }
    readings_by_unit[None] = [("", 1.0)] * 3 + [("", 9.0)]
    rows = [
        observation_row(patient_id, "bmi", value, None, unit=unit)
        for unit in readings_by_unit
        for patient_id, value in readings_by_unit[unit]
    ]
    audit_df = quality.measure_unit_audit(
        table(
            spark, "observations", [*rows, observation_row("c", "bmi", math.nan, None)]
        )
    )
    expected = [
        ("kg/m2", 2, 25.0, 1, 21.5, False),
        ("KG/M2", 2, 25.0, 2, 5.0, True),
        (None, 4, 50.0, 0, 1.0, False),
    ]
    assert_same_rows(collect_rows(audit_df.drop("metric")), expected)


def test_unit_harmonization_lowers_risk_score_for_normal_value(spark):
    patients_df = table(
        spark,
        "patients",
        [{"patient_id": p, "birth_date": date(1980, 1, 1)} for p in "ab"],
    )
    rows = [
        observation_row(p, "hba1c", value, "2024-01-01", unit="mmol/mol")
        for p, value in [("a", 35.0), ("b", 48.0)]
    ]
    tables = patients_df, table(spark, "conditions"), table(spark, "observations", rows)
    expected = [("modéré", "faible", 1, -3.0), ("modéré", "modéré", 1, 0.0)]
    assert_same_rows(
        collect_rows(harmonization.compute_harmonized_risk_shift(*tables, AS_OF)),
        expected,
    )


def test_person_level_prevalence_combines_conditions_across_linked_ids(spark):
    person = {"full_name": "Noa Varno", "birth_date": date(1980, 1, 1)}
    patients_df = table(
        spark,
        "patients",
        [*({"patient_id": p, **person} for p in "aab"), {"patient_id": "c"}, {}],
    )
    labels = {"a": "diabetes", "b": "hypertension"}
    conditions_df = table(
        spark,
        "conditions",
        [{"patient_id": p, "condition_label": label} for p, label in labels.items()],
    )
    expected = [
        ("record", 5, 40.0, 20.0, 0.0),
        ("patient_id", 3, 100 / 3, 100 / 3, 0.0),
    ]
    expected.append(("person", 2, 50.0, 50.0, 50.0))
    assert_same_rows(
        collect_rows(
            identity.compute_prevalence_by_counting_unit(patients_df, conditions_df)
        ),
        expected,
    )
