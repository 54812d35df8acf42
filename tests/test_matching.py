"""Tests for case-control matching, using an augmenting-path maximum bipartite matching as the reference."""

import random
from collections import Counter
from datetime import date, timedelta

from cohortwise.operators.matching import match_controls
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import at, table


def run_control_matching(spark, patient_rows, case_ids):
    conditions = table(
        spark,
        "conditions",
        [{"patient_id": case, "condition_label": "Diabetes"} for case in case_ids],
    )
    return collect_rows(
        match_controls(
            table(spark, "patients", patient_rows).repartition(3), conditions
        )
    )


def born(patient_id, day_offset, **overrides):
    birth_date = date(1960, 1, 1) + timedelta(days=day_offset)
    return {
        "patient_id": patient_id,
        "gender": "female",
        "state": "North",
        "birth_date": birth_date,
        **overrides,
    }


def test_matching_prefers_more_pairs_over_nearest_control(spark):
    records = [
        born("old", 365),
        born("young", 730),
        born("too-young", 1500),
        born("far", 0),
        born("near", 365),
    ]
    records += [born("a-day-off", 1866), born("moved", 1500)]
    records += [born("moved", 1500, state="South", loaded_at=at("2026-01-01"))]
    actual = run_control_matching(
        spark,
        [*records, born("unplaced", 0, state=None)],
        ["old", "young", "too-young", "unplaced"],
    )
    expected_pairs = [("old", "far"), ("young", "near"), ("too-young", None)]
    assert_same_rows(
        actual,
        [
            ("diabetes", case, "female", "North", control, 2)
            for case, control in expected_pairs
        ],
    )


def test_matching_maximizes_pairs_regardless_of_row_order(spark):
    rng = random.Random(1)
    day_offsets = [
        rng.choice([0, rng.randrange(40_000), rng.randrange(3000)]) for _ in range(300)
    ]
    patients = {
        f"p{i}": born(f"p{i}", offset, gender=rng.choice("fm"))
        for i, offset in enumerate(day_offsets)
    }
    case_ids = rng.sample(sorted(patients), 140)

    def is_eligible_pair(case, control):
        gap_days = abs(
            patients[case]["birth_date"] - patients[control]["birth_date"]
        ).days
        return (
            control not in case_ids
            and patients[case]["gender"] == patients[control]["gender"]
            and gap_days <= 365
        )

    def augment_matching(case, visited):
        for control in (
            candidate
            for candidate in patients
            if candidate not in visited and is_eligible_pair(case, candidate)
        ):
            visited.add(control)
            if control not in case_by_control or augment_matching(
                case_by_control[control], visited
            ):
                case_by_control[control] = case
                return True
        return False

    case_by_control = {}
    max_pairs_by_gender = Counter(
        patients[case]["gender"] for case in case_ids if augment_matching(case, set())
    )

    actual = run_control_matching(spark, list(patients.values()), case_ids)

    pairs = [(case, control) for _, case, _, _, control, _ in actual if control]
    assert sorted(row[1] for row in actual) == sorted(case_ids) and all(
        is_eligible_pair(*pair) for pair in pairs
    )
    assert (
        len(pairs)
        == len({control for _, control in pairs})
        == max_pairs_by_gender.total()
    )
    assert {(row[2], row[-1]) for row in actual} == set(max_pairs_by_gender.items())
    assert_same_rows(
        run_control_matching(spark, [*reversed(patients.values())] * 2, case_ids),
        actual,
    )
