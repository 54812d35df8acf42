"""Tests for the models, using NumPy reference implementations, invariants and holdout evaluation."""

import random

import numpy as np
import pytest

from cohortwise.models import (
    NotConvergedError,
    breakpoints,
    disease_factors,
    imputation,
    profiles,
    screening,
    segments,
)
from cohortwise.queries.cohort import cohort_build
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import cohort


@pytest.fixture(scope="module")
def realistic(spark, realistic_dir):
    return cohort_build(spark, realistic_dir)


@pytest.fixture(scope="module", params=["realistic_dir", "awkward_dir"])
def any_cohort(spark, request):
    return cohort_build(spark, request.getfixturevalue(request.param))


def roc_auc(scores, is_case):
    differences = np.subtract.outer(scores[is_case], scores[~is_case])
    return ((differences > 0) + 0.5 * (differences == 0)).mean()


def test_adjusted_odds_ratios_match_newtons_method(any_cohort):
    patients = any_cohort.toPandas()
    patients = patients[
        patients.age.between(18, 120)
        & patients.bmi.between(10, 80)
        & patients.gender.isin(["female", "male"])
    ]
    expected = []
    for disease, other_disease in [
        ("diabetes", "hypertension"),
        ("hypertension", "diabetes"),
    ]:
        terms = {
            "intercept": np.ones(len(patients)),
            "age_decade": (patients.age - 50) / 10,
            "bmi_5": (patients.bmi - 25) / 5,
            "male": patients.gender == "male",
            "other_disease": patients[other_disease],
        }
        design, beta = np.column_stack(list(terms.values())).astype(float), np.zeros(5)
        for _ in range(30):
            probs = 1 / (1 + np.exp(-design @ beta))
            beta += np.linalg.solve(
                design.T * (probs * (1 - probs)) @ design,
                design.T @ (patients[disease] - probs),
            )
        expected += [
            (disease, term, len(patients), float(odds_ratio))
            for term, odds_ratio in zip(terms, np.exp(beta))
        ]

    assert_same_rows(
        collect_rows(disease_factors.fit_disease_factor_model(any_cohort)), expected
    )


def test_odds_ratios_are_null_under_perfect_separation(spark):
    rng = random.Random(2)
    patients = [
        {
            "age": age,
            "bmi": rng.uniform(18, 40),
            "gender": rng.choice(["female", "male"]),
            "diabetes": age >= 50,
            "hypertension": rng.random() < 0.5,
        }
        for age in range(20, 80)
    ]
    actual = collect_rows(
        disease_factors.fit_disease_factor_model(cohort(spark, patients))
    )
    assert {
        (disease, n, odds_ratio is None) for disease, _, n, odds_ratio in actual
    } == {
        ("diabetes", 60, True),
        ("hypertension", 60, False),
    }


def test_imputation_matches_least_squares(any_cohort):
    # Mask some HbA1c values to ensure there are untested patients to impute.
    masked_df = any_cohort.selectExpr(
        "* EXCEPT (hba1c)", "if(hash(patient_id) % 4 = 0, NULL, hba1c) AS hba1c"
    )
    patients = masked_df.toPandas().assign(intercept=1)
    patients = patients[
        patients.age.between(18, 120)
        & patients.bmi.between(10, 80)
        & patients.glucose.between(40, 400)
    ]
    tested = patients[patients.hba1c.between(3, 20)]
    untested = patients[patients.hba1c.isna()]
    terms = ["intercept", "age", "bmi", "glucose", "diabetes"]
    estimates = (
        untested[terms].to_numpy(float)
        @ np.linalg.lstsq(tested[terms].to_numpy(float), tested.hba1c)[0]
    )
    expected = [
        (
            row.patient_id,
            int(row.age),
            row.risk_score,
            value,
            row.risk_score + (value >= 5.7) + 2 * (value >= 6.5),
        )
        for row, value in zip(untested.itertuples(), estimates.tolist())
    ]

    assert expected
    assert_same_rows(collect_rows(imputation.impute_hba1c(masked_df)), expected)


def test_imputation_returns_null_for_rank_deficient_fit(spark):
    patient = {"age": 50, "bmi": 25.0, "glucose": 100.0, "risk_score": 2}
    cohort_df = cohort(
        spark,
        [
            {**patient, "hba1c": 5.0},
            {**patient, "hba1c": 6.0},
            {**patient, "patient_id": "untested"},
        ],
    )
    assert collect_rows(imputation.impute_hba1c(cohort_df)) == [
        ("untested", 50, 2, None, 2)
    ]


def test_screening_model_holdout_metrics(realistic):
    probabilities_df = screening.diabetes_probabilities(realistic)
    patients = probabilities_df.join(
        realistic.select("patient_id", "hba1c").distinct(), "patient_id"
    ).toPandas()
    holdout = patients[patients.held_out]
    is_case = holdout.diabetes.to_numpy()
    scores = holdout.probability.to_numpy()

    assert patients.patient_id.is_unique and patients.probability.between(0, 1).all()
    assert (patients.held_out == patients.patient_id.str[-1].isin(list("0123"))).all()
    assert abs(scores.mean() - is_case.mean()) <= 0.06
    assert roc_auc(scores, is_case) >= roc_auc(
        holdout.hba1c.fillna(5.7).to_numpy(), is_case
    )
    metrics = (
        is_case.mean(),
        scores.mean(),
        ((scores - is_case) ** 2).mean(),
        roc_auc(scores, is_case),
    )
    assert screening.evaluate_holdout(probabilities_df).first() == pytest.approx(
        (len(holdout), is_case.sum(), *metrics)
    )


def test_holdout_labels_and_risk_score_do_not_leak_into_model(any_cohort):
    altered_df = any_cohort.drop("risk_score", "risk_category").withColumn(
        "diabetes", any_cohort["diabetes"] != screening.is_held_out()
    )
    before_df, after_df = (
        screening.diabetes_probabilities(df).drop("diabetes")
        for df in (any_cohort, altered_df)
    )
    assert_same_rows(collect_rows(after_df), collect_rows(before_df))


def assert_valid_segments(patients):
    features = patients[list(segments.FEATURES)].astype(float)
    standardized = (
        (features - features.mean()) / features.std().where(features.nunique() > 1)
    ).fillna(0)
    centroids = standardized.groupby(patients.segment).mean()
    distances = np.linalg.norm(
        standardized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    def compute_inertia(labels):
        return (
            ((standardized - standardized.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert list(centroids.index) == [1, 2, 3] and centroids.age.is_monotonic_increasing
    assert (distances.argmin(axis=1) + 1 == patients.segment).mean() >= 0.95
    assert compute_inertia(patients.segment) <= compute_inertia(patients.risk_category)
    assert patients.groupby(list(segments.FEATURES)).segment.nunique().max() == 1


def test_segments_are_compact_and_ordered_by_age(any_cohort):
    patients = segments.patient_segments(any_cohort).toPandas()
    plausibility_filter = "age BETWEEN 0 AND 120 AND bmi BETWEEN 10 AND 80 AND systolic_bp BETWEEN 60 AND 260"
    assert (
        len(patients)
        == any_cohort.where(plausibility_filter).where("hba1c BETWEEN 3 AND 20").count()
    )
    assert_valid_segments(patients)


def test_segmentation_handles_single_risk_category_and_constant_columns(spark):
    patients = [
        {"age": age, "bmi": 22.1, "systolic_bp": 110.0 + age % 7, "hba1c": 5.1}
        for age in range(40)
    ]
    assert_valid_segments(segments.patient_segments(cohort(spark, patients)).toPandas())
    assert [
        row[-1]
        for row in collect_rows(
            segments.patient_segments(cohort(spark, patients[:1] * 3))
        )
    ] == [1, 1, 1]


def test_age_breakpoints_detect_score_steps_and_break_ties_by_youngest_age(spark):
    def compute_age_ranges(score_by_age):
        cohort_df = cohort(
            spark,
            [{"age": age, "risk_score": score} for age, score in score_by_age.items()],
        )
        return collect_rows(breakpoints.risk_age_breakpoints(cohort_df))

    stepped_scores = {-1: 16, 20: 1, 35: 1, 50: 4, 51: 6, 80: 12, 121: 0}
    assert compute_age_ranges(stepped_scores) == [
        (1, 20, 35, 2, 1.0),
        (2, 50, 51, 2, 5.0),
        (3, 80, 80, 1, 12.0),
    ]
    assert [row[1:3] for row in compute_age_ranges(dict.fromkeys(range(6), 3))] == [
        (0, 0),
        (1, 1),
        (2, 5),
    ]
    assert compute_age_ranges({20: 1, 30: 2}) == []


def test_profile_search_recovers_synthetic_high_risk_subgroups(spark):
    rng = random.Random(3)
    patients = []
    for i in range(6000):
        patient = {
            "patient_id": f"{i:x}",
            "age": rng.choice([*range(18, 90), None]),
            "gender": rng.choice(["female", "male", None]),
            "state": rng.choice(["North", "South", "O'Hara"]),
            "bmi": rng.uniform(18, 40),
        }
        comorbidity_rate = 0.03
        if patient["gender"] == "male" and patient["bmi"] >= 35:
            comorbidity_rate = 0.5
        if patient["state"] == "O'Hara" and (patient["age"] or 0) >= 70:
            comorbidity_rate = 1.0
        is_comorbid = rng.random() < comorbidity_rate
        patients.append(
            {**patient, "diabetes": is_comorbid, "hypertension": is_comorbid}
        )

    actual = profiles.find_vulnerable_profiles(
        cohort(spark, patients), min_share=0.06
    ).collect()

    assert [row.profile for row in actual] == [
        r"age >= 70 AND state = 'O\'Hara'",
        "bmi >= 35 AND gender = 'male'",
    ]
    assert (
        cohort(spark, patients).where(actual[0].profile).count()
        == actual[0].n
        == actual[0].n_comorbid
    )


def test_profiles_match_cohort_counts_and_generalize_to_holdout(realistic):
    actual = profiles.find_vulnerable_profiles(realistic).collect()
    overall_pct = (
        100 * realistic.where("diabetes AND hypertension").count() / realistic.count()
    )

    assert [row.rank for row in actual] == list(range(1, len(actual) + 1)) and 1 <= len(
        actual
    ) <= 5
    assert actual[0].held_out_pct > 3 * overall_pct
    for row in actual:
        subgroup_df = realistic.where(row.profile)
        assert (row.n, row.n_comorbid) == (
            subgroup_df.count(),
            subgroup_df.where("diabetes AND hypertension").count(),
        )
        assert (
            row.lift == pytest.approx(row.comorbidity_pct / overall_pct)
            and row.lift > 1
        )


@pytest.mark.parametrize(
    "fit", [segments.patient_segments, screening.diabetes_probabilities]
)
def test_fit_raises_if_not_converged_within_max_iterations(spark, awkward_dir, fit):
    with pytest.raises(NotConvergedError, match="after 1 iterations"):
        fit(cohort_build(spark, awkward_dir), max_iterations=1)
