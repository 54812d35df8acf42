"""Tests for condition flags, latest observations, risk scoring and the cohort build, using hand-computed values."""

import math
from datetime import date
from itertools import product

import pytest

from cohortwise.operators import facts, registries
from cohortwise.operators.cohort import build_cohort
from cohortwise.operators.scoring import with_risk_score
from cohortwise.plans.frames import create_local_dataframe
from cohortwise.schemas import COHORT_SCHEMA, TABLE_SCHEMAS
from cohortwise.sources.tables import read_table, read_tables
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import AS_OF, observation_row, table


def make_conditions_df(spark, *pairs):
    return table(
        spark,
        "conditions",
        [{"patient_id": pid, "condition_label": label} for pid, label in pairs],
    )


def test_chronic_flags_match_label_substrings(spark):
    conditions = make_conditions_df(
        spark,
        ("both", "Type 2 DIABETES mellitus"),
        ("both", "Essential hypertension"),
        ("friend", "Prediabetes"),
        ("near", "Diabetic retinopathy"),
        ("blank", None),
    )
    expected = [
        ("both", True, True),
        ("friend", True, False),
        ("near", False, False),
        ("blank", False, False),
    ]
    assert_same_rows(collect_rows(facts.compute_chronic_flags(conditions)), expected)


def test_latest_observation_handles_missing_values_null_dates_and_ties(spark):
    observations = [
        observation_row("newer", "bmi", 9.0, "2024-01-01"),
        observation_row("newer", "bmi", 2.0, "2024-01-01T00:00:00.000001"),
        observation_row("missing", "bmi", 1.0, "2024-01-01"),
        observation_row("missing", "bmi", None, "2024-02-01"),
        observation_row("missing", "bmi", math.nan, "2024-03-01"),
        observation_row("undated", "bmi", 9.0, "9999-01-01"),
        observation_row("undated", "bmi", 3.0, None),
        observation_row("tied", "bmi", 4.0, "2024-01-01"),
        observation_row("tied", "bmi", -5.0, "2024-01-01"),
        observation_row("none", "bmi", math.nan, None),
    ]
    latest = collect_rows(
        facts.get_latest_observations(table(spark, "observations", observations))
    )
    assert {pid: value for pid, _, value in latest} == {
        "newer": 2,
        "missing": 1,
        "undated": 3,
        "tied": 4,
        "none": None,
    }


@pytest.mark.parametrize(
    "observations", [[], [observation_row("p1", "bmi", 20.0, None)]]
)
def test_pivot_always_returns_all_measure_columns(spark, observations):
    long_df = table(spark, "observations", observations).select(
        "patient_id", "obs_code", "value", "effective_date"
    )
    wide_df = facts.pivot_latest_measures(long_df)
    assert wide_df.columns == [
        "patient_id",
        "bmi",
        "diastolic_bp",
        "glucose",
        "hba1c",
        "systolic_bp",
    ]
    assert collect_rows(wide_df) == [("p1", 20.0, None, None, None, None)] * len(
        observations
    )


@pytest.mark.parametrize(
    ("name", "points"),
    [
        ("age", {-1: 0, 39: 0, 40: 1, 54: 1, 55: 2, 69: 2, 70: 3, 999: 3}),
        ("bmi", {24.9: 0, 25: 1, 29.9: 1, 30: 2, 34.9: 2, 35: 3}),
        ("systolic_bp", {129: 0, 130: 1, 139: 1, 140: 2, 159: 2, 160: 3}),
        ("hba1c", {5.6: 0, 5.7: 1, 6.4: 1, 6.5: 3}),
    ],
)
def test_risk_score_threshold_boundaries_with_other_columns_missing(
    spark, name, points
):
    values = [*map(float, points), math.nan, None]
    scored_df = with_risk_score(
        create_local_dataframe(spark, [[value] for value in values], {name: "double"})
    )
    assert [score for _, score, _ in collect_rows(scored_df)] == [
        *points.values(),
        0,
        0,
    ]


def test_risk_scores_and_categories(spark):
    screenings = [
        (1, 25, 22.0, 118.0, 5.2, False, False),
        (2, 70, None, None, None, None, None),
        (3, None, None, None, None, True, True),
        (4, 70, None, None, None, True, True),
        (5, 70, 25.0, None, None, True, True),
        (6, 60, 31.0, 145.0, 6.1, True, False),
        (7, 80, 36.0, 165.0, 7.5, True, True),
    ]
    scored = collect_rows(
        with_risk_score(
            create_local_dataframe(spark, screenings, TABLE_SCHEMAS["screenings"])
        )
    )
    assert [row[-2] for row in scored] == [0, 3, 4, 7, 8, 9, 16]
    assert [row[-1] for row in scored] == ["faible"] * 2 + ["modéré"] * 2 + [
        "élevé"
    ] * 3


def test_risk_score_is_monotonic_in_each_input(spark):
    levels = [
        (20, 40, 55, 70),
        (20.0, 30.0, 35.0),
        (120.0, 130.0, 160.0),
        (5.0, 5.7, 6.5),
        *[(False, True)] * 2,
    ]
    df = create_local_dataframe(
        spark,
        [(0, *inputs) for inputs in product(*levels)],
        TABLE_SCHEMAS["screenings"],
    )
    scores = {row[1:7]: row[7] for row in collect_rows(with_risk_score(df))}
    for low, high in product(scores, repeat=2):
        if all(a <= b for a, b in zip(low, high)):
            assert scores[low] <= scores[high]


def test_cohort_has_one_row_per_patient_record(spark):
    patient = {"patient_id": "p1", "birth_date": date(1947, 8, 7)}
    patients = table(
        spark,
        "patients",
        [patient, patient, {"patient_id": None}, {"patient_id": "P1"}],
    )
    conditions = make_conditions_df(
        spark, ("p1", "diabetes"), ("p1", "hypertension"), ("stranger", "diabetes")
    )
    measures = {
        "bmi": 30.4,
        "diastolic_bp": 87.0,
        "glucose": 146.0,
        "hba1c": 7.4,
        "systolic_bp": 160.0,
    }
    observations = table(
        spark,
        "observations",
        [observation_row("p1", *measure, None) for measure in measures.items()],
    )

    cohort_df = build_cohort(patients, conditions, observations, AS_OF)

    assert cohort_df.dtypes == list(COHORT_SCHEMA.items())
    matched = ("p1", 79, True, True, *measures.values(), 15, "élevé")
    defaults = (None, False, False, None, None, None, None, None, 0, "faible")
    assert_same_rows(
        [(row[0], *row[7:]) for row in collect_rows(cohort_df)],
        [matched, matched, (None, *defaults), ("P1", *defaults)],
    )


def test_cohort_supports_custom_codes_and_keywords(spark):
    patients = table(spark, "patients", [{"patient_id": "p1"}])
    observations = [
        observation_row("p1", "bmi", 20.0, "2020-01-01"),
        observation_row("p1", "bmi", 36.0, "2021-01-01", obs_code="LOCAL-BMI"),
        observation_row("p1", "bmi", 72.0, "2021-01-01", obs_code="PULSE"),
    ]
    cohort_df = build_cohort(
        patients,
        make_conditions_df(spark, ("p1", "Wheezing, 50% o'clock")),
        table(spark, "observations", observations),
        codes={"39156-5": "bmi", "LOCAL-BMI": "bmi", "PULSE": "heart rate"},
        keywords={"lung trouble": ["asthma", "50% o'clock"], "gout": ["g.ut"]},
    )
    actual_df = cohort_df.select(
        "lung trouble", "gout", "bmi", "heart rate", "risk_score"
    )
    assert collect_rows(actual_df) == [(True, False, 36, 72, 3)]


def test_cohort_is_independent_of_partitioning(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, "patients", "conditions", "observations")
    repartitioned_df = build_cohort(*(df.repartition(7) for df in tables), AS_OF)
    assert_same_rows(
        collect_rows(repartitioned_df), collect_rows(build_cohort(*tables, AS_OF))
    )


def test_keyword_flags_match_above_and_below_inline_limit(spark, awkward_dir):
    conditions = read_table(spark, awkward_dir, "conditions")
    edge_cases = [
        {"flag_name": "all", "keyword": ""},
        {"flag_name": "long", "keyword": "x" * 40 + " diabetes"},
    ]
    keywords = read_table(spark, awkward_dir, "disease_keywords").union(
        table(spark, "disease_keywords", edge_cases)
    )

    inline_rows = collect_rows(registries.compute_keyword_flags(conditions, keywords))

    assert {row[1] for row in inline_rows} == {"sugar", "heart", "odd", "all", "long"}
    assert_same_rows(
        collect_rows(
            registries.compute_keyword_flags(conditions, keywords, max_inline=2)
        ),
        inline_rows,
    )


def test_single_flag_with_max_inline_keywords(spark):
    keywords = [
        {"flag_name": "any", "keyword": f"<{n}>"}
        for n in range(registries.MAX_INLINE_KEYWORDS)
    ]
    conditions = make_conditions_df(spark, ("p1", "<0> and <199>"), ("p2", "<200>"))
    registry = registries.compute_keyword_flags(
        conditions, table(spark, "disease_keywords", keywords)
    )
    assert collect_rows(registry) == [("p1", "any", 1, None)]


@pytest.mark.parametrize("n_keywords", [19, 201, 5000])
def test_keywords_match_literally_for_any_list_size(spark, n_keywords):
    literals = {
        "question": "?",
        "emoji": "e 😀",
        "other-emoji": "😁",
        "dot": "f.ne",
        "long": "feels fine 😀!",
    }
    filler = [(f"flag{n % 7}", f"feels {n}") for n in range(n_keywords - len(literals))]
    keywords = [
        {"flag_name": flag, "keyword": keyword}
        for flag, keyword in [*literals.items(), *filler]
    ]
    conditions = make_conditions_df(
        spark, ("p1", "Feels fine 😀"), ("p2", "Why?"), ("p3", None)
    )
    registry = registries.compute_keyword_flags(
        conditions, table(spark, "disease_keywords", keywords)
    )
    assert_same_rows(
        collect_rows(registry), [("p1", "emoji", 1, None), ("p2", "question", 1, None)]
    )


def test_configured_measures_break_ties_by_value_then_code(spark):
    readings = [
        ("a", 9.0, "2020-01-01"),
        ("a", 5.0, "2021-01-01"),
        ("b", 5.0, "2021-01-01"),
        ("c", 4.0, "2021-01-01"),
    ]
    rows = [
        observation_row("p", "bmi", value, day, obs_code=code)
        for code, value, day in [*readings, ("c", math.nan, None)]
    ]
    codes = table(
        spark, "metric_codes", [{"obs_code": code, "metric": "waist"} for code in "abc"]
    )
    (actual,) = collect_rows(
        registries.get_configured_latest_measures(
            table(spark, "observations", rows), codes
        )
    )
    assert (*actual[:4], actual[4].year, actual[5]) == ("p", "waist", 5.0, "b", 2021, 4)


def test_custom_column_names_allow_special_characters_and_reject_collisions(spark):
    tables = (
        table(spark, "patients", [{"patient_id": "p"}]),
        make_conditions_df(spark, ("p", "Diabète")),
        table(
            spark,
            "observations",
            [observation_row("p", "bmi", 35.0, None, obs_code=code) for code in "ab"],
        ),
    )
    keywords = {
        "diabetes": ["diabète"],
        "bmi": ["diab"],
        "a.`b`": [f"<{n}>" for n in range(3000)],
    }
    row = (
        build_cohort(*tables, AS_OF, {"a": "value", "b": "hba1c"}, keywords)
        .drop(*TABLE_SCHEMAS["patients"], "age")
        .first()
    )
    flags = {"diabetes": True, "bmi": True, "a.`b`": False}
    assert row.asDict() == {
        **flags,
        "hba1c": 35.0,
        "value": 35.0,
        "risk_score": 5,
        "risk_category": "modéré",
    }

    assert build_cohort(*tables, AS_OF, {}, {}).first().risk_score == 0
    for codes, keywords in [
        ({"a": "Age"}, {}),
        ({"a": "gout"}, {"gout": ["x"]}),
        ({}, {"risk_score": ["x"]}),
    ]:
        with pytest.raises(ValueError, match="clash"):
            build_cohort(*tables, AS_OF, codes, keywords)
