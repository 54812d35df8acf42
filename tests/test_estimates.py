"""Tests that approximate queries stay within their error bounds relative to exact results."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortwise.operators import sketches
from cohortwise.queries import estimates
from cohortwise.queries.catalog import expand_sql
from tests.comparison import connect_duckdb, collect_rows
from tests.samples import cohort


@pytest.fixture(params=["realistic_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_duckdb_query(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expand_sql(sql)).fetchall()


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    readings_sql = "SELECT metric, year(effective_date), value FROM {{tracked_observations}} WHERE value IS NOT NULL"
    for metric, year, value in run_duckdb_query(data_dir, readings_sql):
        for period in ["all", str(year)] if year else ["all"]:
            groups[metric, period].append(value)

    actual = collect_rows(estimates.approx_measure_quantiles(spark, data_dir))

    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for metric, period, n, *quantiles in actual:
        values = np.array(groups[metric, period])
        assert quantiles == sorted(quantiles)
        for fraction, estimate in zip(sketches.QUANTILES.values(), quantiles):
            assert (values < estimate).sum() <= (fraction + 0.005) * n + 1
            assert (values <= estimate).sum() >= (fraction - 0.005) * n - 1


def test_approx_distinct_patient_counts_are_within_five_percent(spark, data_dir):
    expected = run_duckdb_query(
        data_dir,
        """
        SELECT metric, period, count(*), count(DISTINCT patient_id)
        FROM (
            SELECT *, unnest([strftime(effective_date, '%Y-%m'), strftime(effective_date, '%Y'), 'all']) AS period
            FROM {{dated_readings}} WHERE patient_id <> ''
        )
        GROUP BY ALL ORDER BY ALL
        """,
    )
    actual = sorted(collect_rows(estimates.approx_patients_measured(spark, data_dir)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=2
    )


def test_merged_sketches_are_accurate_at_high_cardinality(spark):
    observations = spark.range(240_000).selectExpr(
        "string(id div 2) AS patient_id",
        "'39156-5' AS obs_code",
        "1D AS value",
        "timestamp_seconds(id % 12 * 2678400) AS effective_date",
    )
    actual = {
        period: n
        for _, period, _, n in collect_rows(
            sketches.approx_patients_measured(observations)
        )
    }
    assert actual["1970-03"] == pytest.approx(20_000, rel=0.05)
    assert actual["1970"] == pytest.approx(120_000, rel=0.05)


def assert_frequency_estimates(estimated_counts, exact_counts):
    total = sum(exact_counts.values())
    assert {label for label, n in exact_counts.items() if n > 0.005 * total} <= set(
        estimated_counts
    )
    for label, estimate in estimated_counts.items():
        assert (
            exact_counts[label] >= 0.004 * total
            and abs(estimate - exact_counts[label]) <= 0.001 * total
        )


def test_frequent_labels_are_within_error_bounds(spark, data_dir):
    labels = [
        label.lower()
        for (label,) in run_duckdb_query(
            data_dir, "SELECT condition_label FROM conditions"
        )
        if label
    ]
    counts = Counter(
        label
        for label in labels
        if "diabetes" not in label and "hypertension" not in label
    )
    assert_frequency_estimates(
        dict(collect_rows(estimates.approx_frequent_labels(spark, data_dir))), counts
    )


def test_frequent_labels_when_cardinality_exceeds_sketch_capacity(spark):
    label_expr = "CASE WHEN id % 10000 < 51 THEN 'just in' WHEN id % 10000 < 90 THEN 'just out' ELSE string(id) END"
    conditions = spark.range(0, 300_000, 1, 4).selectExpr(
        f"{label_expr} AS condition_label"
    )
    counts = Counter(label for (label,) in collect_rows(conditions))
    assert_frequency_estimates(
        dict(collect_rows(sketches.approx_frequent_labels(conditions))), counts
    )


def test_stratified_sample_is_representative_of_each_risk_category(spark, data_dir):
    points = run_duckdb_query(
        data_dir,
        """SELECT patient_id, bmi, systolic_bp, risk_category, age, gender FROM {{cohort_build}}
           WHERE bmi IS NOT NULL AND systolic_bp IS NOT NULL""",
    )
    sample = collect_rows(estimates.bmi_bp_sample(spark, data_dir))

    assert Counter(row[:6] for row in sample) <= Counter(points)
    for category in {point[3] for point in points}:
        stratum, sampled = (
            [row for row in rows if row[3] == category] for rows in (points, sample)
        )
        assert len(sampled) == min(200, len(stratum))
        assert {row[6] for row in sampled} == {len(stratum) / len(sampled)}
        for axis in (1, 2):
            stratum_values, sample_values = (
                np.sort([row[axis] for row in rows]) for rows in (stratum, sampled)
            )
            ecdfs = [
                np.searchsorted(values, stratum_values, "right") / len(values)
                for values in (stratum_values, sample_values)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.2


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    point = {"bmi": 25.0, "systolic_bp": 120.0}
    ids = (
        ["hot"] * 1000
        + [f"pair {n}" for n in range(500)] * 2
        + [f"single {n}" for n in range(1000)]
    )
    cohort_df = cohort(spark, [{**point, "patient_id": pid} for pid in ids])

    def sample_ids(df, seed):
        return sorted(
            row[0]
            for row in collect_rows(sketches.bmi_bp_sample(df, size=900, seed=seed))
        )

    first_sample = sample_ids(cohort_df, seed=1)
    assert (
        first_sample
        == sample_ids(cohort_df.repartition(5), seed=1)
        != sample_ids(cohort_df, seed=2)
    )
    assert all(
        250 <= n <= 350
        for n in Counter(pid.split()[0] for pid in first_sample).values()
    )
