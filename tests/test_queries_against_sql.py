"""Test that each query with a SQL equivalent returns the same result as that SQL in DuckDB."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortwise.jobs.ingest import NoPatientsError
from cohortwise.queries.catalog import load_equivalent_sql, discover_queries, sql_files
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(name for name in QUERIES if name in sql_files())
QUERIES_WITHOUT_SQL = sorted(name for name in QUERIES if name not in sql_files())
STUDY_QUERIES = [name for name in QUERIES_WITH_SQL if name.endswith("_study")]
CASES = [
    (name, dataset)
    for name in QUERIES_WITH_SQL
    for dataset in ("realistic", "awkward", "empty")
    if dataset != "empty" or name not in STUDY_QUERIES
]
ORDERED_QUERIES = {
    "diabetes_by_age_band",
    "gender_counts",
    "gender_domain",
    "high_risk_cities",
    "risk_category_counts",
    "risk_category_share",
    "risk_category_summary",
    "risk_preview",
    "risk_score_distribution",
    "top_cities",
}


def check_against_sql(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir),
        load_equivalent_sql(name),
        data_dir,
        ordered=name in ORDERED_QUERIES,
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently in separate Spark sessions, since one alone leaves most cores idle."""
    data_dirs = {"awkward": awkward_dir, "empty": empty_dir}
    if "TEST_DATA_DIR" in os.environ:
        data_dirs["realistic"] = request.getfixturevalue("realistic_dir")
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            check_against_sql,
            spark.newSession(),
            case["name"],
            data_dirs[case["tables"]],
        )
        for case in selected_cases
        if case["tables"] in data_dirs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_equivalent_sql(request, comparisons, name, tables):
    request.getfixturevalue(f"{tables}_dir")
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", STUDY_QUERIES)
def test_study_raises_without_patients(spark, empty_dir, name):
    with pytest.raises(NoPatientsError, match="bundle_files"):
        QUERIES[name](spark, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_schema_is_unchanged_for_empty_input(spark, awkward_dir, empty_dir, name):
    populated_result, empty_result = (
        QUERIES[name](spark, data_dir) for data_dir in (awkward_dir, empty_dir)
    )
    assert populated_result.dtypes == empty_result.dtypes
    assert len(populated_result.collect()) >= len(empty_result.collect())
