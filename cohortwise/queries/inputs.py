"""Default reporting period and shared input loaders for the built-in queries.

Each cohort query builds only the part of the cohort it needs from the entity tables. To run many queries,
materialize the cohort once instead: if the data directory contains ``cohort.parquet`` but no
``patients.parquet``, these queries read the stored cohort.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortwise.definitions import DISEASES, METRICS, SCORED_METRICS, get_metric_codes
from cohortwise.jobs.dataset import cohort_from_tables, load_cohort
from cohortwise.operators.bundles import parse_resources
from cohortwise.operators.cohort import with_age, with_flags
from cohortwise.plans.staging import create_scratch_dir
from cohortwise.schemas import PATIENT_SCHEMA, RESOURCE_TYPES
from cohortwise.sources.cohort_csv import write_cohort_csv
from cohortwise.sources.tables import has_table, read_inbox, read_table, table_path

# Default as-of date for computing ages, and the range of full years covered by history queries.
REPORT_DATE = date(2026, 8, 18)
FIRST_YEAR = 2019
LAST_YEAR = 2025


def read_inbox_resources(
    spark: SparkSession, data_dir: str, *resource_types: str
) -> DataFrame:
    """Parse resources of the given types (all four by default) from the bundle inbox."""
    return parse_resources(
        read_inbox(spark, data_dir), resource_types or RESOURCE_TYPES
    )


def _is_stored_cohort(spark: SparkSession, data_dir: str) -> bool:
    return has_table(spark, data_dir, "cohort") and not has_table(
        spark, data_dir, "patients"
    )


def load_cohort_with_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Load the cohort with at least the given metrics. Request all scored metrics to guarantee a risk score."""
    if _is_stored_cohort(spark, data_dir):
        return load_cohort(spark, table_path(data_dir, "cohort"), as_of)
    cohort = cohort_from_tables(spark, data_dir, as_of, get_metric_codes(metrics))
    return (
        cohort
        if set(SCORED_METRICS) <= set(metrics)
        else cohort.drop("risk_score", "risk_category")
    )


def load_scored_patients(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Load the scored cohort for queries that need only the metrics used by the risk score."""
    return load_cohort_with_metrics(spark, data_dir, as_of, SCORED_METRICS)


def load_patients_with_flags(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Load patients with age and disease flags, without reading observations."""
    if _is_stored_cohort(spark, data_dir):
        return load_cohort_with_metrics(spark, data_dir, as_of).select(
            *PATIENT_SCHEMA, "age", *DISEASES
        )
    return with_flags(
        load_patients_with_age(spark, data_dir, as_of),
        read_table(spark, data_dir, "conditions"),
    )


def load_patients_with_age(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Load patients with ``age``, without reading any fact tables."""
    if _is_stored_cohort(spark, data_dir):
        return load_cohort_with_metrics(spark, data_dir, as_of).select(
            *PATIENT_SCHEMA, "age"
        )
    return with_age(
        read_table(spark, data_dir, "patients").select(*PATIENT_SCHEMA), as_of
    )


def export_cohort_to_scratch(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> str:
    """Export the cohort as CSV to a scratch directory and return its path."""
    path = create_scratch_dir(spark, "cohort-export")
    write_cohort_csv(load_cohort_with_metrics(spark, data_dir, as_of), path)
    return path
