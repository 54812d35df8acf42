"""Queries for the scored cohort, its intermediate build steps and its exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortwise.jobs import dataset, releases, sql_reports
from cohortwise.operators import cohort, facts, profiling, registries
from cohortwise.plans.staging import create_scratch_dir
from cohortwise.queries.inputs import (
    REPORT_DATE,
    load_patients_with_age,
    load_cohort_with_metrics,
    export_cohort_to_scratch,
    load_patients_with_flags,
    load_scored_patients,
)
from cohortwise.sources.cohort_csv import read_cohort_csv
from cohortwise.sources.tables import read_table

# This salt is public and for examples only. Production releases must use a secret salt.
EXAMPLE_SALT = "study-2026"


def patient_age(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each patient record's age in completed 365-day years."""
    return load_patients_with_age(spark, data_dir, as_of).select(
        "patient_id", "birth_date", "age"
    )


def chronic_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute diabetes and hypertension flags for every patient with a recorded condition."""
    return facts.compute_chronic_flags(read_table(spark, data_dir, "conditions"))


def tracked_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations for the five tracked codes, with their metric names."""
    return facts.tracked_observations(
        read_table(spark, data_dir, "observations").drop("loaded_at")
    )


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per patient and tracked metric."""
    return facts.get_latest_observations(read_table(spark, data_dir, "observations"))


def latest_observations_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest values of all five metrics to one row per patient with measurements."""
    return facts.pivot_latest_measures(read_table(spark, data_dir, "observations"))


def keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a disease registry from user-defined keyword lists."""
    keywords = read_table(spark, data_dir, "disease_keywords")
    return registries.compute_keyword_flags(
        read_table(spark, data_dir, "conditions"), keywords
    )


def configured_latest_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest values for a user-defined code list, each with its code and date."""
    codes = read_table(spark, data_dir, "metric_codes")
    return registries.get_configured_latest_measures(
        read_table(spark, data_dir, "observations"), codes
    )


def patients_with_flags(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return every patient record with its disease flags."""
    return load_patients_with_flags(spark, data_dir, as_of)


def patients_with_measures(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return every patient record with its latest measures."""
    return cohort.with_measures(
        load_patients_with_age(spark, data_dir, as_of),
        read_table(spark, data_dir, "observations"),
    )


def cohort_build(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build and store the cohort: every patient record with flags, latest measures and risk score."""
    return dataset.store_cohort(
        spark, data_dir, create_scratch_dir(spark, "cohort"), as_of
    )


def high_risk_patients(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Filter the cohort to the high-risk category."""
    return cohort.high_risk_patients(load_cohort_with_metrics(spark, data_dir, as_of))


def cohort_csv_read(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Export the cohort to CSV and read it back with all columns typed."""
    return read_cohort_csv(spark, export_cohort_to_scratch(spark, data_dir, as_of))


def cohort_csv_write(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Export the cohort to CSV and report the completeness of each exported column."""
    return profiling.compute_completeness(cohort_csv_read(spark, data_dir, as_of))


def cohort_sql_view(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Export the cohort to CSV and register the export as the SQL view ``patients``."""
    return sql_reports.register_cohort_view(
        spark, export_cohort_to_scratch(spark, data_dir, as_of)
    )


def cohort_pseudonymized(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    salt: str = EXAMPLE_SALT,
) -> DataFrame:
    """Write a pseudonymized cohort for analysis, replacing ID, name and birth date with a salted key."""
    cohort_df = load_cohort_with_metrics(spark, data_dir, as_of)
    return releases.write_pseudonymized(
        cohort_df, create_scratch_dir(spark, "pseudonymized"), salt, raw_dir=data_dir
    )


def cohort_anonymized_release(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Write an extract that is k-anonymous (k = 5) over gender, age band and location."""
    cohort_df = load_scored_patients(spark, data_dir, as_of)
    return releases.write_anonymized(
        cohort_df, create_scratch_dir(spark, "release"), raw_dir=data_dir
    ).rows
