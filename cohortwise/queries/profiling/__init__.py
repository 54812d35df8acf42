"""Cohort profiling queries: demographics, clinical metric statistics and risk distribution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortwise.definitions import METRICS
from cohortwise.operators import profiling, stratification
from cohortwise.queries.inputs import (
    REPORT_DATE,
    load_patients_with_age,
    load_cohort_with_metrics,
    load_scored_patients,
)


def gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by gender and include the total cohort size."""
    return profiling.gender_counts(load_patients_with_age(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by patient count."""
    return profiling.top_cities(load_patients_with_age(spark, data_dir))


def age_histogram(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count patients in 20 equal-width bins between the minimum and maximum age."""
    return profiling.compute_age_histogram(
        load_patients_with_age(spark, data_dir, as_of)
    )


def age_summary(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of age."""
    return profiling.describe_numeric_columns(
        load_patients_with_age(spark, data_dir, as_of), ["age"]
    ).drop("attribute")


def clinical_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the five metrics."""
    summary_stats = profiling.describe_numeric_columns(
        load_cohort_with_metrics(spark, data_dir), METRICS
    )
    return summary_stats.withColumnRenamed("attribute", "metric")


def indicator_correlations(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute pairwise linear and rank correlations among age and the five metrics."""
    return profiling.compute_correlations(
        load_cohort_with_metrics(spark, data_dir, as_of), ["age", *METRICS]
    )


def risk_preview(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the first five patients by ID, with the risk score and its input metrics."""
    return profiling.preview(
        load_scored_patients(spark, data_dir, as_of).select(
            *profiling.RISK_PREVIEW_COLUMNS
        )
    )


def risk_category_counts(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count patients per risk category, ordered from low to high and including empty categories."""
    return stratification.risk_category_counts(
        load_scored_patients(spark, data_dir, as_of)
    )


def risk_category_share(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the count and percentage of patients per risk category, largest first."""
    return stratification.risk_category_share(
        load_scored_patients(spark, data_dir, as_of)
    )


def risk_score_distribution(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the count and percentage of patients at each risk score."""
    return stratification.risk_score_distribution(
        load_scored_patients(spark, data_dir, as_of)
    )


def risk_by_demographics(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the mean risk score and high-risk rate by age band, by gender and by state."""
    return stratification.risk_by_demographics(
        load_scored_patients(spark, data_dir, as_of)
    )


def high_risk_share(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the count and percentage of high-risk patients."""
    return stratification.compute_high_risk_share(
        load_scored_patients(spark, data_dir, as_of)
    )


def high_risk_profile(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Profile high-risk patients by age, gender, city, BMI, systolic pressure and HbA1c."""
    return profiling.profile_high_risk_patients(
        load_scored_patients(spark, data_dir, as_of)
    )
