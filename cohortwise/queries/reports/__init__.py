"""The five standard reports, plus the executive summary and its supporting tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortwise.definitions import SCORED_METRICS
from cohortwise.jobs.executive import write_executive_summary
from cohortwise.jobs.sql_reports import unpivot_reports, run_sql_reports
from cohortwise.operators import prevalence, reports, stratification
from cohortwise.plans.staging import create_scratch_dir
from cohortwise.queries.inputs import (
    REPORT_DATE,
    load_cohort_with_metrics,
    export_cohort_to_scratch,
    load_patients_with_flags,
    load_scored_patients,
)


def diabetes_by_age_band(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute diabetes prevalence per left-closed age band."""
    return reports.diabetes_by_age_band(
        load_patients_with_flags(spark, data_dir, as_of)
    )


def prevalence_by_gender(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the prevalence of diabetes, hypertension and their comorbidity by gender."""
    return reports.prevalence_by_gender(
        load_patients_with_flags(spark, data_dir, as_of)
    )


def risk_category_summary(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute each risk category's patient count, share of all patients, mean age and mean BMI."""
    return reports.risk_category_summary(load_scored_patients(spark, data_dir, as_of))


def high_risk_cities(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the top 15 cities by high-risk rate, among those with at least 10 patients."""
    return reports.high_risk_cities(load_scored_patients(spark, data_dir, as_of))


def clinical_means_by_risk(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute mean systolic pressure, HbA1c and glucose per risk category."""
    return reports.clinical_means_by_risk(
        load_cohort_with_metrics(spark, data_dir, as_of, [*SCORED_METRICS, "glucose"])
    )


def sql_reports(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Run all five SQL reports on the cohort export, save them and return them unpivoted to one row per cell."""
    export_path = export_cohort_to_scratch(spark, data_dir, as_of)
    return unpivot_reports(
        run_sql_reports(spark, export_path, create_scratch_dir(spark, "reports"))
    )


def city_excess_risk(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the percentage-point difference between each city's high-risk rate and the overall rate."""
    return stratification.city_excess_risk(load_scored_patients(spark, data_dir, as_of))


def comorbid_bmi_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean BMI of patients with both diseases to that of all patients."""
    return prevalence.comorbid_bmi_gap(
        load_cohort_with_metrics(spark, data_dir, metrics=["bmi"])
    )


def prevalence_age_gradient(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the change in each disease's prevalence between consecutive age bands."""
    return prevalence.prevalence_age_gradient(
        load_patients_with_flags(spark, data_dir, as_of)
    )


def executive_summary(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Write the executive report's tables and return its five key figures."""
    cohort = load_scored_patients(spark, data_dir, as_of)
    return write_executive_summary(cohort, create_scratch_dir(spark, "executive"))[
        "key_figures"
    ]
