"""Models trained on the cohort. Like the risk score, they are not clinically validated."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortwise.definitions import SCORED_METRICS
from cohortwise.jobs.screening import run_screening_model
from cohortwise.models import (
    breakpoints,
    disease_factors,
    imputation,
    profiles,
    segments,
)
from cohortwise.plans.staging import create_scratch_dir
from cohortwise.queries.inputs import (
    REPORT_DATE,
    load_cohort_with_metrics,
    load_scored_patients,
)


def disease_factor_model(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate each disease's mutually adjusted odds ratios for age, BMI, gender and the other disease."""
    return disease_factors.fit_disease_factor_model(
        load_cohort_with_metrics(spark, data_dir, as_of, ["bmi"])
    )


def diabetes_screening_model(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Predict each patient's probability of diabetes and log model performance on the holdout set."""
    cohort = load_cohort_with_metrics(spark, data_dir, as_of)
    return run_screening_model(cohort, create_scratch_dir(spark, "screening-model"))[
        "probabilities"
    ]


def hba1c_imputation(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Impute HbA1c for untested patients and compute the resulting risk scores."""
    return imputation.impute_hba1c(
        load_cohort_with_metrics(spark, data_dir, as_of, [*SCORED_METRICS, "glucose"])
    )


def patient_segments(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Cluster patients into three segments by age, BMI, blood pressure and HbA1c."""
    return segments.patient_segments(load_scored_patients(spark, data_dir, as_of))


def risk_age_breakpoints(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find the three age ranges separated by the largest increases in risk."""
    return breakpoints.risk_age_breakpoints(
        load_scored_patients(spark, data_dir, as_of)
    )


def vulnerable_profile_discovery(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find a small set of interpretable patient profiles with the highest concentration of comorbidity."""
    return profiles.find_vulnerable_profiles(
        load_scored_patients(spark, data_dir, as_of)
    )
