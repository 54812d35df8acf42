"""Total and per-component risk scores for screening forms. The score is not clinically validated."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.definitions import DIAGNOSIS_POINTS, SCORE_THRESHOLDS
from cohortwise.operators.scoring import with_points, with_risk_score
from cohortwise.sources.tables import read_table


def _score_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_risk_score(with_points(read_table(spark, data_dir, "screenings")))


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each screening's risk score, risk category and points per component."""
    return _score_screenings(spark, data_dir).drop(*SCORE_THRESHOLDS, *DIAGNOSIS_POINTS)


def risk_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each screening's risk score and risk category."""
    return _score_screenings(spark, data_dir).select(
        "screening_id", "risk_score", "risk_category"
    )


def score_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age and corresponding points for each screening."""
    return _score_screenings(spark, data_dir).select(
        "screening_id", "age", "age_points"
    )


def score_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the BMI and corresponding points for each screening."""
    return _score_screenings(spark, data_dir).select(
        "screening_id", "bmi", "bmi_points"
    )


def score_systolic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the systolic pressure and corresponding points for each screening."""
    return _score_screenings(spark, data_dir).select(
        "screening_id", "systolic_bp", "systolic_points"
    )


def score_hba1c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HbA1c and corresponding points for each screening."""
    return _score_screenings(spark, data_dir).select(
        "screening_id", "hba1c", "hba1c_points"
    )


def score_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two diagnosis flags and corresponding points for each screening."""
    return _score_screenings(spark, data_dir).select(
        "screening_id", *DIAGNOSIS_POINTS, "diagnosis_points"
    )
