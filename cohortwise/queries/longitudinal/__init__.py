"""Longitudinal queries: clinical metrics, risk and disease over time."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.jobs.dataset import COHORT_TABLES
from cohortwise.models import projection
from cohortwise.operators import backtest, encounters, history, trends
from cohortwise.queries.inputs import FIRST_YEAR, LAST_YEAR
from cohortwise.sources.tables import read_table, read_tables


def indicator_trend(
    spark: SparkSession, data_dir: str, grain: str = "month"
) -> DataFrame:
    """Compute mean BMI, blood pressure and HbA1c per period (monthly by default)."""
    return trends.compute_indicator_trend(
        read_table(spark, data_dir, "observations"), grain
    )


def patient_indicator_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual rate of change of each patient's metrics."""
    return trends.compute_patient_indicator_slopes(
        read_table(spark, data_dir, "observations")
    )


def measures_at_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HbA1c or systolic pressure readings immediately before and after each first diagnosis."""
    return trends.get_measures_at_diagnosis(
        *read_tables(spark, data_dir, "conditions", "observations")
    )


def disease_incidence(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute yearly new cases, incidence and year-end prevalence of diabetes and hypertension."""
    return history.compute_disease_incidence(
        *read_tables(spark, data_dir, "patients", "conditions"), first_year, last_year
    )


def risk_history(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Build year-end snapshots of each patient's disease flags and risk score."""
    return history.build_risk_history(
        *read_tables(spark, data_dir, *COHORT_TABLES), first_year, last_year
    )


def risk_transitions(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute year-over-year patient transitions between risk categories."""
    return history.risk_transitions(
        risk_history(spark, data_dir, first_year, last_year)
    )


def risk_projection(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Project risk category sizes ten years ahead, assuming historical transition rates hold."""
    return projection.risk_projection(
        risk_history(spark, data_dir, first_year, last_year), last_year
    )


def risk_score_backtest(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Backtest each score threshold against the following year's new diagnoses and hospital admissions."""
    stays = encounters.merge_inpatient_stays(read_table(spark, data_dir, "encounters"))
    return backtest.risk_score_backtest(
        risk_history(spark, data_dir, first_year, last_year), stays
    )
