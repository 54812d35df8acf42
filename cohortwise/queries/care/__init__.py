"""Queries for care utilization, care gaps and patient outreach."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortwise.jobs.dataset import COHORT_TABLES
from cohortwise.operators import cascade, encounters, outreach
from cohortwise.queries.inputs import REPORT_DATE, load_scored_patients
from cohortwise.sources.tables import read_table, read_tables


def followup_lists(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """List patients who need follow-up due to age, high BMI with high blood pressure, or having both diseases."""
    return outreach.build_followup_lists(load_scored_patients(spark, data_dir, as_of))


def hba1c_followup_gaps(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find patients who need close HbA1c follow-up and are overdue for a test."""
    return outreach.find_hba1c_followup_gaps(
        *read_tables(spark, data_dir, "patients", "observations"), as_of
    )


def screening_targets(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Rank states and age bands for screening, with counts of untested and possibly undiagnosed patients."""
    return outreach.rank_screening_targets(load_scored_patients(spark, data_dir, as_of))


def encounter_use_by_risk(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute utilization by encounter class and risk category."""
    cohort = load_scored_patients(spark, data_dir, as_of)
    return encounters.encounter_use_by_risk(
        cohort, read_table(spark, data_dir, "encounters")
    )


def encounter_measure_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which encounters recorded the risk score inputs."""
    return encounters.encounter_measure_coverage(
        *read_tables(spark, data_dir, "encounters", "observations")
    )


def inpatient_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inpatient stays with 30-day readmission flags and the patient's disease flags."""
    return encounters.flag_inpatient_readmissions(
        *read_tables(spark, data_dir, "encounters", "conditions")
    )


def care_cascade(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count the living patients with each disease who are diagnosed, monitored and controlled."""
    return cascade.compute_care_cascade(
        *read_tables(spark, data_dir, *COHORT_TABLES), as_of
    )


def diagnosis_delay(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the share of patients still undiagnosed, by days since their first reading suggestive of disease."""
    return cascade.compute_diagnosis_delay(
        *read_tables(spark, data_dir, *COHORT_TABLES), as_of
    )
