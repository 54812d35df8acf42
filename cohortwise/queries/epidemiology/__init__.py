"""Queries for prevalence, risk factors and comorbidity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators import comorbidity, matching, prevalence
from cohortwise.queries.inputs import (
    REPORT_DATE,
    load_patients_with_flags,
    load_scored_patients,
)
from cohortwise.sources.tables import read_tables


def overall_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of patients with diabetes, with hypertension and with both."""
    return prevalence.compute_overall_prevalence(
        load_patients_with_flags(spark, data_dir)
    )


def diabetes_by_age_cut(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute diabetes prevalence by age group, using right-closed intervals."""
    return prevalence.compute_diabetes_by_age_group(
        load_patients_with_flags(spark, data_dir, as_of)
    )


def prevalence_by_age_gender(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the prevalence of both diseases for each combination of age band and gender."""
    return prevalence.compute_prevalence_by_age_gender(
        load_patients_with_flags(spark, data_dir, as_of)
    )


def age_standardized_prevalence(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare each state's observed cases with those expected from its age and gender distribution."""
    return prevalence.compute_standardized_prevalence(
        load_patients_with_flags(spark, data_dir, as_of)
    )


def risk_factor_odds(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Measure the association between each demographic or clinical factor and each disease."""
    return prevalence.risk_factor_odds(load_scored_patients(spark, data_dir, as_of))


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence frequency and lift of each pair of diagnoses."""
    return comorbidity.compute_comorbidity_pairs(
        *read_tables(spark, data_dir, "patients", "conditions")
    )


def comorbidity_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all frequent diagnosis itemsets of any size."""
    return comorbidity.mine_comorbidity_itemsets(
        *read_tables(spark, data_dir, "patients", "conditions")
    )


def matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each case to a control of the same gender and state and of similar age, for a case-control study."""
    return matching.match_controls(
        *read_tables(spark, data_dir, "patients", "conditions")
    )
