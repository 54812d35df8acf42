"""Build the executive report tables."""

from pyspark.sql import DataFrame

from cohortwise.definitions import DISEASES
from cohortwise.operators.prevalence import comorbid_bmi_gap, prevalence_age_gradient
from cohortwise.operators.stratification import city_excess_risk, key_figures
from cohortwise.plans.staging import stage
from cohortwise.sources.tables import write_tables


def write_executive_summary(
    cohort_df: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write the report's KPIs and three supporting tables, all computed from the same cohort snapshot."""
    staged_df = stage(
        cohort_df.select(
            "age", "city", "bmi", "risk_score", "risk_category", *DISEASES
        ),
        "cohort",
    )
    tables = {
        "key_figures": key_figures(staged_df),
        "city_excess_risk": city_excess_risk(staged_df),
        "comorbid_bmi_gap": comorbid_bmi_gap(staged_df),
        "prevalence_age_gradient": prevalence_age_gradient(staged_df),
    }
    return write_tables(tables, output_dir)
