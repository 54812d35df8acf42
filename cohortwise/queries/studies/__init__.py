"""The three exploratory studies, run on the bundle inbox."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortwise.jobs.studies import STUDIES, run_study
from cohortwise.plans.staging import create_scratch_dir
from cohortwise.queries.inputs import REPORT_DATE
from cohortwise.sources.tables import read_inbox, table_path


def _compute_study_figures(
    name: str, spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    files = read_inbox(spark, data_dir)
    source_path = table_path(data_dir, "bundle_files")
    return run_study(
        STUDIES[name],
        files,
        source_path,
        create_scratch_dir(spark, f"{name}-study"),
        as_of,
    )["figures"]


def demographics_study(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report the cohort size, gender counts, age summary, age histogram and top cities."""
    return _compute_study_figures("demographics", spark, data_dir, as_of)


def clinical_indicators_study(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report prevalence, comorbidity, diabetes by age, and summary statistics for the five metrics."""
    return _compute_study_figures("clinical", spark, data_dir, as_of)


def risk_segmentation_study(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report risk category counts and shares, and the profile of the high-risk group."""
    return _compute_study_figures("risk", spark, data_dir, as_of)
