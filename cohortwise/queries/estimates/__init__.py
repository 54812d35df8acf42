"""Approximate queries with stated error bounds, for when exact results are too expensive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators import sketches
from cohortwise.queries.inputs import REPORT_DATE, load_scored_patients
from cohortwise.sources.tables import read_table


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of each tracked metric, per year and overall."""
    return sketches.approx_measure_quantiles(
        read_table(spark, data_dir, "observations")
    )


def approx_patients_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct patients measured for each metric, per month, per year and overall."""
    return sketches.approx_patients_measured(
        read_table(spark, data_dir, "observations")
    )


def approx_frequent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent diagnosis labels that match no built-in keyword."""
    return sketches.approx_frequent_labels(read_table(spark, data_dir, "conditions"))


def bmi_bp_sample(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE, seed: int = 0
) -> DataFrame:
    """Sample 200 weighted points of BMI vs. blood pressure per risk category, to plot a cohort of any size."""
    return sketches.bmi_bp_sample(
        load_scored_patients(spark, data_dir, as_of), seed=seed
    )
