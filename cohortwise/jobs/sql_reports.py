"""Expose the cohort export as a SQL view and run the five standard SQL reports."""

from collections.abc import Mapping
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.definitions import HIGH_RISK, RISK_CATEGORIES
from cohortwise.functions.bands import age_band_sql
from cohortwise.operators.reports import MIN_CITY_SIZE, CITY_RANKING_LIMIT
from cohortwise.plans.frames import melt, union_all
from cohortwise.plans.staging import stage
from cohortwise.sources.cohort_csv import read_cohort_csv
from cohortwise.sources.tables import write_tables

# Cohort columns exposed to SQL users. Excludes name, birth date and death information.
RELATION_COLUMNS = (
    "patient_id",
    "gender",
    "age",
    "city",
    "state",
    "diabetes",
    "hypertension",
    "bmi",
    "systolic_bp",
    "diastolic_bp",
    "hba1c",
    "glucose",
    "risk_score",
    "risk_category",
)
REPORTS = (
    "diabetes_by_age_band",
    "prevalence_by_gender",
    "risk_category_summary",
    "high_risk_cities",
    "clinical_means_by_risk",
)

_SQL_FUNCTIONS = (
    f"age_band(age BIGINT) RETURNS STRING RETURN {age_band_sql('age')}",
    f"is_high_risk(category STRING) RETURNS BOOLEAN RETURN category = '{HIGH_RISK}'",
    f"severity(category STRING) RETURNS BIGINT RETURN array_position(array{RISK_CATEGORIES}, category)",
    "percent_half_up(part BIGINT, whole BIGINT) RETURNS DOUBLE"
    " RETURN ((2000 * part + whole) div nullif(2 * whole, 0)) / 10D",
)


def _register_sql_functions(spark: SparkSession) -> None:
    for definition in _SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def register_cohort_view(
    spark: SparkSession, export_path: str, view_name: str = "patients"
) -> DataFrame:
    """Register a cohort export as a temporary view and return it as a DataFrame.

    Also registers the SQL functions ``age_band``, ``is_high_risk``, ``severity`` and
    ``percent_half_up``, so ad hoc queries can use the same definitions as the standard reports.
    """
    _register_sql_functions(spark)
    read_cohort_csv(spark, export_path).select(
        *RELATION_COLUMNS
    ).createOrReplaceTempView(view_name)
    return spark.table(view_name)


def run_sql_reports(
    spark: SparkSession, export_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Read a cohort export once, run the five reports, and write each to a table of the same name."""
    _register_sql_functions(spark)
    cohort = read_cohort_csv(spark, export_path).select(*RELATION_COLUMNS)
    patients = stage(cohort.drop("patient_id"), "patients")
    params = {"min_city_size": MIN_CITY_SIZE, "ranked_cities": CITY_RANKING_LIMIT}
    queries = {
        name: (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
        for name in REPORTS
    }
    reports = {
        name: spark.sql(query, params, patients=patients)
        for name, query in queries.items()
    }
    return write_tables(reports, output_dir)


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot and union all reports, with one row per numeric cell. ``level`` holds each report's first column."""
    return union_all(
        melt(
            report.withColumnRenamed(report.columns[0], "level"), ["level"], "measure"
        ).select(F.lit(name).alias("report"), "*")
        for name, report in reports.items()
    )
