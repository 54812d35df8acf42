"""Dashboard queries for cohort selections, filter options, KPIs and chart data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortwise.jobs.dashboard import DashboardSession, refresh_dashboard
from cohortwise.operators import profiling
from cohortwise.operators import selection as selections
from cohortwise.operators.selection import Selection, apply_selection
from cohortwise.plans.staging import create_scratch_dir
from cohortwise.queries.inputs import (
    REPORT_DATE,
    load_patients_with_age,
    load_cohort_with_metrics,
    export_cohort_to_scratch,
    load_patients_with_flags,
    load_scored_patients,
)
from cohortwise.sources.tables import read_table, write_table

HYPERTENSIVE_ADULTS = Selection(
    genders=("female", "male"), age_min=30, age_max=75, only_hypertension=True
)


def gender_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the gender filter."""
    return selections.gender_domain(load_patients_with_age(spark, data_dir))


def age_bounds(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the lower and upper bounds of the age filter."""
    return selections.get_age_bounds(load_patients_with_age(spark, data_dir, as_of))


def filter_gender(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    genders: Sequence[str] = ("female",),
) -> DataFrame:
    """Filter the cohort to the given genders (default: female)."""
    return selections.filter_gender(
        load_cohort_with_metrics(spark, data_dir, as_of), genders
    )


def filter_age_range(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    age_min: int = 30,
    age_max: int = 75,
) -> DataFrame:
    """Filter the cohort to an inclusive age range (default: 30 to 75)."""
    return selections.filter_age_range(
        load_cohort_with_metrics(spark, data_dir, as_of), age_min, age_max
    )


def filter_diabetes(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Filter the cohort to patients with diabetes."""
    return selections.filter_disease(
        load_cohort_with_metrics(spark, data_dir, as_of), "diabetes"
    )


def filter_hypertension(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Filter the cohort to patients with hypertension."""
    return selections.filter_disease(
        load_cohort_with_metrics(spark, data_dir, as_of), "hypertension"
    )


def cohort_filter(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    selection: Selection = HYPERTENSIVE_ADULTS,
) -> DataFrame:
    """Filter the cohort by a selection (default: hypertensive women and men aged 30 to 75)."""
    return apply_selection(load_cohort_with_metrics(spark, data_dir, as_of), selection)


def age_histogram_by_gender(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    selection: Selection = HYPERTENSIVE_ADULTS,
) -> DataFrame:
    """Compute the selected patients' age histogram by gender, using shared bins."""
    selected_patients = apply_selection(
        load_patients_with_flags(spark, data_dir, as_of), selection
    )
    return profiling.compute_age_histogram(selected_patients, by=["gender"])


def bmi_bp_points(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    selection: Selection = HYPERTENSIVE_ADULTS,
) -> DataFrame:
    """Return scatter plot points of BMI vs. systolic blood pressure for the selected patients."""
    return selections.select_bmi_bp_points(
        apply_selection(load_scored_patients(spark, data_dir, as_of), selection)
    )


def cohort_kpis(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the four KPIs for every saved selection."""
    filter_choices = read_table(spark, data_dir, "filter_choices")
    return selections.compute_kpis_by_selection(
        load_scored_patients(spark, data_dir, as_of), filter_choices
    )


def dashboard_cube(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Write a cube pre-aggregated by the filter columns, so KPIs can be computed without patient-level rows."""
    cube = selections.build_filter_cube(load_scored_patients(spark, data_dir, as_of))
    return write_table(cube, create_scratch_dir(spark, "cube"))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    selection: Selection = HYPERTENSIVE_ADULTS,
) -> DataFrame:
    """Write all dashboard data for a selection from the cohort export, and return the panels."""
    export_path = export_cohort_to_scratch(spark, data_dir, as_of)
    return refresh_dashboard(
        spark, export_path, create_scratch_dir(spark, "dashboard"), selection
    )["panels"]


def dashboard_session(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Load the cohort export once and return the KPIs and chart data for every saved selection."""
    session = DashboardSession(spark, export_cohort_to_scratch(spark, data_dir, as_of))
    return session.panels_by_choice(read_table(spark, data_dir, "filter_choices"))
