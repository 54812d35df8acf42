"""Build dashboard data for cohort filter selections, as tables that any front end can render."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators.panels import (
    dashboard_cells,
    build_filter_option_panels,
    panels_by_choice,
)
from cohortwise.operators.selection import (
    Selection,
    apply_selection,
    selection_to_dataframe,
    select_bmi_bp_points,
)
from cohortwise.plans.concurrency import run_concurrently
from cohortwise.plans.frames import union_all
from cohortwise.plans.staging import stage
from cohortwise.sources.cohort_csv import read_cohort_csv
from cohortwise.sources.tables import table_path, write_table


class DashboardSession:
    """Loads a cohort export once and serves any number of filter selections from it.

    KPIs and charts use pre-aggregated cells, so only patient and scatter plot requests scan patient-level rows.
    """

    def __init__(self, spark: SparkSession, export_path: str):
        self._cohort = stage(read_cohort_csv(spark, export_path), "cohort")

    @cached_property
    def _cells(self) -> DataFrame:
        return stage(dashboard_cells(self._cohort), "dashboard-cells")

    def panels_by_choice(self, choices_df: DataFrame) -> DataFrame:
        """Compute KPIs and chart data for all saved selections at once."""
        return panels_by_choice(self._cells, choices_df)

    def panels(self, selection: Selection) -> DataFrame:
        """Return KPIs and chart data for one selection, plus the filter options for the full cohort."""
        panels_df = self.panels_by_choice(
            selection_to_dataframe(self._cells.sparkSession, selection)
        )
        return union_all(
            [
                panels_df.filter("panel <> 'points'").drop("choice_id"),
                *build_filter_option_panels(self._cells),
            ]
        )

    def patients(self, selection: Selection) -> DataFrame:
        """Return the cohort rows that match the selection."""
        return apply_selection(self._cohort, selection)

    def points(self, selection: Selection) -> DataFrame:
        """Return the selection's BMI vs. systolic BP scatter points; empty if the export lacks either column."""
        missing_cols = {"bmi", "systolic_bp"} - set(self._cohort.columns)
        return select_bmi_bp_points(
            self.patients(selection).withColumns(
                dict.fromkeys(missing_cols, F.lit(None).cast("double"))
            )
        )

    def store(self, selection: Selection, output_dir: str) -> dict[str, DataFrame]:
        """Write the ``panels``, ``selected_patients`` and ``points`` tables for a selection."""

        def write_view(
            name: str, build_view: Callable[[Selection], DataFrame]
        ) -> DataFrame:
            return write_table(build_view(selection), table_path(output_dir, name))

        views = {
            "panels": self.panels,
            "selected_patients": self.patients,
            "points": self.points,
        }
        return run_concurrently(
            self._cohort.sparkSession,
            {name: partial(write_view, name, views[name]) for name in views},
        )


def refresh_dashboard(
    spark: SparkSession,
    export_path: str,
    output_dir: str,
    selection: Selection = Selection(),
) -> dict[str, DataFrame]:
    """Create a :class:`DashboardSession` and write the dashboard tables for a single selection."""
    return DashboardSession(spark, export_path).store(selection, output_dir)
