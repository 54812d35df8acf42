"""Build dashboard panels from pre-aggregated cells instead of patient-level rows.

The output has one row per panel, item and series. Filters, KPIs and panels are skipped if their column is missing.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.definitions import DISEASES, RISK_CATEGORIES
from cohortwise.functions.rates import percent
from cohortwise.operators.profiling import TOP_CITIES_LIMIT, bin_age_counts
from cohortwise.operators.selection import (
    FILTER_COLUMNS,
    get_age_bounds,
    join_selections_to_cells,
    gender_domain,
)
from cohortwise.plans.frames import melt, stack_cases, union_all


def dashboard_cells(cohort: DataFrame) -> DataFrame:
    """Aggregate the cohort into one cell per combination of the dashboard's filter and grouping values."""
    available_columns = set(cohort.columns)
    agg_exprs = [F.count("*").alias("n")]
    if "risk_score" in available_columns:
        agg_exprs += [
            F.sum("risk_score").alias("risk_score_sum"),
            F.count("risk_score").alias("n_scored"),
        ]
    if {"bmi", "systolic_bp"} <= available_columns:
        agg_exprs.append(F.expr("count(bmi, systolic_bp) AS n_points"))
    return cohort.groupBy(
        [
            name
            for name in (*FILTER_COLUMNS, "risk_category", "city")
            if name in available_columns
        ]
    ).agg(*agg_exprs)


def build_filter_option_panels(cells: DataFrame) -> list[DataFrame]:
    """Build the filter option panels: genders with their sort positions, and the minimum and maximum age."""
    panels = {}
    if "gender" in cells.columns:
        position_expr = "row_number() OVER (ORDER BY gender) AS value"
        panels["gender_option"] = gender_domain(cells).selectExpr(
            "gender AS item", position_expr
        )
    if "age" in cells.columns:
        panels["age_bound"] = melt(get_age_bounds(cells).toDF("min", "max"), [], "item")
    return _label_panels(panels)


def panels_by_choice(cells: DataFrame, selections: DataFrame) -> DataFrame:
    """Build the KPI, risk category, point count, top cities and age histogram panels for each saved selection."""
    selected_cells = join_selections_to_cells(cells, selections)
    charts = {}
    if "city" in cells.columns:
        city_rank = F.row_number().over(
            Window.partitionBy("choice_id").orderBy(F.desc("value"), "item")
        )
        city_counts = selected_cells.groupBy(
            "choice_id", F.col("city").alias("item")
        ).agg(F.sum("n").alias("value"))
        top_cities = (
            city_counts.filter("item IS NOT NULL")
            .withColumn("place", city_rank)
            .filter(F.col("place") <= TOP_CITIES_LIMIT)
        )
        charts["city"] = top_cities.drop("place")
    if {"age", "gender"} <= set(cells.columns):
        age_counts = (
            selected_cells.filter("age IS NOT NULL")
            .groupBy("choice_id", "gender", "age")
            .agg(F.sum("n").alias("count"))
        )
        histogram = bin_age_counts(age_counts, by=["gender"], within=["choice_id"])
        charts["age"] = histogram.selectExpr(
            "choice_id", "string(bin) AS item", "gender AS series", "n AS value"
        )
    return union_all(
        [_build_summary_panels(selected_cells), *_label_panels(charts)]
    ).select("choice_id", "panel", "item", "series", "value")


def _build_summary_panels(selected_cells: DataFrame) -> DataFrame:
    """Build the KPI, risk and point count panels, which are emitted even if a selection matches no patients."""
    available_columns = selected_cells.columns
    metrics = {("kpi", "n"): F.expr("nvl(sum(n), 0)")}
    for disease in (name for name in DISEASES if name in available_columns):
        metrics["kpi", f"{disease}_pct"] = percent(
            F.expr(f"sum(if({disease}, n, 0))"), F.sum("n")
        )
    if "risk_score_sum" in available_columns:
        metrics["kpi", "mean_risk_score"] = F.expr(
            "try_divide(sum(risk_score_sum), sum(n_scored))"
        )
    if "risk_category" in available_columns:
        metrics |= {
            ("risk", label): F.expr(f"sum(if(risk_category = '{label}', n, 0))")
            for label in RISK_CATEGORIES
        }
    if "n_points" in available_columns:
        metrics["points", "n"] = F.expr("nvl(sum(n_points), 0)")

    cases = {
        f"{panel} {item}": {
            "panel": F.lit(panel),
            "item": F.lit(item),
            "value": metric.cast("double"),
        }
        for (panel, item), metric in metrics.items()
    }
    stacked = selected_cells.groupBy("choice_id").agg(stack_cases("figure", cases))
    return stacked.drop("figure").withColumn("series", F.lit(None).cast("string"))


def _label_panels(panels: Mapping[str, DataFrame]) -> list[DataFrame]:
    return [df.withColumn("panel", F.lit(name)) for name, df in panels.items()]
