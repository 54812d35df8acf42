"""Filter the cohort by gender, age and disease, and compute dashboard metrics for those selections."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.definitions import DISEASES
from cohortwise.functions.rates import percent, percent_where
from cohortwise.operators.stratification import risk_aggregate_columns
from cohortwise.plans.frames import create_local_dataframe
from cohortwise.schemas import TABLE_SCHEMAS

FILTER_COLUMNS = ("gender", "age", "diabetes", "hypertension")
POINT_COLUMNS = ("bmi", "systolic_bp", "risk_category", "age", "gender")


@dataclass(frozen=True)
class Selection:
    """Filter settings. Empty ``genders`` matches every gender, and an age bound of ``None`` means unbounded."""

    genders: Sequence[str] = ()
    age_min: int | None = None
    age_max: int | None = None
    only_diabetes: bool = False
    only_hypertension: bool = False


def selection_to_dataframe(spark: SparkSession, selection: Selection) -> DataFrame:
    """Convert a selection to a single-row DataFrame with the saved selections schema."""
    genders, *other_fields = astuple(selection)
    return create_local_dataframe(
        spark, [(0, list(genders), *other_fields)], TABLE_SCHEMAS["filter_choices"]
    )


def filter_gender(cohort: DataFrame, genders: Sequence[str]) -> DataFrame:
    """Keep rows whose gender exactly matches one of ``genders``, or all rows if it is empty."""
    return cohort.filter(F.col("gender").isin(*genders)) if genders else cohort


def filter_age_range(
    cohort: DataFrame, age_min: int | None = None, age_max: int | None = None
) -> DataFrame:
    """Keep rows within the inclusive age range. Null ages are dropped even when no bounds are given.

    A cohort without an age column is returned unchanged, provided no bound is given.
    """
    filtered = cohort.filter("age IS NOT NULL") if "age" in cohort.columns else cohort
    if age_min is not None:
        filtered = filtered.filter(F.col("age") >= age_min)
    if age_max is not None:
        filtered = filtered.filter(F.col("age") <= age_max)
    return filtered


def filter_disease(cohort: DataFrame, disease: str, required: bool = True) -> DataFrame:
    """Keep rows with the disease flag set, or all rows if ``required`` is false or the column is missing."""
    return (
        cohort.filter(F.col(disease))
        if required and disease in cohort.columns
        else cohort
    )


def apply_selection(cohort: DataFrame, selection: Selection) -> DataFrame:
    """Keep rows that pass every filter in the selection."""
    return (
        cohort.transform(filter_gender, selection.genders)
        .transform(filter_age_range, selection.age_min, selection.age_max)
        .transform(filter_disease, "diabetes", selection.only_diabetes)
        .transform(filter_disease, "hypertension", selection.only_hypertension)
    )


def gender_domain(cohort: DataFrame) -> DataFrame:
    """Return the distinct non-null genders available for filtering, in code point order."""
    return cohort.select("gender").dropna().distinct().orderBy("gender")


def get_age_bounds(cohort: DataFrame) -> DataFrame:
    """Return the minimum and maximum age available for filtering."""
    return cohort.selectExpr("min(age) AS age_min", "max(age) AS age_max")


def compute_kpis(cohort: DataFrame) -> DataFrame:
    """Return one row with cohort size, both prevalences and mean risk score, omitting KPIs whose column is missing."""
    kpi_exprs = {
        **{
            disease: percent_where(disease).alias(f"{disease}_pct")
            for disease in DISEASES
        },
        "risk_score": F.avg("risk_score").alias("mean_risk_score"),
    }
    return cohort.agg(
        F.count("*").alias("n"),
        *(kpi_exprs[name] for name in kpi_exprs if name in cohort.columns),
    )


def select_bmi_bp_points(cohort: DataFrame) -> DataFrame:
    """Select BMI vs. systolic pressure scatter plot points, with descriptive attributes but no identifiers."""
    plot_columns = [name for name in POINT_COLUMNS if name in cohort.columns]
    return cohort.filter("bmi IS NOT NULL AND systolic_bp IS NOT NULL").select(
        *plot_columns
    )


def _aggregate_by_filter_columns(cohort: DataFrame) -> DataFrame:
    return (
        filter_age_range(cohort).groupBy(*FILTER_COLUMNS).agg(*risk_aggregate_columns())
    )


def build_filter_cube(cohort: DataFrame) -> DataFrame:
    """Build a cube of additive totals over the filter columns, from which any selection's KPIs can be derived.

    ``rolled_up`` is a bitmask of the rolled-up columns: 8 gender, 4 age, 2 diabetes and 1 hypertension.
    """
    # Pre-aggregate so the cube's 16x expansion applies to the finest-grained cells instead of patient rows.
    agg_exprs = [
        F.sum(name).alias(name) for name in ("n", "n_high_risk", "risk_score_sum")
    ]
    cube = (
        _aggregate_by_filter_columns(cohort)
        .cube(*FILTER_COLUMNS)
        .agg(*agg_exprs, F.grouping_id().cast("int").alias("rolled_up"))
    )
    return cube.select("rolled_up", *cube.columns[:-1])


def join_selections_to_cells(cells: DataFrame, selections: DataFrame) -> DataFrame:
    """Left join saved selections to the pre-aggregated cells they match, keeping unmatched selections with nulls.

    Gender is the join key, and each cell is also emitted under an 'any gender' wildcard key. If a filter's column is
    missing from the cells, a disease filter is skipped, whereas a gender or age filter matches nothing.
    """
    wildcard_key = "named_struct('any_gender', true, 'chosen', '')"
    gender_expr = "gender" if "gender" in cells.columns else "string(NULL)"
    cell_key = f"named_struct('any_gender', false, 'chosen', {gender_expr})"
    keyed_cells = cells.selectExpr("*", f"inline(array({wildcard_key}, {cell_key}))")
    selection_keys = "transform(array_distinct(genders), g -> named_struct('any_gender', false, 'chosen', g))"
    keyed_selections = selections.selectExpr(
        "*", f"inline(if(size(genders) > 0, {selection_keys}, array({wildcard_key})))"
    )

    age_in_range = "age BETWEEN coalesce(age_min, age) AND coalesce(age_max, age)"
    join_conditions = [
        "wish.any_gender = cell.any_gender AND wish.chosen = cell.chosen",
        (
            age_in_range
            if "age" in cells.columns
            else "coalesce(age_min, age_max) IS NULL"
        ),
        *(
            f"({disease} OR NOT only_{disease})"
            for disease in DISEASES
            if disease in cells.columns
        ),
    ]
    return keyed_selections.alias("wish").join(
        keyed_cells.alias("cell"), F.expr(" AND ".join(join_conditions)), "left"
    )


def compute_kpis_by_selection(cohort: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute the same KPIs as :func:`compute_kpis` for every saved selection, in one pass over the cohort."""
    return (
        join_selections_to_cells(_aggregate_by_filter_columns(cohort), selections)
        .groupBy("choice_id")
        .agg(
            F.expr("coalesce(sum(n), 0) AS n"),
            *(
                percent(F.expr(f"sum(if({d}, n, 0))"), F.sum("n")).alias(f"{d}_pct")
                for d in DISEASES
            ),
            F.expr("sum(risk_score_sum) / sum(n) AS mean_risk_score"),
        )
    )
