"""Risk stratification of the cohort by score, category, demographic group and city."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.definitions import RISK_CATEGORIES
from cohortwise.functions.bands import age_band
from cohortwise.functions.rates import percent, percent_half_even, percent_where
from cohortwise.functions.risk import is_high_risk, severity
from cohortwise.operators.prevalence import prevalence_columns
from cohortwise.plans.frames import stack_cases
from cohortwise.plans.staging import stage


def risk_aggregate_columns() -> list[Column]:
    """Return the additive aggregates ``n``, ``n_high_risk`` and ``risk_score_sum``."""
    return [
        F.count("*").alias("n"),
        F.count_if(is_high_risk()).alias("n_high_risk"),
        F.sum("risk_score").alias("risk_score_sum"),
    ]


def risk_category_share(cohort: DataFrame) -> DataFrame:
    """Return the count and percentage (rounded half to even) of all three risk categories, largest first."""
    counts = cohort.agg(
        F.count("*").alias("total"),
        *(
            F.count_if(F.col("risk_category") == label).alias(label)
            for label in RISK_CATEGORIES
        ),
    )
    return (
        counts.select(
            "total",
            stack_cases(
                "risk_category", {label: {"n": label} for label in RISK_CATEGORIES}
            ),
        )
        .select("risk_category", "n", percent_half_even("n", "total").alias("pct"))
        .orderBy(F.desc("n"), severity())
    )


def risk_category_counts(cohort: DataFrame) -> DataFrame:
    """Return row counts for all three risk categories, ordered from low to high risk."""
    return risk_category_share(cohort).drop("pct").orderBy(severity())


def compute_high_risk_share(cohort: DataFrame) -> DataFrame:
    """Return the number of high-risk rows and their unrounded percentage of the cohort."""
    return cohort.agg(
        F.count_if(is_high_risk()).alias("n_high"),
        percent_where(is_high_risk()).alias("pct"),
    )


def risk_score_distribution(cohort: DataFrame) -> DataFrame:
    """Return the row count and percentage for each observed risk score."""
    counts = cohort.groupBy("risk_score").agg(F.count("*").alias("n"))
    return counts.withColumn(
        "pct", percent("n", F.sum("n").over(Window.partitionBy()))
    ).orderBy("risk_score")


def risk_by_demographics(cohort: DataFrame) -> DataFrame:
    """Compute row count, mean score and high-risk rate by age band, by gender and by state in a single pass."""
    dimensions = ("age_band", "gender", "state")
    dimension = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    return (
        cohort.withColumn("age_band", age_band())
        .groupingSets([[name] for name in dimensions], *dimensions)
        .agg(dimension.alias("dimension"), *risk_aggregate_columns())
        .select(
            "dimension",
            F.coalesce(*dimensions).alias("level"),
            "n",
            F.expr("risk_score_sum / n AS mean_risk_score"),
            percent("n_high_risk", "n").alias("high_risk_pct"),
        )
    )


def city_excess_risk(cohort: DataFrame) -> DataFrame:
    """Compute each non-null city's high-risk rate and its excess over the cohort rate in percentage points."""
    # City is free text, so its cardinality is too high for a single-partition window. Staging the aggregates
    # gives the overall rate for one extra read.
    city_stats = stage(cohort.groupBy("city").agg(*risk_aggregate_columns()), "cities")
    overall_rate = city_stats.agg(percent(F.sum("n_high_risk"), F.sum("n"))).scalar()
    return (
        city_stats.filter("city IS NOT NULL")
        .select(
            "city",
            "n",
            percent("n_high_risk", "n").alias("rate"),
            overall_rate.alias("overall_rate"),
        )
        .selectExpr("*", "rate - overall_rate AS excess_pts")
    )


def key_figures(cohort: DataFrame) -> DataFrame:
    """Return one row with the cohort size, prevalence of each disease, comorbidity and high-risk percentage."""
    return cohort.agg(
        F.count("*").alias("n_patients"),
        *prevalence_columns(),
        percent_where(is_high_risk()).alias("high_risk_pct"),
    )
