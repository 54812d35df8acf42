"""Chronic disease prevalence, demographic breakdowns and risk factor associations. Percentages are not rounded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.definitions import AGE_BANDS, DISEASES
from cohortwise.functions.bands import age_band, age_group
from cohortwise.functions.clinical import is_comorbid
from cohortwise.functions.rates import percent, percent_where
from cohortwise.plans.frames import stack_cases, fill_missing_labels

# Exposure predicate for each risk factor. Rows where the predicate is null are excluded for that factor.
EXPOSURES = {
    "age": "age >= 55",
    "bmi": "bmi >= 30",
    "systolic_bp": "systolic_bp >= 140",
    "hba1c": "hba1c >= 6.5",
    "male": "CASE gender WHEN 'male' THEN true WHEN 'female' THEN false END",
}
OTHER_DISEASE = {"diabetes": "hypertension", "hypertension": "diabetes"}
_Z_95 = 1.96


def prevalence_columns() -> list[Column]:
    """Return aggregate expressions for ``diabetes_pct``, ``hypertension_pct`` and ``comorbidity_pct``."""
    disease_pcts = [
        percent_where(disease).alias(f"{disease}_pct") for disease in DISEASES
    ]
    return [*disease_pcts, percent_where(is_comorbid()).alias("comorbidity_pct")]


def compute_overall_prevalence(cohort: DataFrame) -> DataFrame:
    """Compute the percentage of the cohort with diabetes, with hypertension and with both."""
    return cohort.agg(*prevalence_columns())


def compute_diabetes_by_age_group(cohort: DataFrame) -> DataFrame:
    """Compute diabetes prevalence for all five right-closed age groups, with null for empty groups."""
    prevalence_by_group = cohort.groupBy(age_group().alias("age_group")).agg(
        percent_where("diabetes").alias("diabetes_pct")
    )
    return fill_missing_labels(prevalence_by_group, "age_group", AGE_BANDS)


def compute_prevalence_by_age_gender(cohort: DataFrame) -> DataFrame:
    """Compute the prevalence of each disease by age band and gender."""
    return (
        cohort.groupBy(age_band().alias("age_band"), "gender")
        .agg(F.count("*").alias("n"), *prevalence_columns())
        .drop("comorbidity_pct")
    )


def prevalence_age_gradient(cohort: DataFrame) -> DataFrame:
    """Compute each disease's prevalence by age band and its percentage-point change from the previous band."""
    by_band = cohort.groupBy(age_band().alias("age_band")).agg(*prevalence_columns())
    by_disease = by_band.select(
        "age_band", stack_cases("disease", {d: {"pct": f"{d}_pct"} for d in DISEASES})
    )
    previous_pct = F.lag("pct").over(Window.partitionBy("disease").orderBy("age_band"))
    return by_disease.select(
        "disease", "age_band", "pct", (F.col("pct") - previous_pct).alias("delta_pts")
    )


def comorbid_bmi_gap(cohort: DataFrame) -> DataFrame:
    """Compute the mean BMI of comorbid patients, the overall mean BMI, and their difference."""
    means = cohort.agg(
        F.avg(F.when(is_comorbid(), F.col("bmi"))).alias("comorbid_bmi"),
        F.avg("bmi").alias("overall_bmi"),
    )
    return means.selectExpr("*", "comorbid_bmi - overall_bmi AS gap")


def risk_factor_odds(cohort: DataFrame) -> DataFrame:
    """Compute the 2x2 contingency table, odds ratio and 95% Woolf confidence interval per disease and risk factor."""
    # Pre-aggregate to at most 972 combinations of exposure and disease before unpivoting.
    exposures = [
        F.expr(predicate).alias(factor) for factor, predicate in EXPOSURES.items()
    ]
    pattern_counts = (
        cohort.select(*DISEASES, *exposures).groupBy(*DISEASES, *EXPOSURES).count()
    )
    # A zero-count placeholder ensures every output row is present even when the cohort is empty.
    placeholder = cohort.sparkSession.range(0, 1, 1, 1).toDF("count")

    diseases = {d: {"is_case": d, "other_disease": OTHER_DISEASE[d]} for d in DISEASES}
    factors = {factor: {"exposed": factor} for factor in [*EXPOSURES, "other_disease"]}
    cell_predicates = {
        "exposed_cases": "exposed AND is_case",
        "exposed_others": "exposed AND NOT is_case",
        "unexposed_cases": "NOT exposed AND is_case",
        "unexposed_others": "NOT exposed AND NOT is_case",
    }
    contingency_tables = (
        pattern_counts.unionByName(placeholder, allowMissingColumns=True)
        .select("count", *EXPOSURES, stack_cases("disease", diseases))
        .select("count", "disease", "is_case", stack_cases("factor", factors))
        .groupBy("disease", "factor")
        .agg(
            *(
                F.expr(f"sum(if({predicate}, count, 0)) AS {cell}")
                for cell, predicate in cell_predicates.items()
            )
        )
    )

    a, b, c, d = (F.expr(f"double(nullif({cell}, 0))") for cell in cell_predicates)
    odds_ratio = a * d / (b * c)
    ci_multiplier = F.exp(_Z_95 * F.sqrt(1 / a + 1 / b + 1 / c + 1 / d))
    return contingency_tables.withColumns(
        {
            "odds_ratio": odds_ratio,
            "ci_low": odds_ratio / ci_multiplier,
            "ci_high": odds_ratio * ci_multiplier,
        }
    )


def compute_standardized_prevalence(cohort: DataFrame) -> DataFrame:
    """Compute prevalence by state, indirectly standardized for age and gender."""
    stratum_counts = (
        cohort.filter("age IS NOT NULL")
        .groupBy("state", "gender", age_band().alias("age_band"))
        .agg(
            F.count("*").alias("n"),
            *(F.count_if(disease).alias(disease) for disease in DISEASES),
        )
        .select(
            "state",
            "gender",
            "age_band",
            "n",
            stack_cases("disease", {d: {"cases": d} for d in DISEASES}),
        )
    )
    # In both windows, each partition has only one row per state.
    stratum_window = Window.partitionBy("disease", "gender", "age_band")
    disease_window = Window.partitionBy("disease")
    overall_pct = percent(
        F.sum("cases").over(disease_window), F.sum("n").over(disease_window)
    )
    return (
        stratum_counts.withColumn(
            "expected",
            F.col("n")
            * (F.sum("cases").over(stratum_window) / F.sum("n").over(stratum_window)),
        )
        .groupBy("state", "disease")
        .agg(
            F.sum("n").alias("n"),
            F.sum("cases").alias("cases"),
            F.sum("expected").alias("expected_cases"),
        )
        .withColumn(
            "standardized_pct", F.try_divide("cases", "expected_cases") * overall_pct
        )
    )
