"""Predict the probability of diabetes, as an alternative to the rule-based risk score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.definitions import METRICS
from cohortwise.functions.clinical import is_plausible
from cohortwise.models import NotConvergedError
from cohortwise.models.regression import Terms, fit_logistic
from cohortwise.plans.ranks import bucketize_value
from cohortwise.plans.running import with_running_aggregates
from cohortwise.plans.staging import stage

# The (center, scale) used to standardize each feature: a typical value and a typical deviation.
_SCALES = {
    "age": (50, 20),
    "bmi": (26, 5),
    "systolic_bp": (130, 20),
    "diastolic_bp": (80, 10),
    "hba1c": (5.7, 1),
    "glucose": (100, 30),
}
# A small L2 penalty keeps the coefficients finite when a small sample is perfectly separable.
_RIDGE = 1e-3


def is_held_out() -> Column:
    """Return whether a patient is in the holdout set: the 25% of UUIDs that end in 0 to 3."""
    return F.expr("coalesce(right(patient_id, 1) IN ('0', '1', '2', '3'), false)")


def _feature_terms() -> Terms:
    """Build standardized features and missing-value indicators, since being untested is itself informative."""
    terms = {"male": "male", "hypertension": "hypertension"}
    for name, (center, scale) in _SCALES.items():
        terms[name] = f"greatest(-4, least(4, nvl(({name} - {center}) / {scale}, 0)))"
        terms[f"no_{name}"] = f"{name} IS NULL"
    return terms


def diabetes_probabilities(cohort: DataFrame, max_iterations: int = 100) -> DataFrame:
    """Predict the probability of diabetes from demographics and measures, with one row per patient id.

    Trains a logistic regression on patients outside the holdout set. The risk score is excluded to avoid target
    leakage, and implausible values are treated as missing. Raises :class:`NotConvergedError` if the model does
    not converge within ``max_iterations``.
    """
    patient_features = stage(
        cohort.filter("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(
            F.max("diabetes").alias("diabetes"),
            F.max("hypertension").alias("hypertension"),
            F.expr("max(gender <=> 'male') AS male"),
            *(
                F.max(F.when(is_plausible(name), F.col(name))).alias(name)
                for name in ("age", *METRICS)
            ),
        )
        .withColumn("held_out", is_held_out()),
        "screening-rows",
    )
    training_df = patient_features.filter("NOT held_out")
    n_train, n_cases = training_df.selectExpr("count(*)", "count_if(diabetes)").first()
    if 0 < n_cases < n_train:
        fit = fit_logistic(
            training_df,
            "diabetes",
            _feature_terms(),
            ridge=_RIDGE,
            max_iterations=max_iterations,
        )
        if not fit.converged:
            raise NotConvergedError(
                f"The screening model was still changing after {max_iterations} iterations"
            )
        probability = 1 / (1 + F.exp(-fit.linear_predictor()))
    else:
        probability = F.lit((n_cases + 1) / (n_train + 2))
    return patient_features.select(
        "patient_id", "diabetes", "held_out", probability.alias("probability")
    )


def evaluate_holdout(predictions: DataFrame) -> DataFrame:
    """Return one row of holdout metrics: counts, calibration, Brier score and exact ROC AUC."""
    counts_by_probability = (
        predictions.filter("held_out")
        .groupBy("probability")
        .agg(
            F.expr("count_if(diabetes) AS cases"),
            F.expr("count_if(NOT diabetes) AS others"),
        )
    )
    cumulative_counts = with_running_aggregates(
        counts_by_probability,
        keys=[],
        slice_by=bucketize_value(F.col("probability") * 1000),
        order_by=["probability"],
        before={"others_below": (F.sum, "others")},
    )
    return cumulative_counts.selectExpr(
        "nvl(sum(cases + others), 0) AS n",
        "nvl(sum(cases), 0) AS n_diabetes",
        "sum(cases) / sum(cases + others) AS diabetes_rate",
        "sum(probability * (cases + others)) / sum(cases + others) AS mean_probability",
        "sum(cases * pow(1 - probability, 2) + others * pow(probability, 2)) / sum(cases + others) AS brier_score",
        "try_divide(sum(cases * (nvl(others_below, 0) + others / 2)), double(sum(cases)) * sum(others)) AS roc_auc",
    )
