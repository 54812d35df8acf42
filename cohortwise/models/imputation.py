"""Impute HbA1c for untested patients, whom the risk score otherwise treats as healthy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.definitions import ADULT_AGE
from cohortwise.functions.clinical import is_plausible
from cohortwise.functions.risk import threshold_points
from cohortwise.models.regression import fit_least_squares
from cohortwise.plans.staging import stage

_PREDICTORS = ("age", "bmi", "glucose", "diabetes")


def impute_hba1c(cohort: DataFrame) -> DataFrame:
    """Return the imputed HbA1c and adjusted risk score for each untested adult with plausible measures.

    The estimate comes from a least-squares regression on age, BMI, glucose and the diabetes flag, fitted on
    tested patients. If there is no unique solution, the estimate is null and the score is unchanged.
    """
    adults = cohort.filter(is_plausible("age", "bmi", "glucose")).filter(
        F.col("age") >= ADULT_AGE
    )
    eligible = stage(
        adults.select("patient_id", "risk_score", "hba1c", *_PREDICTORS),
        "imputation-rows",
    )
    fit = fit_least_squares(
        eligible.filter(is_plausible("hba1c")),
        "hba1c",
        {name: name for name in _PREDICTORS},
    )
    return (
        eligible.filter("hba1c IS NULL")
        .withColumn("hba1c", fit.linear_predictor() if fit else F.col("hba1c"))
        .select(
            "patient_id",
            "age",
            "risk_score",
            F.col("hba1c").alias("hba1c_estimate"),
            (F.col("risk_score") + threshold_points("hba1c")).alias("adjusted_score"),
        )
    )
