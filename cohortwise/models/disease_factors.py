"""Estimate each disease's mutually adjusted associations with age, BMI, gender and the other disease."""

from functools import partial

from pyspark.sql import DataFrame

from cohortwise.definitions import ADULT_AGE, DISEASES
from cohortwise.functions.clinical import is_plausible
from cohortwise.models.regression import cross_products, fit_logistic, is_full_rank
from cohortwise.operators.prevalence import OTHER_DISEASE
from cohortwise.plans.concurrency import run_concurrently
from cohortwise.plans.frames import create_local_dataframe
from cohortwise.plans.staging import stage

# Centered and scaled so that the intercept represents a 50-year-old woman with a BMI of 25, and odds ratios
# are per decade of age or per five BMI points.
_TERMS = {
    "age_decade": "(age - 50) / 10",
    "bmi_5": "(bmi - 25) / 5",
    "male": "gender = 'male'",
}
_SCHEMA = {
    "disease": "string",
    "term": "string",
    "n": "bigint",
    "coefficient": "double",
}


def fit_disease_factor_model(cohort: DataFrame) -> DataFrame:
    """Return adjusted odds ratios from one maximum-likelihood logistic regression per disease.

    Uses adults with a plausible age and BMI whose gender is 'female' or 'male'. A disease's odds ratios are null
    if its model has no unique, finite solution.
    """
    adults = cohort.filter(is_plausible("age", "bmi")).filter(
        f"age >= {ADULT_AGE} AND gender IN ('female', 'male')"
    )
    # Collapse each covariate pattern into one weighted row, so each iteration scans far fewer rows.
    patterns = stage(
        adults.groupBy("age", "bmi", "gender", *DISEASES).count(), "factor-patterns"
    )
    fits = run_concurrently(
        cohort.sparkSession,
        {d: partial(_fit_coefficient_rows, patterns, d) for d in DISEASES},
    )
    coefficients = create_local_dataframe(
        cohort.sparkSession, [row for rows in fits.values() for row in rows], _SCHEMA
    )
    return coefficients.selectExpr(
        "disease", "term", "n", "exp(coefficient) AS odds_ratio"
    )


def _fit_coefficient_rows(patterns: DataFrame, disease: str) -> list[tuple]:
    terms = {**_TERMS, "other_disease": OTHER_DISEASE[disease]}
    # The label is included in the matrix, so full rank also guarantees that both classes are present.
    gram_matrix = cross_products(patterns, [*terms.values(), disease], weight="count")
    fit = (
        fit_logistic(patterns, disease, terms, weight="count")
        if is_full_rank(gram_matrix)
        else None
    )
    coefficients = (
        {"intercept": fit.intercept, **fit.slopes} if fit and fit.converged else {}
    )
    return [
        (disease, term, int(gram_matrix[0, 0]), coefficients.get(term))
        for term in ("intercept", *terms)
    ]
