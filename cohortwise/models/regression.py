"""Linear and logistic regression on named terms. Fitted models can be applied as column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each term name to its SQL expression, which must never evaluate to null.
Terms = Mapping[str, str]

MAX_ITERATIONS = 30


@dataclass(frozen=True)
class Fit:
    """The coefficients of a fitted model."""

    terms: Terms
    intercept: float
    slopes: Mapping[str, float]
    converged: bool = True

    def linear_predictor(self) -> Column:
        """Return the intercept plus the sum of each term multiplied by its slope."""
        products = (
            F.expr(f"double({self.terms[name]})") * slope
            for name, slope in self.slopes.items()
        )
        return sum(products, F.lit(self.intercept))


def cross_products(
    df: DataFrame, expressions: list[str], weight: str = "1"
) -> np.ndarray:
    """Compute the weighted Gram matrix of an intercept column and ``expressions`` in a single aggregation."""
    columns = ["1D", *(f"double({expression})" for expression in expressions)]
    upper_indices = np.triu_indices(len(columns))
    sums = df.selectExpr(
        *(
            f"nvl(sum({weight} * {columns[i]} * {columns[j]}), 0D)"
            for i, j in zip(*upper_indices)
        )
    )
    matrix = np.zeros((len(columns), len(columns)))
    matrix[upper_indices] = sums.first()
    return matrix + np.triu(matrix, 1).T


def is_full_rank(matrix: np.ndarray) -> bool:
    """Return whether the input columns of :func:`cross_products` are linearly independent, regardless of scale."""
    scale = np.sqrt(np.diag(matrix))
    return bool(
        scale.all()
        and np.linalg.matrix_rank(matrix / np.outer(scale, scale), tol=1e-11)
        == len(matrix)
    )


def fit_least_squares(df: DataFrame, target: str, terms: Terms) -> Fit | None:
    """Fit ordinary least squares with an intercept in one pass. Return None if the solution is not unique."""
    gram_matrix = cross_products(df, [*terms.values(), target])
    xtx = gram_matrix[:-1, :-1]
    xty = gram_matrix[:-1, -1]
    if not is_full_rank(xtx):
        return None
    intercept, *slopes = np.linalg.solve(xtx, xty).tolist()
    return Fit(terms, intercept, dict(zip(terms, slopes)))


def fit_logistic(
    df: DataFrame,
    label: str,
    terms: Terms,
    weight: str = "1",
    ridge: float = 0.0,
    max_iterations: int = MAX_ITERATIONS,
) -> Fit:
    """Fit a logistic regression with an intercept using IRLS, which takes a few passes over ``df``."""
    features = array_to_vector(
        F.array(*(F.expr(f"double({term})") for term in terms.values()))
    )
    training_df = df.select(
        features.alias("features"),
        F.expr(f"double({label}) AS label"),
        F.expr(f"double({weight}) AS weight"),
    )
    model = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        regParam=ridge,
        maxIter=max_iterations,
        tol=1e-8,
    ).fit(training_df)
    slopes = dict(zip(terms, model.coefficients.toArray().tolist()))
    return Fit(
        terms,
        model.intercept,
        slopes,
        converged=model.summary.numIterations < max_iterations,
    )
