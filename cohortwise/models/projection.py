"""Project future patient counts per risk category with a Markov chain."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.definitions import RISK_CATEGORIES
from cohortwise.operators.history import with_previous_year
from cohortwise.plans.frames import create_local_dataframe

_SCHEMA = {"year": "int", "risk_category": "string", "expected_patients": "double"}


def risk_projection(
    history: DataFrame, last_year: int, years_ahead: int = 10
) -> DataFrame:
    """Project patient counts per category and year after ``last_year`` from the transition rates in ``history``.

    Assumes a closed population, and treats a category with no observed outgoing transitions as an absorbing
    state. A single pass over the history computes the twelve aggregates that the chain needs.
    """
    totals = (
        with_previous_year(history)
        .groupBy("from_category", "risk_category")
        .agg(F.count("*"), F.count_if(F.col("year") == last_year))
        .collect()
    )
    category_index = RISK_CATEGORIES.index
    patient_counts = np.zeros(len(RISK_CATEGORIES))
    transition_counts = np.zeros((len(patient_counts), len(patient_counts)))
    for from_category, category, n_transitions, n_last_year in totals:
        patient_counts[category_index(category)] += n_last_year
        if from_category is not None:
            transition_counts[
                category_index(from_category), category_index(category)
            ] = n_transitions
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    rows = []
    for year in range(last_year + 1, last_year + years_ahead + 1):
        patient_counts = patient_counts @ transition_matrix
        rows += [
            (year, category, count)
            for category, count in zip(RISK_CATEGORIES, patient_counts.tolist())
        ]
    return create_local_dataframe(history.sparkSession, rows, _SCHEMA)
