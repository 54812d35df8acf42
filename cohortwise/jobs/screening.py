"""Train the diabetes screening model, score every patient, and report evaluation metrics."""

import logging

from pyspark.sql import DataFrame

from cohortwise.models.screening import diabetes_probabilities, evaluate_holdout
from cohortwise.sources.tables import write_tables

log = logging.getLogger(__name__)


def run_screening_model(cohort: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write per-patient predictions to ``probabilities`` and holdout metrics to ``quality``."""
    probabilities = diabetes_probabilities(cohort)
    tables = write_tables(
        {"probabilities": probabilities, "quality": evaluate_holdout(probabilities)},
        output_dir,
    )
    log.info("On the held-out patients: %s", tables["quality"].first().asDict())
    return tables
