"""Measure patient drop-off between the first sign of a disease and disease control.

Both analyses are evaluated on ``as_of``. A dated diagnosis applies from its onset, and an undated one always applies.
Readings are harmonized first, so a healthy value in another unit is not mistaken for disease. Deceased patients are
excluded: deaths have no date, so their follow-up time is unknown.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.definitions import DISEASES
from cohortwise.functions.clinical import (
    reading_struct,
    reading_date,
    meets_diagnostic_threshold,
)
from cohortwise.functions.dates import DAYS_PER_YEAR, utc_date
from cohortwise.functions.rates import percent
from cohortwise.operators.cohort import get_living_patient_ids
from cohortwise.operators.facts import build_diagnosis_rows
from cohortwise.operators.harmonization import harmonize_readings
from cohortwise.operators.trends import get_marker_readings
from cohortwise.plans.frames import stack_cases, fill_missing_labels

_PATIENT_DISEASE_KEYS = ["patient_id", "disease"]


def _get_diagnoses_as_of(conditions: DataFrame, as_of: date) -> DataFrame:
    """Return one row per patient and disease diagnosed by ``as_of``, with the earliest onset date if recorded."""
    conditions_to_date = conditions.filter(
        F.isnull("onset_date") | (utc_date("onset_date") <= F.lit(as_of))
    )
    diagnoses = build_diagnosis_rows(
        conditions_to_date, keys=["patient_id", "onset_date"]
    )
    return (
        diagnoses.select(
            "patient_id",
            "onset_date",
            stack_cases("disease", {d: {"raised": d} for d in DISEASES}),
        )
        .filter("raised")
        .groupBy(*_PATIENT_DISEASE_KEYS)
        .agg(
            F.lit(True).alias("diagnosed"),
            utc_date(F.min("onset_date")).alias("onset_day"),
        )
    )


def _get_marker_readings_as_of(observations: DataFrame, as_of: date) -> DataFrame:
    return get_marker_readings(harmonize_readings(observations, as_of))


def compute_care_cascade(
    patients: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
    as_of: date,
    monitored_within_days: int = DAYS_PER_YEAR,
) -> DataFrame:
    """Count living patients per disease at each cascade stage: affected, diagnosed, monitored and controlled.

    A patient is affected if diagnosed, or if the latest reading of the disease's marker meets the diagnostic threshold.
    A diagnosed patient is monitored if that reading is recent, and controlled if it is also below the threshold.
    """
    latest_readings = (
        _get_marker_readings_as_of(observations, as_of)
        .groupBy(*_PATIENT_DISEASE_KEYS)
        .agg(F.max(reading_struct()).alias("latest"))
    )
    is_elevated = meets_diagnostic_threshold("latest.value")
    is_recent = (
        F.datediff(F.lit(as_of), utc_date(reading_date("latest")))
        <= monitored_within_days
    )
    stage_predicates: dict[str, Column] = {
        "n_affected": F.col("diagnosed") | is_elevated,
        "n_diagnosed": F.col("diagnosed"),
        "n_monitored": F.col("diagnosed") & is_recent,
        "n_controlled": F.col("diagnosed") & is_recent & ~is_elevated,
    }
    counts = (
        latest_readings.join(
            _get_diagnoses_as_of(conditions, as_of), _PATIENT_DISEASE_KEYS, "full"
        )
        .join(get_living_patient_ids(patients), "patient_id")
        .groupBy("disease")
        .agg(
            *(
                F.count_if(predicate).alias(name)
                for name, predicate in stage_predicates.items()
            )
        )
    )
    return fill_missing_labels(
        counts, "disease", DISEASES, *stage_predicates
    ).withColumn("controlled_pct", percent("n_controlled", "n_affected"))


def compute_diagnosis_delay(
    patients: DataFrame, conditions: DataFrame, observations: DataFrame, as_of: date
) -> DataFrame:
    """Compute a Kaplan-Meier curve of the time from first elevated reading to diagnosis for living patients.

    Returns one row per disease and number of ``days`` at which a diagnosis occurred. Patients still
    undiagnosed on ``as_of`` are right-censored at that date. Patients diagnosed before the reading,
    or on an unknown date, are excluded.
    """
    first_elevated_readings = (
        _get_marker_readings_as_of(observations, as_of)
        .filter(meets_diagnostic_threshold())
        .groupBy(*_PATIENT_DISEASE_KEYS)
        .agg(utc_date(F.min("effective_date")).alias("sign_day"))
    )
    delay_counts = (
        first_elevated_readings.join(
            _get_diagnoses_as_of(conditions, as_of), _PATIENT_DISEASE_KEYS, "left"
        )
        .filter("diagnosed IS NULL OR onset_day >= sign_day")
        .join(get_living_patient_ids(patients), "patient_id")
        .groupBy(
            "disease",
            F.datediff(F.coalesce("onset_day", F.lit(as_of)), "sign_day").alias("days"),
        )
        .agg(F.count("*").alias("ended"), F.count("onset_day").alias("n_diagnosed"))
    )
    # Each window partition holds only one row per distinct delay in days.
    delay_window = Window.partitionBy("disease").orderBy("days")
    log_survival = F.sum(F.expr("ln(1 - n_diagnosed / n_waiting)")).over(delay_window)
    return (
        delay_counts.withColumn(
            "n_waiting", F.sum("ended").over(delay_window.orderBy(F.desc("days")))
        )
        .filter("n_diagnosed > 0")
        .select(
            "disease",
            "days",
            "n_waiting",
            "n_diagnosed",
            F.when(F.expr("n_diagnosed < n_waiting"), 100 * F.exp(log_survival))
            .otherwise(0)
            .alias("undiagnosed_pct"),
        )
    )
