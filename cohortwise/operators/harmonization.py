"""Standardize and validate readings before scoring, and measure the effect on risk scores.

The cohort uses readings as recorded, so a healthy HbA1c of 35 mmol/mol is scored as 35%.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.definitions import (
    METRICS,
    PLAUSIBLE_RANGES,
    SCORED_METRICS,
    get_metric_codes,
)
from cohortwise.functions.clinical import map_lookup
from cohortwise.functions.dates import utc_date
from cohortwise.operators.cohort import build_cohort, with_measures
from cohortwise.operators.facts import dated_readings
from cohortwise.operators.scoring import with_risk_score

# Units used by the risk score thresholds and the plausible ranges.
STANDARD_UNITS = {
    "bmi": "kg/m2",
    "systolic_bp": "mmHg",
    "diastolic_bp": "mmHg",
    "hba1c": "%",
    "glucose": "mg/dL",
}

# Maps (metric, lowercase unit) to the (factor, offset) that converts to the standard unit. HbA1c follows the
# IFCC-NGSP master equation.
UNIT_CONVERSIONS = {
    ("systolic_bp", "kpa"): (7.50062, 0),
    ("diastolic_bp", "kpa"): (7.50062, 0),
    ("hba1c", "mmol/mol"): (0.09148, 2.152),
    ("glucose", "mmol/l"): (18.016, 0),
}


def harmonize_readings(observations: DataFrame, as_of: date) -> DataFrame:
    """Convert tracked readings to standard units and drop invalid ones.

    Codes are trimmed before matching. A unit with no known conversion is assumed to be the standard unit. A
    reading is dropped if it is implausible after conversion, undated, or dated after ``as_of``.
    """
    when_clauses = " ".join(
        f"WHEN metric = '{metric}' AND lower(trim(unit)) = '{unit}' THEN value * {factor}D + {offset}D"
        for (metric, unit), (factor, offset) in UNIT_CONVERSIONS.items()
    )
    low, high = (
        map_lookup("metric", {name: PLAUSIBLE_RANGES[name][bound] for name in METRICS})
        for bound in (0, 1)
    )
    return (
        dated_readings(observations.withColumn("obs_code", F.trim("obs_code")))
        .filter(utc_date("effective_date") <= F.lit(as_of))
        .select(
            "patient_id",
            "obs_code",
            "metric",
            F.expr(f"CASE {when_clauses} ELSE value END AS value"),
            map_lookup("metric", STANDARD_UNITS).alias("unit"),
            "effective_date",
        )
        .filter(F.col("value").between(low, high))
    )


def compute_harmonized_risk_shift(
    patients: DataFrame, conditions: DataFrame, observations: DataFrame, as_of: date
) -> DataFrame:
    """Count cohort rows by their risk category before and after rescoring with :func:`harmonize_readings`."""
    codes = get_metric_codes(SCORED_METRICS)
    baseline = (
        build_cohort(patients, conditions, observations, as_of, codes)
        .drop(*SCORED_METRICS)
        .withColumnsRenamed(
            {"risk_score": "recorded_score", "risk_category": "recorded_category"}
        )
    )
    rescored = with_risk_score(
        with_measures(baseline, harmonize_readings(observations, as_of), codes)
    )
    return rescored.groupBy(
        "recorded_category", F.col("risk_category").alias("harmonized_category")
    ).agg(
        F.count("*").alias("n"),
        F.expr("avg(risk_score - recorded_score) AS mean_score_change"),
    )
