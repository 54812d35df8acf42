"""Measurement trends for the population, per patient, and around the first diagnosis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.definitions import DISEASE_MARKERS, DISEASES, get_metric_codes
from cohortwise.functions.clinical import map_lookup
from cohortwise.functions.dates import DAYS_PER_YEAR, MICROS_PER_DAY, utc_date
from cohortwise.operators.facts import dated_readings, get_first_onsets
from cohortwise.plans.frames import stack_cases
from cohortwise.plans.joins import lookup_join

TREND_METRICS = ("bmi", "systolic_bp", "diastolic_bp", "hba1c")
GRAINS = ("day", "week", "month", "quarter", "year")
_MICROS_PER_YEAR = DAYS_PER_YEAR * MICROS_PER_DAY


def compute_indicator_trend(
    observations: DataFrame,
    grain: str = "month",
    metrics: Sequence[str] = TREND_METRICS,
) -> DataFrame:
    """Compute the reading count and mean per metric and period. Periods are identified by their start date."""
    if grain not in GRAINS:
        raise ValueError(f"The grain must be one of {', '.join(GRAINS)}, not {grain!r}")
    day = utc_date("effective_date")
    return (
        dated_readings(observations, get_metric_codes(metrics))
        .groupBy(
            (day if grain == "day" else F.trunc(day, grain)).alias("period"), "metric"
        )
        .agg(F.count("*").alias("n"), F.avg("value").alias("mean"))
    )


def compute_patient_indicator_slopes(observations: DataFrame) -> DataFrame:
    """Compute the annual least-squares slope per patient and metric, where readings span at least one year."""
    epoch_years = F.unix_micros("effective_date") / _MICROS_PER_YEAR
    return (
        dated_readings(observations)
        .filter("patient_id <> ''")
        .select("patient_id", "metric", "effective_date", "value")
        .distinct()
        .groupBy("patient_id", "metric")
        .agg(
            F.count("*").alias("n"),
            F.min("effective_date").alias("first_date"),
            F.max("effective_date").alias("last_date"),
            F.try_divide(
                F.covar_pop("value", epoch_years), F.var_pop(epoch_years)
            ).alias("slope_per_year"),
        )
        .filter(
            F.unix_micros("last_date") - F.unix_micros("first_date") >= _MICROS_PER_YEAR
        )
    )


def get_marker_readings(observations: DataFrame) -> DataFrame:
    """Return dated readings of the diagnostic markers, labelled with their ``disease``."""
    disease_by_metric = {
        metric: disease for disease, (metric, _) in DISEASE_MARKERS.items()
    }
    return dated_readings(observations, get_metric_codes(disease_by_metric)).select(
        "patient_id",
        map_lookup("metric", disease_by_metric).alias("disease"),
        "effective_date",
        "value",
    )


def get_measures_at_diagnosis(
    conditions: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the last marker reading at or before each first diagnosis, and the first reading after it.

    Each reading matches at most one diagnosis, and the nearest readings are found with min and max, so this
    as-of join needs no window. A skewed patient's readings are split across tasks and partially aggregated.
    """
    onsets = (
        get_first_onsets(conditions.filter("patient_id <> ''"))
        .select(
            "patient_id",
            stack_cases("disease", {d: {"onset_date": d} for d in DISEASES}),
        )
        .filter("onset_date IS NOT NULL")
    )
    return (
        lookup_join(
            get_marker_readings(observations),
            onsets,
            "patient_id",
            "disease",
            how="inner",
        )
        .unionByName(onsets, allowMissingColumns=True)
        .groupBy("patient_id", "disease", "onset_date")
        .agg(
            F.expr(
                "max(if(effective_date <= onset_date, struct(effective_date, value), NULL)) AS before"
            ),
            F.expr(
                "min(if(effective_date > onset_date, struct(effective_date, -value AS minus), NULL)) AS after"
            ),
        )
        .selectExpr(
            "patient_id",
            "disease",
            "onset_date",
            "before.effective_date AS before_date",
            "before.value AS before_value",
            "after.effective_date AS after_date",
            "-after.minus AS after_value",
        )
    )
