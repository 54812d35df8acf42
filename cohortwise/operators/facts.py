"""Per-patient facts: disease flags and latest measurements.

Every fact is a max aggregate, over a boolean for flags and over a :func:`reading_struct` for measurements.
This allows map-side aggregation before the shuffle, regardless of how many rows a patient has. Merging the
results of separate loads or micro-batches is also exactly equivalent to aggregating all their rows at once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.definitions import DISEASE_KEYWORDS, METRIC_CODES, Codes, Keywords
from cohortwise.functions.clinical import (
    has_value,
    map_lookup,
    contains_any_keyword,
    reading_struct,
    reading_date,
    value_or_null,
)

_PATIENT_KEYS = ("patient_id",)


def _metric_names(codes: Codes) -> list[str]:
    return sorted(set(codes.values()))


def _has_code(codes: Sequence[str] | Codes) -> Column:
    return F.col("obs_code").isin(*codes)


def _flag_columns(keywords: Keywords) -> list[Column]:
    return [
        contains_any_keyword("condition_label", terms).alias(flag)
        for flag, terms in keywords.items()
    ]


def _reading_columns(codes: Codes, reading: Column) -> list[Column]:
    return [
        F.when(
            _has_code([code for code in codes if codes[code] == metric]), reading
        ).alias(metric)
        for metric in _metric_names(codes)
    ]


def build_diagnosis_rows(
    conditions: DataFrame,
    keywords: Keywords = DISEASE_KEYWORDS,
    keys: Sequence[str] = _PATIENT_KEYS,
) -> DataFrame:
    """Return the conditions that match any disease, with one flag column per disease."""
    any_flag = " OR ".join(f"`{flag}`" for flag in keywords) or "false"
    return conditions.select(*keys, *_flag_columns(keywords)).filter(any_flag)


def build_reading_rows(
    observations: DataFrame,
    codes: Codes = METRIC_CODES,
    keys: Sequence[str] = _PATIENT_KEYS,
) -> DataFrame:
    """Return the tracked observations that have a value, each as a reading struct in its metric's column."""
    return observations.filter(_has_code(codes) & has_value()).select(
        *keys, *_reading_columns(codes, reading_struct())
    )


def build_fact_rows(
    conditions: DataFrame,
    observations: DataFrame,
    codes: Codes = METRIC_CODES,
    keywords: Keywords = DISEASE_KEYWORDS,
    keys: Sequence[str] = _PATIENT_KEYS,
) -> DataFrame:
    """Union diagnosis and reading rows into sparse fact rows, with one column per flag and per metric."""
    readings = build_reading_rows(observations, codes, keys)
    return build_diagnosis_rows(conditions, keywords, keys).unionByName(
        readings, allowMissingColumns=True
    )


def merge_facts(facts: DataFrame, keys: Sequence[str] = _PATIENT_KEYS) -> DataFrame:
    """Aggregate :func:`build_fact_rows` output, or previously merged facts, to one row per key."""
    max_exprs = [
        F.expr(f"max(`{name}`) AS `{name}`")
        for name in facts.columns
        if name not in keys
    ]
    return facts.groupBy(*keys).agg(*max_exprs) if max_exprs else facts.distinct()


def finalize_facts(
    facts: DataFrame, codes: Codes = METRIC_CODES, keywords: Keywords = DISEASE_KEYWORDS
) -> DataFrame:
    """Convert merged facts to cohort columns: fill null flags with false and extract each reading's value."""
    flags = {flag: F.expr(f"coalesce(`{flag}`, false)") for flag in keywords}
    values = {metric: F.expr(f"`{metric}`.value") for metric in _metric_names(codes)}
    return facts.withColumns({**flags, **values})


def compute_chronic_flags(
    conditions: DataFrame, keywords: Keywords = DISEASE_KEYWORDS
) -> DataFrame:
    """Return one row per patient with any condition, with one flag per disease.

    Flags use a substring match on the label and ignore the code and status. As a result, 'Prediabetes' and
    resolved diabetes both count as diabetes, while 'Diabetic retinopathy' does not.
    """
    return merge_facts(conditions.select("patient_id", *_flag_columns(keywords)))


def get_first_onsets(
    conditions: DataFrame, keywords: Keywords = DISEASE_KEYWORDS
) -> DataFrame:
    """Return one row per patient with a dated diagnosis, with the earliest onset of each disease as a column."""
    onsets = [
        F.when(
            contains_any_keyword("condition_label", terms), F.col("onset_date")
        ).alias(flag)
        for flag, terms in keywords.items()
    ]
    return (
        conditions.select("patient_id", *onsets)
        .dropna(how="all", subset=list(keywords))
        .groupBy("patient_id")
        .agg(*(F.min(flag).alias(flag) for flag in keywords))
    )


def tracked_observations(
    observations: DataFrame, codes: Codes = METRIC_CODES
) -> DataFrame:
    """Filter observations to the tracked codes, add ``metric`` and replace NaN values with null."""
    return observations.filter(_has_code(codes)).withColumns(
        {"value": value_or_null(), "metric": map_lookup("obs_code", codes)}
    )


def filter_tracked_readings(
    observations: DataFrame, codes: Codes = METRIC_CODES
) -> DataFrame:
    """Return the rows of :func:`tracked_observations` that have a value."""
    return observations.filter(_has_code(codes) & has_value()).withColumn(
        "metric", map_lookup("obs_code", codes)
    )


def dated_readings(observations: DataFrame, codes: Codes = METRIC_CODES) -> DataFrame:
    """Return the rows of :func:`filter_tracked_readings` that have an effective date."""
    return filter_tracked_readings(observations, codes).filter(
        "effective_date IS NOT NULL"
    )


def get_latest_observations(
    observations: DataFrame, codes: Codes = METRIC_CODES
) -> DataFrame:
    """Return the latest value per patient and metric, or null if none of the observations has a value."""
    return (
        tracked_observations(observations, codes)
        .groupBy("patient_id", "metric")
        .agg(F.max(F.when(has_value(), reading_struct()))["value"].alias("value"))
    )


def pivot_latest_measures(
    observations: DataFrame, codes: Codes = METRIC_CODES
) -> DataFrame:
    """Return :func:`get_latest_observations` pivoted to a row per patient and a column per metric, in one shuffle."""
    readings = observations.filter(_has_code(codes)).select(
        "patient_id", *_reading_columns(codes, F.when(has_value(), reading_struct()))
    )
    return finalize_facts(merge_facts(readings), codes, keywords={})


def get_latest_readings(readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest reading's value, ``extra_columns`` and date, and the reading count, per patient and metric."""
    return (
        readings.groupBy("patient_id", "metric")
        .agg(
            F.max(reading_struct(*extra_columns)).alias("latest"),
            F.count("*").alias("n_readings"),
        )
        .select(
            "patient_id",
            "metric",
            *(f"latest.{name}" for name in ("value", *extra_columns)),
            reading_date("latest").alias("effective_date"),
            "n_readings",
        )
    )
