"""Build the cohort: every patient record with its age, disease flags, latest measures and risk score.

Facts are aggregated to one row per patient before the join, so the cohort has exactly one row per patient
record. Duplicate records and records with a null id are retained, and facts with no matching patient are dropped.
"""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.definitions import (
    DISEASE_KEYWORDS,
    DISEASES,
    METRIC_CODES,
    METRICS,
    Codes,
    Keywords,
)
from cohortwise.functions.dates import age_on
from cohortwise.functions.risk import is_high_risk
from cohortwise.operators.facts import (
    build_diagnosis_rows,
    build_fact_rows,
    pivot_latest_measures,
    merge_facts,
    finalize_facts,
)
from cohortwise.operators.scoring import with_risk_score
from cohortwise.plans.joins import lookup_join
from cohortwise.schemas import PATIENT_SCHEMA, Schema


def with_age(patients: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add ``age`` on the ``as_of`` date, today by default. Age is not capped at death for deceased patients."""
    return patients.withColumn("age", age_on("birth_date", as_of))


def with_flags(
    patients: DataFrame, conditions: DataFrame, keywords: Keywords = DISEASE_KEYWORDS
) -> DataFrame:
    """Add one flag per disease; false for a patient without conditions."""
    flagged = lookup_join(
        patients, merge_facts(build_diagnosis_rows(conditions, keywords)), "patient_id"
    )
    return finalize_facts(flagged, codes={}, keywords=keywords)


def with_measures(
    patients: DataFrame, observations: DataFrame, codes: Codes = METRIC_CODES
) -> DataFrame:
    """Add the latest value of each metric; null for a patient without one."""
    return lookup_join(
        patients, pivot_latest_measures(observations, codes), "patient_id"
    )


def score_patients(
    patients: DataFrame,
    facts: DataFrame,
    as_of: date | None = None,
    codes: Codes = METRIC_CODES,
    keywords: Keywords = DISEASE_KEYWORDS,
) -> DataFrame:
    """Build scored cohort rows from patient records and pre-merged facts."""
    joined = lookup_join(with_age(patients, as_of), facts, "patient_id")
    return with_risk_score(finalize_facts(joined, codes, keywords))


def cohort_schema(
    codes: Codes = METRIC_CODES, keywords: Keywords = DISEASE_KEYWORDS
) -> Schema:
    """Return the cohort schema for these measures and flags. Names must be non-empty and unique, ignoring case."""
    columns = [
        *PATIENT_SCHEMA.items(),
        ("age", "bigint"),
        *((flag, "boolean") for flag in keywords),
        *((metric, "double") for metric in sorted(set(codes.values()))),
        ("risk_score", "bigint"),
        ("risk_category", "string"),
    ]
    name_counts = Counter(name.lower() for name, _ in columns)
    if invalid_names := sorted(
        {name for name, _ in columns if not name or name_counts[name.lower()] > 1}
    ):
        raise ValueError(
            f"These names are empty or clash with another column of the cohort: {invalid_names}"
        )
    return dict(columns)


def build_cohort(
    patients: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
    as_of: date | None = None,
    codes: Codes = METRIC_CODES,
    keywords: Keywords = DISEASE_KEYWORDS,
) -> DataFrame:
    """Build the scored cohort with one scan of each entity table, one aggregation and one join.

    Risk score inputs that are missing from the configured measures and flags contribute no points.
    """
    schema = cohort_schema(codes, keywords)
    # User-defined column names can contain any character, so use safe aliases until the final select.
    safe_names = {name: f"own_{index}" for index, name in enumerate(schema)}
    aliases = {
        name: safe_names[name]
        for name in (set(keywords) - set(DISEASES))
        | (set(codes.values()) - set(METRICS))
    }
    codes = {code: aliases.get(metric, metric) for code, metric in codes.items()}
    keywords = {aliases.get(flag, flag): words for flag, words in keywords.items()}

    facts = merge_facts(build_fact_rows(conditions, observations, codes, keywords))
    scored = score_patients(
        patients.select(*PATIENT_SCHEMA), facts, as_of, codes, keywords
    )
    return (
        scored.select(*(aliases.get(name, name) for name in schema)).toDF(*schema)
        if aliases
        else scored
    )


def high_risk_patients(cohort: DataFrame) -> DataFrame:
    """Return the cohort rows in the highest risk category."""
    return cohort.filter(is_high_risk())


def get_distinct_patient_ids(patients: DataFrame) -> DataFrame:
    """Return the distinct non-null patient ids, for analyses that count patients rather than records."""
    return patients.filter("patient_id IS NOT NULL").select("patient_id").distinct()


def get_living_patient_ids(patients: DataFrame) -> DataFrame:
    """Return the distinct non-null patient ids that no record marks as deceased."""
    by_patient = patients.filter("patient_id IS NOT NULL").groupBy("patient_id")
    return (
        by_patient.agg(F.max("deceased").alias("deceased"))
        .filter("NOT deceased")
        .select("patient_id")
    )


def get_earliest_birth_dates(patients: DataFrame) -> DataFrame:
    """Return the earliest recorded birth date for each non-null patient id."""
    by_patient = patients.filter("patient_id IS NOT NULL").groupBy("patient_id")
    return by_patient.agg(F.min("birth_date").alias("birth_date"))
