"""Derived entity fields alongside their source values, for debugging unexpected results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions import fhir
from cohortwise.functions.dates import parse_instant
from cohortwise.operators.bundles import filter_by_resource_type
from cohortwise.operators.entities import LINEAGE_COLUMNS
from cohortwise.plans.frames import stack_cases

FACT_TYPES = ("Condition", "Observation", "Encounter")
CODED_TYPES = ("Condition", "Observation")
_TIME_FIELDS = ("onsetDateTime", "effectiveDateTime", "period.start", "period.end")


def trace_names(resources: DataFrame) -> DataFrame:
    """Return each Patient's raw given and family names with the derived full name."""
    name = F.get("resource.name", 0)
    return filter_by_resource_type(resources, "Patient").select(
        *LINEAGE_COLUMNS,
        F.array_join(name["given"], " ").alias("given"),
        name["family"].alias("family"),
        fhir.full_name(name).alias("full_name"),
    )


def trace_deaths(resources: DataFrame) -> DataFrame:
    """Return each Patient's raw death time and death flag with the derived deceased status."""
    death_time = F.col("resource.deceasedDateTime")
    death_flag = F.col("resource.deceasedBoolean")
    return filter_by_resource_type(resources, "Patient").select(
        *LINEAGE_COLUMNS,
        death_time.alias("death_time"),
        F.try_variant_get(death_flag, "$", "string").alias("death_flag"),
        fhir.is_deceased(death_time, death_flag).alias("deceased"),
    )


def trace_subjects(resources: DataFrame) -> DataFrame:
    """Return each fact's raw subject reference with the extracted patient ID."""
    subject = F.col("resource.subject")
    return filter_by_resource_type(resources, *FACT_TYPES).select(
        *LINEAGE_COLUMNS,
        "resource_type",
        subject["reference"].alias("subject"),
        fhir.subject_id(subject).alias("patient_id"),
    )


def trace_labels(resources: DataFrame) -> DataFrame:
    """Return the raw code display and text of each Condition and Observation with the derived label."""
    concept = F.col("resource.code")
    return filter_by_resource_type(resources, *CODED_TYPES).select(
        *LINEAGE_COLUMNS,
        "resource_type",
        F.get(concept["coding"], 0)["display"].alias("display"),
        concept["text"].alias("text"),
        fhir.concept_label(concept).alias("label"),
    )


def trace_times(resources: DataFrame) -> DataFrame:
    """Return the raw text and parsed timestamp (null if unparseable) of each non-null time field in a fact."""
    time_fields = stack_cases(
        "field", {field: {"text": f"resource.{field}"} for field in _TIME_FIELDS}
    )
    raw_times = (
        filter_by_resource_type(resources, *FACT_TYPES)
        .select(*LINEAGE_COLUMNS, time_fields)
        .filter("text IS NOT NULL")
    )
    return raw_times.withColumn("instant", parse_instant("text"))
