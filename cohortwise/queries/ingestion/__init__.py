"""Ingestion queries that parse FHIR bundles from the inbox into resources and flattened entity rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators import bundles, entities, traces
from cohortwise.queries.inputs import REPORT_DATE, read_inbox_resources
from cohortwise.sources.tables import read_inbox


def resource_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per clinical resource, with its source file, position and full payload."""
    return bundles.extract_resources(read_inbox(spark, data_dir))


def patients_flatten(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Flatten Patient resources into rows with full name, location, deceased flag and age."""
    return entities.extract_patients(
        entities.flatten_bundles(read_inbox(spark, data_dir), ["Patient"]), as_of
    )


def conditions_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten Condition resources into rows with patient ID, code, label, onset and status."""
    return entities.conditions_of(
        entities.flatten_bundles(read_inbox(spark, data_dir), ["Condition"])
    )


def observations_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten Observation resources into rows with patient ID, code, label, value, unit and timestamp."""
    return entities.observations_of(
        entities.flatten_bundles(read_inbox(spark, data_dir), ["Observation"])
    )


def encounters_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten Encounter resources into rows with patient ID, class and period."""
    return entities.encounters_of(
        entities.flatten_bundles(read_inbox(spark, data_dir), ["Encounter"])
    )


def missed_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracked readings omitted from the cohort because they are in panel components or secondary codings."""
    return entities.missed_measurements(
        read_inbox_resources(spark, data_dir, "Observation")
    )


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's full name alongside its source name parts."""
    return traces.trace_names(read_inbox_resources(spark, data_dir, "Patient"))


def deceased_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's deceased flag alongside its two source fields."""
    return traces.trace_deaths(read_inbox_resources(spark, data_dir, "Patient"))


def subject_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's patient ID alongside its source subject reference."""
    return traces.trace_subjects(
        read_inbox_resources(spark, data_dir, *traces.FACT_TYPES)
    )


def concept_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each diagnosis and measurement label alongside its source display and text fields."""
    return traces.trace_labels(
        read_inbox_resources(spark, data_dir, *traces.CODED_TYPES)
    )


def lenient_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw time string in a fact alongside its parsed timestamp."""
    return traces.trace_times(read_inbox_resources(spark, data_dir, *traces.FACT_TYPES))
