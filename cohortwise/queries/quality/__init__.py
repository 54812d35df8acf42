"""Data quality checks for incoming bundles and the entity tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortwise.jobs.dataset import COHORT_TABLES
from cohortwise.operators import harmonization, identity, quality
from cohortwise.queries.inputs import REPORT_DATE, read_inbox_resources
from cohortwise.sources.tables import (
    read_inbox,
    read_table,
    read_tables,
    validate_load_times,
)


def resource_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the resources in the inbox by type."""
    return quality.count_resources_by_type(read_inbox_resources(spark, data_dir))


def bundle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each inbox file's validity, contents and duplicate status."""
    return quality.audit_bundles(read_inbox(spark, data_dir))


def entity_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each entity table for duplicates, missing IDs, orphan facts, and missing or future dates."""
    tables = {
        name: validate_load_times(read_table(spark, data_dir, name), name)
        for name in quality.EVENT_DATE_COLUMNS
    }
    return quality.entity_quality_audit(tables)


def measure_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source units of each tracked metric. The risk score does not validate units."""
    return quality.measure_unit_audit(read_table(spark, data_dir, "observations"))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient IDs that belong to the same person across re-registrations and name changes."""
    return identity.build_identity_clusters(read_table(spark, data_dir, "patients"))


def prevalence_by_counting_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prevalence at the record, patient ID and person level."""
    return identity.compute_prevalence_by_counting_unit(
        *read_tables(spark, data_dir, "patients", "conditions")
    )


def harmonized_readings(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Convert tracked readings to standard units, dropping implausible, undated and future-dated ones."""
    return harmonization.harmonize_readings(
        read_table(spark, data_dir, "observations"), as_of
    )


def harmonized_risk_shift(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count patients whose risk category changes after their readings are harmonized."""
    return harmonization.compute_harmonized_risk_shift(
        *read_tables(spark, data_dir, *COHORT_TABLES), as_of
    )
