"""Incrementally maintained tables, backfilled here from historical data in three batches."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortwise.jobs.dataset import COHORT_TABLES
from cohortwise.jobs.incremental_cohort import IncrementalCohort
from cohortwise.jobs.patient_master import PatientMaster
from cohortwise.plans.staging import create_scratch_dir
from cohortwise.queries.inputs import REPORT_DATE
from cohortwise.sources.tables import read_table, validate_load_times

_BATCH_FILTERS = {
    "before-2022": "loaded_at < TIMESTAMP '2022-01-01 00:00:00Z'",
    "2022-2023": "loaded_at >= TIMESTAMP '2022-01-01 00:00:00Z' AND loaded_at < TIMESTAMP '2024-01-01 00:00:00Z'",
    "since-2024": "loaded_at >= TIMESTAMP '2024-01-01 00:00:00Z'",
}


def _iter_load_batches(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Iterator[tuple[str, list[DataFrame]]]:
    tables = [
        validate_load_times(read_table(spark, data_dir, name), name)
        for name in table_names
    ]
    return (
        (batch_id, [df.filter(predicate) for df in tables])
        for batch_id, predicate in _BATCH_FILTERS.items()
    )


def patient_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch into the patient master and return the current record for each patient ID."""
    master = PatientMaster(spark, create_scratch_dir(spark, "patient-master"))
    for batch_id, tables in _iter_load_batches(spark, data_dir, "patients"):
        master.merge(batch_id, *tables)
    return master.records.read()


def cohort_incremental_upsert(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Upsert each batch into the stored cohort without rereading earlier batches, and return the result."""
    cohort = IncrementalCohort(
        spark, create_scratch_dir(spark, "incremental-cohort"), as_of
    )
    for batch_id, tables in _iter_load_batches(spark, data_dir, *COHORT_TABLES):
        cohort.merge(batch_id, *tables)
    return cohort.read()
