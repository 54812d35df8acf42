"""Streaming jobs that run until all available data in a data directory has been processed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortwise.jobs.dataset import COHORT_TABLES
from cohortwise.plans.staging import create_scratch_dir
from cohortwise.queries.inputs import REPORT_DATE
from cohortwise.sources.tables import read_tables, stream_table
from cohortwise.streaming import ingest, measurements, scores


def stream_bundle_ingest(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Append incoming bundles to the entity tables and return row counts per file and table."""
    files = stream_table(spark, data_dir, "bundle_files")
    ingestion = ingest.ingest_stream(
        files, create_scratch_dir(spark, "live-entities"), as_of
    )
    ingestion.query.awaitTermination()
    return ingestion.rows_per_file()


def stream_observation_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming measurements, regardless of how often or how late they are redelivered."""
    observations = stream_table(spark, data_dir, "observations")
    return measurements.distinct_measurements(
        observations, create_scratch_dir(spark, "live-measurements")
    ).result()


def stream_latest_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest value of each tracked metric per patient."""
    observations = stream_table(spark, data_dir, "observations")
    return measurements.latest_values(
        observations, create_scratch_dir(spark, "live-latest")
    ).result()


def stream_indicator_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate population metrics over four-week windows that slide weekly, updating them for late data."""
    observations = stream_table(spark, data_dir, "observations")
    return measurements.indicator_windows(
        observations, create_scratch_dir(spark, "live-windows")
    ).result()


def stream_undiagnosed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for readings that suggest an undiagnosed disease in a living patient."""
    observations = stream_table(spark, data_dir, "observations")
    static_dfs = read_tables(spark, data_dir, "patients", "conditions")
    return measurements.undiagnosed_alerts(
        observations, *static_dfs, create_scratch_dir(spark, "live-alerts")
    ).result()


def stream_cohort_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Maintain each patient's risk score from the patient, condition and observation streams."""
    streams = [stream_table(spark, data_dir, name) for name in COHORT_TABLES]
    return scores.live_scores(
        *streams, create_scratch_dir(spark, "live-scores"), as_of
    ).result()
