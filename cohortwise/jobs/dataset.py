"""Main job: build and write the scored cohort from FHIR bundles or entity tables."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortwise.definitions import DISEASE_KEYWORDS, METRIC_CODES, Codes, Keywords
from cohortwise.jobs.ingest import parse_delivery
from cohortwise.operators.bundles import rejected_files
from cohortwise.operators.cohort import build_cohort, cohort_schema, with_age
from cohortwise.operators.entities import (
    conditions_of,
    observations_of,
    extract_patients,
)
from cohortwise.operators.scoring import with_risk_score
from cohortwise.plans.concurrency import run_concurrently
from cohortwise.schemas import COHORT_SCHEMA, PATIENT_SCHEMA, Schema
from cohortwise.sources.bundle_folder import read_bundle_folder
from cohortwise.sources.cohort_csv import write_cohort_csv
from cohortwise.sources.output import validate_overwrite_path
from cohortwise.sources.tables import read_parquet, read_tables, write_table

log = logging.getLogger(__name__)

COHORT_TABLES = ("patients", "conditions", "observations")
COHORT_RESOURCES = ("Patient", "Condition", "Observation")
# Resource columns needed to build a cohort, regardless of the configured codes and keywords.
COHORT_INPUTS = (
    *PATIENT_SCHEMA,
    "condition_label",
    "obs_code",
    "value",
    "effective_date",
)


@dataclass(frozen=True)
class DatasetReport:
    """Summary of the output written by :func:`build_patient_dataset`."""

    output_path: str
    n_patients: int
    rejected_path: str
    columns: Schema


def cohort_from_resources(
    resources_df: DataFrame,
    as_of: date | None = None,
    codes: Codes = METRIC_CODES,
    keywords: Keywords = DISEASE_KEYWORDS,
) -> DataFrame:
    """Build the scored cohort from flattened resources. Facts are joined to patients across all source files."""
    entity_dfs = (
        extract_patients(resources_df, as_of),
        conditions_of(resources_df),
        observations_of(resources_df),
    )
    return build_cohort(*entity_dfs, as_of, codes, keywords)


def cohort_from_tables(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    codes: Codes = METRIC_CODES,
    keywords: Keywords = DISEASE_KEYWORDS,
) -> DataFrame:
    """Build the scored cohort from the entity tables in ``data_dir``."""
    return build_cohort(
        *read_tables(spark, data_dir, *COHORT_TABLES), as_of, codes, keywords
    )


def store_cohort(
    spark: SparkSession,
    data_dir: str,
    output_path: str,
    as_of: date | None = None,
    codes: Codes = METRIC_CODES,
    keywords: Keywords = DISEASE_KEYWORDS,
) -> DataFrame:
    """Write the result of :func:`cohort_from_tables` as Parquet and return the written table."""
    return write_table(
        cohort_from_tables(spark, data_dir, as_of, codes, keywords), output_path
    )


def load_cohort(spark: SparkSession, path: str, as_of: date | None = None) -> DataFrame:
    """Read a table written by :func:`store_cohort` and recompute ages and risk scores for ``as_of``."""
    return with_risk_score(with_age(read_parquet(spark, path, COHORT_SCHEMA), as_of))


def build_patient_dataset(
    spark: SparkSession,
    input_dir: str,
    output_path: str,
    as_of: date | None = None,
    strict: bool = False,
    codes: Codes = METRIC_CODES,
    keywords: Keywords = DISEASE_KEYWORDS,
) -> DatasetReport:
    """Build the cohort CSV export from a folder of bundles, and write a table of rejected files alongside it.

    ``codes`` and ``keywords`` determine the export's metric and disease flag columns.
    """
    schema = cohort_schema(codes, keywords)
    validate_overwrite_path(spark, output_path)
    delivery = parse_delivery(
        read_bundle_folder(spark, input_dir), COHORT_RESOURCES, COHORT_INPUTS
    )
    delivery.report_rejected(strict)
    delivery.require_patients(input_dir)
    output_path = str(output_path).rstrip("/")
    report = DatasetReport(
        output_path,
        delivery.counts["Patient"],
        f"{output_path}.rejected_files.parquet",
        schema,
    )
    cohort_df = cohort_from_resources(delivery.resources, as_of, codes, keywords)
    write_tasks = {
        "cohort": partial(write_cohort_csv, cohort_df, report.output_path),
        "rejected": partial(
            write_table, rejected_files(delivery.resources), report.rejected_path
        ),
    }
    run_concurrently(spark, write_tasks)
    log.info("Wrote %d patients to %s", report.n_patients, report.output_path)
    return report
