"""Load a delivery of FHIR bundles into the four entity tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators.bundles import REJECTED, rejected_files
from cohortwise.operators.entities import (
    build_entity_tables,
    flatten_bundles_with_load_time,
    prune_columns,
)
from cohortwise.plans.frames import union_all
from cohortwise.plans.staging import stage
from cohortwise.schemas import RESOURCE_TYPES
from cohortwise.session import allow_duplicate_json_keys
from cohortwise.sources.bundle_folder import read_bundle_folder
from cohortwise.sources.tables import write_tables

log = logging.getLogger(__name__)

_MAX_NAMES_IN_MESSAGE = 10


class MalformedBundleError(ValueError):
    """Raised in strict mode when an input file is not exactly one JSON object."""


class NoPatientsError(ValueError):
    """Raised when a delivery has no Patient resources, usually because the input folder is wrong."""


@dataclass(frozen=True)
class Delivery:
    """A parsed batch of bundles: the flattened resources and a row count for each resource type present."""

    resources: DataFrame
    counts: dict[str, int]

    def report_rejected(self, strict: bool) -> None:
        """Log the skipped malformed files, or raise :class:`MalformedBundleError` for them if ``strict``."""
        if REJECTED not in self.counts:
            return
        names = [
            name
            for (name,) in rejected_files(self.resources)
            .orderBy("file_name")
            .take(_MAX_NAMES_IN_MESSAGE)
        ]
        suffix = ", ..." if self.counts[REJECTED] > len(names) else ""
        message = f"{self.counts[REJECTED]} file(s) are not exactly one JSON object: {', '.join(names)}{suffix}"
        if strict:
            raise MalformedBundleError(message)
        log.warning("Rejected: %s", message)

    def require_patients(self, source: str) -> None:
        """Raise :class:`NoPatientsError`, naming ``source``, if the delivery has no Patient resources."""
        if "Patient" not in self.counts:
            raise NoPatientsError(
                f"No Patient found in '{source}'. It should hold FHIR bundles named *.json."
            )


def parse_delivery(
    files: DataFrame,
    types: Sequence[str] = RESOURCE_TYPES,
    columns: Sequence[str] | None = None,
) -> Delivery:
    """Parse each bundle once into a staging table partitioned by resource type.

    Spark cannot push column pruning through the staging table, so jobs that need a subset should pass ``columns``.
    """
    allow_duplicate_json_keys(files.sparkSession)
    flat_df = flatten_bundles_with_load_time(files, types)
    resources_df = stage(
        flat_df if columns is None else prune_columns(flat_df, columns),
        "resources",
        partition_by="resource_type",
    )
    return Delivery(
        resources_df, dict(resources_df.groupBy("resource_type").count().collect())
    )


def ingest_bundles(
    files: DataFrame, output_dir: str, as_of: date | None = None, strict: bool = False
) -> DataFrame:
    """Write the entity tables and ``rejected_files`` to ``output_dir`` and return each table's row count.

    Every entity row has ``loaded_at``, the arrival time of its source file. In ``strict`` mode, a malformed file
    fails the job before any output is written.
    """
    delivery = parse_delivery(files)
    delivery.report_rejected(strict)
    written_tables = write_tables(
        build_entity_tables(delivery.resources, as_of), output_dir
    )
    return union_all(
        df.select(F.lit(name).alias("output"), F.count("*").alias("n"))
        for name, df in written_tables.items()
    )


def ingest_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run :func:`ingest_bundles` on a folder of bundle files."""
    return ingest_bundles(
        read_bundle_folder(spark, input_dir), output_dir, as_of, strict
    )
