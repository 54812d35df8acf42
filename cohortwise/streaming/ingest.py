"""Streaming ingestion of bundles into the entity tables. Queries read the output like any other data directory."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortwise.operators.entities import (
    build_entity_tables,
    flatten_bundles_with_load_time,
)
from cohortwise.plans.concurrency import run_concurrently
from cohortwise.plans.frames import ensure_min_partitions, union_all
from cohortwise.plans.staging import staged
from cohortwise.session import allow_duplicate_json_keys
from cohortwise.sources import folders
from cohortwise.sources.bundle_folder import read_empty_bundles, stream_bundle_folder
from cohortwise.sources.versioned import VersionedTable
from cohortwise.streaming.runner import start


@dataclass(frozen=True)
class IngestionStream:
    """A running ingestion query and the tables it appends to: the four entity tables and ``rejected_files``."""

    query: StreamingQuery
    tables: dict[str, VersionedTable]

    def rows_per_file(self) -> DataFrame:
        """Count the rows ingested so far per source file and output table."""
        stored_df = union_all(
            table.read().select("file_name", F.lit(name).alias("output"))
            for name, table in self.tables.items()
        )
        return stored_df.groupBy("file_name", "output").agg(F.count("*").alias("n"))


def ingest_stream(
    files: DataFrame,
    output_dir: str,
    as_of: date | None = None,
    interval: str | None = None,
    unreadable: Callable[[], DataFrame] | None = None,
) -> IngestionStream:
    """Append the resources from a stream of (file_name, landed_at, body) rows to the entity tables, exactly once.

    Malformed files are recorded in ``rejected_files`` and do not fail the stream. The optional ``unreadable``
    callback runs on each micro-batch and returns additional files to reject that the source does not deliver.
    """
    spark = files.sparkSession
    allow_duplicate_json_keys(spark)
    tables = {
        name: VersionedTable(
            spark, folders.join_path(output_dir, name), dict(df.dtypes)
        )
        for name, df in build_entity_tables(
            flatten_bundles_with_load_time(files), as_of
        ).items()
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = flatten_bundles_with_load_time(
            ensure_min_partitions(batch_df, "file_name")
        )
        with staged(
            parsed_df, "resources", partition_by="resource_type"
        ) as resources_df:
            outputs = build_entity_tables(resources_df, as_of)
            if unreadable:
                newly_rejected_df = unreadable().join(
                    tables["rejected_files"].read(), "file_name", "left_anti"
                )
                outputs["rejected_files"] = outputs["rejected_files"].union(
                    newly_rejected_df.select("file_name")
                )
            run_concurrently(
                spark,
                {
                    name: partial(tables[name].commit_batch, batch_id, outputs[name])
                    for name in tables
                },
            )

    return IngestionStream(start(files, output_dir, write_batch, interval), tables)


def ingest_folder_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> IngestionStream:
    """Run :func:`ingest_stream` on bundle files arriving in a directory. Empty files are recorded as rejected.

    Names starting with '.' mark files that are still being written. Spark silently skips names starting with '_',
    so such a file fails the stream, which can be restarted once the file is renamed.
    """

    def validate_file_names() -> None:
        if hidden_files := folders.list_files(spark, input_dir, "_*.json"):
            raise ValueError(
                f"A stream cannot read '{hidden_files[0].name}' in '{input_dir}': its name starts with '_'"
            )

    def find_unreadable_files() -> DataFrame:
        validate_file_names()
        return read_empty_bundles(spark, input_dir)

    files = stream_bundle_folder(spark, input_dir, files_per_batch)
    validate_file_names()
    return ingest_stream(files, output_dir, as_of, interval, find_unreadable_files)
