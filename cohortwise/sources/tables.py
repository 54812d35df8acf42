"""Parquet table I/O. A data directory stores each table as ``<name>.parquet``, a file or a directory of part files.

Streaming ingestion output, which stores each table as a versioned table ``<name>``, is also a valid data directory.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortwise.plans.concurrency import run_concurrently
from cohortwise.plans.frames import ensure_min_partitions
from cohortwise.schemas import TABLE_SCHEMAS, Schema, to_ddl
from cohortwise.session import allow_duplicate_json_keys
from cohortwise.sources import folders
from cohortwise.sources.output import write_parquet
from cohortwise.sources.versioned import VersionedTable

# Limit the part files per micro-batch, so an interruption during a backlog loses only one batch of work.
_FILES_PER_BATCH = 10_000


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table in a data directory."""
    return folders.join_path(data_dir, f"{name}.parquet")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a table exists in a data directory."""
    return folders.exists(spark, table_path(data_dir, name)) or _is_versioned_table(
        spark, data_dir, name
    )


def _is_versioned_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    is_plain_parquet = folders.exists(spark, table_path(data_dir, name))
    return not is_plain_parquet and VersionedTable.exists(
        spark, folders.join_path(data_dir, name)
    )


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema. Missing columns are read as null."""
    return spark.read.schema(to_ddl(schema)).parquet(folders.escape_glob(path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    if _is_versioned_table(spark, data_dir, name):
        return VersionedTable(
            spark, folders.join_path(data_dir, name), TABLE_SCHEMAS[name]
        ).read()
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from a data directory, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def validate_load_times(rows: DataFrame, name: str) -> DataFrame:
    """Return the entity table, or raise if any ``loaded_at`` is null. Parquet statistics usually avoid a full scan."""
    if not rows.filter("loaded_at IS NULL").isEmpty():
        raise ValueError(
            f"Some rows of '{name}' have no loaded_at. Load them with 'ingest', which records it."
        )
    return rows


def read_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``bundle_files``. JSON compresses well and parses slowly, so even a small table is spread over all cores."""
    allow_duplicate_json_keys(spark)
    return ensure_min_partitions(
        read_table(spark, data_dir, "bundle_files"), "file_name"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table from a data directory as a stream that processes each part file once, as it appears."""
    if _is_versioned_table(spark, data_dir, name):
        raise ValueError(
            f"A stream cannot follow '{name}' in '{data_dir}', because that table rewrites its files"
        )
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).option(
        "maxFilesPerTrigger", files_per_batch or _FILES_PER_BATCH
    )
    # The file source treats a plain path as a directory. Using a glob also supports single-file tables.
    return reader.parquet(table_path(folders.escape_glob(data_dir), f"{{{name}}}"))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet, overwriting previous output, and return the stored table."""
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folders.escape_glob(path))


def write_tables(
    tables: Mapping[str, DataFrame], data_dir: str
) -> dict[str, DataFrame]:
    """Write independent tables to a data directory concurrently and return the stored tables."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = {
        name: partial(write_table, df, table_path(data_dir, name))
        for name, df in tables.items()
    }
    return run_concurrently(spark, write_tasks)
