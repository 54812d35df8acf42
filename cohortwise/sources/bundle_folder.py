"""Read a folder of FHIR bundle files into the inbox table schema: (file_name, landed_at, body).

Spark's file sources silently skip zero-byte files and hidden files, whose names start with '_' or '.'. Both are
listed separately so that no input file is missed.

The file sources also fetch and hold every file's status in a single process, which takes several sequential calls
per file on a mounted file system. For large mounted folders, the driver therefore stages only the file names, in
bounded batches, and the executors read the metadata and contents.
"""

import math
import os
from collections.abc import Iterator, Sequence
from itertools import batched, islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.plans.frames import create_local_dataframe, union_all
from cohortwise.plans.staging import create_scratch_dir
from cohortwise.sources import folders

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Recursive lookup disables partition discovery for subfolders such as 'year=2024'.
_FILE_LOOKUP_OPTIONS = {"pathGlobFilter": "[!_.]*.json", "recursiveFileLookup": True}
_FILES_PER_BATCH = 1_000_000
_FILES_PER_TASK = 4096
_BYTES_PER_TASK = 128 * 2**20
_NAMES_PER_PART = 2**16
_BYTES_PER_BATCH = 2**22
_SCHEME_AND_HOST_PATTERN = r"^[^/]*(//[^/]*)?"
_BODY_EXPR = "try_validate_utf8(string(content)) AS body"


def read_bundle_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per top-level ``*.json`` file. Each file is read once and its contents are never shuffled.

    ``landed_at`` is the file's modification time. ``body`` is null if the file is not valid UTF-8.
    """
    is_top_level = _is_top_level_file(spark, folder)
    mounted_path = folders.get_mounted_path(spark, folder)
    if mounted_path and any(
        islice(_iter_bundle_names(mounted_path), _FILES_PER_TASK, None)
    ):
        return _read_mounted_bundles(spark, mounted_path)
    files = spark.read.load(
        folders.escape_glob(folder), "binaryFile", _FILE_SCHEMA, **_FILE_LOOKUP_OPTIONS
    )
    dfs = [
        _decode_bundle_files(files, is_top_level).coalesce(_estimate_task_count(files)),
        read_empty_bundles(spark, folder),
    ]
    if hidden_files := folders.list_files(spark, folder, "{[_.]*.json,.json}"):
        dfs.append(_read_hidden_bundles(spark, folder, hidden_files))
    return union_all(dfs)


def stream_bundle_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the bundle files visible to Spark's file source. Files must be placed in the folder atomically.

    :func:`cohortwise.streaming.ingest.ingest_folder_stream` handles the files that Spark skips.
    """
    is_top_level = _is_top_level_file(spark, folder)
    reader = spark.readStream.option(
        "maxFilesPerTrigger", files_per_batch or _FILES_PER_BATCH
    )
    return _decode_bundle_files(
        reader.load(
            folders.escape_glob(folder),
            "binaryFile",
            _FILE_SCHEMA,
            **_FILE_LOOKUP_OPTIONS,
        ),
        is_top_level,
    )


def read_empty_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per zero-byte file. Spark's scan lists these files but emits no rows for them."""
    empty_files = folders.list_empty_files(
        spark, folder, _FILE_LOOKUP_OPTIONS["pathGlobFilter"]
    )
    return (
        _file_list_to_dataframe(spark, empty_files)
        .withColumn("body", F.lit(""))
        .coalesce(1)
    )


def _file_list_to_dataframe(
    spark: SparkSession, files: Sequence[folders.FileInfo]
) -> DataFrame:
    return create_local_dataframe(
        spark, files, {"file_name": "string", "landed_at": "timestamp"}
    )


def _read_hidden_bundles(
    spark: SparkSession, folder: str, files: Sequence[folders.FileInfo]
) -> DataFrame:
    """Read hidden files, which Spark skips, on the executors using Arrow's file system API."""
    folder_uri = folders.to_arrow_uri(folders.qualify_path(spark, folder))

    # Nested and self-contained so that workers do not need this package installed.
    def read_files(batches):
        from pyarrow import fs

        file_system, root = fs.FileSystem.from_uri(folder_uri)
        for batch in batches:
            for row_index, name in enumerate(batch["file_name"].to_pylist()):
                with file_system.open_input_stream(f"{root}/{name}") as file:
                    yield batch.slice(row_index, 1).append_column(
                        "content", pa.array([file.read()])
                    )

    partitioned_files = _file_list_to_dataframe(spark, files).repartition(
        len(files) // _FILES_PER_TASK + 1
    )
    contents = partitioned_files.mapInArrow(
        read_files, "file_name string, landed_at timestamp, content binary"
    )
    return contents.selectExpr("file_name", "landed_at", _BODY_EXPR)


def _iter_bundle_names(path: bytes) -> Iterator[bytes]:
    with os.scandir(path) as entries:
        yield from (
            entry.name
            for entry in entries
            if entry.name.endswith(b".json") and entry.is_file()
        )


def _stage_bundle_names(spark: SparkSession, path: bytes) -> DataFrame:
    """Stage and return the ``name`` of every bundle in a mounted folder, partitioned evenly across all cores."""
    staging_dir = create_scratch_dir(spark, "bundle-names")
    n_files = 0
    for index, names in enumerate(batched(_iter_bundle_names(path), _NAMES_PER_PART)):
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.table({"name": pa.array(names, pa.binary())}), buffer, compression="zstd"
        )
        folders.write_bytes(
            spark,
            folders.join_path(staging_dir, f"part-{index}.parquet"),
            buffer.getvalue().to_pybytes(),
        )
        n_files += len(names)
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = n_cores * max(math.ceil(n_files / _FILES_PER_TASK / n_cores), 1)
    return (
        spark.read.schema("name binary")
        .parquet(folders.escape_glob(staging_dir))
        .repartition(n_partitions, "name")
    )


def _read_mounted_bundles(spark: SparkSession, path: bytes) -> DataFrame:
    """Read all bundles in a mounted folder on the executors, including empty and hidden files."""

    # Nested and self-contained so that workers do not need this package installed.
    def read_files(batches):
        schema = pa.schema(
            {"file_name": pa.string(), "changed_ms": pa.int64(), "content": pa.binary()}
        )
        rows, n_bytes = [], 0
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            with open(os.path.join(path, name), "rb", buffering=0) as file:
                mtime_ms, content = (
                    os.fstat(file.fileno()).st_mtime_ns // 10**6,
                    file.read(),
                )
            if rows and n_bytes + len(content) > _BYTES_PER_BATCH:
                yield pa.record_batch(list(zip(*rows)), schema)
                rows, n_bytes = [], 0
            rows.append((name.decode(errors="replace"), mtime_ms, content))
            n_bytes += len(content)
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema)

    contents = _stage_bundle_names(spark, path).mapInArrow(
        read_files, "file_name string, changed_ms bigint, content binary"
    )
    return contents.selectExpr(
        "file_name", "timestamp_millis(changed_ms) AS landed_at", _BODY_EXPR
    )


def _is_top_level_file(spark: SparkSession, folder: str) -> Column:
    if not folders.is_folder(spark, folder):
        raise FileNotFoundError(f"No folder of bundles at '{folder}'")
    depth = F.regexp_count(
        F.regexp_replace("uri", _SCHEME_AND_HOST_PATTERN, ""), F.lit("/")
    )
    return depth == folders.depth(spark, folder) + 1


def _decode_bundle_files(files: DataFrame, is_top_level: Column) -> DataFrame:
    # Escape '+' first: it is a literal in a path, but url_decode would convert it to a space.
    file_name_expr = (
        "url_decode(replace(substring_index(uri, '/', -1), '+', '%2B')) AS file_name"
    )
    top_level_files = files.withColumn("uri", F.col("_metadata.file_path")).filter(
        is_top_level
    )
    return top_level_files.selectExpr(
        file_name_expr, "modificationTime AS landed_at", _BODY_EXPR
    )


def _estimate_task_count(files: DataFrame) -> int:
    """Estimate the number of read tasks. Spark's 4 MB file open cost would limit each to 32 small bundles."""
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    n_files = len(files._jdf.inputFiles())
    n_bytes = int(str(files._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    return max(n_cores, n_files // _FILES_PER_TASK, n_bytes // _BYTES_PER_TASK)
