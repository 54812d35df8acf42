"""File system helpers that the DataFrame API lacks, for any file system Spark is configured to use."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """A file's name and modification time."""

    name: str
    changed_at: datetime


def join_path(folder: str, *names: str) -> str:
    """Append path components to a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``. Spark's readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, folder: str, pattern: str):
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, join_path(escape_glob(folder), pattern)
    )
    return file_system.globStatus(hadoop_path) or []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in ``path``, counted from the file system root."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified absolute path, including the scheme and host."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_mounted_path(spark: SparkSession, path: str) -> bytes | None:
    """Return the local OS path, or None if ``path`` is missing or on unmounted storage such as HDFS or S3."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return (
        os.fsencode(uri.getPath())
        if uri.getScheme() == "file" and os.path.exists(uri.getPath())
        else None
    )


def to_arrow_uri(qualified_path: str) -> str:
    """Convert an unencoded path from :func:`qualify_path` to a percent-encoded URI for Arrow's file systems."""
    return quote(re.sub(r"^s3a://", "s3://", qualified_path), ":/@")


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    return join_path(qualify_path(spark, path), "").startswith(
        join_path(qualify_path(spark, folder), "")
    )


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under a directory that match a glob. Intended for small listings, such as table versions."""
    return [status.getPath().toString() for status in _glob(spark, folder, pattern)]


def count_matching(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the paths under a directory that match a glob."""
    return len(_glob(spark, folder, pattern))


def _listing(spark: SparkSession, folder: str, pattern: str):
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = file_system.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return spark._jvm.scala.Predef.genericWrapArray(statuses)


def _to_file_infos(listing) -> list[FileInfo]:
    statuses = (listing.apply(index) for index in range(listing.size()))
    return sorted(
        FileInfo(
            status.getPath().getName(),
            datetime.fromtimestamp(status.getModificationTime() / 1000, UTC),
        )
        for status in statuses
        if status.isFile()
    )


def list_files(spark: SparkSession, folder: str, pattern: str) -> list[FileInfo]:
    """List a directory's top-level files whose names match a glob. Intended for small listings."""
    return _to_file_infos(_listing(spark, folder, pattern))


def list_empty_files(spark: SparkSession, folder: str, pattern: str) -> list[FileInfo]:
    """Like :func:`list_files`, but for zero-byte files only. Filters in the JVM, so the rest never reach Python."""
    java = spark._jvm.java.lang
    get_len_method = java.Class.forName("org.apache.hadoop.fs.FileStatus").getMethod(
        "getLen", None
    )
    get_len_fn = java.invoke.MethodHandleProxies.asInterfaceInstance(
        java.Class.forName("scala.Function1"),
        java.invoke.MethodHandles.publicLookup().unreflect(get_len_method),
    )
    empty_statuses = _listing(spark, folder, pattern).groupBy(get_len_fn).get(0)
    return _to_file_infos(empty_statuses.get()) if empty_statuses.isDefined() else []


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_pinned_setting(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the value that :func:`pin_setting` recorded in a directory, if any."""
    markers = matching(spark, folder, f"_{name}-*")
    return markers[0].rpartition(f"/_{name}-")[2] if markers else None


def pin_setting(spark: SparkSession, folder: str, name: str, value: str) -> None:
    """Record a setting that a directory's data depends on. Raise if a different value is already pinned."""
    pinned_value = read_pinned_setting(spark, folder, name)
    if pinned_value is None:
        file_system, hadoop_path = _resolve_hadoop_path(
            spark, join_path(folder, f"_{name}-{value}")
        )
        file_system.mkdirs(hadoop_path)
    elif pinned_value != value:
        raise ValueError(
            f"'{folder}' was written with {name} '{pinned_value}', and cannot go on with '{value}'"
        )


def create_temp_dir(spark: SparkSession, folder: str) -> None:
    """Create a directory that is deleted when the application exits. Raise if the path already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"'{folder}' already exists")
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


@contextmanager
def short_lived(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named temporary directory under ``parent`` and delete it when the context exits."""
    folder = join_path(parent, f"{label}-{uuid.uuid4().hex}")
    create_temp_dir(spark, folder)
    try:
        yield folder
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)
