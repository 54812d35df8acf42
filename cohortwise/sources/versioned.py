"""A versioned Parquet table with named, idempotent commits, for jobs that must be safe to rerun.

Each commit is a regular Spark write to ``version=<n>/commit=<name>`` and becomes visible once Spark writes
its ``_SUCCESS`` marker. The cost of a commit therefore scales with the changed rows rather than the table
size, and an interrupted commit stays invisible until it is retried. Only one writer at a time is supported.

Compaction is tiered: every 8 versions are merged into one, then every 64, and so on. Each row is thus rewritten
a logarithmic number of times, and a reader opens at most seven directories per tier. Version numbers are
contiguous, so readers find the latest by binary search instead of listing them all.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.plans.frames import create_local_dataframe
from cohortwise.schemas import Schema, to_ddl
from cohortwise.sources import folders
from cohortwise.sources.output import PARTITION_COLUMN, write_parquet
from cohortwise.sources.slicing import PartitionScheme

_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9_.-]*"
# Marks a compacted version and is followed by the first version number it covers. No commit name can start with it.
_COMPACTED_SUFFIX = "-compacted"
_COMPACTION_INTERVAL = 8


class _Version(NamedTuple):
    number: int
    name: str

    @property
    def first(self) -> int:
        """The oldest version number that this version covers."""
        return (
            int(self.name.removeprefix(_COMPACTED_SUFFIX) or 0)
            if self.name.startswith(_COMPACTED_SUFFIX)
            else self.number
        )

    def folder(self, table_path: str) -> str:
        return folders.join_path(
            table_path, f"version={self.number}", f"commit={self.name}"
        )


def _list_committed_versions(
    spark: SparkSession, table_path: str, number: int | str, name: str = "*"
) -> list[_Version]:
    markers = folders.matching(
        spark, table_path, f"version={number}/commit={name}/_SUCCESS"
    )
    matches = (
        re.search(r"version=(\d+)/commit=([^/]+)/_SUCCESS$", marker)
        for marker in markers
    )
    return [_Version(int(match[1]), match[2]) for match in matches]


def _count_versions(spark: SparkSession, table_path: str) -> int:
    upper_bound = 0
    while _list_committed_versions(spark, table_path, upper_bound):
        upper_bound = 2 * upper_bound + 1
    return bisect_left(
        range(upper_bound),
        True,
        (upper_bound + 1) // 2,
        key=lambda n: not _list_committed_versions(spark, table_path, n),
    )


def _list_live_versions(spark: SparkSession, table_path: str) -> list[_Version]:
    """Return the minimal set of versions that covers the whole table, oldest first."""
    live_versions = []
    number = _count_versions(spark, table_path) - 1
    while number >= 0:
        if not (candidates := _list_committed_versions(spark, table_path, number)):
            raise FileNotFoundError(
                f"Version {number} of the table at '{table_path}' is missing"
            )
        live_versions.insert(0, min(candidates, key=lambda version: version.first))
        number = live_versions[0].first - 1
    return live_versions


class VersionedTable:
    """A table that is append-only or, if ``keys`` are given, upserted by key.

    With keys, a commit must contain at most one row per key, and the latest commit takes precedence. ``slicing``
    enables partition pruning for lookups and must assign all rows of a key to the same partition. ``reduce`` runs
    during compaction and can replace the rows with a smaller, equivalent set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str] = (),
        slicing: PartitionScheme | None = None,
        reduce: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = spark
        self._path = str(path)
        self._schema = schema
        self._keys = list(keys)
        self._slicing = slicing
        self._reduce = reduce
        folders.pin_setting(spark, self._path, "keys", ",".join(keys))
        folders.pin_setting(
            spark, self._path, "slicing", slicing.name if slicing else ""
        )

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a table with a completed commit exists at ``path``."""
        return bool(_list_committed_versions(spark, path, 0))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table using the schema, keys and partition scheme it was written with."""
        keys, scheme_name = (
            folders.read_pinned_setting(spark, path, name)
            for name in ("keys", "slicing")
        )
        if keys is None or not cls.exists(spark, path):
            raise FileNotFoundError(
                f"No versioned table with a finished commit at '{path}'"
            )
        schema_path = (
            folders.join_path(path, "columns")
            if scheme_name
            else _list_committed_versions(spark, path, 0)[0].folder(path)
        )
        schema = dict(spark.read.parquet(folders.escape_glob(schema_path)).dtypes)
        return cls(
            spark,
            path,
            schema,
            keys.split(",") if keys else (),
            PartitionScheme(scheme_name) if scheme_name else None,
        )

    def has_commit(self, name: str) -> bool:
        """Return whether a commit with this name has completed."""
        return bool(self._named(name))

    def commit(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as the next version. No-op if a commit with this name has already completed."""
        if not self.has_commit(name):
            self._append(_Version(_count_versions(self._spark, self._path), name), df)

    def commit_batch(self, batch_id: int, df: DataFrame) -> bool:
        """Write a micro-batch as version ``batch_id`` unless already committed. Return whether it was written."""
        is_new_batch = not _list_committed_versions(self._spark, self._path, batch_id)
        if is_new_batch:
            self._append(_Version(batch_id, f"batch-{batch_id}"), df)
        return is_new_batch

    def read(
        self, lookup_df: DataFrame | None = None, slices: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally pruned to the partitions in ``slices``.

        If ``lookup_df`` is given, semi-join with it on all of its columns. Updates must never change those columns.
        """
        return self._current(
            _list_live_versions(self._spark, self._path), lookup_df, slices
        )

    def read_commit(self, name: str) -> DataFrame:
        """Read the rows written by a single commit."""
        return self._current(self._named(name))

    def compact(self) -> None:
        """Compact all versions into one immediately."""
        self._fold(since=0)

    def _named(self, name: str) -> list[_Version]:
        if not re.fullmatch(_NAME_PATTERN, name):
            raise ValueError(
                f"The name of a load takes letters, digits and '_.-' only, not {name!r}"
            )
        return _list_committed_versions(self._spark, self._path, "*", name)

    def _append(self, version: _Version, df: DataFrame) -> None:
        # Store the schema separately, because an empty partitioned version has no files to infer it from.
        if self._slicing and version.number == 0:
            write_parquet(self._current([]), folders.join_path(self._path, "columns"))
        self._write(version, df)
        span = 1
        while (version.number + 1) % (span * _COMPACTION_INTERVAL) == 0:
            span *= _COMPACTION_INTERVAL
        if span > 1:
            self._fold(since=version.number + 1 - span)

    def _fold(self, since: int) -> None:
        versions = [
            version
            for version in _list_live_versions(self._spark, self._path)
            if version.first >= since
        ]
        if len(versions) > 1:
            df = self._reduce(self._current(versions))
            compacted_version = _Version(
                versions[-1].number, f"{_COMPACTED_SUFFIX}{versions[0].first}"
            )
            self._write(
                compacted_version, self._slicing.gather(df) if self._slicing else df
            )

    def _write(self, version: _Version, df: DataFrame) -> None:
        partition_cols = (
            [self._slicing.column().alias(PARTITION_COLUMN)] if self._slicing else []
        )
        write_parquet(
            df.select(*self._schema, *partition_cols),
            version.folder(self._path),
            sliced=bool(partition_cols),
        )

    def _current(
        self,
        versions: Sequence[_Version],
        lookup_df: DataFrame | None = None,
        slices: Sequence[int] | None = None,
    ) -> DataFrame:
        def scan_versions(selected_versions: Sequence[_Version]) -> DataFrame:
            stored_df = (
                self._spark.read.schema(
                    to_ddl(
                        {
                            **self._schema,
                            "version": "bigint",
                            "commit": "string",
                            PARTITION_COLUMN: "int",
                        }
                    )
                )
                .option("basePath", self._path)
                .parquet(
                    *(
                        folders.escape_glob(version.folder(self._path))
                        for version in selected_versions
                    )
                )
            )
            stored_df = (
                stored_df
                if slices is None
                else stored_df.filter(PartitionScheme.is_among(slices))
            )
            return (
                stored_df
                if lookup_df is None
                else stored_df.join(lookup_df, lookup_df.columns, "left_semi")
            )

        if not versions:
            return create_local_dataframe(self._spark, [], self._schema)
        df = scan_versions(versions)
        if self._keys and len(versions) > 1:
            # Only the keys of the later versions are needed. As long as Spark can broadcast them,
            # the first version, which is usually most of the table, is not shuffled at all.
            later_keys_df = (
                scan_versions(versions[1:])
                .groupBy(*self._keys)
                .agg(F.max("version").alias("version"))
            )
            keys_match = " AND ".join(
                f"stored.`{key}` <=> later.`{key}`" for key in self._keys
            )
            is_superseded = F.expr(f"{keys_match} AND stored.version < later.version")
            df = df.alias("stored").join(
                later_keys_df.alias("later"), is_superseded, "left_anti"
            )
        return df.select(*self._schema)
