"""Staging tables in the cluster's shared checkpoint directory.

A staged table is computed once regardless of how often it is read, truncates downstream lineage, and
survives executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cohortwise.sources import folders


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortwise-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir``, which lasts until the application ends."""
    scratch_dir = folders.join_path(
        _get_checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}"
    )
    folders.create_temp_dir(spark, scratch_dir)
    return scratch_dir


def stage(rows: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Eagerly materialize ``rows`` to a scratch table and return a DataFrame that reads from it."""
    return _materialize_to_parquet(
        rows, create_scratch_dir(rows.sparkSession, label), partition_by
    )


@contextmanager
def staged(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Like :func:`stage`, but delete the table on exit so a stream does not leak one per micro-batch."""
    with folders.short_lived(
        rows.sparkSession, _get_checkpoint_dir(rows.sparkSession), label
    ) as scratch_dir:
        yield _materialize_to_parquet(rows, scratch_dir, partition_by)


def _materialize_to_parquet(
    rows: DataFrame, scratch_dir: str, partition_by: str | None
) -> DataFrame:
    path = folders.join_path(scratch_dir, "rows")
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folders.escape_glob(path))
