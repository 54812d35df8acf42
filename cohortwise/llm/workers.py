"""Distribute code and fitted models to Spark's Python workers, and process text in size-bounded slices."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.plans.staging import create_scratch_dir
from cohortwise.sources import folders

# NumPy needs tens of bytes of memory per byte of text, so Arrow batches are processed in slices of this size.
SLICE_BYTES = 2**20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors via the shared scratch directory, once per application."""
    context = spark.sparkContext
    # If the package is not a directory, it was imported from an archive that Spark has already distributed.
    if context in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    scratch_dir = create_scratch_dir(spark, _PACKAGE_DIR.name)
    zip_path = folders.join_path(scratch_dir, f"{scratch_dir.rpartition('/')[2]}.zip")
    folders.write_bytes(spark, zip_path, zip_buffer.getvalue())
    context.addPyFile(folders.qualify_path(spark, zip_path))
    _shipped_contexts.add(context)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each worker reuses its copy, including any cache, across tasks."""
    ship_library(spark)
    return spark.sparkContext.broadcast(model)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def iter_slices(values: pa.Array, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or list array into slices of about ``budget`` bytes or elements, keeping each value whole."""
    is_list = isinstance(values, (pa.ListArray, pa.LargeListArray))
    sizes = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    slice_ids = np.cumsum(sizes + 1, dtype=np.int64) // budget
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def apply_model(
    spark: SparkSession,
    method: Callable[[pa.Array], pa.Array],
    input_col: Column,
    return_type: str,
    budget: int = SLICE_BYTES,
) -> Column:
    """Broadcast a model's ``method`` and apply it to ``input_col`` as an Arrow UDF. Other columns stay in the JVM."""
    broadcast_method = share(spark, method)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, budget):
                yield broadcast_method.value(batch[batch_slice])

    evaluate.__name__ = method.__name__
    return F.arrow_udf(evaluate, return_type)(input_col)


def map_text_partitions(
    docs: DataFrame,
    transform: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    output_schema: str,
    *columns: str | Column,
    budget: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each partition, passing ``columns`` and ``text`` in size-bounded Arrow batches."""
    ship_library(docs.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return transform(
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_slices(batch["text"], budget)
        )

    return docs.select(*columns, sanitized_text().alias("text")).mapInArrow(
        process_partition, output_schema
    )
