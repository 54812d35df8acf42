"""Helpers for starting checkpointed streams that can restart without losing or duplicating rows."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortwise.sources import folders
from cohortwise.sources.versioned import VersionedTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and the table it maintains."""

    query: StreamingQuery
    table: VersionedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the table's contents."""
        self.query.awaitTermination()
        return self.table.read()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    stream_df: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch's new and updated rows and a batch id that is stable across replays.

    With a trigger ``interval`` such as '1 minute' the query runs indefinitely. Otherwise it stops once caught up.
    """
    spark = stream_df.sparkSession
    checkpoint_dir = folders.join_path(output_dir, "_checkpoint")
    # Without the checkpoint, batch ids restart at 0 and new batches would be mistaken for replays of committed ones.
    if not folders.exists(spark, checkpoint_dir) and folders.count_matching(
        spark, output_dir, "{version=*,*/version=*}"
    ):
        raise FileExistsError(
            f"'{output_dir}' holds tables but no checkpoint; start the stream in a new folder"
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    # A streaming query copies the session config when it starts.
    with _temporary_conf_defaults(spark, _STATE_SETTINGS):
        return writer.start()


def start_upsert_stream(
    stream_df: DataFrame,
    output_dir: str,
    keys: Sequence[str],
    interval: str | None = None,
) -> StreamingTable:
    """Start a query that upserts a stateful stream's output into a table by ``keys``."""
    table = VersionedTable(
        stream_df.sparkSession, output_dir, dict(stream_df.dtypes), keys
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State only advances when a batch is evaluated, so evaluate a replayed batch even if it is already committed.
        if not table.commit_batch(batch_id, batch_df):
            batch_df.write.format("noop").mode("append").save()

    return StreamingTable(start(stream_df, output_dir, write_batch, interval), table)
