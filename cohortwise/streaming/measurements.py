"""Streaming tables derived from observations: deduplicated measurements, latest values, window aggregates and alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.definitions import DISEASES
from cohortwise.functions.clinical import (
    require_loaded_at,
    meets_diagnostic_threshold,
    value_or_null,
)
from cohortwise.functions.dates import MICROS_PER_HOUR, utc_date
from cohortwise.operators.cohort import get_living_patient_ids
from cohortwise.operators.facts import (
    dated_readings,
    build_diagnosis_rows,
    get_latest_readings,
    merge_facts,
    filter_tracked_readings,
)
from cohortwise.operators.trends import get_marker_readings
from cohortwise.plans.staging import stage
from cohortwise.schemas import OBSERVATION_SCHEMA
from cohortwise.sources.output import PARTITION_COLUMN
from cohortwise.sources.slicing import PATIENT_BUCKETS, PartitionScheme
from cohortwise.sources.versioned import VersionedTable
from cohortwise.streaming.runner import StreamingTable, start_upsert_stream, start

LATENESS_THRESHOLD_HOURS = 168


def distinct_measurements(
    observations: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingTable:
    """Append each measurement once, no matter how often or how late duplicates arrive.

    The stream is stateless: each micro-batch is deduplicated and then anti-joined with the existing table. The table
    is partitioned by measurement month, so a batch reads only the partitions it affects.
    """
    partition_scheme = PartitionScheme.by_month()
    table = VersionedTable(
        observations.sparkSession,
        output_dir,
        OBSERVATION_SCHEMA,
        slicing=partition_scheme,
    )
    is_duplicate = " AND ".join(
        f"arrived.{name} <=> known.{name}" for name in OBSERVATION_SCHEMA
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.distinct().alias("arrived")
        if batch_id > 0:
            # Spark cannot broadcast the left side of an anti-join. Prefiltering the stored partitions by the batch's
            # row hashes avoids shuffling them, as long as the hashes are small enough to broadcast.
            row_hash = F.xxhash64(*OBSERVATION_SCHEMA).alias("hash")
            stored_df = table.read(slices=partition_scheme.touched_by(batch_df)).select(
                "*", row_hash
            )
            candidates_df = stored_df.join(
                batch_df.select(row_hash).distinct(), "hash", "left_semi"
            ).alias("known")
            new_df = new_df.join(candidates_df, F.expr(is_duplicate), "left_anti")
        table.commit_batch(batch_id, partition_scheme.gather(new_df))

    measurements_df = observations.withColumn("value", value_or_null()).select(
        *OBSERVATION_SCHEMA
    )
    return StreamingTable(
        start(measurements_df, output_dir, write_batch, interval), table
    )


def latest_values(
    observations: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingTable:
    """Upsert the latest reading per patient and tracked metric. Late arrivals never overwrite newer readings."""
    return start_upsert_stream(
        get_latest_readings(filter_tracked_readings(observations)),
        output_dir,
        ["patient_id", "metric"],
        interval,
    )


def indicator_windows(
    observations: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingTable:
    """Maintain each metric's count, mean and late-arrival count over four-week sliding windows starting every Monday."""
    # Windows are aligned to 1970-01-01, a Thursday, so an offset of four days puts them on Mondays.
    window = F.window("effective_date", "28 days", "7 days", startTime="4 days")
    delay_micros = F.unix_micros(require_loaded_at()) - F.unix_micros("effective_date")
    window_stats_df = (
        dated_readings(observations)
        .groupBy(window, "metric")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.count_if(delay_micros > LATENESS_THRESHOLD_HOURS * MICROS_PER_HOUR).alias(
                "n_late"
            ),
        )
        .selectExpr("window.start AS window_start", "metric", "n", "mean", "n_late")
    )
    return start_upsert_stream(
        window_stats_df, output_dir, ["window_start", "metric"], interval
    )


def undiagnosed_alerts(
    observations: DataFrame,
    patients: DataFrame,
    conditions: DataFrame,
    output_dir: str,
    interval: str | None = None,
    num_buckets: int = PATIENT_BUCKETS,
) -> StreamingTable:
    """Maintain one alert per living patient, disease and day for readings that suggest an undiagnosed disease.

    ``patients`` and ``conditions`` are static tables, reduced to one narrow row per patient when the stream
    starts; each reading is checked against them once, on arrival. The stream is stateless. Each micro-batch is
    pre-aggregated by day so that patients with many readings do not become hot keys, and only new or higher peaks are
    upserted. Alerts and patients are hashed into ``num_buckets`` partitions by id; a batch reads only those it affects.
    """
    keys = ["patient_id", "disease", "alert_day"]
    partition_scheme = PartitionScheme.by_patient(num_buckets)
    abnormal_readings_df = get_marker_readings(observations).filter(
        meets_diagnostic_threshold()
    )
    candidates_df = abnormal_readings_df.select(
        "patient_id", "disease", utc_date("effective_date"), "value"
    ).toDF(*keys, "peak_value")
    table = VersionedTable(
        observations.sparkSession,
        output_dir,
        dict(candidates_df.dtypes),
        keys,
        partition_scheme,
    )

    diagnosis_flags_df = get_living_patient_ids(patients).join(
        merge_facts(build_diagnosis_rows(conditions)), "patient_id", "left"
    )
    patient_lookup_df = stage(
        partition_scheme.gather(diagnosis_flags_df),
        "watched-patients",
        partition_by=PARTITION_COLUMN,
    )
    is_undiagnosed = " OR ".join(
        f"(disease = '{disease}' AND {disease} IS NOT TRUE)" for disease in DISEASES
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_partitions = partition_scheme.touched_by(batch_df)
        peaks_df = batch_df.groupBy(*keys).agg(F.max("peak_value").alias("peak_value"))
        stored_peaks_df = table.read(
            peaks_df.select(*keys), affected_partitions
        ).withColumnRenamed("peak_value", "known_peak")
        alert_updates_df = (
            peaks_df.join(
                patient_lookup_df.filter(PartitionScheme.is_among(affected_partitions)),
                "patient_id",
            )
            .filter(is_undiagnosed)
            .join(stored_peaks_df, keys, "left")
            .filter("known_peak IS NULL OR peak_value > known_peak")
        )
        table.commit_batch(batch_id, partition_scheme.gather(alert_updates_df))

    return StreamingTable(
        start(candidates_df, output_dir, write_batch, interval), table
    )
