"""Test that streaming results match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from cohortwise.jobs.dataset import COHORT_TABLES
from cohortwise.queries.catalog import load_equivalent_sql
from cohortwise.sources.tables import read_tables, stream_table
from cohortwise.streaming import measurements
from cohortwise.streaming.ingest import ingest_folder_stream, ingest_stream
from cohortwise.streaming.scores import live_scores
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.samples import (
    AS_OF,
    at,
    generate_edge_case_tables,
    bundle,
    patient_resource,
    observation_row,
    table,
    write_bundle_folder,
    write_parquet_file,
)


def simulate_crash_before_commit(output_dir, also_before_it_was_stored=False):
    """Delete the last micro-batch's checkpoint commit so that the batch is replayed on restart."""
    last_commit = max(
        (output_dir / "_checkpoint" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    if also_before_it_was_stored:
        next(output_dir.rglob(f"commit=batch-{last_commit.name}/_SUCCESS")).unlink()


def run_incrementally_with_crashes(spark, tmp_path, table_names, start_stream):
    """Stream the edge-case tables in four random splits over three runs, simulating a crash between runs."""
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    shuffled_tables = {
        name: random.Random(5).sample(rows, len(rows))
        for name, rows in generate_edge_case_tables().items()
    }

    def write_and_process(*parts):
        for name in table_names:
            for part in parts:
                write_parquet_file(
                    input_dir / f"{name}.parquet" / f"part-{part}.parquet",
                    name,
                    shuffled_tables[name][part::4],
                )
        stream = start_stream(
            *(
                stream_table(spark, input_dir, name, files_per_batch=1)
                for name in table_names
            ),
            output_dir,
        )
        stream.query.awaitTermination()
        return stream

    write_and_process(0)
    simulate_crash_before_commit(output_dir)
    write_and_process(1, 2)
    simulate_crash_before_commit(output_dir, also_before_it_was_stored=True)
    return write_and_process(3)


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.mark.parametrize(
    ("name", "start"),
    [
        ("stream_observation_dedup", measurements.distinct_measurements),
        ("stream_latest_measures", measurements.latest_values),
        ("stream_indicator_windows", measurements.indicator_windows),
    ],
)
def test_observation_streams_match_sql_after_crashes(
    spark, awkward_dir, tmp_path, name, start
):
    stream = run_incrementally_with_crashes(spark, tmp_path, ["observations"], start)
    assert_matches_sql(stream.result(), load_equivalent_sql(name), awkward_dir)


def test_alert_stream_matches_sql_after_crashes(spark, awkward_dir, tmp_path):
    static_tables = read_tables(spark, awkward_dir, "patients", "conditions")

    def start_stream(observations, output_dir):
        return measurements.undiagnosed_alerts(observations, *static_tables, output_dir)

    stream = run_incrementally_with_crashes(
        spark, tmp_path, ["observations"], start_stream
    )
    assert_matches_sql(
        stream.result(), load_equivalent_sql("stream_undiagnosed_alerts"), awkward_dir
    )


def test_score_stream_matches_sql_after_crashes(spark, awkward_dir, tmp_path):
    stream = run_incrementally_with_crashes(
        spark, tmp_path, COHORT_TABLES, lambda *args: live_scores(*args, AS_OF)
    )
    assert_matches_sql(
        stream.result(), load_equivalent_sql("stream_cohort_scores"), awkward_dir
    )


def test_ingest_stream_matches_sql_after_crashes(spark, awkward_dir, tmp_path):
    stream = run_incrementally_with_crashes(
        spark, tmp_path, ["bundle_files"], lambda *args: ingest_stream(*args, AS_OF)
    )
    assert_matches_sql(
        stream.rows_per_file(), load_equivalent_sql("stream_bundle_ingest"), awkward_dir
    )
    for name in ("patients", "conditions", "observations", "encounters"):
        assert_matches_sql(
            stream.tables[name].read().drop("loaded_at"),
            load_equivalent_sql(f"{name}_flatten"),
            awkward_dir,
        )
    with pytest.raises(ValueError, match="cannot follow"):
        stream_table(spark, tmp_path / "output", "patients")


def test_folder_stream_ingests_new_files_and_rejects_invalid_files(spark, tmp_path):
    def write_and_process(files):
        stream = ingest_folder_stream(
            spark, write_bundle_folder(tmp_path / "in", files), tmp_path / "out"
        )
        stream.query.awaitTermination()
        return sorted(collect_rows(stream.rows_per_file()))

    body = bundle(patient_resource("p1"))
    assert write_and_process({"a 1.json": body, "old/a.json": body}) == [
        ("a 1.json", "patients", 1)
    ]
    assert write_and_process({"b.json": ""}) == [
        ("a 1.json", "patients", 1),
        ("b.json", "rejected_files", 1),
    ]
    # The truncated file is synthetic test data.
    assert write_and_process({"c.json": body[:-1]})[1:] == [
        (name, "rejected_files", 1) for name in ("b.json", "c.json")
    ]
    with pytest.raises(ValueError, match="_d.json"):
        write_and_process({"_d.json": body})


def test_active_stream_updates_table_without_changing_session_conf(spark, tmp_path):
    def write_part_atomically(part, row):
        hidden_path = tmp_path / "observations.parquet" / f".part-{part}.parquet"
        write_parquet_file(hidden_path, "observations", [row])
        hidden_path.rename(hidden_path.with_name(hidden_path.name[1:]))

    write_part_atomically(0, observation_row("p1", "bmi", 30.0, "2024-01-01"))
    stream = measurements.latest_values(
        stream_table(spark, tmp_path, "observations"), tmp_path / "out", "0 seconds"
    )
    try:
        stream.query.processAllAvailable()
        write_part_atomically(1, observation_row("p1", "bmi", 40.0, "2019-01-01"))
        stream.query.processAllAvailable()
        assert stream.query.isActive
    finally:
        stream.query.stop()

    assert collect_rows(stream.table.read().select("value", "n_readings")) == [
        (30.0, 2)
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    ("name", "start", "stored"),
    [
        ("observations", measurements.latest_values, "."),
        ("bundle_files", ingest_stream, "patients"),
    ],
)
def test_stream_rejects_existing_output_without_checkpoint(
    spark, awkward_dir, tmp_path, name, start, stored
):
    (tmp_path / stored / "version=0" / "commit=batch-0").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="no checkpoint"):
        start(stream_table(spark, awkward_dir, name), tmp_path)


def test_alerts_are_evaluated_on_arrival_and_replaced_only_by_higher_peak(
    spark, tmp_path
):
    def write_and_process(part, value, patients):
        rows = [observation_row("p1", "hba1c", value, "2024-01-01")]
        write_parquet_file(
            tmp_path / "observations.parquet" / f"part-{part}.parquet",
            "observations",
            rows,
        )
        static_tables = table(spark, "patients", patients), table(spark, "conditions")
        observations = stream_table(spark, tmp_path, "observations")
        return collect_rows(
            measurements.undiagnosed_alerts(
                observations, *static_tables, tmp_path / "out"
            ).result()
        )

    assert write_and_process(0, 9.0, []) == []
    for part, (value, expected_peak) in enumerate(
        [(7.0, 7.0), (6.5, 7.0), (8.0, 8.0)], 1
    ):
        assert [
            row[-1] for row in write_and_process(part, value, [{"patient_id": "p1"}])
        ] == [expected_peak]


def test_deduplication_reads_only_affected_month_partitions_without_state_store(
    spark, tmp_path
):
    def write_and_process(part, *effective_dates):
        rows = [
            observation_row("p1", "bmi", 30.0, effective_date)
            for effective_date in effective_dates
        ]
        write_parquet_file(
            tmp_path / "observations.parquet" / f"part-{part}.parquet",
            "observations",
            rows,
        )
        stream = measurements.distinct_measurements(
            stream_table(spark, tmp_path, "observations"), tmp_path / "out"
        )
        stream.query.awaitTermination()
        return stream.table.read_commit(f"batch-{part}").count()

    assert write_and_process(0, "2019-01-31", "2024-02-01", None, None) == 3
    # Deliberately corrupt a file in the 2019-01 partition to verify that the next batch does not read it.
    next((tmp_path / "out").rglob("slice=201901/part-*")).write_bytes(
        b"must not be opened"
    )
    assert write_and_process(1, "2024-02-01", "2024-02-02", None) == 1
    assert not (tmp_path / "out" / "_checkpoint" / "state").exists()


def test_windows_start_on_monday_and_observations_are_late_after_168_hours(
    spark, tmp_path
):
    arrival_time = at("2024-01-08")
    value_by_event_time = {"2024-01-01": 30.0, "2023-12-31T23:59:59": 20.0}
    rows = [
        observation_row("p1", "bmi", value, ts, loaded_at=arrival_time)
        for ts, value in value_by_event_time.items()
    ]
    write_parquet_file(tmp_path / "observations.parquet", "observations", rows)

    actual_df = measurements.indicator_windows(
        stream_table(spark, tmp_path, "observations"), tmp_path / "out"
    ).result()

    window_aggs = [(1, 20.0, 1), *[(2, 25.0, 1)] * 3, (1, 30.0, 0)]
    expected = [
        (datetime(2023, 12, 4) + timedelta(weeks=i), "bmi", *aggs)
        for i, aggs in enumerate(window_aggs)
    ]
    assert_same_rows(collect_rows(actual_df), expected)


def test_indicator_windows_fail_on_null_loaded_at(spark, tmp_path):
    rows = [observation_row("p", "bmi", 1.0, "2024-01-01", loaded_at=None)]
    write_parquet_file(tmp_path / "observations.parquet", "observations", rows)
    with pytest.raises(StreamingQueryException, match="no loaded_at"):
        measurements.indicator_windows(
            stream_table(spark, tmp_path, "observations"), tmp_path / "out"
        ).result()
