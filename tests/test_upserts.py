"""Tests for versioned tables and the patient master and incremental cohort upsert jobs."""

import pytest
from pyspark.sql import functions as F

from cohortwise.jobs.dataset import COHORT_TABLES
from cohortwise.jobs.incremental_cohort import IncrementalCohort
from cohortwise.jobs.ingest import ingest_bundles
from cohortwise.jobs.patient_master import PatientMaster
from cohortwise.operators.cohort import build_cohort
from cohortwise.plans.frames import create_local_dataframe
from cohortwise.queries.catalog import load_equivalent_sql, discover_queries
from cohortwise.sources import folders
from cohortwise.sources.slicing import PartitionScheme
from cohortwise.sources.tables import read_table, read_tables, stream_table
from cohortwise.sources.versioned import VersionedTable
from cohortwise.streaming.ingest import ingest_stream
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.samples import (
    AS_OF,
    at,
    bundle,
    codeable_concept,
    fact_resource,
    patient_resource,
    write_data_folder,
)

KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}


def get_rows_for_load(df, load_index):
    """Return about a third of the rows, split by hash rather than time to simulate late-arriving data."""
    return df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == load_index)


def simulate_interrupted_commit(table_dir, commit_name):
    """Delete a commit's _SUCCESS marker but keep its data files, as if it failed just before completing."""
    (marker,) = table_dir.glob(f"version=*/commit={commit_name}/_SUCCESS")
    marker.unlink()


def test_commits_upsert_by_key_and_survive_compaction(spark, tmp_path):
    table = VersionedTable(
        spark, tmp_path / "a [table]", KEY_VALUE_SCHEMA, keys=["key"]
    )
    assert collect_rows(table.read()) == []
    table.commit(
        "one",
        create_local_dataframe(
            spark, [("a", 1), ("b", 1), (None, 1)], KEY_VALUE_SCHEMA
        ),
    )
    table.commit(
        "two", create_local_dataframe(spark, [("b", None), (None, 2)], KEY_VALUE_SCHEMA)
    )
    table.compact()
    table.commit("one", create_local_dataframe(spark, [("a", 99)], KEY_VALUE_SCHEMA))
    table.commit(
        "three", create_local_dataframe(spark, [("c", 3), (None, 3)], KEY_VALUE_SCHEMA)
    )

    expected = [("a", 1), ("b", None), ("c", 3), (None, 3)]
    assert_same_rows(collect_rows(table.read()), expected)
    assert_same_rows(
        collect_rows(VersionedTable.open(spark, tmp_path / "a [table]").read()),
        expected,
    )
    assert not any("commit=one" in path for path in table.read().inputFiles())


def test_interrupted_commit_is_not_visible_to_readers(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA)
    table.commit("one", create_local_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    simulate_interrupted_commit(tmp_path, "one")
    table.commit("two", create_local_dataframe(spark, [("a", 2)], KEY_VALUE_SCHEMA))
    assert collect_rows(table.read()) == [("a", 2)]
    table.commit("one", create_local_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    assert sorted(collect_rows(table.read())) == [("a", 1), ("a", 2)]


def test_invalid_arguments_raise_errors(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "table", KEY_VALUE_SCHEMA)
    IncrementalCohort(spark, tmp_path / "cohort", AS_OF)
    with pytest.raises(ValueError, match="name of a load"):
        table.commit(
            "../elsewhere", create_local_dataframe(spark, [], KEY_VALUE_SCHEMA)
        )
    with pytest.raises(ValueError, match="keys"):
        VersionedTable(spark, tmp_path / "table", KEY_VALUE_SCHEMA, keys=["key"])
    with pytest.raises(ValueError, match="2026-08-18"):
        IncrementalCohort(spark, tmp_path / "cohort", AS_OF.replace(year=2027))
    with pytest.raises(FileNotFoundError):
        VersionedTable.open(spark, tmp_path / "nowhere")


def test_patient_master_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    patients_df = read_table(spark, awkward_dir, "patients")
    for load_index in (2, 0, 2):
        PatientMaster(spark, tmp_path).merge(
            f"load-{load_index}", get_rows_for_load(patients_df, load_index)
        )
    simulate_interrupted_commit(tmp_path / "records", "load-0")
    master = PatientMaster(spark, tmp_path)
    master.merge("load-0", get_rows_for_load(patients_df, 0))
    master.compact()
    master.merge("load-1", get_rows_for_load(patients_df, 1))

    assert_same_rows(
        collect_rows(master.unidentified.read()),
        collect_rows(patients_df.filter("patient_id IS NULL")),
    )
    master.merge("load-2-under-another-name", get_rows_for_load(patients_df, 2))
    assert_matches_sql(
        master.records.read(), load_equivalent_sql("patient_master_upsert"), awkward_dir
    )


def test_incremental_cohort_matches_full_build_after_each_load(
    spark, awkward_dir, tmp_path
):
    tables = read_tables(spark, awkward_dir, *COHORT_TABLES)
    cumulative_dfs = [df.limit(0) for df in tables]
    for load_index in range(3):
        load_dfs = [get_rows_for_load(df, load_index) for df in tables]
        cumulative_dfs = [
            previous_df.union(new_df)
            for previous_df, new_df in zip(cumulative_dfs, load_dfs)
        ]
        cohort = IncrementalCohort(spark, tmp_path, AS_OF)
        cohort.merge(f"load-{load_index}", *load_dfs)
        if load_index == 1:
            simulate_interrupted_commit(tmp_path / "cohort", "load-1")
            cohort.compact()
        cohort.merge(f"load-{load_index}", *load_dfs)

        assert_same_rows(
            collect_rows(cohort.read()),
            collect_rows(build_cohort(*cumulative_dfs, AS_OF)),
        )


def test_read_lists_and_scans_few_versions_after_200_batches(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA, keys=["key"])
    for batch_id in range(203):
        table.commit_batch(
            batch_id, spark.sql(f"SELECT '{batch_id % 70}' AS key, {batch_id} AS value")
        )
    listings, original_matching = [], folders.matching
    monkeypatch.setattr(
        folders,
        "matching",
        lambda *args: listings.append(original_matching(*args)) or listings[-1],
    )

    current_df = table.read()

    assert sorted(value for _, value in collect_rows(current_df)) == list(
        range(133, 203)
    )
    # Three compactions of 64 versions each, one of 8, and three uncompacted versions.
    assert len({path.split("/commit=")[0] for path in current_df.inputFiles()}) == 7
    assert len(listings) < 30 and max(map(len, listings)) <= 2


def test_interrupted_compaction_loses_no_data_and_retry_preserves_partitions(
    spark, tmp_path
):
    schema = {"patient_id": "string", "value": "int"}
    partition_scheme = PartitionScheme.by_patient(4)
    table = VersionedTable(spark, tmp_path, schema, ["patient_id"], partition_scheme)
    table.commit("nothing", create_local_dataframe(spark, [], schema))
    assert VersionedTable.open(spark, tmp_path).read().collect() == []
    for load_index in range(1, 8):
        table.commit(
            f"load-{load_index}",
            create_local_dataframe(
                spark, [(f"p{load_index}", load_index), ("all", load_index)], schema
            ),
        )
    simulate_interrupted_commit(tmp_path, "-compacted0")
    assert table.read().count() == 8

    VersionedTable.open(spark, tmp_path).compact()

    lookup_keys_df = create_local_dataframe(spark, [["all"]], {"patient_id": "string"})
    partitions = partition_scheme.touched_by(lookup_keys_df)
    assert collect_rows(table.read(lookup_keys_df, partitions)) == [("all", 7)]
    assert table.read(slices=partitions).count() < table.read().count() == 8


@pytest.mark.parametrize("streamed", [False, True])
def test_batch_and_streaming_ingestion_output_is_queryable(spark, tmp_path, streamed):
    def make_bundle_file(year, *resources):
        return {
            "file_name": f"{year}.json",
            "landed_at": at(f"{year}-06-01"),
            "body": bundle(*resources),
        }

    future_condition = fact_resource(
        "Condition",
        "p1",
        code=codeable_concept("DX-1", display="Diabetes"),
        onsetDateTime="2099",
    )
    patient_resources = [
        patient_resource("p1", address=[{"city": city}]) for city in ("Beta", "Alpha")
    ]
    files = [
        make_bundle_file(2021, patient_resources[0]),
        make_bundle_file(2023, patient_resources[1]),
        make_bundle_file(2025, future_condition),
    ]
    input_dir = write_data_folder(tmp_path / "in", bundle_files=files)
    output_dir = tmp_path / "out"
    if streamed:
        ingest_stream(
            stream_table(spark, input_dir, "bundle_files"), output_dir
        ).query.awaitTermination()
    else:
        ingest_bundles(read_table(spark, input_dir, "bundle_files"), output_dir)

    def run_query(name, *columns):
        return sorted(
            collect_rows(
                discover_queries()[name](spark, output_dir).selectExpr(*columns)
            )
        )

    for name in ("cohort_build", "cohort_incremental_upsert"):
        assert run_query(name, "city", "risk_score") == [("Alpha", 2), ("Beta", 2)]
    master_rows = run_query(
        "patient_master_upsert", "city", "year(loaded_at)", "year(first_loaded_at)"
    )
    assert master_rows == [("Alpha", 2023, 2021)]
    assert run_query("entity_quality_audit", "table_name", "n_future")[0] == (
        "conditions",
        1,
    )


@pytest.mark.parametrize(
    "name",
    ["patient_master_upsert", "cohort_incremental_upsert", "entity_quality_audit"],
)
def test_null_loaded_at_raises_error(spark, tmp_path, name):
    data_dir = write_data_folder(
        tmp_path, patients=[{"patient_id": "p1", "loaded_at": None}]
    )
    with pytest.raises(ValueError, match="'patients' have no loaded_at"):
        discover_queries()[name](spark, data_dir)
