"""Test the shared plan utilities against brute-force results and check the physical plans of the core queries."""

import random
import re
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortwise.jobs.dataset import cohort_from_tables
from cohortwise.operators import quality
from cohortwise.operators.cohort import build_cohort
from cohortwise.operators.comorbidity import compute_comorbidity_pairs
from cohortwise.operators.privacy import (
    compute_generalized_counts,
    expand_counts_for_release,
)
from cohortwise.operators.trends import get_measures_at_diagnosis
from cohortwise.plans import staging
from cohortwise.plans.components import connected_components
from cohortwise.plans.frames import create_local_dataframe
from cohortwise.plans.ranks import exact_quantile, rank_distinct_values
from cohortwise.plans.running import with_running_aggregates
from cohortwise.queries.catalog import discover_queries
from cohortwise.sources.bundle_folder import read_bundle_folder
from cohortwise.sources.tables import read_tables, table_path
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import AS_OF, cohort, write_bundle_folder

QUERIES = discover_queries()
# Disable auto-broadcast and lower the AQE thresholds so tables of a few thousand rows are planned like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_running_aggregates_carry_across_slices(spark):
    rng = random.Random(1)
    keys = ("a", "b", None)
    rows = [
        (key, step, rng.randrange(100))
        for key in keys
        for step in rng.sample(range(-99, 99), 60)
    ]
    actual_df = with_running_aggregates(
        create_local_dataframe(
            spark, rows, {"key": "string", "step": "int", "x": "bigint"}
        ),
        ["key"],
        slice_by=F.floor(F.col("step") / 10),
        order_by=["step"],
        before={"total": (F.sum, "x"), "peak": (F.max, "x")},
        overall={"least": (F.min, "x")},
    )

    expected = []
    for key in keys:
        group = sorted((row for row in rows if row[0] == key), key=lambda row: row[1])
        values = [x for _, _, x in group]
        preceding_aggs = zip(
            [None, *accumulate(values)], [None, *accumulate(values, max)]
        )
        expected += [
            (*row, *aggs, min(values)) for row, aggs in zip(group, preceding_aggs)
        ]
    assert_same_rows(collect_rows(actual_df), expected)


def test_running_aggregates_carry_only_into_selected_slices(spark):
    df = create_local_dataframe(
        spark,
        [(None, step) for step in (1, 2, 11, 12, 21, 22)],
        {"key": "string", "step": "int"},
    )
    aggs = {"total": (F.sum, "step")}
    args = df, ["key"], F.floor(F.col("step") / 10), ["step"], aggs
    actual_df = with_running_aggregates(*args, carry_where=F.col("step") == 22)
    assert dict(collect_rows(actual_df.select("step", "total"))) == {
        1: None,
        2: 1,
        11: None,
        12: 11,
        21: 26,
        22: 47,
    }
    with pytest.raises(ValueError, match="every slice"):
        with_running_aggregates(*args, overall=aggs, carry_where=F.col("step") == 22)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(-1e9, 1e9) | st.sampled_from([0.0, -0.0, 5.7, 5.7000001]),
        min_size=1,
        max_size=60,
    )
)
def test_exact_quantiles_match_numpy(spark, values):
    fractions = [0.0, 0.25, 0.5, 0.9, 1.0]
    ranked_df = rank_distinct_values(
        create_local_dataframe(
            spark, [["k", v] for v in values], {"k": "string", "value": "double"}
        ),
        ["k"],
    )
    actual = ranked_df.agg(*map(exact_quantile, fractions)).first()
    assert list(actual) == pytest.approx(
        np.quantile(values, fractions).tolist(), rel=1e-9, abs=1e-6
    )


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    graphs = {
        "chain": [(i, i + 1) for i in range(150)],
        "star": [(0, leaf) for leaf in range(300)],
        "ring": [(i, (i + 1) % 7) for i in range(7)] * 2,
    }
    edges = [
        (f"{name} {a:03}", f"{name} {b:03}")
        for name, pairs in graphs.items()
        for a, b in pairs
    ]
    nodes_by_component = defaultdict(set)
    labels = collect_rows(
        connected_components(
            create_local_dataframe(spark, edges, {"a": "string", "b": "string"})
        )
    )
    for node, component in labels:
        nodes_by_component[component].add(node)

    assert len(labels) == 151 + 300 + 7
    assert sorted(len(nodes) for nodes in nodes_by_component.values()) == [7, 151, 300]
    assert all(
        len({node.split()[0] for node in nodes}) == 1
        for nodes in nodes_by_component.values()
    )


def test_comorbidity_pairs_are_independent_of_tile_width(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, "patients", "conditions")
    assert_same_rows(
        collect_rows(compute_comorbidity_pairs(*tables, tile_width=2)),
        collect_rows(compute_comorbidity_pairs(*tables)),
    )


def test_cohort_plan_prunes_columns_and_avoids_extra_scans_and_shuffles(
    spark, realistic_dir, configure
):
    configure({**LARGE_SCALE_CONF, "spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(cohort_from_tables(spark, realistic_dir, AS_OF))

    assert plan.count("FileScan") == 3 and plan.count("Exchange hashpartitioning") == 3
    assert "partial_max" in plan and "In(obs_code" in plan
    assert (
        "ReadSchema: struct<patient_id:string,obs_code:string,value:double,effective_date:timestamp>"
        in plan
    )
    assert "ReadSchema: struct<patient_id:string,condition_label:string>" in plan
    assert not re.search("Window|rangepartitioning|SinglePartition|Python", plan)


@pytest.mark.parametrize("hot_id", ["'catch-all'", "NULL"])
def test_hot_key_in_patients_triggers_skew_join(
    spark, realistic_dir, configure, hot_id
):
    configure(LARGE_SCALE_CONF)
    patients, conditions, observations = read_tables(
        spark, realistic_dir, "patients", "conditions", "observations"
    )
    skewed_df = patients.withColumn(
        "patient_id", F.expr(f"if(hash(patient_id) % 3 = 0, {hot_id}, patient_id)")
    )
    cohort_df = build_cohort(
        staging.stage(skewed_df.repartition(8), "skewed"),
        conditions,
        observations,
        AS_OF,
    )
    assert "skew=true" in get_executed_plan(cohort_df)


def test_hot_key_in_observations_triggers_skew_join(spark, realistic_dir, configure):
    configure(LARGE_SCALE_CONF)
    conditions, observations = read_tables(
        spark, realistic_dir, "conditions", "observations"
    )
    skewed_df = observations.withColumn(
        "patient_id", F.expr("if(hash(patient_id) % 2 = 0, 'catch-all', patient_id)")
    )
    assert "skew=true" in get_executed_plan(
        get_measures_at_diagnosis(
            conditions, staging.stage(skewed_df.repartition(8), "skewed")
        )
    )


@pytest.mark.parametrize(
    "name",
    [
        "bmi_bp_sample",
        "clinical_describe",
        "cohort_kpis",
        "encounter_measure_coverage",
        "encounter_use_by_risk",
        "entity_quality_audit",
        "risk_by_demographics",
        "risk_category_summary",
        "risk_factor_odds",
        "risk_transitions",
    ],
)
def test_query_scans_observations_once_without_cross_joins(
    spark, awkward_dir, configure, name
):
    configure({**LARGE_SCALE_CONF, "spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(QUERIES[name](spark, awkward_dir))
    assert plan.count("observations.parquet") == 1
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|Python", plan)


@pytest.mark.parametrize(
    "name", ["resource_extract", "observations_flatten", "missed_measurements"]
)
def test_large_bundle_input_is_parsed_once_without_shuffle(
    spark, awkward_dir, configure, name
):
    size_bytes = Path(table_path(awkward_dir, "bundle_files")).stat().st_size
    configure(
        {
            "spark.sql.files.maxPartitionBytes": str(
                size_bytes // spark.sparkContext.defaultParallelism
            )
        }
    )
    plan = get_executed_plan(QUERIES[name](spark, awkward_dir))
    assert plan.count("parseJson") == 1 and "Exchange" not in plan


def test_bundle_folder_uses_one_scan_and_inlines_only_empty_files(
    spark, tmp_path, configure
):
    configure(LARGE_SCALE_CONF)
    file_contents = {f"{i}.json": "{}" if i else "" for i in range(30)}
    files_df = read_bundle_folder(spark, write_bundle_folder(tmp_path, file_contents))
    plan = get_executed_plan(files_df)
    leaves = files_df._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert plan.count("FileScan") == 1 and not re.search("Exchange|Join|Arrow", plan)
    assert leaves.size() == 2 and leaves.last().data().size() == 1


def test_correlations_use_single_join(spark, awkward_dir, configure):
    configure(LARGE_SCALE_CONF)
    assert (
        get_executed_plan(QUERIES["indicator_correlations"](spark, awkward_dir)).count(
            "Join"
        )
        == 1
    )


def test_unit_audit_scans_observations_once(spark, awkward_dir, configure, monkeypatch):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans = []

    def record_plan_and_stage(df, label):
        plans.append(get_executed_plan(df))
        return staging.stage(df, label)

    monkeypatch.setattr(quality, "stage", record_plan_and_stage)
    plans.append(get_executed_plan(QUERIES["measure_unit_audit"](spark, awkward_dir)))
    assert "".join(plans).count("observations.parquet") == 1


def test_duplicate_detection_shuffles_once_per_table_on_bigint_ids(
    spark, awkward_dir, configure
):
    configure(LARGE_SCALE_CONF)
    plan = get_executed_plan(QUERIES["entity_quality_audit"](spark, awkward_dir))
    shuffles = re.findall("Exchange hashpartitioning.*", plan)
    # Spark suffixes bigint columns with L in plan output.
    assert len(shuffles) == 4 and all(
        re.search(r"patient_id#\d+L", shuffle) for shuffle in shuffles
    )


def test_entity_audit_first_pass_reads_only_ids_and_dates(spark, awkward_dir):
    tables = dict(
        zip(
            quality.EVENT_DATE_COLUMNS,
            read_tables(spark, awkward_dir, *quality.EVENT_DATE_COLUMNS),
        )
    )
    plan = get_executed_plan(quality._count_rows_by_patient(tables))
    columns_read = [
        re.findall(r"(\w+):", schema) for schema in re.findall("ReadSchema: (.*)", plan)
    ]
    assert columns_read == [
        ["patient_id", date_column, "loaded_at"]
        for date_column in quality.EVENT_DATE_COLUMNS.values()
    ]


def test_encounter_coverage_shuffles_once_by_patient_and_day(
    spark, awkward_dir, configure
):
    configure(LARGE_SCALE_CONF)
    plan = get_executed_plan(QUERIES["encounter_measure_coverage"](spark, awkward_dir))
    patient_day_exchanges = re.findall(
        r"- (\w*Exchange) .*hashpartitioning\(patient_id#\d+, day#", plan
    )
    assert sorted(patient_day_exchanges) == ["Exchange", "ReusedExchange"]
    assert not re.search("Exchange hashpartitioning.*_slice.*ENSURE_REQUIREMENTS", plan)


def test_release_partition_count_scales_with_row_count(spark):
    counts_df = compute_generalized_counts(cohort(spark, [{}] * 5))
    assert [
        expand_counts_for_release(counts_df, n_rows).rdd.getNumPartitions()
        for n_rows in (5, 10**9)
    ] == [1, 101]


def test_sample_applies_partial_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(QUERIES["bmi_bp_sample"](spark, awkward_dir)),
    )


def test_scratch_dirs_are_created_under_configured_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, default=None: {"spark.checkpoint.dir": str(tmp_path)}[key],
    )
    scratch_dirs = {staging.create_scratch_dir(spark, "work") for _ in range(2)}
    assert (
        scratch_dirs == {str(path) for path in tmp_path.iterdir()}
        and len(scratch_dirs) == 2
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.create_scratch_dir(spark, "work")
