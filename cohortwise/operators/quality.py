"""Data quality audits for issues that would otherwise go unnoticed when building the cohort."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cohortwise.functions.dates import utc_midnight
from cohortwise.functions.rates import percent
from cohortwise.operators.bundles import is_bundle_name, with_bundle
from cohortwise.operators.facts import filter_tracked_readings
from cohortwise.plans.frames import union_all, fill_missing_labels
from cohortwise.plans.joins import lookup_join
from cohortwise.plans.ranks import exact_quantile, rank_distinct_values
from cohortwise.plans.staging import stage
from cohortwise.schemas import RESOURCE_TYPES

# Event date column for each entity table.
EVENT_DATE_COLUMNS = {
    "patients": "birth_date",
    "conditions": "onset_date",
    "observations": "effective_date",
    "encounters": "start_date",
}


def count_resources_by_type(resources: DataFrame) -> DataFrame:
    """Count parsed resources for each of the four types, including zero counts."""
    counts = resources.groupBy("resource_type").agg(F.count("*").alias("n"))
    return fill_missing_labels(counts, "resource_type", RESOURCE_TYPES, "n")


def audit_bundles(files: DataFrame) -> DataFrame:
    """Report each delivered file's validation status, resource counts, and the file it duplicates, if any."""
    resource_types = F.col("bundle.entry.resource.resourceType")

    def null_if_malformed(count: Column) -> Column:
        return F.when(F.isnotnull("bundle"), F.coalesce(count, F.lit(0)).cast("bigint"))

    def count_resources(*target_types: str) -> Column:
        return null_if_malformed(
            F.array_size(
                F.filter(
                    resource_types, lambda entry_type: entry_type.isin(*target_types)
                )
            )
        )

    # Read each file body once and reduce it to counts and a digest, so bodies are never shuffled.
    summaries = stage(
        with_bundle(
            files.filter(is_bundle_name()), "struct<resourceType:string>"
        ).select(
            "file_name",
            null_if_malformed(F.array_size(resource_types)).alias("n_entries"),
            count_resources("Patient").alias("n_patients"),
            count_resources(
                *(type_name for type_name in RESOURCE_TYPES if type_name != "Patient")
            ).alias("n_facts"),
            F.expr("if(bundle IS NULL, NULL, unhex(sha2(body, 256))) AS digest"),
        ),
        "bundle-summaries",
    )
    duplicate_groups = (
        summaries.groupBy("digest")
        .agg(F.min("file_name").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    audited = lookup_join(summaries, duplicate_groups, "digest").selectExpr(
        "file_name",
        "CASE WHEN digest IS NULL THEN 'malformed' WHEN n_patients = 0 THEN 'no_patient' ELSE 'ok' END AS status",
        "n_entries",
        "n_patients",
        "n_facts",
        "nullif(original, file_name) AS copy_of",
    )
    return union_all(
        [
            audited,
            files.filter(~is_bundle_name()).selectExpr(
                "file_name", "'ignored' AS status"
            ),
        ]
    )


def _select_ids_and_dates(name: str, table: DataFrame) -> DataFrame:
    date_column = EVENT_DATE_COLUMNS[name]
    event_time = utc_midnight(date_column) if name == "patients" else F.col(date_column)
    return table.select(
        F.lit(name).alias("table_name"),
        "patient_id",
        event_time.alias("event_time"),
        "loaded_at",
    )


def _count_rows_by_patient(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's total, undated and future-dated rows per ``patient_id``, including the null ID."""
    predicates = {
        "rows": "true",
        "undated": "event_time IS NULL",
        "future": "event_time > loaded_at",
    }
    count_exprs = [
        F.expr(f"count_if(table_name = '{name}' AND {predicate}) AS {name}_{suffix}")
        for suffix, predicate in predicates.items()
        for name in EVENT_DATE_COLUMNS
    ]
    return (
        union_all(
            _select_ids_and_dates(name, tables[name]) for name in EVENT_DATE_COLUMNS
        )
        .groupBy("patient_id")
        .agg(*count_exprs)
    )


def _collect_table_totals(counts_by_patient: DataFrame) -> Row:
    """Collect each table's audit counts, except duplicates, and whether the ID hashes are collision-free."""
    table_structs = [
        F.struct(
            F.expr(f"sum({name}_rows) AS n_rows"),
            F.expr(f"sum(if(patient_id <> '', 0, {name}_rows)) AS n_no_id"),
            F.expr(
                f"sum(if(patient_id <> '' AND patients_rows = 0, {name}_rows, 0)) AS n_orphans"
            ),
            F.expr(f"sum({name}_undated) AS n_undated"),
            F.expr(f"sum({name}_future) AS n_future"),
        ).alias(name)
        for name in EVENT_DATE_COLUMNS
    ]
    return counts_by_patient.agg(
        *table_structs,
        F.expr("count(DISTINCT xxhash64(patient_id)) = count(*) AS hashes_differ"),
    ).first()


def entity_quality_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicates, missing IDs, orphaned facts, and missing or future dates in each entity table.

    Only the duplicate count requires shuffling full rows, and the ID is the least compressible column. All other
    counts are computed eagerly in one pass over the IDs and dates. If that pass finds no hash collisions, rows
    are deduplicated using the hash instead of the ID. The counts are exact either way.
    """
    totals = _collect_table_totals(_count_rows_by_patient(tables))
    patient_key = (
        F.xxhash64("patient_id") if totals["hashes_differ"] else F.col("patient_id")
    )

    def audit_table(name: str) -> DataFrame:
        precomputed_counts = [
            F.lit(n).cast("bigint").alias(count_name)
            for count_name, n in totals[name].asDict().items()
        ]
        deduplicated = (
            tables[name]
            .withColumn("patient_id", patient_key)
            .drop("loaded_at")
            .distinct()
        )
        return deduplicated.select(
            F.lit(name).alias("table_name"),
            *precomputed_counts,
            F.count("*").alias("n_distinct"),
        )

    count_columns = [
        "n_rows",
        "n_repeats",
        "n_no_id",
        "n_orphans",
        "n_undated",
        "n_future",
    ]
    audit = union_all(map(audit_table, EVENT_DATE_COLUMNS)).withColumn(
        "n_repeats", F.expr("n_rows - n_distinct")
    )
    return fill_missing_labels(
        audit.select("table_name", *count_columns),
        "table_name",
        list(EVENT_DATE_COLUMNS),
        *count_columns,
    )


def measure_unit_audit(observations: DataFrame) -> DataFrame:
    """Report reading count, share, patient count and median per tracked metric and unit, flagging the main unit."""
    keys = ["metric", "unit"]
    # Use grouping sets to count readings per value and per patient in a single scan.
    grouping_sets = [[*keys, "value"], [*keys, "patient_id"]]
    counts = stage(
        filter_tracked_readings(observations)
        .groupingSets(grouping_sets, *keys, "value", "patient_id")
        .count(),
        "units",
    )
    value_stats = (
        rank_distinct_values(counts.filter("value IS NOT NULL"), keys, weight="count")
        .groupBy(*keys)
        .agg(F.max("group_size").alias("n"), exact_quantile(0.5).alias("median"))
    )
    patient_counts = counts.groupBy(*keys).agg(
        F.expr("count_if(patient_id <> '') AS n_patients")
    )
    unit_stats = (
        union_all([value_stats, patient_counts])
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in ("n", "n_patients", "median")))
    )
    metric_window = Window.partitionBy("metric")
    unit_rank = F.row_number().over(
        metric_window.orderBy(F.isnull("unit"), F.desc("n"), "unit")
    )
    return unit_stats.select(
        *keys,
        "n",
        percent("n", F.sum("n").over(metric_window)).alias("pct"),
        "n_patients",
        "median",
        (F.isnotnull("unit") & (unit_rank == 1)).alias("is_main"),
    )
