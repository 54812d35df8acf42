"""Identity resolution: link patient IDs that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.definitions import DISEASES
from cohortwise.operators.cohort import get_distinct_patient_ids, with_flags
from cohortwise.operators.facts import merge_facts
from cohortwise.operators.prevalence import prevalence_columns
from cohortwise.plans.components import connected_components
from cohortwise.plans.frames import union_all
from cohortwise.plans.joins import lookup_join
from cohortwise.plans.staging import stage


def build_identity_clusters(patients: DataFrame) -> DataFrame:
    """Map each patient ID to a ``person_id`` (the smallest ID in its cluster) and the cluster size.

    Two IDs are linked when they have records with the same birth date and case-insensitive name.
    Clusters are the connected components of these links.
    """
    records = patients.filter(
        "patient_id IS NOT NULL AND birth_date IS NOT NULL AND full_name <> ''"
    ).select(
        F.lower("full_name").alias("name"), "birth_date", F.col("patient_id").alias("a")
    )
    # Link matching records to their group's smallest ID instead of pairwise, giving one edge per record.
    match_groups = (
        records.groupBy("name", "birth_date")
        .agg(F.min("a").alias("b"), F.max("a").alias("largest"))
        .filter("b < largest")
    )
    edges = lookup_join(
        records, match_groups, "name", "birth_date", how="inner"
    ).select("a", "b")

    members = stage(connected_components(edges), "components")
    clusters = members.groupBy("component").agg(
        F.min("node").alias("person_id"), F.count("*").alias("n_ids")
    )
    id_mapping = lookup_join(members, clusters, "component").withColumnRenamed(
        "node", "patient_id"
    )
    return (
        get_distinct_patient_ids(patients)
        .join(id_mapping, "patient_id", "left")
        .selectExpr(
            "patient_id",
            "coalesce(person_id, patient_id) AS person_id",
            "coalesce(n_ids, 1) AS n_ids",
        )
    )


def compute_prevalence_by_counting_unit(
    patients: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Compute population size and prevalence at the 'record', 'patient_id' and 'person' grains.

    A person has a disease if any of their IDs is flagged, so diagnoses are preserved across re-registrations.
    """
    records = stage(
        with_flags(patients.select("patient_id"), conditions), "flagged-records"
    )
    patient_flags = records.dropna(subset="patient_id").distinct()
    person_flags = patient_flags.join(
        build_identity_clusters(patients), "patient_id"
    ).select("person_id", *DISEASES)
    dfs_by_unit = {
        "record": records,
        "patient_id": patient_flags,
        "person": merge_facts(person_flags, keys=["person_id"]),
    }
    return union_all(
        df.agg(
            F.lit(unit).alias("unit"), F.count("*").alias("n"), *prevalence_columns()
        )
        for unit, df in dfs_by_unit.items()
    )


def get_latest_patient_records(patients: DataFrame) -> DataFrame:
    """Return the latest record and first load time per patient ID. The input may include previous results.

    Columns other than ``loaded_at`` act only as tie-breakers, making the result independent of row order.
    """
    sort_columns = (
        "loaded_at",
        "deceased",
        "birth_date",
        "full_name",
        "gender",
        "city",
        "state",
    )
    first_load_column = (
        "first_loaded_at" if "first_loaded_at" in patients.columns else "loaded_at"
    )
    return (
        patients.filter("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(
            F.max(F.struct(*sort_columns)).alias("record"),
            F.min(first_load_column).alias("first_loaded_at"),
        )
        .select("patient_id", "record.*", "first_loaded_at")
    )
