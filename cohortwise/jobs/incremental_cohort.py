"""Incrementally update a stored cohort without reprocessing historical loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.definitions import DISEASES, METRICS
from cohortwise.operators.cohort import score_patients
from cohortwise.operators.facts import build_fact_rows, merge_facts
from cohortwise.schemas import COHORT_SCHEMA, PATIENT_SCHEMA
from cohortwise.sources import folders
from cohortwise.sources.slicing import PATIENT_BUCKETS, PartitionScheme
from cohortwise.sources.versioned import VersionedTable

_FACTS_SCHEMA = {
    "patient_id": "string",
    **dict.fromkeys(DISEASES, "boolean"),
    **dict.fromkeys(METRICS, "struct<taken:bigint,value:double>"),
}
# Records can be duplicated or have a null patient id, so each stored row gets a surrogate key.
_ROW_KEY = {"load_name": "string", "row_number": "bigint"}


class IncrementalCohort:
    """An incrementally updated cohort stored in ``base_dir``, with ages computed as of a fixed date.

    A separate table aggregates each load's facts by patient id, including ids with no patient record yet. This
    handles early-arriving facts and prevents a late-arriving older reading from overwriting a newer one. Both
    tables are partitioned into ``buckets`` by patient id, and a load reads only the affected buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        as_of: date,
        buckets: int = PATIENT_BUCKETS,
    ):
        folders.pin_setting(spark, base_dir, "as_of", as_of.isoformat())
        self._as_of = as_of
        self._slicing = partitioning = PartitionScheme.by_patient(buckets)
        self._facts = VersionedTable(
            spark,
            folders.join_path(base_dir, "facts"),
            _FACTS_SCHEMA,
            (),
            partitioning,
            merge_facts,
        )
        self._rows = VersionedTable(
            spark,
            folders.join_path(base_dir, "cohort"),
            COHORT_SCHEMA | _ROW_KEY,
            list(_ROW_KEY),
            partitioning,
        )

    def merge(
        self,
        load_name: str,
        patients_df: DataFrame,
        conditions_df: DataFrame,
        observations_df: DataFrame,
    ) -> bool:
        """Insert a load's patient records and rescore existing records that have new facts.

        An interrupted load is resumed. Returns False and skips the load if it was already committed.
        """
        if self._rows.has_commit(load_name):
            return False
        self._facts.commit(
            load_name,
            self._slicing.gather(
                merge_facts(build_fact_rows(conditions_df, observations_df))
            ),
        )

        updated_ids_df = self._facts.read_commit(load_name).select("patient_id")
        affected_ids_df = updated_ids_df.union(patients_df.select("patient_id"))
        affected_partitions = self._slicing.touched_by(affected_ids_df)
        updates_df = self._rows.read(updated_ids_df, affected_partitions).select(
            *PATIENT_SCHEMA, *_ROW_KEY
        )
        inserts_df = patients_df.select(
            *PATIENT_SCHEMA, F.lit(load_name).alias("load_name")
        )
        facts_df = merge_facts(
            self._facts.read(affected_ids_df.distinct(), affected_partitions)
        )
        upserts_df = updates_df.unionByName(inserts_df, allowMissingColumns=True)
        scored_df = self._slicing.gather(
            score_patients(upserts_df, facts_df, self._as_of)
        )
        # Assign surrogate keys after the last shuffle, so a retried task can only replace its own rows.
        keyed_df = scored_df.withColumn(
            "row_number", F.coalesce("row_number", F.monotonically_increasing_id())
        )
        self._rows.commit(load_name, keyed_df)
        return True

    def read(self) -> DataFrame:
        """Return the current cohort across all committed loads."""
        return self._rows.read().select(*COHORT_SCHEMA)

    def compact(self) -> None:
        """Compact all committed loads into one version without waiting for automatic compaction."""
        self._facts.compact()
        self._rows.compact()
