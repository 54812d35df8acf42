"""Incrementally maintain the patient master, which has one current record per patient id."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators.identity import get_latest_patient_records
from cohortwise.schemas import TABLE_SCHEMAS
from cohortwise.sources import folders
from cohortwise.sources.slicing import PATIENT_BUCKETS, PartitionScheme
from cohortwise.sources.tables import validate_load_times
from cohortwise.sources.versioned import VersionedTable

_PATIENT_SCHEMA = TABLE_SCHEMAS["patients"]


class PatientMaster:
    """The patient master stored in ``base_dir``, with a quarantine table for records that have no patient id.

    The master is partitioned into ``buckets`` by patient id, and a load reads only the affected buckets.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, buckets: int = PATIENT_BUCKETS
    ):
        schema = {**_PATIENT_SCHEMA, "first_loaded_at": "timestamp"}
        self._slicing = PartitionScheme.by_patient(buckets)
        self.records = VersionedTable(
            spark,
            folders.join_path(base_dir, "records"),
            schema,
            ["patient_id"],
            self._slicing,
        )
        self.unidentified = VersionedTable(
            spark, folders.join_path(base_dir, "unidentified"), _PATIENT_SCHEMA
        )

    def merge(self, load_name: str, patients_df: DataFrame) -> bool:
        """Upsert a load's records by patient id. Returns False if ``load_name`` was already merged."""
        if self.records.has_commit(load_name):
            return False
        validate_load_times(patients_df, "patients")
        self.unidentified.commit(load_name, patients_df.filter("patient_id IS NULL"))
        incoming_df = patients_df.filter("patient_id IS NOT NULL").selectExpr(
            *_PATIENT_SCHEMA, "loaded_at AS first_loaded_at"
        )
        existing_df = self.records.read(
            incoming_df.select("patient_id").distinct(),
            self._slicing.touched_by(incoming_df),
        )
        self.records.commit(
            load_name,
            self._slicing.gather(
                get_latest_patient_records(incoming_df.unionByName(existing_df))
            ),
        )
        return True

    def compact(self) -> None:
        """Compact all committed loads into one version without waiting for automatic compaction."""
        self.records.compact()
