"""Live per-patient risk scores computed from streams of patient records, diagnoses and measurements."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.definitions import DISEASES, SCORED_METRICS, get_metric_codes
from cohortwise.functions.clinical import require_loaded_at
from cohortwise.functions.dates import age_on
from cohortwise.operators.facts import build_fact_rows, merge_facts, finalize_facts
from cohortwise.operators.scoring import with_risk_score
from cohortwise.streaming.runner import StreamingTable, start_upsert_stream


def live_scores(
    patients: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
    output_dir: str,
    as_of: date | None = None,
    interval: str | None = None,
) -> StreamingTable:
    """Upsert a patient's risk score whenever a row arrives for that patient.

    The latest patient record is treated as another fact, so the three streams feed one aggregation with no joins
    and one small state row per patient id. Facts are buffered in state until the patient record arrives.
    """
    metric_codes = get_metric_codes(SCORED_METRICS)
    record_struct = F.struct(require_loaded_at().alias("loaded_at"), "birth_date")
    records_df = patients.filter("patient_id IS NOT NULL").select(
        "patient_id", record_struct.alias("record")
    )
    facts_df = merge_facts(
        build_fact_rows(conditions, observations, metric_codes).unionByName(
            records_df, allowMissingColumns=True
        )
    )
    registered_df = facts_df.filter("record IS NOT NULL").select(
        "patient_id",
        age_on("record.birth_date", as_of).alias("age"),
        *DISEASES,
        *SCORED_METRICS
    )
    return start_upsert_stream(
        with_risk_score(finalize_facts(registered_df, metric_codes)),
        output_dir,
        ["patient_id"],
        interval,
    )
