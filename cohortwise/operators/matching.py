"""Greedy case-control matching without materializing candidate pairs.

Within a stratum, assigning each case, oldest first, the oldest unmatched control within the caliper yields a maximum
matching. Patients with the same birth date are interchangeable, so the algorithm needs only counts per date. Each
date's cases are allocated a range of positions in the ordered controls, then paired by an equi-join on position.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.definitions import DISEASES
from cohortwise.functions.dates import DAYS_PER_YEAR
from cohortwise.operators.cohort import with_flags
from cohortwise.operators.identity import get_latest_patient_records
from cohortwise.plans.frames import stack_cases
from cohortwise.plans.joins import lookup_join
from cohortwise.plans.running import with_running_aggregates
from cohortwise.plans.staging import stage

_STRATUM_KEYS = ("disease", "gender", "state")
# Salt buckets per birth date, to mitigate skew from placeholder dates shared by many patients.
_PARTS_PER_DATE = 64


def match_controls(
    patients: DataFrame, conditions: DataFrame, caliper_days: int = DAYS_PER_YEAR
) -> DataFrame:
    """Match each case of each disease to a control of the same gender and state, born within ``caliper_days``.

    Uses each patient's latest record, excluding those missing gender, state or birth date. Matching is without
    replacement per disease. Unmatched cases have a null ``control_id``; ``n_pairs`` is the stratum's pair count.
    """
    demographics = get_latest_patient_records(patients).select(
        "patient_id", "gender", "state", F.unix_date("birth_date").alias("day")
    )
    case_flags = stack_cases(
        "disease", {disease: {"is_case": disease} for disease in DISEASES}
    )
    ranked = with_running_aggregates(
        with_flags(demographics.dropna(), conditions).select(
            *demographics.columns, case_flags
        ),
        [*_STRATUM_KEYS, "is_case"],
        slice_by=F.struct(
            "day", F.pmod(F.xxhash64("patient_id"), F.lit(_PARTS_PER_DATE))
        ),
        order_by=["patient_id"],
        before={"place": (F.sum, F.lit(1))},
    )
    candidates = stage(ranked.fillna(0, ["place"]), "matching-queue")

    cases = lookup_join(
        candidates.where("is_case"),
        _allocate_control_ranges(candidates, caliper_days),
        *_STRATUM_KEYS,
        "day"
    ).selectExpr(
        *_STRATUM_KEYS,
        "patient_id AS case_id",
        "if(place < served_until, place + shift, NULL) AS place",
        "n_pairs"
    )
    controls = candidates.where("NOT is_case").selectExpr(
        *_STRATUM_KEYS, "place", "patient_id AS control_id"
    )
    paired = lookup_join(cases, controls, *_STRATUM_KEYS, "place")
    return paired.select(
        "disease", "case_id", "gender", "state", "control_id", "n_pairs"
    )


def _allocate_control_ranges(candidates: DataFrame, caliper_days: int) -> DataFrame:
    """Allocate a range of controls to the cases of each stratum and birth date.

    A case with ``place < served_until`` is matched to the control at position ``place + shift``.
    """

    # Receives one row per birth date. Nested and self-contained so that executors don't need this library installed.
    def allocate_stratum(pdf):
        pdf = pdf.sort_values("day")
        control_offsets = [0, *pdf.n_controls.cumsum()]
        lower_bounds = pdf.day.searchsorted(pdf.day - caliper_days)
        upper_bounds = pdf.day.searchsorted(pdf.day + caliper_days, side="right")
        next_case = next_control = n_pairs = 0
        matched_ends, shifts = [], []
        for n_cases, low, high in zip(pdf.n_cases, lower_bounds, upper_bounds):
            next_control = max(next_control, control_offsets[low])
            n_matched = min(n_cases, control_offsets[high] - next_control)
            matched_ends.append(next_case + n_matched)
            shifts.append(next_control - next_case)
            next_case = next_case + n_cases
            next_control = next_control + n_matched
            n_pairs = n_pairs + n_matched
        allocations = pdf.assign(
            served_until=matched_ends, shift=shifts, n_pairs=n_pairs
        )
        return allocations[allocations.n_cases > 0].drop(
            columns=["n_cases", "n_controls"]
        )

    count_exprs = F.expr("count_if(is_case) AS n_cases"), F.expr(
        "count_if(NOT is_case) AS n_controls"
    )
    schema = "disease string, gender string, state string, day int, served_until bigint, shift bigint, n_pairs bigint"
    return (
        candidates.groupBy(*_STRATUM_KEYS, "day")
        .agg(*count_exprs)
        .groupBy(*_STRATUM_KEYS)
        .applyInPandas(allocate_stratum, schema)
    )
