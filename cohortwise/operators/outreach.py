"""Patient outreach: follow-up lists, overdue tests and screening priorities."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.definitions import DISEASE_MARKERS, get_metric_codes
from cohortwise.functions.bands import age_band
from cohortwise.functions.clinical import is_comorbid
from cohortwise.functions.dates import utc_date
from cohortwise.functions.rates import exact_fraction
from cohortwise.functions.risk import is_high_risk
from cohortwise.operators.cohort import get_living_patient_ids
from cohortwise.operators.facts import merge_facts, build_reading_rows

SCREENING_AGE = 60
FOLLOWUP_BMI = 28
FOLLOWUP_SYSTOLIC = 140
TEST_INTERVAL_DAYS = 180
MIN_RANKED_GROUP_SIZE = 10


def _needs_hba1c_followup() -> Column:
    return F.expr(f"bmi > {FOLLOWUP_BMI} AND systolic_bp > {FOLLOWUP_SYSTOLIC}")


def build_followup_lists(cohort: DataFrame) -> DataFrame:
    """Return one row per cohort row and applicable follow-up reason."""
    rules = {
        "age_60_plus": F.col("age") >= SCREENING_AGE,
        "high_bmi_and_pressure": _needs_hba1c_followup(),
        "comorbid": is_comorbid(),
    }
    reasons = F.array(
        *(F.when(predicate, reason) for reason, predicate in rules.items())
    )
    return cohort.select("patient_id", F.explode(reasons).alias("reason")).filter(
        "reason IS NOT NULL"
    )


def find_hba1c_followup_gaps(
    patients: DataFrame,
    observations: DataFrame,
    as_of: date,
    interval_days: int = TEST_INTERVAL_DAYS,
) -> DataFrame:
    """Summarize the test history of each living patient who needs close HbA1c follow-up, and flag those overdue."""
    codes = get_metric_codes(["bmi", "systolic_bp", "hba1c"])
    day = utc_date("effective_date")
    test_day = F.when(
        F.col("obs_code").isin(*get_metric_codes(["hba1c"])) & (day <= F.lit(as_of)),
        day,
    )
    # A single scan yields one row per patient and test day, plus one for all other readings. This bounds each
    # window partition to one row per calendar day, regardless of how many readings a patient has.
    keys = ("patient_id", "test_day")
    daily_readings = merge_facts(
        build_reading_rows(observations.withColumn("test_day", test_day), codes, keys),
        keys,
    )
    previous_test_day = F.lag("test_day").over(
        Window.partitionBy("patient_id").orderBy("test_day")
    )
    days_since_last_test = F.datediff(F.lit(as_of), F.max("test_day"))
    return (
        daily_readings.withColumn("gap", F.datediff("test_day", previous_test_day))
        .groupBy("patient_id")
        .agg(
            F.count("test_day").alias("n_test_days"),
            F.max("test_day").alias("last_test"),
            days_since_last_test.alias("days_since"),
            F.max("gap").alias("longest_gap_days"),
            F.coalesce(days_since_last_test > interval_days, F.lit(True)).alias(
                "overdue"
            ),
            F.max("bmi.value").alias("bmi"),
            F.max("systolic_bp.value").alias("systolic_bp"),
        )
        .filter(_needs_hba1c_followup())
        .join(get_living_patient_ids(patients), "patient_id")
        .drop("bmi", "systolic_bp")
    )


def rank_screening_targets(
    cohort: DataFrame, min_group_size: int = MIN_RANKED_GROUP_SIZE
) -> DataFrame:
    """Group living patients by state and age band, and rank the groups by their share of high-risk patients.

    ``n_untested`` counts patients without an HbA1c, and ``n_undiagnosed`` counts those whose latest reading suggests
    a disease they are not flagged with. Groups too small for a reliable rate get a null ``priority``.
    """
    undiagnosed_predicate = " OR ".join(
        f"({metric} >= {threshold} AND NOT {disease})"
        for disease, (metric, threshold) in DISEASE_MARKERS.items()
    )
    groups = (
        cohort.filter("NOT deceased")
        .groupBy("state", age_band().alias("age_band"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_high_risk()).alias("n_high_risk"),
            F.count_if(F.isnull("hba1c")).alias("n_untested"),
            F.count_if(F.expr(undiagnosed_predicate)).alias("n_undiagnosed"),
        )
    )
    # The window input is small: at most five rows per state.
    is_ranked = F.col("n") >= min_group_size
    rank = F.rank().over(
        Window.partitionBy(is_ranked).orderBy(exact_fraction("n_high_risk", "n").desc())
    )
    return groups.withColumn("priority", F.when(is_ranked, rank))
