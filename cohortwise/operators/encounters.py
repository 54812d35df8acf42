"""Healthcare utilization: encounters by risk category, measurement coverage and inpatient stays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_day
from cohortwise.functions.risk import categorize_risk_score
from cohortwise.operators.cohort import with_flags
from cohortwise.operators.facts import dated_readings
from cohortwise.plans.running import with_running_aggregates

READMISSION_DAYS = 30

# Maps each per-encounter reading count column to the metric it counts.
_COVERAGE_METRICS = {"n_bmi": "bmi", "n_systolic": "systolic_bp", "n_hba1c": "hba1c"}
_PERIOD_COLUMNS = ("patient_id", "start_date", "end_date")


def _filter_valid_encounters(encounters: DataFrame) -> DataFrame:
    """Return encounter periods with a non-empty patient ID and a start no later than the end."""
    return encounters.filter("patient_id <> '' AND start_date <= end_date").select(
        *_PERIOD_COLUMNS
    )


def encounter_use_by_risk(cohort: DataFrame, encounters: DataFrame) -> DataFrame:
    """Compute distinct encounter counts, patient counts and mean duration per risk category and encounter class.

    A patient with multiple records is counted once, in the category of their highest score.
    """
    patient_risk = (
        cohort.filter("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(F.max("risk_score").alias("risk_score"))
        .select("patient_id", categorize_risk_score().alias("risk_category"))
    )
    hours = F.when(
        F.expr("start_date <= end_date"),
        (F.unix_micros("end_date") - F.unix_micros("start_date")) / MICROS_PER_HOUR,
    )
    utilization = (
        encounters.select(
            *_PERIOD_COLUMNS, F.lower("encounter_class").alias("encounter_class")
        )
        .distinct()
        .groupBy("patient_id", "encounter_class")
        .agg(
            F.count("*").alias("visits"),
            F.sum(hours).alias("hours"),
            F.count(hours).alias("timed"),
        )
    )
    # Union patient rows with their per-class utilization so that a single pass over the cohort both labels
    # the encounters and counts the patients per category. Window partitions hold one row per class.
    return (
        patient_risk.unionByName(utilization, allowMissingColumns=True)
        .withColumn(
            "risk_category",
            F.max("risk_category").over(Window.partitionBy("patient_id")),
        )
        .filter("risk_category IS NOT NULL")
        .groupBy(
            "risk_category", "encounter_class", F.isnull("visits").alias("is_everyone")
        )
        .agg(
            F.sum("visits").alias("n_encounters"),
            F.count("*").alias("n_patients"),
            F.try_divide(F.sum("hours"), F.sum("timed")).alias("mean_hours"),
        )
        .selectExpr(
            "*",
            "max(if(is_everyone, n_patients, NULL)) OVER (PARTITION BY risk_category) AS everyone",
        )
        .filter("NOT is_everyone")
        .selectExpr(
            "risk_category",
            "encounter_class",
            "n_encounters",
            "n_patients",
            "100D * n_encounters / everyone AS per_100_patients",
            "mean_hours",
        )
    )


def encounter_measure_coverage(
    encounters: DataFrame, observations: DataFrame
) -> DataFrame:
    """Count the tracked readings within each distinct encounter period, inclusive of both endpoints.

    To avoid a range join, each count is the patient's running count at the period's end minus that at its start,
    so the cost is linear regardless of overlap. Counts from earlier days cancel out for same-day periods, so they
    are carried forward only to days on which a multi-day period starts or ends.
    """
    count_columns = ["n_readings", *_COVERAGE_METRICS]
    start_day = epoch_day("start_date")
    end_day = epoch_day("end_date")
    boundary_days = F.array_distinct(F.array(start_day, end_day))
    periods = (
        _filter_valid_encounters(encounters)
        .distinct()
        .withColumn("day", F.explode(boundary_days))
    )
    # Represent the readings at each timestamp as a period with a null end date.
    reading_counts = (
        dated_readings(observations.filter("patient_id <> ''"))
        .groupBy("patient_id", F.col("effective_date").alias("start_date"))
        .agg(
            F.count("*").alias("n_readings"),
            *(
                F.count_if(F.col("metric") == metric).alias(name)
                for name, metric in _COVERAGE_METRICS.items()
            ),
        )
        .withColumn("day", start_day)
    )
    # For equal timestamps, the sort order is starts (side -1), readings (0), then ends (1).
    events_expr = "stack(2, start_date, if(end_date IS NULL, 0, -1), end_date, 1) AS (instant, side)"
    # Daily totals and intraday counts share one shuffle. Periods are unpivoted into start and end rows only after it.
    timeline = (
        periods.unionByName(reading_counts, allowMissingColumns=True)
        .repartition("patient_id", "day")
        .selectExpr("*", events_expr)
        .filter(epoch_day("instant") == F.col("day"))
    )
    running_counts = with_running_aggregates(
        timeline,
        ["patient_id"],
        slice_by=F.col("day"),
        order_by=["instant", "side"],
        before={name: (F.sum, name) for name in count_columns},
        carry_where=start_day < end_day,
    )
    return (
        running_counts.filter("side <> 0")
        .groupBy(*_PERIOD_COLUMNS)
        .agg(
            *(
                F.expr(f"sum(side * coalesce({name}, 0)) AS {name}")
                for name in count_columns
            )
        )
    )


def merge_inpatient_stays(encounters: DataFrame) -> DataFrame:
    """Merge each patient's overlapping or contiguous inpatient periods into stays, and add the next stay's start."""
    inpatient = _filter_valid_encounters(
        encounters.filter("lower(encounter_class) = 'inpatient'")
    ).distinct()
    events = (
        inpatient.selectExpr(
            "patient_id", "stack(2, start_date, 1, end_date, -1) AS (instant, change)"
        )
        .groupBy("patient_id", "instant")
        .agg(F.sum("change").alias("change"), F.expr("count_if(change > 0) AS starts"))
    )
    # Running counts of open and started periods, excluding the current timestamp.
    timeline = with_running_aggregates(
        events,
        ["patient_id"],
        slice_by=epoch_day("instant"),
        order_by=["instant"],
        before={"open": (F.sum, "change"), "started": (F.sum, "starts")},
    )
    # A stay starts where no period was open, and ends where none is left open.
    boundaries = timeline.fillna(0, ["open", "started"]).filter(
        "open = 0 OR open + change = 0"
    )

    # Scan in reverse chronological order to find the next end and the next start after each stay start.
    current_end = F.expr(
        "if(open + change = 0, struct(instant, started + starts AS started), NULL)"
    )
    stays = with_running_aggregates(
        boundaries,
        ["patient_id"],
        slice_by=-epoch_day("instant"),
        order_by=[F.desc("instant")],
        before={
            "next_end": (F.min, current_end),
            "next_start": (F.min, F.expr("if(open = 0, instant, NULL)")),
        },
    ).filter("open = 0")
    return stays.withColumn("ending", F.coalesce(current_end, "next_end")).selectExpr(
        "patient_id",
        "instant AS stay_start",
        "ending.instant AS stay_end",
        "ending.started - started AS n_periods",
        "next_start",
    )


def flag_inpatient_readmissions(
    encounters: DataFrame, conditions: DataFrame, within_days: int = READMISSION_DAYS
) -> DataFrame:
    """Return :func:`merge_inpatient_stays` with disease flags and a flag for readmission within ``within_days``."""
    gap_micros = F.unix_micros("next_start") - F.unix_micros("stay_end")
    readmitted = F.coalesce(gap_micros <= within_days * MICROS_PER_DAY, F.lit(False))
    stays = (
        merge_inpatient_stays(encounters)
        .withColumn("readmitted", readmitted)
        .drop("next_start")
    )
    return with_flags(stays, conditions)
