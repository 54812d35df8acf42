"""Backtest the risk score against the following year's outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.definitions import DISEASES, MAX_RISK_SCORE
from cohortwise.functions.dates import utc_year
from cohortwise.functions.rates import percent
from cohortwise.plans.frames import create_local_dataframe, stack_cases

OUTCOMES = (*DISEASES, "admission")


def risk_score_backtest(history: DataFrame, stays: DataFrame) -> DataFrame:
    """Return patient-years, event counts and threshold performance for each outcome and risk score.

    ``history`` is a risk history whose final year only supplies outcomes for the previous one. A disease counts as
    an event only for patients who did not already have it. An admission is any of the ``stays`` starting in the next
    year. ``auc`` is the probability that a year with the event outscores one without, with ties counting as half.
    """
    patient_window = Window.partitionBy("patient_id").orderBy("year")
    # Aggregate to one small array per patient, so the join preserves the history's partitioning and avoids key skew.
    admissions = stays.groupBy("patient_id").agg(
        F.collect_set(utc_year("stay_start")).alias("admission_years")
    )
    events = {
        **{
            disease: F.expr(f"if({disease}, NULL, next.{disease})")
            for disease in DISEASES
        },
        "admission": F.expr("nvl(array_contains(admission_years, year + 1), false)"),
    }
    scored_outcomes = (
        history.withColumn("next", F.lead(F.struct(*DISEASES)).over(patient_window))
        .filter("next IS NOT NULL")
        .join(admissions, "patient_id", "left")
        .select(
            "risk_score",
            stack_cases(
                "outcome", {name: {"event": event} for name, event in events.items()}
            ),
        )
    )
    score_grid = [
        (score, outcome, None)
        for outcome in OUTCOMES
        for score in range(MAX_RISK_SCORE + 1)
    ]
    counts = (
        scored_outcomes.union(
            create_local_dataframe(
                history.sparkSession, score_grid, dict(scored_outcomes.dtypes)
            )
        )
        .groupBy("outcome", "risk_score")
        .agg(F.count("event").alias("n"), F.count_if("event").alias("n_events"))
    )

    # Each window partition holds only one row per score.
    outcome_window = Window.partitionBy("outcome")
    n_negatives = F.col("n") - F.col("n_events")
    cumulative_counts = counts.withColumns(
        {
            "all_events": F.sum("n_events").over(outcome_window),
            "all_spared": F.sum(n_negatives).over(outcome_window),
            "caught": F.sum("n_events").over(
                outcome_window.orderBy(F.desc("risk_score"))
            ),
            "cleared": F.sum(n_negatives).over(outcome_window.orderBy("risk_score"))
            - n_negatives,
        }
    )
    mann_whitney_u = F.sum(
        F.col("n_events") * (F.col("cleared") + n_negatives / 2)
    ).over(outcome_window)
    return cumulative_counts.select(
        *counts.columns,
        percent("n_events", "n").alias("event_pct"),
        percent("caught", "all_events").alias("sensitivity_pct"),
        percent("cleared", "all_spared").alias("specificity_pct"),
        F.try_divide(mann_whitney_u, F.expr("double(all_events) * all_spared")).alias(
            "auc"
        ),
    )
