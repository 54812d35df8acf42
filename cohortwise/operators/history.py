"""Yearly population trends: risk snapshots, risk category transitions and disease incidence."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.definitions import DISEASES, SCORED_METRICS, get_metric_codes
from cohortwise.functions.dates import age_on, utc_year
from cohortwise.functions.rates import percent
from cohortwise.operators.cohort import get_earliest_birth_dates
from cohortwise.operators.facts import (
    build_fact_rows,
    get_first_onsets,
    merge_facts,
    finalize_facts,
)
from cohortwise.operators.scoring import with_risk_score
from cohortwise.plans.frames import stack_cases


def _validate_year_range(first_year: int, last_year: int) -> None:
    if first_year > last_year:
        raise ValueError(
            f"The first year, {first_year}, is after the last, {last_year}"
        )


def build_risk_history(
    patients: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
    first_year: int,
    last_year: int,
) -> DataFrame:
    """Build year-end snapshots of each patient's flags, measures and score, excluding years before their birth.

    A fact applies from the year it is dated onward; undated facts are ignored. Facts are pre-aggregated to
    one row per patient and year to keep the forward-fill window small. Years with no new facts are
    generated last, so those rows are never shuffled.
    """
    _validate_year_range(first_year, last_year)
    codes = get_metric_codes(SCORED_METRICS)
    keys = ("patient_id", "year")
    fact_columns = (*DISEASES, *SCORED_METRICS)

    def with_year(df: DataFrame, time_column: str) -> DataFrame:
        is_before_cutoff = F.col(time_column) < F.lit(
            datetime(last_year + 1, 1, 1, tzinfo=UTC)
        )
        return df.filter(is_before_cutoff).withColumn(
            "year", F.greatest(utc_year(time_column), F.lit(first_year))
        )

    dated_facts = build_fact_rows(
        with_year(conditions, "onset_date"),
        with_year(observations, "effective_date"),
        codes,
        keys=keys,
    )
    # The patient row has a null year, so it sorts before all of that patient's facts.
    year_window = Window.partitionBy("patient_id").orderBy("year")
    running_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    validity_intervals = (
        get_earliest_birth_dates(patients)
        .withColumn("registered", F.lit(True))
        .unionByName(merge_facts(dated_facts, keys), allowMissingColumns=True)
        .withColumns(
            {
                **{
                    name: F.max(name).over(running_window)
                    for name in ("registered", "birth_date", *fact_columns)
                },
                "until": F.lead("year", default=last_year + 1).over(year_window) - 1,
            }
        )
        .withColumn(
            "since", F.greatest("year", F.year("birth_date"), F.lit(first_year))
        )
        .filter("registered AND since <= until")
    )
    snapshots = (
        finalize_facts(validity_intervals, codes)
        .withColumn("year", F.expr("explode(sequence(since, until))"))
        .select(
            *keys,
            age_on("birth_date", F.expr("make_date(year, 12, 31)")).alias("age"),
            *fact_columns,
        )
    )
    return with_risk_score(snapshots)


def with_previous_year(history: DataFrame) -> DataFrame:
    """Add ``from_category`` and ``score_change`` to :func:`build_risk_history` rows; null in a patient's first year."""
    year_window = Window.partitionBy("patient_id").orderBy("year")
    return history.withColumns(
        {
            "from_category": F.lag("risk_category").over(year_window),
            "score_change": F.col("risk_score") - F.lag("risk_score").over(year_window),
        }
    )


def risk_transitions(history: DataFrame) -> DataFrame:
    """Count patients per year and risk category transition, with their percentage of the source category."""
    transitions = (
        with_previous_year(history)
        .filter("from_category IS NOT NULL")
        .groupBy("year", "from_category", F.col("risk_category").alias("to_category"))
        .agg(F.count("*").alias("n"), F.avg("score_change").alias("mean_score_change"))
    )
    pct = percent("n", F.sum("n").over(Window.partitionBy("year", "from_category")))
    return transitions.select(
        "year",
        "from_category",
        "to_category",
        "n",
        pct.alias("pct"),
        "mean_score_change",
    )


def compute_disease_incidence(
    patients: DataFrame, conditions: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute the total population, at-risk population, new cases, incidence and prevalence per disease and year."""
    _validate_year_range(first_year, last_year)
    # Pre-aggregate patients by entry year and onset years before exploding the year range.
    patient_counts = (
        get_earliest_birth_dates(patients)
        .join(get_first_onsets(conditions), "patient_id", "left")
        .groupBy(
            F.greatest(F.year("birth_date"), F.lit(first_year)).alias("entry_year"),
            *(utc_year(disease).alias(disease) for disease in DISEASES),
        )
        .count()
    )
    # A zero-count placeholder keeps every disease and year in the result when there are no patients.
    placeholder_row = patients.sparkSession.range(0, 1, 1, 1).toDF("count")

    def count_patients(predicate: str) -> Column:
        return F.expr(f"sum(if(entry_year <= year AND ({predicate}), count, 0))")

    population = count_patients("true")
    at_risk = count_patients("onset_year IS NULL OR onset_year >= year")
    new_cases = count_patients("onset_year = year")
    return (
        patient_counts.unionByName(placeholder_row, allowMissingColumns=True)
        .select(
            "entry_year",
            "count",
            stack_cases("disease", {d: {"onset_year": d} for d in DISEASES}),
        )
        .withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
        .groupBy("disease", "year")
        .agg(
            population.alias("n_population"),
            at_risk.alias("n_at_risk"),
            new_cases.alias("n_new"),
            percent(new_cases, at_risk).alias("incidence_pct"),
            percent(count_patients("onset_year <= year"), population).alias(
                "prevalence_pct"
            ),
        )
    )
