"""Detect the age breakpoints at which the mean risk score changes most."""

from fractions import Fraction
from itertools import accumulate, combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.clinical import is_plausible
from cohortwise.plans.frames import create_local_dataframe

_SCHEMA = {
    "segment": "int",
    "age_from": "bigint",
    "age_to": "bigint",
    "n": "bigint",
    "mean_risk_score": "double",
}


def risk_age_breakpoints(cohort: DataFrame) -> DataFrame:
    """Return the three consecutive age ranges that minimize the within-range variance of the risk score.

    Spark aggregates the cohort to one row per age (at most 121). Every split is then scored with exact fractions,
    so ties are exact and go to the youngest breakpoints. The result is empty with fewer than three distinct ages.
    """
    per_age = (
        cohort.filter(is_plausible("age"))
        .groupBy("age")
        .agg(F.count("*"), F.sum("risk_score"))
    )
    totals = sorted(per_age.collect())
    ages = [age for age, _, _ in totals]
    cumulative_counts = [0, *accumulate(n for _, n, _ in totals)]
    cumulative_scores = [0, *accumulate(score_sum for _, _, score_sum in totals)]

    def get_range_totals(start: int, stop: int) -> tuple[int, int]:
        return (
            cumulative_counts[stop] - cumulative_counts[start],
            cumulative_scores[stop] - cumulative_scores[start],
        )

    def score_split(edges: tuple[int, ...]) -> Fraction:
        """Return the part of the sum of squared risk scores explained by the range means."""
        return sum(
            Fraction(score_sum**2, n)
            for n, score_sum in (get_range_totals(*span) for span in pairwise(edges))
        )

    splits = (
        (0, *breakpoints, len(ages))
        for breakpoints in combinations(range(1, len(ages)), 2)
    )
    ranges = []
    for segment, (start, stop) in enumerate(
        pairwise(max(splits, key=score_split, default=())), 1
    ):
        n, score_sum = get_range_totals(start, stop)
        ranges.append((segment, ages[start], ages[stop - 1], n, score_sum / n))
    return create_local_dataframe(cohort.sparkSession, ranges, _SCHEMA)
