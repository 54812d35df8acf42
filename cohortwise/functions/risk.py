"""Components of the cardio-metabolic risk score, which is illustrative and not clinically validated."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.definitions import (
    CATEGORY_UPPER_BOUNDS,
    DIAGNOSIS_POINTS,
    HIGH_RISK,
    RISK_CATEGORIES,
    SCORE_THRESHOLDS,
)


def threshold_points(col_name: str) -> Column:
    """Return the points for the highest threshold that ``col_name`` meets. Null and NaN score 0."""
    thresholds = reversed(SCORE_THRESHOLDS[col_name])
    when_clauses = " ".join(
        f"WHEN {col_name} >= {bound}D THEN {points}L" for bound, points in thresholds
    )
    # Spark treats NaN as greater than any number, so check for it before comparing thresholds.
    return F.expr(f"CASE WHEN isnan({col_name}) THEN 0L {when_clauses} ELSE 0L END")


def diagnosis_points(flags: Iterable[str] = tuple(DIAGNOSIS_POINTS)) -> Column:
    """Sum the points for the given disease flags that are true."""
    return F.expr(
        " + ".join(f"if({flag}, {DIAGNOSIS_POINTS[flag]}L, 0L)" for flag in flags)
        or "0L"
    )


def categorize_risk_score(score_col: str = "risk_score") -> Column:
    """Map a score to its risk category, or null if the score is out of range."""
    when_clauses = " ".join(
        f"WHEN `{score_col}` <= {bound} THEN '{label}'"
        for label, bound in CATEGORY_UPPER_BOUNDS.items()
    )
    return F.expr(f"CASE WHEN `{score_col}` < 0 THEN NULL {when_clauses} END")


def severity(category_col: str = "risk_category") -> Column:
    """Return a risk category's sort key, from 1 (low) to 3 (high)."""
    return F.array_position(F.lit(list(RISK_CATEGORIES)), F.col(category_col))


def is_high_risk() -> Column:
    """Check whether a cohort row is in the highest risk category."""
    return F.col("risk_category") == HIGH_RISK
