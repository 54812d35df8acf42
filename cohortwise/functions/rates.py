"""Percentages on a 0 to 100 scale. A zero denominator returns null, since a selection can be empty."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.functions import ColumnOrName, as_column


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def percent_where(condition: ColumnOrName) -> Column:
    """Aggregate function: return the unrounded percentage of rows in a group that satisfy ``condition``."""
    return percent(F.count_if(condition), F.count("*"))


def exact_fraction(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two counts to 25 decimal places, enough to distinguish any two ratios of counts below 10^12."""
    return F.try_divide(
        as_column(numerator).cast("decimal(24,11)"),
        as_column(denominator).cast("decimal(13,0)"),
    )


def percent_half_up(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a percentage of counts, rounded half up to one decimal from the exact fraction: 25/80 gives 31.3."""
    return (F.round(exact_fraction(numerator, denominator), 3) * 100).cast("double")


def percent_half_even(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Like :func:`percent_half_up`, but with half-even (banker's) rounding: 25/80 gives 31.2."""
    return (F.bround(exact_fraction(numerator, denominator), 3) * 100).cast("double")
