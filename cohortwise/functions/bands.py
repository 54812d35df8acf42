"""Two age binning schemes. They share labels but treat boundaries differently, so their results differ."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.definitions import AGE_BAND_EDGES, AGE_BANDS


def age_band_sql(age_col: str = "age") -> str:
    """Return the SQL expression for :func:`age_band`."""
    bins = zip(AGE_BANDS, AGE_BAND_EDGES[1:-1])
    when_clauses = " ".join(
        f"WHEN `{age_col}` < {edge} THEN '{label}'" for label, edge in bins
    )
    return f"CASE {when_clauses} ELSE '{AGE_BANDS[-1]}' END"


def age_band(age_col: str = "age") -> Column:
    """Bin ages into the left-closed bands used by the reports: 30 falls in '30-44'.

    Never returns null. Minors are assigned to the first band and null ages to the last.
    """
    return F.expr(age_band_sql(age_col))


def age_group(age_col: str = "age") -> Column:
    """Bin ages into the clinical study's right-closed groups: 30 falls in '18-29'. Null outside 19 to 120."""
    bins = zip(AGE_BANDS, AGE_BAND_EDGES[1:])
    when_clauses = " ".join(
        f"WHEN `{age_col}` <= {edge} THEN '{label}'" for label, edge in bins
    )
    return F.expr(
        f"CASE WHEN `{age_col}` <= {AGE_BAND_EDGES[0]} THEN NULL {when_clauses} END"
    )
