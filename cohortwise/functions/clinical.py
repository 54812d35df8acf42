"""Column expressions for diagnoses, measurements and cohort rows."""

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.definitions import DISEASE_MARKERS, DISEASES, PLAUSIBLE_RANGES
from cohortwise.functions import ColumnOrName

# Sentinel timestamp for undated readings, in microseconds. Sorts after every real date.
_UNDATED_SENTINEL = 2**63 - 1


def contains_any_keyword(label: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether the lowercased label contains any keyword as a literal substring. Never returns null."""
    normalized_label = F.lower(F.coalesce(label, F.lit("")))
    predicates = [normalized_label.contains(keyword) for keyword in keywords] or [
        F.lit(False)
    ]
    # Build a balanced OR tree; chaining thousands of predicates would overflow the planner's stack.
    while len(predicates) > 1:
        predicates = [reduce(or_, pair) for pair in batched(predicates, 2)]
    return predicates[0]


def map_lookup(key: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Look up ``key`` in a small map literal, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)), key
    )


def require_loaded_at() -> Column:
    """Return ``loaded_at`` for streams that depend on it, failing the batch if it is null."""
    return F.coalesce(
        "loaded_at",
        F.raise_error(
            "A row has no loaded_at. Load it with 'ingest', which records it."
        ),
    )


def has_value() -> Column:
    """Check whether an observation's value is neither null nor NaN."""
    return F.expr("value IS NOT NULL AND NOT isnan(value)")


def value_or_null() -> Column:
    """Return an observation's value, replacing NaN with null."""
    return F.expr("nanvl(value, NULL)")


def reading_struct(*extra_fields: str) -> Column:
    """Pack an observation into a sortable struct whose maximum is the latest reading.

    Undated readings sort after dated ones. Ties are broken by the larger value, then by the larger
    ``extra_fields``. This is a total ordering, so the result does not depend on partitioning or arrival order.
    """
    fields = ", ".join(
        [
            f"coalesce(unix_micros(effective_date), {_UNDATED_SENTINEL}L) AS taken",
            "value",
            *extra_fields,
        ]
    )
    return F.expr(f"struct({fields})")


def reading_date(reading_col: str) -> Column:
    """Extract the effective date from a :func:`reading_struct` column, or null if the reading is undated."""
    return F.expr(
        f"timestamp_micros(nullif(`{reading_col}`.taken, {_UNDATED_SENTINEL}L))"
    )


def meets_diagnostic_threshold(value_col: str = "value") -> Column:
    """Check whether a marker value is at or above the diagnostic threshold for the row's ``disease``."""
    return F.col(value_col) >= map_lookup(
        "disease", {name: cutoff for name, (_, cutoff) in DISEASE_MARKERS.items()}
    )


def is_comorbid() -> Column:
    """Check whether a cohort row has both diabetes and hypertension."""
    return F.expr(" AND ".join(DISEASES))


def is_plausible(*col_names: str) -> Column:
    """Check whether all the given cohort columns are within their physiologically plausible ranges."""
    ranges = {name: PLAUSIBLE_RANGES[name] for name in col_names}
    return F.expr(
        " AND ".join(
            f"{name} >= {low} AND {name} <= {high}"
            for name, (low, high) in ranges.items()
        )
    )
