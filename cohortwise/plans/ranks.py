"""Exact ranks and quantiles, computed without shuffling a whole group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.plans.running import with_running_aggregates

# Buckets are about 0.1% wide, so values of any magnitude spread across many buckets, but never millions.
_BUCKETS_PER_LOG_UNIT = 1024


def bucketize_value(value: Column) -> Column:
    """Map a numeric value to an order-preserving, log-scale bucket ID."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return one row of rank statistics per group and distinct ``value``, which must not be null.

    ``copies`` is the value's frequency and ``below`` counts the group's rows with a smaller value. ``group_size``
    and ``group_mean`` describe the whole group. ``weight`` optionally names a column of frequency weights.
    """
    value = F.col("value")
    ranked_df = with_running_aggregates(
        df.groupBy(*keys, "value").agg(
            (F.sum(weight) if weight else F.count("*")).alias("copies")
        ),
        keys,
        slice_by=bucketize_value(value),
        order_by=["value"],
        before={"below": (F.sum, "copies")},
        overall={
            "group_size": (F.sum, "copies"),
            "group_sum": (F.sum, value * F.col("copies")),
        },
    )
    return ranked_df.selectExpr(
        *keys,
        "value",
        "copies",
        "coalesce(below, 0) AS below",
        "group_size",
        "group_sum / group_size AS group_mean",
    )


def exact_quantile(fraction: float) -> Column:
    """Return an aggregate over :func:`rank_distinct_values` that interpolates at position ``fraction * (n - 1)``."""
    position = f"{fraction}D * (group_size - 1)"
    lower = f"max(if(below <= floor({position}), value, NULL))"
    upper = f"max(if(below <= ceil({position}), value, NULL))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )
