"""Running aggregates over ordered groups of any size.

A standard window sorts each group in a single task. This module splits each group into ordered slices and
accumulates their partial aggregates. Each slice then runs its own window, seeded from the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions import ColumnOrName, as_column

# An aggregate function that can merge its own partial results (F.sum, F.min or F.max), and its input column.
AggregateSpec = tuple[Callable[[str], Column], ColumnOrName]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    slice_by: Column,
    order_by: Sequence[ColumnOrName],
    before: Mapping[str, AggregateSpec],
    overall: Mapping[str, AggregateSpec] | None = None,
    carry_where: Column | None = None,
) -> DataFrame:
    """Add a column per aggregate: ``before`` over the group's preceding rows, ``overall`` over all its rows.

    ``slice_by`` must be non-decreasing in ``order_by`` order. Each window partition holds at most one slice
    of a group, or one summary row per slice. ``before`` columns are null in the first row of a group.

    If ``carry_where`` is set, only slices with a matching row are seeded from the preceding slices. The others
    restart their aggregates, which is sufficient for differences within a slice. In this mode, input already
    partitioned by ``keys`` and ``slice_by`` is not reshuffled.
    """
    if overall and carry_where is not None:
        raise ValueError("Overall folds must be carried into every slice")
    overall = overall or {}
    agg_specs = {**before, **overall}
    sliced_df = df.withColumns(
        {
            "_slice": slice_by,
            **{name: as_column(col) for name, (_, col) in agg_specs.items()},
        }
    )

    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_flag_cols = (
        [] if carry_where is None else [F.bool_or(carry_where).alias("_carried")]
    )
    seed_rows = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(
            *(agg_fn(name).alias(name) for name, (agg_fn, _) in agg_specs.items()),
            *carry_flag_cols
        )
        .withColumns(
            {
                **{
                    name: agg_fn(name).over(preceding_slices)
                    for name, (agg_fn, _) in before.items()
                },
                **{
                    name: agg_fn(name).over(all_slices)
                    for name, (agg_fn, _) in overall.items()
                },
                "_opens_slice": F.lit(True),
            }
        )
    )
    if carry_where is not None:
        # A union preserves partitioning when both sides are partitioned the same way.
        seed_rows = (
            seed_rows.filter("_carried").drop("_carried").repartition(*keys, "_slice")
        )

    preceding_rows = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(F.desc_nulls_last("_opens_slice"), *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced_df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                **{
                    name: agg_fn(name).over(preceding_rows)
                    for name, (agg_fn, _) in before.items()
                },
                **{name: F.first(name).over(preceding_rows) for name in overall},
            }
        )
        .filter("_opens_slice IS NULL")
        .drop("_slice", "_opens_slice")
    )
