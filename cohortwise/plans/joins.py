"""Joins that tolerate skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row per key and may be too large to broadcast.

    Adaptive query execution (AQE) splits skewed partitions only when both join sides come directly from
    a shuffle. A lookup table is usually aggregated on the join key, so the join would reuse its
    partitioning and leave all rows for a hot key (or all null keys) in one task. Adding the key's hash
    to the join keys forces a separate shuffle of the lookup table, at a cost of one row per key.
    """
    key_hash = F.xxhash64(*keys)
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup_df))
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")
