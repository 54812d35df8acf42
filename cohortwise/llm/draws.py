"""Deterministic pseudorandom numbers derived from row values, reproducible across task retries and reruns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.functions import ColumnOrName


def uniform(seed: int, *columns: ColumnOrName) -> Column:
    """Hash ``seed`` and ``columns`` to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)
