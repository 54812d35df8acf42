"""Table partitioning schemes that let a small load or batch read only the partitions it affects."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.dates import utc_date
from cohortwise.sources.output import PARTITION_COLUMN

# Multi-terabyte tables need thousands of buckets. A load touches at most one bucket per patient.
PATIENT_BUCKETS = 16

_BY_MONTH = "month"
_BY_PATIENT = "patient"
# Null dates and dates before this range go to the first partition; dates after it go to the last.
_FIRST_YEAR, _LAST_YEAR = 1990, 2089


@dataclass(frozen=True)
class PartitionScheme:
    """Assigns each row to one of a bounded number of partitions. The name fully defines the scheme."""

    name: str

    @classmethod
    def by_month(cls) -> Self:
        """Partition by the month of ``effective_date``."""
        return cls(_BY_MONTH)

    @classmethod
    def by_patient(cls, num_buckets: int = PATIENT_BUCKETS) -> Self:
        """Partition by a hash of ``patient_id``."""
        if num_buckets < 1:
            raise ValueError("A table needs at least one bucket")
        return cls(f"{_BY_PATIENT}{num_buckets}")

    @staticmethod
    def is_among(partitions: Sequence[int]) -> Column:
        """Return a predicate that prunes a table scan to the given partitions."""
        return (
            F.expr(f"{PARTITION_COLUMN} IN ({', '.join(map(str, partitions))})")
            if partitions
            else F.lit(False)
        )

    def column(self) -> Column:
        """Return the expression that computes a row's partition value."""
        if self.name != _BY_MONTH:
            return F.pmod(
                F.xxhash64("patient_id"),
                F.lit(int(self.name.removeprefix(_BY_PATIENT))),
            ).cast("int")
        day = utc_date("effective_date")
        year_month = F.year(day) * 100 + F.month(day)
        return F.least(
            F.greatest(year_month, F.lit(_FIRST_YEAR * 100)),
            F.lit((_LAST_YEAR + 1) * 100),
        )

    def touched_by(self, df: DataFrame) -> list[int]:
        """Collect the distinct partition values of the rows in ``df``."""
        return [
            partition for (partition,) in df.select(self.column()).distinct().collect()
        ]

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition value before a write to avoid small files. Large partitions are still split."""
        return df.withColumn(PARTITION_COLUMN, self.column()).hint(
            "rebalance", PARTITION_COLUMN
        )
