"""Write de-identified cohort releases for users who must not access the raw records."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators.privacy import (
    MIN_RELEASE_GROUP_SIZE,
    WITHHELD,
    compute_generalized_counts,
    pseudonymize,
    expand_counts_for_release,
)
from cohortwise.plans.staging import stage
from cohortwise.sources import folders
from cohortwise.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Release:
    """A written extract and the number of cohort rows suppressed because of re-identification risk."""

    rows: DataFrame
    n_withheld: int


def validate_release_path(spark: SparkSession, output_path: str, raw_dir: str) -> None:
    """Raise ``ValueError`` if ``output_path`` is inside ``raw_dir``, where sharing it could expose raw data."""
    if folders.is_within(spark, output_path, raw_dir):
        raise ValueError(
            f"'{output_path}' is inside the raw data in '{raw_dir}'; a release must be kept apart"
        )


def write_pseudonymized(
    cohort: DataFrame, output_path: str, salt: str, *, raw_dir: str
) -> DataFrame:
    """Write the cohort without direct identifiers to a path outside its source directory, ``raw_dir``.

    The salt is not written to the output, but it appears in Spark query plans. Keep plans and the event log private.
    """
    validate_release_path(cohort.sparkSession, output_path, raw_dir)
    return write_table(pseudonymize(cohort, salt), output_path)


def write_anonymized(
    cohort: DataFrame,
    output_path: str,
    min_group_size: int = MIN_RELEASE_GROUP_SIZE,
    *,
    raw_dir: str,
) -> Release:
    """Write a k-anonymous extract to a path outside ``raw_dir``.

    Each released combination of gender, age band and location has at least ``min_group_size`` rows.
    """
    validate_release_path(cohort.sparkSession, output_path, raw_dir)
    counts = stage(compute_generalized_counts(cohort, min_group_size), "release-counts")
    n_by_level = dict(counts.groupBy("place_level").agg(F.sum("n")).collect())
    n_withheld = n_by_level.pop(WITHHELD, 0)
    release = Release(
        write_table(
            expand_counts_for_release(counts, sum(n_by_level.values())), output_path
        ),
        n_withheld,
    )
    log.info("Wrote the release to %s; %d rows were withheld", output_path, n_withheld)
    return release
