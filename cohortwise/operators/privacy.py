"""De-identify the cohort for external sharing through pseudonymization or k-anonymity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.bands import age_band

DIRECT_IDENTIFIERS = ("patient_id", "full_name", "birth_date")
MIN_RELEASE_GROUP_SIZE = 5

WITHHELD = "withheld"
_QUASI_IDENTIFIERS = ("place_level", "gender", "age_band", "state", "city")
_OUTCOMES = ("diabetes", "hypertension", "risk_category")
# Generalization steps for undersized groups, in order: (next level, column to set to null).
_GENERALIZATION_LEVELS = (("state", "city"), ("none", "state"), (WITHHELD, None))
_ROWS_PER_BLOCK = 10_000
_ROWS_PER_WRITER = 10_000_000


def pseudonymize(cohort: DataFrame, salt: str) -> DataFrame:
    """Drop the direct identifiers and replace the patient ID with its salted SHA-256 hash.

    This is not anonymization: anyone with the salt can test a candidate ID, and age and location are retained.
    """
    if not salt:
        raise ValueError(
            "A salt is required: an unsalted hash of an id can be looked up"
        )
    patient_key = F.sha2(F.concat(F.lit(salt), "patient_id"), 256).alias("patient_key")
    return cohort.select(
        patient_key,
        *(name for name in cohort.columns if name not in DIRECT_IDENTIFIERS),
    )


def compute_generalized_counts(
    cohort: DataFrame, min_group_size: int = MIN_RELEASE_GROUP_SIZE
) -> DataFrame:
    """Aggregate the cohort into counts ``n``, generalizing location until each group reaches ``min_group_size``.

    Rows in undersized groups have their city suppressed and are regrouped among themselves. If a group is still
    too small, the same is done for state. Any remaining undersized groups are marked :data:`WITHHELD`.
    """
    counts = cohort.withColumns(
        {"place_level": F.lit("city"), "age_band": age_band(), "n": F.lit(1)}
    )
    # Each window partition has one row per combination of outcomes, so at most 12 rows.
    is_undersized = (
        F.sum("n").over(Window.partitionBy(*_QUASI_IDENTIFIERS)) < min_group_size
    )
    for level, suppressed_column in _GENERALIZATION_LEVELS:
        counts = (
            counts.groupBy(*_QUASI_IDENTIFIERS, *_OUTCOMES)
            .agg(F.sum("n").alias("n"))
            .withColumn("too_small", is_undersized)
            .withColumn("place_level", F.expr(f"if(too_small, '{level}', place_level)"))
        )
        if suppressed_column:
            counts = counts.withColumn(
                suppressed_column, F.expr(f"if(too_small, NULL, {suppressed_column})")
            )
    return counts.drop("too_small")


def expand_counts_for_release(
    counts: DataFrame, n_rows: int | None = None
) -> DataFrame:
    """Expand the output of :func:`compute_generalized_counts` to one row per patient, excluding withheld groups.

    Rows are generated from the counts, so neither row order nor file layout reveals the source records. Large
    counts are first split into blocks, which are repartitioned according to the output row count. Pass that
    count as ``n_rows``, if known, to avoid an extra pass.
    """
    releasable_counts = counts.filter(F.col("place_level") != WITHHELD)
    if n_rows is None:
        n_rows = releasable_counts.agg(F.sum("n")).first()[0] or 0
    return (
        releasable_counts.selectExpr(
            "*", f"explode(sequence(0, n - 1, {_ROWS_PER_BLOCK})) AS block_start"
        )
        .repartition(n_rows // _ROWS_PER_WRITER + 1)
        .selectExpr(
            "*", f"explode(sequence(1, least(n - block_start, {_ROWS_PER_BLOCK})))"
        )
        .select(*_QUASI_IDENTIFIERS, *_OUTCOMES)
    )
