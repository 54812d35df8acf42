"""Descriptive statistics of a cohort: frequencies, histograms, summaries and correlations."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.operators.cohort import high_risk_patients
from cohortwise.plans.frames import stack_cases, union_all, fill_missing_labels
from cohortwise.plans.joins import lookup_join
from cohortwise.plans.ranks import exact_quantile, rank_distinct_values
from cohortwise.plans.staging import stage

AGE_BINS = 20
TOP_CITIES_LIMIT = 10
PREVIEW_ROWS = 5

NUMERIC_PROFILE_COLUMNS = ("age", "bmi", "systolic_bp", "hba1c")
CATEGORICAL_PROFILE_COLUMNS = ("gender", "city")
RISK_PREVIEW_COLUMNS = (
    "patient_id",
    "age",
    "bmi",
    "systolic_bp",
    "hba1c",
    "risk_score",
    "risk_category",
)


def preview(cohort: DataFrame, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n_rows`` rows, sorted by all columns (nulls last) so the result is deterministic."""
    return cohort.orderBy(*(F.asc_nulls_last(name) for name in cohort.columns)).limit(
        n_rows
    )


def compute_completeness(cohort: DataFrame) -> DataFrame:
    """Return one row per column with the total row count and the non-null count."""
    counts = {
        name: {"n_rows": F.count("*"), "n_filled": F.count(name)}
        for name in cohort.columns
    }
    return cohort.agg(stack_cases("column_name", counts))


def gender_counts(cohort: DataFrame) -> DataFrame:
    """Count rows per non-null gender, largest first, and include the total cohort size."""
    return (
        cohort.groupBy("gender")
        .agg(F.count("*").alias("n"))
        .withColumn("cohort_size", F.sum("n").over(Window.partitionBy()))
        .filter("gender IS NOT NULL")
        .orderBy(F.desc("n"), "gender")
    )


def top_cities(cohort: DataFrame, limit: int = TOP_CITIES_LIMIT) -> DataFrame:
    """Return the non-null cities with the most rows, breaking ties by name."""
    return (
        cohort.filter("city IS NOT NULL")
        .groupBy("city")
        .count()
        .orderBy(F.desc("count"), "city")
        .limit(limit)
    )


def compute_age_histogram(
    cohort: DataFrame, by: Sequence[str] = (), bins: int = AGE_BINS
) -> DataFrame:
    """Count rows in equal-width bins from the minimum to the maximum age, including empty bins.

    The last bin is closed on both sides. With ``by``, each group gets its own counts on the same bins.
    """
    return bin_age_counts(
        cohort.filter("age IS NOT NULL").groupBy(*by, "age").count(), by, bins=bins
    )


def bin_age_counts(
    age_counts: DataFrame,
    by: Sequence[str],
    within: Sequence[str] = (),
    bins: int = AGE_BINS,
) -> DataFrame:
    """Bin a ``count`` per age as in :func:`compute_age_histogram`, with separate bin edges per ``within`` group."""
    by = [*within, *by]
    # The windows run over per-age counts. If there is only one distinct age, pad the range by 0.5 on each side.
    min_age, max_age = (
        agg_func("age").over(Window.partitionBy(*within)) for agg_func in (F.min, F.max)
    )
    padding = F.when(min_age == max_age, 0.5).otherwise(0.0)
    with_bounds = age_counts.withColumns(
        {"low": min_age - padding, "high": max_age + padding}
    )
    # Multiply before dividing to keep the numerator exact, so an age on a bin edge never rounds into the lower bin.
    bin_index = f"least(floor((age - low) * {bins} / (high - low)) + 1, {bins})"
    return (
        with_bounds.selectExpr("*", f"explode(sequence(1, {bins})) AS bin")
        .groupBy("bin", *by, "low", "high")
        .agg(F.expr(f"sum(if(bin = {bin_index}, count, 0)) AS n"))
        .selectExpr(
            "bin",
            *by,
            f"low + (bin - 1) * (high - low) / {bins} AS lo",
            f"low + bin * (high - low) / {bins} AS hi",
            "n",
        )
    )


def _cells(cohort: DataFrame, columns: Sequence[str], data_type: str) -> DataFrame:
    """Cast the columns to ``data_type`` and unpivot them into (attribute, value) rows, dropping missing values."""
    typed = cohort.selectExpr(
        *(f"CAST(`{name}` AS {data_type}) AS `{name}`" for name in columns)
    )
    return typed.unpivot([], list(columns), "attribute", "value").dropna(subset="value")


def describe_numeric_columns(cohort: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its count, mean, sample standard deviation, min, max and exact quartiles."""
    sum_of_squares = "if(count(*) = 1, 0D, sum(copies * pow(value - group_mean, 2)))"
    stats = (
        rank_distinct_values(_cells(cohort, columns, "double"), ["attribute"])
        .groupBy("attribute")
        .agg(
            F.max("group_size").alias("n"),
            F.max("group_mean").alias("mean"),
            F.expr(f"sqrt(try_divide({sum_of_squares}, max(group_size) - 1)) AS std"),
            F.min("value").alias("min"),
            exact_quantile(0.25).alias("p25"),
            exact_quantile(0.5).alias("p50"),
            exact_quantile(0.75).alias("p75"),
            F.max("value").alias("max"),
        )
    )
    return fill_missing_labels(stats, "attribute", columns, "n")


def describe_categorical_columns(
    cohort: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per column with its count, distinct count, mode and mode frequency."""
    stats = (
        _cells(cohort, columns, "string")
        .groupBy("attribute", "value")
        .count()
        .groupBy("attribute")
        .agg(
            F.sum("count").alias("n"),
            F.count("*").alias("n_unique"),
            F.expr("min_by(value, struct(-count, value)) AS top"),
            F.max("count").alias("freq"),
        )
    )
    return fill_missing_labels(stats, "attribute", columns, "n", "n_unique")


def profile_high_risk_patients(cohort: DataFrame) -> DataFrame:
    """Summarize age, BMI, systolic pressure, HbA1c, gender and city for high-risk patients."""
    high_risk = stage(
        high_risk_patients(cohort).select(
            *NUMERIC_PROFILE_COLUMNS, *CATEGORICAL_PROFILE_COLUMNS
        ),
        "high-risk",
    )
    return union_all(
        [
            describe_numeric_columns(high_risk, NUMERIC_PROFILE_COLUMNS),
            describe_categorical_columns(high_risk, CATEGORICAL_PROFILE_COLUMNS),
        ]
    )


def compute_correlations(cohort: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson and Spearman correlations for each column pair, using rows where all ``columns`` are populated.

    Pearson needs only moments. Spearman uses exact ranks, averaged for ties. Ranks are computed per distinct value
    and attached to the unpivoted rows in a single join that can split skewed keys, so input rows are never sorted.
    """
    column_names = sorted(columns)
    numeric_df = cohort.selectExpr(
        *(f"double({name}) AS {name}" for name in column_names)
    ).dropna()
    complete_rows = stage(
        numeric_df.withColumn("row", F.monotonically_increasing_id()), "complete"
    )
    unpivoted = complete_rows.unpivot("row", column_names, "attribute", "value")
    centered_ranks = rank_distinct_values(unpivoted, ["attribute"]).selectExpr(
        "attribute", "value", "below + (copies - group_size) / 2 AS rank"
    )
    ranks = (
        lookup_join(unpivoted, centered_ranks, "attribute", "value", how="inner")
        .groupBy("row")
        .agg(
            *(
                F.expr(f"max(if(attribute = '{name}', rank, NULL)) AS {name}")
                for name in column_names
            )
        )
    )

    def build_correlation_expr(a: str, b: str) -> Column:
        both_vary = f"min({a}) < max({a}) AND min({b}) < max({b})"
        return F.expr(
            f"if({both_vary}, try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b})), NULL)"
        )

    def correlate_pairs(df: DataFrame, method: str) -> DataFrame:
        cases = {
            f"{a} {b}": {
                "indicator_a": F.lit(a),
                "indicator_b": F.lit(b),
                "n": F.count("*"),
                method: build_correlation_expr(a, b),
            }
            for a, b in combinations(column_names, 2)
        }
        return df.agg(stack_cases("pair", cases))

    correlations = union_all(
        [correlate_pairs(complete_rows, "pearson"), correlate_pairs(ranks, "spearman")]
    )
    agg_exprs = [F.max(name).alias(name) for name in ("n", "pearson", "spearman")]
    return correlations.groupBy("indicator_a", "indicator_b").agg(*agg_exprs)
