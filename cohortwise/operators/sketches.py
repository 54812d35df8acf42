"""Approximate aggregations with documented error bounds, each using one pass and fixed memory per group."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.definitions import DISEASE_KEYWORDS, Keywords
from cohortwise.functions.clinical import contains_any_keyword
from cohortwise.functions.dates import utc_date, utc_year
from cohortwise.operators.facts import dated_readings, filter_tracked_readings
from cohortwise.operators.selection import POINT_COLUMNS

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
SAMPLE_SIZE = 200


def approx_measure_quantiles(
    observations: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each metric's quantiles per year and overall, with a relative rank error of at most ``rank_error``."""
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), ceil(1 / rank_error)
    )
    periods = F.array(F.lit("all"), utc_year("effective_date").cast("string"))
    return (
        filter_tracked_readings(observations)
        .select("metric", "value", F.explode(periods).alias("period"))
        .filter("period IS NOT NULL")
        .groupBy("metric", "period")
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .selectExpr(
            "metric",
            "period",
            "n",
            *(f"estimates[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        )
    )


def approx_patients_measured(observations: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the distinct patient count for each metric per month, per year and overall.

    Each month gets a HyperLogLog sketch of ``2 ** precision`` registers, for a standard error of 0.8% by
    default. Yearly and overall estimates merge the monthly sketches instead of rescanning the rows.
    """
    monthly_sketches = (
        dated_readings(observations)
        .filter("patient_id <> ''")
        .groupBy("metric", F.trunc(utc_date("effective_date"), "month").alias("month"))
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("patient_id", precision).alias("sketch"),
        )
    )
    periods = "array(left(string(month), length(string(month)) - 3), string(year(month)), 'all')"
    return (
        monthly_sketches.selectExpr("*", f"explode({periods}) AS period")
        .groupBy("metric", "period")
        .agg(
            F.sum("n").alias("n_readings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_patients"),
        )
    )


def approx_frequent_labels(
    conditions: DataFrame,
    min_share: float = 0.005,
    max_error: float = 0.0005,
    keywords: Keywords = DISEASE_KEYWORDS,
) -> DataFrame:
    """Find lowercased labels that account for at least ``min_share`` of the conditions matching no keyword.

    The frequent-items sketch has no false negatives, and its count error is at most ``max_error`` of the total,
    so labels up to ``2 * max_error`` below ``min_share`` may also be returned. Free text is never shuffled.
    """
    threshold = min_share - max_error
    # The sketch's count error is at most 3.5 / (number of slots), as a fraction of the total.
    top_k_expr = f"approx_top_k(label, {ceil(1 / (threshold - max_error))}, {ceil(3.5 / max_error)})"
    matches_keyword = contains_any_keyword(
        "condition_label", [word for words in keywords.values() for word in words]
    )
    return (
        conditions.filter((F.col("condition_label") != "") & ~matches_keyword)
        .selectExpr("lower(condition_label) AS label")
        .selectExpr("count(*) AS total", f"{top_k_expr} AS frequent")
        .selectExpr("total", "inline(frequent) AS (label, n_estimate)")
        .filter(F.col("n_estimate") >= threshold * F.col("total"))
        .select("label", "n_estimate")
    )


def bmi_bp_sample(
    cohort: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Draw a simple random sample of BMI and blood pressure points per risk category, with sampling weights.

    Each point gets an exponentially distributed sort key, and the smallest are kept. Keys derive from content hashes,
    so the sample is independent of partitioning and retries. Duplicate points would share a hash, so they are
    counted and their smallest keys are generated as sums of exponential spacings (Renyi, 1953).
    """
    columns = ("patient_id", *POINT_COLUMNS)
    point_counts = (
        cohort.filter("bmi IS NOT NULL AND systolic_bp IS NOT NULL")
        .groupBy(*columns)
        .count()
    )
    category_sizes = point_counts.groupBy("risk_category").agg(
        F.sum("count").alias("n")
    )

    uniform_expr = f"(shiftrightunsigned(xxhash64({seed:d}L, i, {', '.join(columns)}), 11) + 1) / pow(2, 53)"
    sort_key_expr = f"aggregate(sequence(1, copy), 0D, (waited, i) -> waited - ln({uniform_expr}) / (count - i + 1))"
    # Spark applies the rank limit in each task before the shuffle, so no single task sorts an entire category.
    sample_rank = F.row_number().over(
        Window.partitionBy("risk_category").orderBy("wait", *columns)
    )
    return (
        point_counts.selectExpr(
            "*", f"explode(sequence(1, least(count, {size:d}))) AS copy"
        )
        .withColumn("wait", F.expr(sort_key_expr))
        .withColumn("place", sample_rank)
        .filter(F.col("place") <= size)
        .join(category_sizes, "risk_category")
        .select(*columns, F.expr(f"n / least(n, {size:d}) AS weight"))
    )
