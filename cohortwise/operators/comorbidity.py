"""Co-occurrence analysis of condition codes among registered patients."""

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.rates import percent
from cohortwise.operators.cohort import get_distinct_patient_ids
from cohortwise.plans.frames import create_local_dataframe
from cohortwise.plans.staging import stage

# A frequent itemset must meet both an absolute patient count and a relative support of 1 in N patients.
MIN_SUPPORT_COUNT = 5
MIN_SUPPORT_DENOMINATOR = 500

_TILE_WIDTH = 128
_ITEMSETS_SCHEMA = {
    "codes": "string",
    "n_codes": "int",
    "n_patients": "bigint",
    "pct": "double",
}


def _collect_patient_codes(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Collect each patient's sorted, distinct codes. Array size is bounded by the code system, not the row count."""
    return (
        conditions.filter("condition_code IS NOT NULL")
        .groupBy("patient_id")
        .agg(F.sort_array(F.collect_set("condition_code")).alias("codes"))
        .join(get_distinct_patient_ids(patients), "patient_id")
        .select("codes")
    )


def compute_comorbidity_pairs(
    patients: DataFrame, conditions: DataFrame, tile_width: int = _TILE_WIDTH
) -> DataFrame:
    """Compute patient counts, comorbidity rate and lift for each pair of co-occurring codes.

    To avoid a self-join on conditions, each patient's co-occurrence matrix is split into tiles of bounded
    width. Identical tiles are aggregated across patients before being exploded into code pairs. The shuffle
    for that aggregation also mitigates skew by redistributing the tiles of patients with many codes.
    """
    tiles = (
        _collect_patient_codes(patients, conditions)
        .selectExpr("codes", f"explode(sequence(1, size(codes), {tile_width})) AS i")
        .selectExpr(
            "codes", "i", f"explode(sequence(i, size(codes), {tile_width})) AS j"
        )
        .selectExpr(
            f"slice(codes, i, {tile_width}) AS down",
            f"slice(codes, j, {tile_width}) AS across",
        )
        .groupBy("down", "across")
        .count()
    )
    pair_counts = stage(
        tiles.selectExpr("count", "across", "explode(down) AS code_a")
        .selectExpr("count", "code_a", "explode(across) AS code_b")
        .filter("code_a <= code_b")
        .groupBy("code_a", "code_b")
        .agg(F.sum("count").alias("n_both")),
        "code-matrix",
    )

    code_counts = pair_counts.filter("code_a = code_b").select("code_a", "n_both")
    population_size = F.lit(get_distinct_patient_ids(patients).count())
    return (
        pair_counts.filter("code_a < code_b")
        .join(code_counts.toDF("code_a", "n_a"), "code_a")
        .join(code_counts.toDF("code_b", "n_b"), "code_b")
        .select(
            "code_a",
            "code_b",
            "n_a",
            "n_b",
            "n_both",
            percent("n_both", population_size).alias("comorbidity_pct"),
            (F.expr("n_both / n_a / n_b") * population_size).alias("lift"),
        )
    )


def mine_comorbidity_itemsets(
    patients: DataFrame,
    conditions: DataFrame,
    min_patients: int = MIN_SUPPORT_COUNT,
    support_denominator: int = MIN_SUPPORT_DENOMINATOR,
) -> DataFrame:
    """Mine all frequent itemsets of two or more condition codes using parallel FP-growth."""
    population_size = get_distinct_patient_ids(patients).count()
    min_support_count = max(
        min_patients, ceil(population_size / support_denominator), 1
    )
    baskets = stage(
        _collect_patient_codes(patients, conditions).filter("size(codes) >= 2"),
        "code-sets",
    )
    n_baskets = baskets.count()
    if n_baskets < min_support_count:
        return create_local_dataframe(patients.sparkSession, [], _ITEMSETS_SCHEMA)

    # FPGrowth takes a fraction and rounds the count up, so subtract 0.5 to get exactly `min_support_count`.
    model = FPGrowth(
        itemsCol="codes", minSupport=(min_support_count - 0.5) / n_baskets
    ).fit(baskets)
    return model.freqItemsets.filter("size(items) >= 2").select(
        F.array_join(F.sort_array("items"), "+").alias("codes"),
        F.size("items").alias("n_codes"),
        F.col("freq").alias("n_patients"),
        percent("freq", F.lit(population_size)).alias("pct"),
    )
