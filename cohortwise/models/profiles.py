"""Find interpretable patient profiles with high comorbidity rates using subgroup discovery."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.definitions import SCORE_THRESHOLDS
from cohortwise.functions.clinical import is_comorbid
from cohortwise.functions.rates import percent
from cohortwise.models.screening import is_held_out
from cohortwise.plans.frames import create_local_dataframe, stack_cases
from cohortwise.plans.staging import stage

_TEXT_ATTRIBUTES = ("gender", "state")
_SCHEMA = {
    "rank": "int",
    "profile": "string",
    "n": "bigint",
    "n_comorbid": "bigint",
    "comorbidity_pct": "double",
    "lift": "double",
    "held_out_pct": "double",
    "cases_reached_pct": "double",
}
# Lower bound of the 95% Wilson interval for cases / n. Prevents small groups from ranking first by chance.
_WILSON_LOWER_BOUND_SQL = (
    "(cases + 1.92D - 1.96D * sqrt(cases * (1 - cases / n) + 0.96D)) / (n + 3.84D)"
)


def find_vulnerable_profiles(
    cohort: DataFrame,
    max_profiles: int = 5,
    min_share: float = 0.01,
    min_patients: int = 10,
    max_conditions: int = 3,
) -> DataFrame:
    """Return the top profiles, each a SQL predicate on up to ``max_conditions`` cohort attributes.

    Each iteration evaluates every profile and selects the one whose comorbidity rate has the highest Wilson lower
    bound. Patients covered by earlier profiles are excluded to avoid redundant results. The search stops when no
    profile meeting both ``min_share`` of the training set and ``min_patients`` has a bound above the overall rate.

    Metrics are computed over all rows that match a profile. ``held_out_pct`` is the rate among matching
    patients in the holdout set, and ``cases_reached_pct`` is the cumulative share of all comorbid patients
    covered by the profiles up to that rank.
    """
    # Pre-aggregate so the search scans one row per distinct set of predicates, regardless of cohort size.
    group_counts = stage(
        cohort.groupBy(
            _row_predicates().alias("traits"), is_held_out().alias("held_out")
        ).agg(F.count("*").alias("n"), F.count_if(is_comorbid()).alias("cases")),
        "trait-cells",
    )
    uncovered = group_counts.filter("NOT held_out")
    n_train, n_cases = uncovered.selectExpr("sum(n)", "sum(cases)").first()

    profiles = []
    while n_cases and len(profiles) < max_profiles:
        best = _find_best_profile(
            uncovered,
            max(min_patients, min_share * n_train),
            n_cases / n_train,
            max_conditions,
        )
        if best is None:
            break
        profiles.append(best)
        uncovered = uncovered.filter(~_matches_profile(best))
    return (
        _summarize_profiles(group_counts, profiles)
        if profiles
        else create_local_dataframe(cohort.sparkSession, [], _SCHEMA)
    )


def _row_predicates() -> Column:
    """Return the predicates a cohort row satisfies, as (attribute, test) structs where ``test`` is a SQL string."""
    predicates = [
        (name, F.expr(f"if({name} >= {threshold}, '{name} >= {threshold}', NULL)"))
        for name, thresholds in SCORE_THRESHOLDS.items()
        for threshold, _ in thresholds
    ]
    for name in _TEXT_ATTRIBUTES:
        escaped = F.regexp_replace(name, r"(['\\])", r"\\$1")
        predicates.append((name, F.concat(F.lit(f"{name} = '"), escaped, F.lit("'"))))
    structs = F.array(
        *(
            F.struct(F.lit(name).alias("attribute"), sql.alias("test"))
            for name, sql in predicates
        )
    )
    return F.filter(structs, lambda predicate: predicate["test"].isNotNull())


def _matches_profile(profile: Sequence[str]) -> Column:
    return F.size(F.array_except(F.lit(list(profile)), "traits.test")) == 0


def _find_best_profile(
    group_counts: DataFrame, min_size: float, base_rate: float, max_conditions: int
) -> list[str] | None:
    # Add attributes in alphabetical order so each candidate is generated once. A null step terminates the profile.
    candidates = group_counts.selectExpr(
        "n", "cases", "traits", "explode(traits) AS last"
    ).selectExpr("*", "array(last.test) AS profile")
    for _ in range(max_conditions - 1):
        candidates = (
            candidates.selectExpr("*", "explode(array_append(traits, NULL)) AS step")
            .filter("step IS NULL OR step.attribute > last.attribute")
            .selectExpr(
                "n",
                "cases",
                "traits",
                "step AS last",
                "array_append(profile, step.test) AS profile",
            )
        )
    best = (
        candidates.groupBy("profile")
        .agg(F.sum("n").alias("n"), F.sum("cases").alias("cases"))
        .withColumn("assured", F.expr(_WILSON_LOWER_BOUND_SQL))
        .filter((F.col("n") >= min_size) & (F.col("assured") > base_rate))
        .withColumn("profile", F.array_compact("profile"))
        .orderBy(F.desc("assured"), F.size("profile"), "profile")
        .first()
    )
    return best.profile if best else None


def _summarize_profiles(
    group_counts: DataFrame, profiles: Sequence[Sequence[str]]
) -> DataFrame:
    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)))

    metrics_by_profile = {}
    is_covered = F.lit(False)
    for rank, profile in enumerate(profiles, 1):
        is_match = _matches_profile(profile)
        is_holdout_match = is_match & F.col("held_out")
        is_covered = is_covered | is_match
        rate = percent(sum_if("cases", is_match), sum_if("n", is_match))
        metrics_by_profile[" AND ".join(profile)] = {
            "rank": F.lit(rank),
            "n": sum_if("n", is_match),
            "n_comorbid": sum_if("cases", is_match),
            "comorbidity_pct": rate,
            "lift": rate / percent(F.sum("cases"), F.sum("n")),
            "held_out_pct": percent(
                sum_if("cases", is_holdout_match), sum_if("n", is_holdout_match)
            ),
            "cases_reached_pct": percent(sum_if("cases", is_covered), F.sum("cases")),
        }
    return group_counts.agg(stack_cases("profile", metrics_by_profile)).select(*_SCHEMA)
