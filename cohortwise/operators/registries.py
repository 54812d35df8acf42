"""Derive flags and measures from user-supplied lookup tables of any size."""

from collections import defaultdict

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cohortwise.definitions import Codes, Keywords
from cohortwise.functions.clinical import has_value, contains_any_keyword
from cohortwise.operators.facts import get_latest_readings
from cohortwise.plans.joins import lookup_join
from cohortwise.plans.staging import stage

# Maximum number of keywords matched inline during the scan. Longer lists are prefiltered with a join before
# applying the same substring check.
MAX_INLINE_KEYWORDS = 200
# Length of the keyword prefix (anchor) used as the join key to find candidate labels containing it.
_ANCHOR_LENGTH = 6
# Lookup tables that define cohort columns are inlined into the query plan, so their size must be capped.
MAX_CONFIG_ROWS = 10_000


def as_keywords(disease_keywords: DataFrame) -> Keywords:
    """Convert a table of (flag_name, keyword) rows to the ``keywords`` mapping for a cohort job."""
    return _group_keywords_by_flag(
        _collect_config_rows(disease_keywords.select("flag_name", "keyword"))
    )


def as_codes(metric_codes: DataFrame) -> Codes:
    """Convert a table of (obs_code, metric) rows to the ``codes`` mapping for a cohort job."""
    rows = _collect_config_rows(metric_codes.select("obs_code", "metric"))
    if len(codes := dict(rows)) < len(rows):
        raise ValueError("An observation code is listed under more than one metric")
    return codes


def _collect_config_rows(table: DataFrame) -> list[Row]:
    rows = table.dropna().distinct().take(MAX_CONFIG_ROWS + 1)
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(
            f"A cohort takes lists of up to {MAX_CONFIG_ROWS} rows; use a registry for a longer one"
        )
    return rows


def _group_keywords_by_flag(keyword_rows: list[Row]) -> Keywords:
    keywords_by_flag = defaultdict(list)
    for flag, keyword in sorted(set(keyword_rows)):
        keywords_by_flag[flag].append(keyword)
    return dict(keywords_by_flag)


def compute_keyword_flags(
    conditions: DataFrame, keywords: DataFrame, max_inline: int = MAX_INLINE_KEYWORDS
) -> DataFrame:
    """Build a disease registry with the matching condition count and earliest onset per patient and flag.

    ``keywords`` has (flag_name, keyword) rows. A condition matches a flag if its lowercased label
    contains any of the flag's keywords as a literal substring.
    """
    valid_keywords = keywords.select("flag_name", "keyword").dropna()
    keyword_rows = valid_keywords.take(max_inline + 1)
    flagged = (
        _match_inline(conditions, keyword_rows)
        if len(keyword_rows) <= max_inline
        else _match_by_join(conditions, valid_keywords)
    )
    return (
        flagged.select(
            "patient_id", "onset_date", F.explode_outer("flag_names").alias("flag_name")
        )
        .filter("flag_name IS NOT NULL")
        .groupBy("patient_id", "flag_name")
        .agg(
            F.count("*").alias("n_conditions"), F.min("onset_date").alias("first_onset")
        )
    )


def _match_inline(conditions: DataFrame, keyword_rows: list[Row]) -> DataFrame:
    flag_exprs = [
        F.when(contains_any_keyword("condition_label", keywords), flag)
        for flag, keywords in _group_keywords_by_flag(keyword_rows).items()
    ]
    return conditions.withColumn(
        "flag_names", F.array(*flag_exprs).cast("array<string>")
    )


def _match_by_join(conditions: DataFrame, keywords: DataFrame) -> DataFrame:
    anchored_keywords = keywords.distinct().withColumn(
        "anchor", F.substring("keyword", 1, _ANCHOR_LENGTH)
    )
    (anchor_lengths,) = anchored_keywords.selectExpr(
        "collect_set(length(anchor))"
    ).first()

    # Labels can be long and are exploded into one row per n-gram, so use a hash as a surrogate key.
    keyed_conditions = conditions.withColumn(
        "label", F.expr("lower(coalesce(condition_label, ''))")
    ).withColumn("label_id", F.unhex(F.sha2("label", 256)))
    labels = stage(keyed_conditions.select("label_id", "label").distinct(), "labels")
    ngram_exprs = (
        f"transform(letters, (_, at) -> array_join(slice(letters, at + 1, {n}), ''))"
        for n in anchor_lengths
    )
    candidates = (
        labels.select("label_id", F.split("label", "").alias("letters"))
        .selectExpr(
            "label_id",
            f"explode_outer(array_distinct(concat({', '.join(ngram_exprs)}))) AS anchor",
        )
        .join(anchored_keywords, "anchor")
    )
    flags_by_label = (
        candidates.join(labels, "label_id")
        .filter("contains(label, keyword)")
        .groupBy("label_id")
        .agg(F.collect_set("flag_name").alias("flag_names"))
    )
    return lookup_join(keyed_conditions, flags_by_label, "label_id", how="inner")


def get_configured_latest_measures(
    observations: DataFrame, metric_codes: DataFrame
) -> DataFrame:
    """Return the latest values for a table of (obs_code, metric) rows, each with its observation code and date.

    No broadcast hint is set: Spark broadcasts the lookup table if it is small enough, and shuffles otherwise.
    """
    readings = observations.filter(has_value()).join(
        metric_codes.select("obs_code", "metric"), "obs_code"
    )
    return get_latest_readings(readings, "obs_code")
