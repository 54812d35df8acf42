"""Run the three exploratory studies, each producing a statistics table and a preview from a delivery of bundles."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.definitions import METRICS
from cohortwise.jobs.dataset import (
    COHORT_INPUTS,
    COHORT_RESOURCES,
    cohort_from_resources,
)
from cohortwise.jobs.ingest import Delivery, parse_delivery
from cohortwise.operators import profiling
from cohortwise.operators.bundles import rejected_files
from cohortwise.operators.cohort import high_risk_patients
from cohortwise.operators.prevalence import (
    compute_diabetes_by_age_group,
    compute_overall_prevalence,
)
from cohortwise.operators.stratification import (
    compute_high_risk_share,
    risk_category_share,
)
from cohortwise.plans.concurrency import run_concurrently
from cohortwise.plans.frames import create_local_dataframe, melt, union_all
from cohortwise.plans.staging import stage
from cohortwise.schemas import COHORT_SCHEMA
from cohortwise.sources.bundle_folder import read_bundle_folder
from cohortwise.sources.tables import (
    has_table,
    read_parquet,
    table_path,
    write_table,
    write_tables,
)

_FIGURE_SCHEMA = {
    "section": "string",
    "item": "string",
    "value": "double",
    "label": "string",
}


def _to_sections(sections: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Convert named two-column DataFrames to the study schema: ``section``, ``item`` and ``value``."""
    return [
        df.toDF("item", "value").select(
            F.lit(name).alias("section"), "item", F.col("value").cast("double")
        )
        for name, df in sections.items()
    ]


def _compute_summary_stats(cohort: DataFrame, columns: Sequence[str]) -> DataFrame:
    stats = profiling.describe_numeric_columns(cohort, columns).withColumnRenamed(
        "attribute", "section"
    )
    return melt(stats, ["section"], "item")


def demographic_figures(cohort: DataFrame) -> DataFrame:
    """Compute the cohort's size, gender counts, age distribution and top cities."""
    sections = {
        "size": cohort.selectExpr("'patients'", "count(*)"),
        "gender": profiling.gender_counts(cohort).select("gender", "n"),
        "age": melt(
            cohort.selectExpr("avg(age) AS mean", "min(age) AS min", "max(age) AS max"),
            [],
            "item",
        ),
        "age_bin": profiling.compute_age_histogram(cohort).selectExpr(
            "string(bin)", "n"
        ),
        "city": profiling.top_cities(cohort),
    }
    return union_all(_to_sections(sections))


def clinical_figures(cohort: DataFrame) -> DataFrame:
    """Compute prevalence, comorbidity, diabetes by age, and summary statistics for the five clinical metrics."""
    prevalence = compute_overall_prevalence(cohort)
    sections = {
        "prevalence": melt(
            prevalence.toDF(
                *(name.removesuffix("_pct") for name in prevalence.columns)
            ),
            [],
            "item",
        ),
        "diabetes_by_age": compute_diabetes_by_age_group(cohort),
    }
    return union_all([*_to_sections(sections), _compute_summary_stats(cohort, METRICS)])


def risk_figures(cohort: DataFrame) -> DataFrame:
    """Compute the risk category distribution and profile high-risk patients. String values go in ``label``."""
    categories = melt(
        risk_category_share(cohort).toDF("item", "category_n", "category_pct"),
        ["item"],
        "section",
    )
    high_risk = high_risk_patients(cohort)
    categorical_stats = profiling.describe_categorical_columns(
        high_risk, profiling.CATEGORICAL_PROFILE_COLUMNS
    ).selectExpr(
        "attribute AS section",
        """stack(4, 'n', n, NULL, 'n_unique', n_unique, NULL, 'top', NULL, top, 'freq', freq, NULL)
           AS (item, value, label)""",
    )
    share = _to_sections(
        {
            "high_risk": melt(
                compute_high_risk_share(cohort).toDF("n", "pct"), [], "item"
            )
        }
    )
    return union_all(
        [
            *share,
            categories,
            _compute_summary_stats(high_risk, profiling.NUMERIC_PROFILE_COLUMNS),
            categorical_stats,
        ]
    )


@dataclass(frozen=True)
class Study:
    """A study definition: its full name, the function that computes its statistics, and its preview columns."""

    name: str
    figures: Callable[[DataFrame], DataFrame]
    preview_columns: Sequence[str] = tuple(COHORT_SCHEMA)


STUDIES = {
    "demographics": Study("demographics_study", demographic_figures),
    "clinical": Study("clinical_indicators_study", clinical_figures),
    "risk": Study(
        "risk_segmentation_study", risk_figures, profiling.RISK_PREVIEW_COLUMNS
    ),
}


def run_study(
    study: Study,
    bundle_files: DataFrame,
    source: str,
    output_dir: str,
    as_of: date | None = None,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Build the cohort once from the ``bundle_files`` read from ``source``, and write ``figures`` and ``preview``.

    ``rejected_files`` is written first, even if the study then fails because there is no Patient resource or,
    in ``strict`` mode, because a file is malformed.
    """
    cohort = _build_validated_cohort(
        _parse_study_bundles(bundle_files), source, output_dir, as_of, strict
    )
    preview = profiling.preview(cohort.select(*study.preview_columns))
    return write_tables(
        {"figures": study.figures(cohort), "preview": preview}, output_dir
    )


def parse_study_folder(spark: SparkSession, input_dir: str) -> Delivery:
    """Parse the study inputs from the bundles currently in a folder, independently of ``strict`` and ``as_of``."""
    return _parse_study_bundles(read_bundle_folder(spark, input_dir))


def run_study_suite(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date | None = None,
    strict: bool = False,
    delivery: Delivery | None = None,
) -> dict[str, DataFrame]:
    """Like :func:`run_study`, but read from a folder and write every study's statistics under its full name.

    Parsing dominates the runtime. To process one folder in both strict and lenient mode, or for several dates,
    reuse the result of :func:`parse_study_folder` as ``delivery``.
    """
    delivery = delivery or parse_study_folder(spark, input_dir)
    cohort = _build_validated_cohort(delivery, input_dir, output_dir, as_of, strict)
    return write_tables(
        {study.name: study.figures(cohort) for study in STUDIES.values()}, output_dir
    )


def read_study_suite(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a suite's output into one DataFrame: the rejected files and any study tables that were written."""
    rejected = read_parquet(
        spark, table_path(output_dir, "rejected_files"), {"file_name": "string"}
    )
    tables = {
        "rejected_files": rejected.selectExpr(
            "'malformed' AS section", "file_name AS item"
        )
    }
    for name in (
        study.name
        for study in STUDIES.values()
        if has_table(spark, output_dir, study.name)
    ):
        tables[name] = read_parquet(spark, table_path(output_dir, name), _FIGURE_SCHEMA)
    labelled_dfs = (
        df.select(F.lit(name).alias("output"), "*") for name, df in tables.items()
    )
    return union_all(
        [
            create_local_dataframe(spark, [], {"output": "string", **_FIGURE_SCHEMA}),
            *labelled_dfs,
        ]
    )


def _parse_study_bundles(bundle_files: DataFrame) -> Delivery:
    return parse_delivery(bundle_files, COHORT_RESOURCES, COHORT_INPUTS)


def _build_validated_cohort(
    delivery: Delivery, source: str, output_dir: str, as_of: date | None, strict: bool
) -> DataFrame:
    spark = delivery.resources.sparkSession

    def validate_and_build() -> DataFrame:
        delivery.report_rejected(strict)
        delivery.require_patients(source)
        return stage(cohort_from_resources(delivery.resources, as_of), "cohort")

    write_rejected = partial(
        write_table,
        rejected_files(delivery.resources),
        table_path(output_dir, "rejected_files"),
    )
    return run_concurrently(
        spark, {"rejected": write_rejected, "cohort": validate_and_build}
    )["cohort"]
