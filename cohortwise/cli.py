"""Command-line interface with one subcommand per job, plus ``query`` for the built-in queries."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cohortwise.definitions import Codes, Keywords
from cohortwise.jobs import (
    dashboard,
    dataset,
    executive,
    ingest,
    releases,
    screening,
    sql_reports,
    studies,
)
from cohortwise.jobs.incremental_cohort import IncrementalCohort
from cohortwise.jobs.patient_master import PatientMaster
from cohortwise.operators.registries import as_codes, as_keywords
from cohortwise.operators.selection import Selection
from cohortwise.queries.catalog import discover_queries
from cohortwise.session import build_session
from cohortwise.sources.bundle_folder import read_bundle_folder
from cohortwise.sources.cohort_csv import write_cohort_csv
from cohortwise.sources.slicing import PATIENT_BUCKETS
from cohortwise.sources.tables import (
    has_table,
    read_table,
    read_tables,
    stream_table,
    write_table,
)
from cohortwise.sources.versioned import VersionedTable
from cohortwise.streaming import measurements
from cohortwise.streaming.ingest import ingest_folder_stream, ingest_stream
from cohortwise.streaming.scores import live_scores

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 100
_OBSERVATION_STREAMS = {
    "dedup": measurements.distinct_measurements,
    "latest": measurements.latest_values,
    "windows": measurements.indicator_windows,
}


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _output_result(df: DataFrame, args: Arguments) -> None:
    _show(write_table(df, args.output) if args.output else df)


def _print_merge_status(was_merged: bool, args: Arguments) -> None:
    status = (
        "is now in" if was_merged else "was skipped: a load of that name is already in"
    )
    print(f"The load '{args.load_name}' {status} {args.output_dir}")


def _build_cohort(spark: SparkSession, args: Arguments) -> DataFrame:
    return dataset.cohort_from_tables(spark, args.data_dir, args.as_of)


def _build_release_cohort(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate the release path, then build the cohort, so an invalid path is reported before a missing table."""
    releases.validate_release_path(spark, args.output_path, args.data_dir)
    return _build_cohort(spark, args)


def _load_definition_overrides(
    spark: SparkSession, args: Arguments
) -> dict[str, Codes | Keywords]:
    """Load overrides for the built-in codes and keywords from ``--lists``, ``--code`` and ``--keyword``."""
    overrides = {}
    if args.lists:
        tables = {
            "codes": ("metric_codes", as_codes),
            "keywords": ("disease_keywords", as_keywords),
        }
        for name, (table, convert) in tables.items():
            if has_table(spark, args.lists, table):
                overrides[name] = convert(read_table(spark, args.lists, table))
        if not overrides:
            raise FileNotFoundError(
                f"'{args.lists}' holds neither metric_codes.parquet nor disease_keywords.parquet"
            )
    for metric, code in args.code:
        overrides.setdefault("codes", {})[code] = metric
    for flag, keyword in args.keyword:
        overrides.setdefault("keywords", {}).setdefault(flag, []).append(keyword)
    return overrides


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of bundles into the four entity tables."""
    _show(
        ingest.ingest_folder(
            spark, args.bundle_dir, args.output_dir, args.as_of, args.strict
        )
    )


def _dataset(spark: SparkSession, args: Arguments) -> None:
    """Build the scored cohort from a folder of bundles and write it as CSV."""
    overrides = _load_definition_overrides(spark, args)
    report = dataset.build_patient_dataset(
        spark, args.bundle_dir, args.output_path, args.as_of, args.strict, **overrides
    )
    print(f"Wrote {report.n_patients} patients to {report.output_path}")


def _cohort(spark: SparkSession, args: Arguments) -> None:
    """Build the scored cohort from the entity tables and write it as Parquet or CSV."""
    write = write_cohort_csv if args.csv else write_table
    write(
        dataset.cohort_from_tables(
            spark, args.data_dir, args.as_of, **_load_definition_overrides(spark, args)
        ),
        args.output_path,
    )
    print(f"Wrote the cohort to {args.output_path}")


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL statement against a cohort export, registered as the 'patients' view."""
    sql_reports.register_cohort_view(spark, args.export_path)
    _output_result(spark.sql(args.statement), args)


def _reports(spark: SparkSession, args: Arguments) -> None:
    """Run the five standard reports and write the results."""
    for name, report_df in sql_reports.run_sql_reports(
        spark, args.export_path, args.output_dir
    ).items():
        print(name)
        _show(report_df)


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Write the dashboard tables for one filter selection."""
    selection = Selection(
        args.genders,
        args.age_min,
        args.age_max,
        args.only_diabetes,
        args.only_hypertension,
    )
    _show(
        dashboard.refresh_dashboard(
            spark, args.export_path, args.output_dir, selection
        )["panels"]
    )


def _dashboards(spark: SparkSession, args: Arguments) -> None:
    """Compute KPIs and chart data for every saved selection in a data folder's filter_choices table."""
    session = dashboard.DashboardSession(spark, args.export_path)
    _output_result(
        session.panels_by_choice(read_table(spark, args.data_dir, "filter_choices")),
        args,
    )


def _studies(spark: SparkSession, args: Arguments) -> None:
    """Run all three studies on a folder of bundles, reading it only once."""
    studies.run_study_suite(
        spark, args.bundle_dir, args.output_dir, args.as_of, args.strict
    )
    _show(studies.read_study_suite(spark, args.output_dir).groupBy("output").count())


def _study(spark: SparkSession, args: Arguments) -> None:
    """Run one of the three studies on a folder of bundles."""
    study = studies.STUDIES[args.study]
    files_df = read_bundle_folder(spark, args.bundle_dir)
    outputs = studies.run_study(
        study, files_df, args.bundle_dir, args.output_dir, args.as_of, args.strict
    )
    _show(outputs["preview"])
    _show(outputs["figures"])


def _executive(spark: SparkSession, args: Arguments) -> None:
    """Write the executive report tables."""
    _show(
        executive.write_executive_summary(_build_cohort(spark, args), args.output_dir)[
            "key_figures"
        ]
    )


def _pseudonymize(spark: SparkSession, args: Arguments) -> None:
    """Write an analysis copy of the cohort without direct identifiers."""
    salt = args.salt_file.read_text(encoding="utf-8").strip()
    releases.write_pseudonymized(
        _build_release_cohort(spark, args),
        args.output_path,
        salt,
        raw_dir=args.data_dir,
    )
    print(f"Wrote the analysis copy to {args.output_path}")


def _anonymize(spark: SparkSession, args: Arguments) -> None:
    """Write an extract that is k-anonymous (k=5) on gender, age band and location."""
    release = releases.write_anonymized(
        _build_release_cohort(spark, args), args.output_path, raw_dir=args.data_dir
    )
    print(
        f"Wrote the extract to {args.output_path}; {release.n_withheld} rows were withheld"
    )


def _screening_model(spark: SparkSession, args: Arguments) -> None:
    """Write each patient's predicted diabetes probability and show the model's evaluation metrics."""
    _show(
        screening.run_screening_model(_build_cohort(spark, args), args.output_dir)[
            "quality"
        ]
    )


def _merge_patients(spark: SparkSession, args: Arguments) -> None:
    """Upsert the patients from one load into the patient master."""
    patients_df = read_table(spark, args.data_dir, "patients")
    _print_merge_status(
        PatientMaster(spark, args.output_dir, args.buckets).merge(
            args.load_name, patients_df
        ),
        args,
    )


def _merge_cohort(spark: SparkSession, args: Arguments) -> None:
    """Merge the entity tables from one load into the stored cohort."""
    entity_dfs = read_tables(spark, args.data_dir, *dataset.COHORT_TABLES)
    cohort = IncrementalCohort(spark, args.output_dir, args.as_of, args.buckets)
    _print_merge_status(cohort.merge(args.load_name, *entity_dfs), args)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming query that updates a table from new files in a data or bundle folder."""

    def read_stream(table_name: str) -> DataFrame:
        return stream_table(spark, args.data_dir, table_name, args.files_per_batch)

    if args.stream == "bundle-folder":
        trigger_args = args.interval, args.files_per_batch
        stream = ingest_folder_stream(
            spark, args.data_dir, args.output_dir, args.as_of, *trigger_args
        )
    elif args.stream == "bundles":
        stream = ingest_stream(
            read_stream("bundle_files"), args.output_dir, args.as_of, args.interval
        )
    elif args.stream == "scores":
        stream = live_scores(
            *map(read_stream, dataset.COHORT_TABLES),
            args.output_dir,
            args.as_of,
            args.interval,
        )
    elif args.stream == "alerts":
        input_dfs = read_stream("observations"), *read_tables(
            spark, args.data_dir, "patients", "conditions"
        )
        stream = measurements.undiagnosed_alerts(
            *input_dfs, args.output_dir, args.interval, args.buckets
        )
    else:
        stream = _OBSERVATION_STREAMS[args.stream](
            read_stream("observations"), args.output_dir, args.interval
        )
    stream.query.awaitTermination()


def _current(spark: SparkSession, args: Arguments) -> None:
    """Show the current snapshot of a versioned table maintained by a merge or streaming job."""
    _output_result(VersionedTable.open(spark, args.table_path).read(), args)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a versioned table into a single version. Minor compactions run automatically."""
    VersionedTable.open(spark, args.table_path).compact()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query; use 'list' to see the available queries."""
    query = discover_queries()[args.query]
    use_as_of = args.as_of and "as_of" in inspect.signature(query).parameters
    _output_result(
        query(spark, args.data_dir, **({"as_of": args.as_of} if use_as_of else {})),
        args,
    )


_KEY_VALUE_OPTION = {"nargs": 2, "action": "append", "default": []}
_OPTIONS = {
    "bundle_dir": {"help": "folder of *.json FHIR bundles"},
    "data_dir": {"help": "folder of <table>.parquet tables"},
    "export_path": {"help": "the cohort's CSV export"},
    "output_dir": {"help": "folder for the job's tables"},
    "output_path": {"help": "where to write; earlier output there is replaced"},
    "table_path": {"help": "folder of a versioned table"},
    "load_name": {"help": "the load's unique name, by which a repeat is recognised"},
    "salt_file": {"type": Path, "help": "file that holds the secret salt"},
    "statement": {"help": "Spark SQL text"},
    "study": {"choices": studies.STUDIES},
    "stream": {
        "choices": [
            "bundle-folder",
            "bundles",
            *_OBSERVATION_STREAMS,
            "alerts",
            "scores",
        ]
    },
    "query": {"choices": discover_queries(), "metavar": "query"},
    "as_of": {
        "type": date.fromisoformat,
        "help": "the day on which ages are taken; the same for every load",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "the day on which ages are taken",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a malformed file instead of skipping it",
    },
    "--code": {
        **_KEY_VALUE_OPTION,
        "metavar": ("METRIC", "CODE"),
        "help": "track your own measures; can be repeated",
    },
    "--keyword": {
        **_KEY_VALUE_OPTION,
        "metavar": ("FLAG", "TEXT"),
        "help": "flag your own diseases; can be repeated",
    },
    "--lists": {
        "metavar": "DATA_DIR",
        "help": "take them from this folder's metric_codes and disease_keywords",
    },
    "--buckets": {
        "type": int,
        "default": PATIENT_BUCKETS,
        "help": "sub-folders by patient id; the same in every run",
    },
    "--csv": {
        "action": "store_true",
        "help": "write the CSV export instead of Parquet",
    },
    "--output": {
        "metavar": "PATH",
        "help": "also store the whole result there, as Parquet",
    },
    "--genders": {"nargs": "+", "default": ()},
    "--age-min": {"type": int},
    "--age-max": {"type": int},
    "--only-diabetes": {"action": "store_true"},
    "--only-hypertension": {"action": "store_true"},
    "--interval": {
        "help": "keep running, with a batch every e.g. '1 minute'; otherwise stop when caught up"
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most part files that one batch takes",
    },
}
_COMMANDS: dict[Callable[[SparkSession, Arguments], None], str] = {
    _ingest: "bundle_dir output_dir --as-of --strict",
    _dataset: "bundle_dir output_path --as-of --strict --code --keyword --lists",
    _cohort: "data_dir output_path --as-of --csv --code --keyword --lists",
    _sql: "export_path statement --output",
    _reports: "export_path output_dir",
    _dashboard: "export_path output_dir --genders --age-min --age-max --only-diabetes --only-hypertension",
    _dashboards: "export_path data_dir --output",
    _study: "study bundle_dir output_dir --as-of --strict",
    _studies: "bundle_dir output_dir --as-of --strict",
    _executive: "data_dir output_dir --as-of",
    _pseudonymize: "data_dir output_path salt_file --as-of",
    _anonymize: "data_dir output_path --as-of",
    _screening_model: "data_dir output_dir --as-of",
    _merge_patients: "load_name data_dir output_dir --buckets",
    _merge_cohort: "load_name data_dir output_dir as_of --buckets",
    _stream: "stream data_dir output_dir --as-of --interval --files-per-batch --buckets",
    _current: "table_path --output",
    _compact: "table_path",
    _query: "query data_dir --as-of --output",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortwise", description="Population-health analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("list", help="Name and describe the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:30} {query.__doc__}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.run(spark or build_session(), args)
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as error:
        print(f"cohortwise: {error}", file=sys.stderr)
        return 1
    return 0
