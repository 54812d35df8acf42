"""End-to-end tests for the batch jobs: outputs, validation errors and failure recovery.

All patients and corrupted files are synthetic.
"""

import csv
import hashlib

import pytest

from cohortwise.jobs import (
    dashboard,
    dataset,
    executive,
    ingest,
    releases,
    sql_reports,
    studies,
)
from cohortwise.operators import reports
from cohortwise.operators.selection import Selection
from cohortwise.queries.catalog import load_equivalent_sql, discover_queries
from cohortwise.queries.cohort import cohort_build
from cohortwise.schemas import COHORT_SCHEMA, PATIENT_SCHEMA
from cohortwise.sources import bundle_folder, folders
from cohortwise.sources.bundle_folder import read_bundle_folder
from cohortwise.sources.cohort_csv import read_cohort_csv, write_cohort_csv
from cohortwise.sources.tables import read_table, table_path, write_table
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.samples import (
    AS_OF,
    bundle,
    cohort,
    codeable_concept,
    fact_resource,
    patient_resource,
    write_bundle_folder,
)

ENTITIES = ("patients", "conditions", "observations", "encounters")
PATIENT_BUNDLE = bundle(
    patient_resource(
        "p1", name=[{"given": ["Noa"], "family": "Varno"}], birthDate="1950"
    )
)
CONDITION_BUNDLE = bundle(
    fact_resource(
        "Condition",
        "p1",
        code=codeable_concept("DX-1", display="Essential hypertension"),
    )
)


@pytest.fixture(scope="module")
def awkward_cohort(spark, awkward_dir):
    return cohort_build(spark, awkward_dir)


def stored(spark, output_dir, table_name):
    return spark.read.parquet(table_path(output_dir, table_name))


def test_folder_ingest_matches_sql_over_bundle_files_table(
    spark, awkward_dir, tmp_path
):
    files = dict(
        collect_rows(
            read_table(spark, awkward_dir, "bundle_files").select("file_name", "body")
        )
    )
    input_dir = write_bundle_folder(tmp_path / "in", files)
    row_counts = dict(
        collect_rows(ingest.ingest_folder(spark, input_dir, tmp_path / "out", AS_OF))
    )

    for name in ENTITIES:
        df = stored(spark, tmp_path / "out", name)
        assert_matches_sql(
            df.drop("loaded_at"), load_equivalent_sql(f"{name}_flatten"), awkward_dir
        )
        assert row_counts[name] == df.dropna(subset="loaded_at").count() > 0
    assert row_counts["rejected_files"] == 5
    cohort_df = dataset.cohort_from_tables(spark, tmp_path / "out", AS_OF)
    assert_matches_sql(cohort_df, load_equivalent_sql("bundle_cohort"), awkward_dir)


def test_folder_reader_handles_special_file_names_and_invalid_utf8(spark, tmp_path):
    expected = {"a b+c%20é.json": "{}", "empty.json": "", "latin.json": None}
    expected |= {
        "_b %.json": PATIENT_BUNDLE,
        "_k=v.json": "{}",
        "_metadata.json": "{}",
        "_empty.json": "",
        ".dot.json": "[]",
    }
    files = {**expected, "latin.json": '{"a": "é"}'.encode("latin-1")}
    files |= {
        "year=2024/a.json": "{}",
        "sub.json/empty.json": "",
        "_sub.json/a.json": "{}",
    }
    files |= {"b.JSON": "{}", "c.txt": ""}
    input_dir = write_bundle_folder(tmp_path / "in [1] {x}*", files)
    assert (
        dict(collect_rows(read_bundle_folder(spark, input_dir).drop("landed_at")))
        == expected
    )
    assert read_bundle_folder(spark, f"file:{input_dir}/").count() == len(expected)


def test_large_folder_returns_same_rows_without_fetching_file_statuses(
    spark, tmp_path, monkeypatch
):
    edge_cases = {
        "a b+c%20é.json": "{}",
        "empty.json": "",
        "latin.json": '{"a": "é"}'.encode("latin-1"),
        ".json": "1",
    }
    edge_cases |= {
        "_b %.json": PATIENT_BUNDLE,
        "_empty.json": "",
        ".dot.json": "[]",
        "long.json": " " * 5_000_000,
    }
    edge_cases |= {
        "year=2024/a.json": "{}",
        "sub.json/empty.json": "",
        "b.JSON": "{}",
        "c.txt": "",
    }
    input_dir = write_bundle_folder(tmp_path / "in [1] {x}* %20é", edge_cases)
    baseline_rows = collect_rows(read_bundle_folder(spark, input_dir))
    filler_files = {f"plain-{n}.json": str(n) for n in range(4200)}
    write_bundle_folder(tmp_path / input_dir, filler_files)
    monkeypatch.setattr(
        folders,
        "_listing",
        lambda *_: pytest.fail("The status of every file was fetched"),
    )
    monkeypatch.setattr(bundle_folder, "_NAMES_PER_PART", 1000, raising=False)

    files_df = read_bundle_folder(spark, f"file:{input_dir}/")

    rows = collect_rows(files_df)
    assert not [name for name in files_df.inputFiles() if name.endswith(".json")]
    assert (
        sorted(row for row in rows if row[0] not in filler_files)
        == sorted(baseline_rows)
        and len(baseline_rows) == 8
    )
    assert sorted(
        (name, body) for name, _, body in rows if name in filler_files
    ) == sorted(filler_files.items())


def test_ingest_rerun_overwrites_tables_and_partial_output(spark, tmp_path):
    output_dir = tmp_path / "out"
    input_dir = write_bundle_folder(
        tmp_path / "in",
        {"a.json": PATIENT_BUNDLE, "b.json": CONDITION_BUNDLE, "cut.json": "{"},
    )
    first_run = collect_rows(ingest.ingest_folder(spark, input_dir, output_dir))
    part_file = next((output_dir / "patients.parquet").glob("part-*"))
    part_file.with_name("part-99999-left-by-a-stop.parquet").write_bytes(
        part_file.read_bytes()
    )
    (output_dir / "patients.parquet" / "_temporary").mkdir()

    assert collect_rows(ingest.ingest_folder(spark, input_dir, output_dir)) == first_run
    assert dict(first_run) == {
        "patients": 1,
        "conditions": 1,
        "observations": 0,
        "encounters": 0,
        "rejected_files": 1,
    }
    assert collect_rows(stored(spark, output_dir, "rejected_files")) == [("cut.json",)]


def test_empty_folder_produces_empty_tables_with_all_columns(spark, tmp_path):
    row_counts = ingest.ingest_folder(
        spark, write_bundle_folder(tmp_path / "in", {}), tmp_path / "out"
    )
    assert [n for _, n in collect_rows(row_counts)] == [0] * 5
    assert [
        len(stored(spark, tmp_path / "out", name).columns) for name in ENTITIES
    ] == [11, 8, 9, 7]


@pytest.mark.parametrize("job", [ingest.ingest_folder, dataset.build_patient_dataset])
def test_strict_mode_reports_malformed_file_and_writes_nothing(spark, tmp_path, job):
    input_dir = write_bundle_folder(
        tmp_path / "in", {"a.json": PATIENT_BUNDLE, "empty.json": ""}
    )
    with pytest.raises(ingest.MalformedBundleError, match="empty.json"):
        job(spark, input_dir, tmp_path / "out", strict=True)
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_dataset_requires_existing_folder_with_patients(spark, tmp_path):
    input_dir = write_bundle_folder(
        tmp_path / "facts-only", {"b.json": CONDITION_BUNDLE}
    )
    with pytest.raises(ingest.NoPatientsError, match="facts-only"):
        dataset.build_patient_dataset(spark, input_dir, tmp_path / "out")
    with pytest.raises(FileNotFoundError, match="nowhere"):
        dataset.build_patient_dataset(spark, tmp_path / "nowhere", tmp_path / "out")
    assert [path.name for path in tmp_path.iterdir()] == ["facts-only"]


def test_dataset_joins_facts_across_files(spark, tmp_path):
    input_dir = write_bundle_folder(
        tmp_path / "in",
        {"b.json": PATIENT_BUNDLE, "a.json": CONDITION_BUNDLE, "c.json": "[]"},
    )
    for _ in range(2):
        report = dataset.build_patient_dataset(
            spark, input_dir, tmp_path / "new" / "cohort.csv", AS_OF
        )

    (row,) = read_cohort_csv(spark, report.output_path).collect()
    assert (row.full_name, row.age, row.hypertension, row.risk_score) == (
        "Noa Varno",
        76,
        True,
        5,
    )
    assert report.n_patients == 1 and collect_rows(
        spark.read.parquet(report.rejected_path)
    ) == [("c.json",)]


def test_configured_dataset_reads_large_folder_without_fetching_file_statuses(
    spark, tmp_path, monkeypatch
):
    files = {f"{n}.json": bundle(patient_resource(f"p{n}")) for n in range(4200)}
    input_dir = write_bundle_folder(
        tmp_path / "in", {**files, "_late.json": CONDITION_BUNDLE, "empty.json": ""}
    )
    monkeypatch.setattr(
        folders,
        "_listing",
        lambda *_: pytest.fail("The status of every file was fetched"),
    )

    report = dataset.build_patient_dataset(
        spark, input_dir, tmp_path / "out", AS_OF, keywords={"own": ["essential"]}
    )

    flags = collect_rows(
        read_cohort_csv(spark, report.output_path, report.columns).select(
            "patient_id", "own"
        )
    )
    assert sorted(flags) == sorted((f"p{n}", n == 1) for n in range(4200))
    assert collect_rows(spark.read.parquet(report.rejected_path)) == [("empty.json",)]


def test_configured_dataset_stages_all_resources_with_only_required_fields(
    spark, tmp_path, monkeypatch
):
    pulse = {
        "code": codeable_concept("LX-1", display="Pulse"),
        "valueQuantity": {"value": 70, "unit": "/min"},
    }
    observation_bundle = bundle(
        fact_resource("Observation", "p1", effectiveDateTime="2020", **pulse)
    )
    files = {
        "a.json": PATIENT_BUNDLE,
        "b.json": CONDITION_BUNDLE,
        "c.json": observation_bundle,
        "cut.json": "{",
    }
    input_dir = write_bundle_folder(tmp_path / "in", files)
    staged = []
    original_stage = ingest.stage

    def stage_spy(*args, **kwargs):
        staged.append(original_stage(*args, **kwargs))
        return staged[-1]

    monkeypatch.setattr(ingest, "stage", stage_spy)
    config = {"codes": {"LX-1": "pulse"}, "keywords": {"own": ["essential"]}}

    report = dataset.build_patient_dataset(
        spark, input_dir, tmp_path / "out", AS_OF, **config
    )

    (resources,) = staged
    other_cols = [
        name
        for name in resources.columns
        if name not in (*PATIENT_SCHEMA, "resource_type")
    ]
    non_null_cols = [
        (row.resource_type, [name for name in other_cols if row[name] is not None])
        for row in resources.collect()
    ]
    assert sorted(non_null_cols) == [
        ("Condition", ["condition_label"]),
        ("Observation", ["obs_code", "value", "effective_date"]),
        ("Patient", []),
        ("rejected", ["file_name"]),
    ]
    assert collect_rows(
        read_cohort_csv(spark, report.output_path, report.columns).select(
            "own", "pulse"
        )
    ) == [(True, 70.0)]
    assert collect_rows(spark.read.parquet(report.rejected_path)) == [("cut.json",)]


def test_queries_read_stored_cohort_with_different_as_of_date(
    spark, awkward_dir, tmp_path
):
    dataset.store_cohort(
        spark, awkward_dir, table_path(tmp_path, "cohort"), AS_OF.replace(year=2000)
    )
    for name in (
        "top_cities",
        "patients_with_flags",
        "risk_category_summary",
        "high_risk_patients",
    ):
        assert_matches_sql(
            discover_queries()[name](spark, tmp_path),
            load_equivalent_sql(name),
            awkward_dir,
        )


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    texts = ["é,ミ", '"', '""', 'a "b" c', "\\", '\\"', "end\\", "#x", "NULL"]
    texts += ["a\nb", "a\r\nb", "a\rb", "\n", " ", "\t pad "]
    patients = [
        {"patient_id": text, "full_name": text, "risk_category": text, "bmi": 0.1 + 0.2}
        for text in texts
    ]
    write_cohort_csv(
        cohort(spark, [*patients, {"city": "", "glucose": 1e-300}]), tmp_path / "export"
    )

    loaded_df = read_cohort_csv(spark, tmp_path / "export")

    assert loaded_df.dtypes == list(COHORT_SCHEMA.items())
    assert set(collect_rows(loaded_df)) == set(
        collect_rows(cohort(spark, [*patients, {"full_name": None, "glucose": 1e-300}]))
    )
    readers = [
        csv.DictReader(part.open(encoding="utf-8", newline=""))
        for part in (tmp_path / "export").glob("*.csv")
    ]
    assert sorted(row["full_name"] for reader in readers for row in reader) == sorted(
        [*texts, ""]
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_external_csv_file_resolves_columns_by_header(spark, tmp_path, line_end):
    lines = ["note,age,diabetes,hypertension", "x,41,True,FALSE", ",,false,tRuE", ""]
    (tmp_path / "cohort.csv").write_bytes(line_end.join(lines).encode())
    loaded_df = read_cohort_csv(spark, tmp_path / "cohort.csv")
    assert collect_rows(loaded_df) == [
        ("x", 41, True, False),
        (None, None, False, True),
    ]


def test_readers_raise_on_missing_or_incomplete_export(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No cohort export at .*nowhere"):
        dashboard.refresh_dashboard(spark, tmp_path / "nowhere", tmp_path / "out")
    (tmp_path / "stopped" / "_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="unfinished"):
        sql_reports.register_cohort_view(spark, tmp_path / "stopped")


@pytest.mark.parametrize("write", [write_table, write_cohort_csv])
def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write(cohort(spark, []), path)
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_sql_reports_match_dataframe_reports(spark, awkward_cohort, tmp_path):
    write_cohort_csv(awkward_cohort, tmp_path / "export")
    cohort_df = sql_reports.register_cohort_view(spark, tmp_path / "export")
    sql_reports.run_sql_reports(spark, tmp_path / "export", tmp_path / "out")

    for name in sql_reports.REPORTS:
        sql_result = stored(spark, tmp_path / "out", name)
        dataframe_result = getattr(reports, name)(cohort_df)
        assert sql_result.dtypes == dataframe_result.dtypes
        assert_same_rows(collect_rows(sql_result), collect_rows(dataframe_result))
    ad_hoc_df = spark.sql("SELECT DISTINCT age_band(age) FROM patients WHERE age = 30")
    assert collect_rows(ad_hoc_df) == [("30-44",)]


def test_dashboard_returns_patients_and_points_and_skips_missing_columns(
    spark, awkward_cohort, tmp_path
):
    selection = Selection(genders=["female"], age_min=40, only_diabetes=True)
    women_df = awkward_cohort.filter("gender = 'female' AND age >= 40")

    def export_and_refresh(df):
        write_cohort_csv(df, tmp_path / "export")
        return dashboard.refresh_dashboard(
            spark, tmp_path / "export", tmp_path / "out", selection
        )

    full_result = export_and_refresh(awkward_cohort)
    assert (
        full_result["selected_patients"].count()
        == women_df.filter("diabetes").count()
        > 0
    )
    assert (
        full_result["points"].count()
        == women_df.filter("diabetes AND bmi + systolic_bp IS NOT NULL").count()
        > 0
    )

    subset_result = export_and_refresh(
        awkward_cohort.select("age", "gender", "hypertension")
    )
    panels = collect_rows(subset_result["panels"])
    assert {panel for panel, *_ in panels} == {
        "gender_option",
        "age_bound",
        "kpi",
        "age",
    }
    assert {item for panel, item, *_ in panels if panel == "kpi"} == {
        "n",
        "hypertension_pct",
    }
    assert (
        subset_result["selected_patients"].count(),
        subset_result["points"].count(),
    ) == (women_df.count(), 0)

    write_cohort_csv(awkward_cohort.select("city"), tmp_path / "export")
    panels = collect_rows(
        dashboard.DashboardSession(spark, tmp_path / "export").panels(Selection())
    )
    assert {panel for panel, *_ in panels} == {"kpi", "city"}


def test_executive_summary_writes_supporting_tables(
    spark, awkward_dir, awkward_cohort, tmp_path
):
    executive.write_executive_summary(awkward_cohort, tmp_path)
    for name in ("city_excess_risk", "comorbid_bmi_gap", "prevalence_age_gradient"):
        assert_matches_sql(
            stored(spark, tmp_path, name), load_equivalent_sql(name), awkward_dir
        )


@pytest.mark.parametrize(("name", "width"), [("demographics", 17), ("risk", 7)])
def test_study_writes_preview_and_rejected_files(
    spark, awkward_dir, tmp_path, name, width
):
    studies.run_study(
        studies.STUDIES[name],
        read_table(spark, awkward_dir, "bundle_files"),
        "inbox",
        tmp_path,
        AS_OF,
    )
    assert [len(row) for row in collect_rows(stored(spark, tmp_path, "preview"))] == [
        width
    ] * 5
    assert stored(spark, tmp_path, "rejected_files").count() == 5


def test_pseudonymized_output_contains_no_identifiers_or_salt(
    spark, tmp_path, configure
):
    configure({"spark.sql.parquet.compression.codec": "none"})
    salt = "made-up-salt"
    cohort_df = cohort(
        spark,
        [{"patient_id": "id-é-123", "full_name": "Noa Varno"}, {"patient_id": None}],
    )

    pseudonymized_df = releases.write_pseudonymized(
        cohort_df, tmp_path / "raw-copy", salt, raw_dir=tmp_path / "raw"
    )

    assert {row[0] for row in collect_rows(pseudonymized_df)} == {
        hashlib.sha256(f"{salt}id-é-123".encode()).hexdigest(),
        None,
    }
    content = b"".join(path.read_bytes() for path in (tmp_path / "raw-copy").iterdir())
    assert not any(
        secret.encode() in content
        for secret in (salt, "id-é-123", "Varno", "birth_date")
    )
    with pytest.raises(ValueError, match="salt"):
        releases.write_pseudonymized(
            cohort_df, tmp_path / "other", "", raw_dir=tmp_path / "raw"
        )


def test_release_path_must_be_outside_raw_dir(spark, tmp_path):
    releases.validate_release_path(spark, tmp_path / "raw-copy", tmp_path / "raw")
    with pytest.raises(ValueError, match="apart"):
        releases.write_anonymized(
            cohort(spark, []), f"file:{tmp_path}/raw/copy", raw_dir=tmp_path / "raw"
        )
    with pytest.raises(ValueError, match="apart"):
        releases.write_pseudonymized(
            cohort(spark, []),
            tmp_path / "raw",
            "made-up-salt",
            raw_dir=tmp_path / "raw",
        )


def test_released_and_withheld_counts_reconcile_with_input(awkward_cohort, tmp_path):
    release = releases.write_anonymized(
        awkward_cohort, tmp_path / "release", raw_dir=tmp_path / "raw"
    )
    assert release.n_withheld == awkward_cohort.count() - release.rows.count() > 0
