"""End-to-end CLI tests, from a folder of synthetic bundles to each output type."""

import pytest

from cohortwise.cli import main
from cohortwise.queries.catalog import discover_queries
from tests.samples import (
    bundle,
    codeable_concept,
    fact_resource,
    patient_resource,
    write_bundle_folder,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args], spark) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


@pytest.fixture
def inbox(tmp_path):
    patient = patient_resource(
        "p1", gender="female", birthDate="1950", address=[{"city": "Alpha"}]
    )
    diagnosis = fact_resource(
        "Condition", "p1", code=codeable_concept("DX-1", display="Diabetes")
    )
    return write_bundle_folder(
        tmp_path / "inbox", {"a.json": bundle(patient, diagnosis)}
    )


def test_list_describes_every_query(run):
    lines = run("list").splitlines()
    assert [line.split()[0] for line in lines] == sorted(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_dataset_export_and_downstream_commands(run, inbox, tmp_path):
    export_path = tmp_path / "cohort.csv"
    assert f"1 patients to {export_path}" in run(
        "dataset", inbox, export_path, "--as-of", "2020-06-01"
    )
    assert "|70 |modéré" in run(
        "sql", export_path, "SELECT age, risk_category FROM patients"
    )
    assert "tranche_age" in run("reports", export_path, tmp_path / "reports")
    assert "Alpha" not in run(
        "dashboard", export_path, tmp_path / "dashboard", "--genders", "male", "other"
    )
    assert "Alpha" in run("study", "demographics", inbox, tmp_path / "study")


def test_custom_keywords_and_codes_determine_output_columns(
    run, inbox, awkward_dir, tmp_path
):
    def read_header(export_dir):
        return next(export_dir.glob("*.csv")).read_text().splitlines()[0]

    run(
        "dataset",
        inbox,
        tmp_path / "own",
        "--keyword",
        "sugar",
        "diabet",
        "--code",
        "waist",
        "LOCAL",
    )
    assert read_header(tmp_path / "own").endswith(
        "age,sugar,waist,risk_score,risk_category"
    )
    run("cohort", awkward_dir, tmp_path / "listed", "--csv", "--lists", awkward_dir)
    assert "age,heart,odd,sugar,upper,bmi," in read_header(tmp_path / "listed")
    assert "mean_risk_score" in run("dashboards", tmp_path / "own", awkward_dir)
    assert "clash" in run(
        "dataset", inbox, tmp_path / "clashing", "--code", "city", "LOCAL", status=1
    )


def test_studies_fail_on_malformed_bundles_in_strict_mode(run, inbox, tmp_path):
    assert "risk_segmentation_study" in run(
        "studies", inbox, tmp_path / "suite", "--strict"
    )
    write_bundle_folder(tmp_path / "inbox", {"empty.json": ""})
    assert "empty.json" in run(
        "study", "risk", inbox, tmp_path / "study", "--strict", status=1
    )


def test_ingest_and_downstream_commands(run, inbox, tmp_path):
    tables_dir = tmp_path / "tables"
    (tmp_path / "salt").write_text("made-up-salt\n")
    assert "rejected_files" in run("ingest", inbox, tables_dir)
    assert "|1950-01-01|50 " in run(
        "query",
        "patient_age",
        tables_dir,
        "--as-of",
        "2000-06-01",
        "--output",
        tmp_path / "q",
    )
    assert "Alpha" in run("query", "top_cities", tables_dir)
    assert "Wrote" in run("cohort", tables_dir, tmp_path / "cohort", "--csv")
    assert "100.0" in run("executive", tables_dir, tmp_path / "executive")
    assert "Wrote" in run(
        "pseudonymize", tables_dir, tmp_path / "copy", tmp_path / "salt"
    )
    assert "1 rows were withheld" in run("anonymize", tables_dir, tmp_path / "release")
    assert "roc_auc" in run("screening-model", tables_dir, tmp_path / "model")

    for expected_message in ("is now in", "was skipped"):
        assert expected_message in run(
            "merge-patients", "monday", tables_dir, tmp_path / "master"
        )
        assert expected_message in run(
            "merge-cohort", "monday", tables_dir, tmp_path / "stored", "2020-06-01"
        )
    run("compact", tmp_path / "master" / "records")
    assert "Alpha" in run("current", tmp_path / "master" / "records")
    assert "modéré" in run("current", tmp_path / "stored" / "cohort")


@pytest.mark.parametrize(
    ("stream", "table", "column"),
    [
        ("bundles", "patients", "full_name"),
        ("latest", "", "n_readings"),
        ("alerts", "", "peak_value"),
        ("scores", "", "risk_score"),
    ],
)
def test_streams(run, awkward_dir, tmp_path, stream, table, column):
    run("stream", stream, awkward_dir, tmp_path)
    assert column in run("current", tmp_path / table)


def test_bundle_folder_stream(run, inbox, tmp_path):
    run("stream", "bundle-folder", inbox, tmp_path / "live", "--files-per-batch", "1")
    assert "Diabetes" in run("current", tmp_path / "live" / "conditions")


def test_user_errors_print_message_and_exit_nonzero(run, tmp_path):
    assert "No cohort export" in run(
        "reports", tmp_path / "nowhere", tmp_path / "out", status=1
    )
    assert "screenings.parquet" in run("query", "risk_score", tmp_path, status=1)
    assert "kept apart" in run("anonymize", tmp_path, tmp_path / "release", status=1)
