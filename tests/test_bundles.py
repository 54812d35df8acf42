"""Tests for parsing FHIR bundles and flattening their resources. All malformed bundles are synthetic."""

import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortwise.functions.dates import age_on, parse_date, parse_instant
from cohortwise.jobs.ingest import parse_delivery
from cohortwise.operators import entities
from cohortwise.operators.bundles import (
    MAX_NESTING,
    extract_resources,
    parse_resources,
    rejected_files,
)
from cohortwise.operators.quality import audit_bundles
from cohortwise.plans.frames import create_local_dataframe
from cohortwise.plans.staging import stage
from cohortwise.queries.ingestion import resource_extract
from cohortwise.schemas import RESOURCE_TYPES
from cohortwise.sources.tables import table_path
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import (
    AS_OF,
    bundle,
    codeable_concept,
    fact_resource,
    patient_resource,
    table,
)


def make_bundle_files_df(spark, bodies):
    return table(
        spark,
        "bundle_files",
        [{"file_name": name, "body": body} for name, body in bodies.items()],
    )


def flatten(spark, extractor, *resources, parse=entities.flatten_bundles):
    """Return one bundle's flattened rows in entry order, without the file name and position columns."""
    rows = collect_rows(
        extractor(parse(make_bundle_files_df(spark, {"a.json": bundle(*resources)})))
    )
    return [row[2:] for row in sorted(rows, key=lambda row: row[:2])]


def patients(spark, *resources):
    return flatten(
        spark,
        lambda flattened_df: entities.extract_patients(flattened_df, AS_OF),
        *resources,
    )


# "PAD" is a placeholder that tests replace to push a body past the fast-path parser's limits.
_VALID_BUNDLE = bundle(
    {"resourceType": "Binary", "data": "PAD"},
    "text",
    patient_resource("p1", name="Al", gender="male"),
)
MALFORMED_BUNDLES = {
    "empty": "",
    "blank": " \n",
    "cut": _VALID_BUNDLE[:-2],
    "list": f"[{_VALID_BUNDLE}]",
    "null": "null",
    "text": '"PAD"',
    "twice": _VALID_BUNDLE + "\n{}",
    "comma": _VALID_BUNDLE + ",{}",
    "trailing-comma": _VALID_BUNDLE + ",",
    "trailing-text": _VALID_BUNDLE + " x",
    "closed-early": _VALID_BUNDLE + ',{"seal":0}]',
    "bare-word": _VALID_BUNDLE.replace('"text"', "text"),
    "single-quotes": """{"data": "PAD", 'entry': []}""",
    "not-a-number": '{"data": "PAD", "entry": [], "total": NaN}',
    "bad-after-misshapen": '{"entry": 5, "data": "PAD", "total": 01}',
}
# Well-formed bundles, as (body, expected entry count, expected patient count).
ACCEPTED_BUNDLES = {
    "plain": (_VALID_BUNDLE, 3, 1),
    "padded": (f"\n\t {_VALID_BUNDLE}\r\n", 3, 1),
    "photo": (bundle(patient_resource("p1", photo="PAD", gender="male")), 1, 1),
    "own-seal": ('{"seal": "abc", "failure": 1, ' + _VALID_BUNDLE[1:], 3, 1),
    "repeated-key": (
        _VALID_BUNDLE.replace('"gender"', '"gender": "other", "gender"'),
        3,
        1,
    ),
    "bare": ('{"data": "PAD"}', 0, 0),
    "entry-object": ('{"entry": {}, "data": "PAD"}', 0, 0),
    "entry-text": ('{"entry": "[{}]", "data": "PAD"}', 0, 0),
    "entry-replaced": (_VALID_BUNDLE[:-1] + ', "entry": 5}', 0, 0),
    "odd-entries": ('{"entry": [null, 1, "PAD", []]}', 4, 0),
}


def nested_array_sql(depth):
    return f"concat(repeat('[', {depth}), repeat(']', {depth}))"


@pytest.mark.parametrize(
    "pad",
    [
        "'0'",
        """concat('"', repeat('x', 21000000), '"')""",
        nested_array_sql(MAX_NESTING - 4),
        "repeat('7', 1100)",
    ],
    ids=["small", "large", "deep", "long-number"],
)
def test_file_must_be_single_json_object_regardless_of_size(spark, pad):
    bodies = MALFORMED_BUNDLES | {
        name: body for name, (body, *_) in ACCEPTED_BUNDLES.items()
    }
    unpadded_df = make_bundle_files_df(
        spark, {f"{name}.json": body for name, body in bodies.items()}
    )
    files_df = stage(unpadded_df.coalesce(3), "files").withColumn(
        "body", F.expr(f"""replace(body, '"PAD"', {pad})""")
    )

    audit_rows = collect_rows(
        audit_bundles(files_df).select("file_name", "n_entries", "n_patients")
    )
    flattened_rows = collect_rows(
        entities.flatten_bundles(files_df).select(
            "file_name", "resource_type", "gender"
        )
    )

    expected_counts = dict.fromkeys(MALFORMED_BUNDLES, (None, None)) | {
        name: counts for name, (_, *counts) in ACCEPTED_BUNDLES.items()
    }
    assert_same_rows(
        audit_rows,
        [(f"{name}.json", *counts) for name, counts in expected_counts.items()],
    )
    expected_patients = [
        (f"{name}.json", "Patient", "male")
        for name, (*_, n_patients) in ACCEPTED_BUNDLES.items()
        if n_patients
    ]
    assert_same_rows(
        flattened_rows,
        expected_patients
        + [(f"{name}.json", "rejected", None) for name in MALFORMED_BUNDLES],
    )


def test_file_exceeding_max_nesting_is_reported_as_rejected(spark):
    files_df = make_bundle_files_df(
        spark, {"a.json": _VALID_BUNDLE.replace('"PAD"', "[" * 100_000 + "]" * 100_000)}
    )
    assert collect_rows(rejected_files(entities.flatten_bundles(files_df))) == [
        ("a.json",)
    ]


def test_only_jobs_set_session_config_and_only_when_unset(spark):
    config_key = "spark.sql.variant.allowDuplicateKeys"
    session = spark.newSession()
    session.conf.unset(config_key)
    files_df = make_bundle_files_df(
        session, {"a.json": ACCEPTED_BUNDLES["repeated-key"][0]}
    )
    entities.flatten_bundles(files_df)
    assert session.conf.get(config_key, None) is None
    assert parse_delivery(files_df).counts == {"Patient": 1}
    session.conf.set(config_key, "false")
    assert parse_delivery(files_df).counts == {"rejected": 1}


def test_reads_only_top_level_json_files(spark):
    file_names = ["a.json", "old/b.json", "c.JSON", "d.json.tmp", "json"]
    files_df = make_bundle_files_df(
        spark, dict.fromkeys(file_names, bundle(patient_resource("p1")))
    )
    assert [row[0] for row in collect_rows(extract_resources(files_df))] == ["a.json"]


def test_entry_positions_account_for_skipped_entries(spark):
    entries = [
        {"resource": patient_resource("p1")},
        None,
        "text",
        {"fullUrl": "x"},
        {"resource": [patient_resource("in-a-list")]},
        {"resource": {"resourceType": "patient", "id": "lower-case"}},
        {
            "resource": {
                "resourceType": "Location",
                "name": "Ward",
                "contained": [patient_resource("inner")],
            }
        },
        {"resource": {"resourceType": "Condition", "id": "c1"}},
        {"resource": patient_resource("p2")},
    ]
    files_df = make_bundle_files_df(spark, {"a.json": json.dumps({"entry": entries})})

    assert [row[1:4] for row in collect_rows(extract_resources(files_df))] == [
        (0, "Patient", "p1"),
        (7, "Condition", "c1"),
        (8, "Patient", "p2"),
    ]
    assert [
        row[3] for row in collect_rows(extract_resources(files_df, ["Patient"]))
    ] == ["p1", "p2"]


@pytest.mark.parametrize("folder", ["realistic_dir", "awkward_dir"])
def test_extracted_resources_match_stdlib_json_parser(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = {}
    for file in pq.read_table(table_path(data_dir, "bundle_files")).to_pylist():
        try:
            entries = list(json.loads(file["body"])["entry"])
        except (ValueError, TypeError, KeyError):
            continue
        if file["file_name"].endswith(".json") and "/" not in file["file_name"]:
            for position, entry in enumerate(entries):
                resource = entry.get("resource")
                if (
                    isinstance(resource, dict)
                    and resource.get("resourceType") in RESOURCE_TYPES
                ):
                    expected[file["file_name"], position] = (
                        resource["resourceType"],
                        resource.get("id"),
                        resource,
                    )

    actual = collect_rows(resource_extract(spark, data_dir))
    assert len(actual) == len(expected) > 0
    assert {
        (name, pos): (resource_type, resource_id, json.loads(text))
        for name, pos, resource_type, resource_id, text in actual
    } == expected


def test_patient_fields(spark):
    patient = patient_resource(
        "p1",
        name=[{"given": ["\tNoa", "Lee"], "family": "Varno\n"}, {"family": "Earlier"}],
        gender="female",
        birthDate="1990-01-01",
        address=[{"city": "Alpha", "state": "North"}, {"city": "Beta"}],
    )
    assert patients(spark, patient) == [
        ("p1", "Noa Lee Varno", "female", date(1990, 1, 1), "Alpha", "North", False, 36)
    ]


def test_missing_and_malformed_patient_fields(spark):
    invalid_values = [
        None,
        [],
        {},
        "text",
        [None],
        [[]],
        [{"given": "text", "family": ["x"], "city": {"x": 1}}],
    ]
    resources = [
        patient_resource(
            "p", name=value, address=value, gender=["male"], birthDate=1990
        )
        for value in invalid_values
    ]
    assert patients(spark, *resources) == [
        ("p", "", None, None, None, None, False, None)
    ] * len(invalid_values)


def test_deceased_requires_non_empty_datetime_or_boolean_true(spark):
    cases = [
        ({"deceasedDateTime": "long ago"}, True),
        ({"deceasedDateTime": "", "deceasedBoolean": True}, True),
        ({"deceasedDateTime": "2020", "deceasedBoolean": False}, True),
        ({"deceasedDateTime": ""}, False),
        ({"deceasedBoolean": "true"}, False),
        ({"deceasedBoolean": 1}, False),
    ]
    actual = patients(spark, *(patient_resource("p", **fields) for fields, _ in cases))
    assert [row[6] for row in actual] == [deceased for _, deceased in cases]


def test_condition_fields(spark):
    code = {
        **codeable_concept("DX-1", "DX-2", display="Type 2 diabetes"),
        "text": "sugar",
    }
    complete = fact_resource(
        "Condition",
        "p1",
        code=code,
        onsetDateTime="2020-03-01",
        clinicalStatus=codeable_concept("active"),
    )
    text_only = fact_resource(
        "Condition",
        "p1",
        code={**codeable_concept("DX-1", display=""), "text": "sugar"},
    )
    assert flatten(
        spark,
        entities.conditions_of,
        complete,
        text_only,
        {"resourceType": "Condition"},
    ) == [
        ("p1", "DX-1", "Type 2 diabetes", datetime(2020, 3, 1), "active"),
        ("p1", "DX-1", "sugar", None, None),
        ("", None, None, None, None),
    ]


def test_subject_reference_prefixes_are_removed_at_any_position(spark):
    id_by_reference = {
        "Patient/a": "a",
        "urn:uuid:a": "a",
        "urn:uuid:Patient/a": "a",
        "a": "a",
        "http://host.invalid/Patient/a": "http://host.invalid/a",
        "Paturn:uuid:ient/a": "a",
    }
    encounters = [
        {"resourceType": "Encounter", "subject": {"reference": reference}}
        for reference in id_by_reference
    ]
    assert [
        row[0] for row in flatten(spark, entities.encounters_of, *encounters)
    ] == list(id_by_reference.values())


def test_observation_value_is_null_unless_json_number(spark):
    values = [27.5, 120, 1e-7, 10**40, "27.5", "NaN", True, None, [1], {"low": 1}]
    observations = [
        fact_resource("Observation", "p1", valueQuantity={"value": v, "unit": "u"})
        for v in values
    ]
    actual = flatten(
        spark,
        entities.observations_of,
        *observations,
        fact_resource("Observation", "p1"),
    )
    assert [row[3] for row in actual] == [27.5, 120.0, 1e-7, 1e40] + [None] * 7
    assert [row[4] for row in actual] == ["u"] * 10 + [None]


def test_preserves_encounter_end_before_start(spark):
    encounter = fact_resource(
        "Encounter",
        "p1",
        period={"start": "2023-01-02", "end": "2023"},
        **{"class": {"code": "HH"}},
    )
    actual = flatten(spark, entities.encounters_of, encounter)
    assert actual == [("p1", "HH", datetime(2023, 1, 2), datetime(2023, 1, 1))]


def test_missed_measurements_come_from_components_and_secondary_codings(spark):
    def make_measurement(value, *codes):
        return {"code": codeable_concept(*codes), "valueQuantity": {"value": value}}

    actual = flatten(
        spark,
        entities.missed_measurements,
        fact_resource(
            "Observation", "seen", **make_measurement(1, "39156-5", "8480-6")
        ),
        fact_resource(
            "Observation", "later", **make_measurement(2, "LOCAL", "4548-4", "39156-5")
        ),
        fact_resource(
            "Observation",
            "panel",
            component=[
                make_measurement(3, "8480-6"),
                make_measurement("4", "8462-4"),
                make_measurement(5, "8462-4"),
            ],
        ),
        parse=parse_resources,
    )
    assert [row[:4] for row in actual] == [
        (-1, "later", "hba1c", 2.0),
        (0, "panel", "systolic_bp", 3.0),
        (2, "panel", "diastolic_bp", 5.0),
    ]


def parse_texts(spark, parser, texts):
    return dict(
        collect_rows(
            create_local_dataframe(
                spark, [[t] for t in texts], {"text": "string"}
            ).select("text", parser("text"))
        )
    )


def test_parses_mixed_timestamp_formats_per_row(spark):
    expected = {
        "2011": datetime(2011, 1, 1),
        "2011-04": datetime(2011, 4, 1),
        "2011-04-09": datetime(2011, 4, 9),
        "2011-04-09T23+02": datetime(2011, 4, 9, 21),
        "2011-04-09T23:30": datetime(2011, 4, 9, 23, 30),
        "2011-04-09T23:30Z": datetime(2011, 4, 9, 23, 30),
        "2011-04-09T23:30:00-05:00": datetime(2011, 4, 10, 4, 30),
        "2011-04-09T23:30:00.25+0530": datetime(2011, 4, 9, 18, 0, 0, 250_000),
        "2011-04-09T23:30:00.123456789": datetime(2011, 4, 9, 23, 30, 0, 123_456),
        "1066-10-14": datetime(1066, 10, 14),
        **dict.fromkeys(
            [
                "2011-02-30",
                "2011-13",
                "2011-04-09T25:00:00Z",
                "09/04/2011",
                "2011-4-9",
                "0000",
            ]
        ),
        **dict.fromkeys(
            [
                " 2011",
                "2011\n",
                "2011-04-09 and later",
                "23:30",
                "today",
                "epoch",
                "",
                None,
            ]
        ),
    }
    assert parse_texts(spark, parse_instant, expected) == expected


def test_parses_birth_dates_with_year_month_or_day_precision(spark):
    expected = {
        "1950": date(1950, 1, 1),
        "1950-06": date(1950, 6, 1),
        "2000-02-29": date(2000, 2, 29),
        **dict.fromkeys(["1900-02-29", "1950-06-07T00:00:00", "unknown", "", None]),
    }
    assert parse_texts(spark, parse_date, expected) == expected


def test_age_uses_365_day_years(spark):
    birth_dates_df = create_local_dataframe(
        spark, [[date(1949, 9, 6)], [date(2026, 8, 19)], [None]], {"born": "date"}
    )
    ages_df = birth_dates_df.select(
        age_on("born", date(2026, 8, 17)), age_on("born", AS_OF), age_on("born") >= 70
    )
    assert collect_rows(ages_df) == [
        (76, 77, True),
        (-1, -1, False),
        (None, None, None),
    ]
