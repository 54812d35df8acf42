"""Test data builders. All people, places, records and corrupt files are synthetic."""

import json
import math
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortwise.definitions import METRIC_CODES
from cohortwise.plans.frames import create_local_dataframe
from cohortwise.schemas import COHORT_SCHEMA, TABLE_SCHEMAS

AS_OF = date(2026, 8, 18)
CODE_BY_METRIC = {metric: code for code, metric in METRIC_CODES.items()}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


_DEFAULTS = {
    "full_name": "",
    "deceased": False,
    "loaded_at": at("2025-01-01"),
    "landed_at": at("2025-01-01"),
    "only_diabetes": False,
    "only_hypertension": False,
}


def table(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping] = ()
) -> DataFrame:
    """Build a DataFrame with the named table's schema, filling omitted columns with defaults or null."""
    return create_local_dataframe(
        spark,
        [
            [{**_DEFAULTS, **row}.get(c) for c in TABLE_SCHEMAS[table_name]]
            for row in rows
        ],
        TABLE_SCHEMAS[table_name],
    )


def cohort(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    """Build a cohort DataFrame from partial rows, using defaults for a healthy patient."""
    defaults = {
        **_DEFAULTS,
        "diabetes": False,
        "hypertension": False,
        "risk_score": 0,
        "risk_category": "faible",
    }
    return create_local_dataframe(
        spark,
        [[{**defaults, **row}.get(column) for column in COHORT_SCHEMA] for row in rows],
        COHORT_SCHEMA,
    )


def observation_row(
    patient_id: str,
    metric: str,
    value: float | None,
    timestamp: str | None,
    **overrides,
) -> dict:
    """Build an observations row for a tracked metric."""
    row = {
        "patient_id": patient_id,
        "obs_code": CODE_BY_METRIC[metric],
        "value": value,
        "effective_date": timestamp and at(timestamp),
    }
    return {**row, **overrides}


def write_parquet_file(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([{**_DEFAULTS, **row} for row in rows], schema), path
    )


def write_data_folder(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write a Parquet file for every table in TABLE_SCHEMAS. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_parquet_file(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(folder)


def write_bundle_folder(folder: Path, files: Mapping[str, str | bytes]) -> str:
    """Write bundle files to a folder from a mapping of file name to content."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, body in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(body if isinstance(body, bytes) else body.encode())
    return str(folder)


def bundle(*resources: object) -> str:
    """Serialize resources as a FHIR Bundle JSON string."""
    return json.dumps(
        {
            "resourceType": "Bundle",
            "entry": [{"resource": resource} for resource in resources],
        }
    )


def patient_resource(patient_id: str, **fields) -> dict:
    return {"resourceType": "Patient", "id": patient_id, **fields}


def fact_resource(resource_type: str, patient_id: str, **fields) -> dict:
    return {
        "resourceType": resource_type,
        "subject": {"reference": f"Patient/{patient_id}"},
        **fields,
    }


def codeable_concept(*codes: str, display: str | None = None) -> dict:
    return {"coding": [{"code": code, "display": display} for code in codes]}


_NAMES = [
    "",
    "Ana Tovo",
    "ANA TOVO",
    "Ana  Tovo",
    'Bo "B", Jr.',
    "C:\\dee\\",
    "Two\nLines",
    " Éva Ö ",
    "ミル",
]
_GENDERS = ["female"] * 5 + ["male"] * 5 + ["Female", "other", "", None]
_CITIES = (
    ["Alpha"] * 6 + ["Beta"] * 3 + ["alpha", "Alpha ", 'Émile, "sur" Mer', "", None]
)
_STATES = ["North"] * 4 + ["South"] * 2 + ["O'Hara", None]
_LABELS = [
    "Type 2 diabetes",
    "PREDIABETES",
    "Diabetic foot",
    "Diabète",
    "Essential hypertension",
    "Hypertensive heart",
    "diabetes with hypertension",
    "Asthma (severe)",
    "ANÉMIE 50%",
    "x" * 3000 + " diabetes",
    "u.a. high",
    "",
    None,
]
_VALUES = {
    "bmi": [0.0, 21.3, 24.9, 25.0, 28.0, 28.1, 30.0, 35.0, 312.0],
    "systolic_bp": [-1.0, 118.0, 129.9, 130.0, 140.0, 141.0, 160.0],
    "diastolic_bp": [61.0, 80.0, 97.0],
    "hba1c": [5.1, 5.69, 5.7, 6.4, 6.5, 48.0],
    "glucose": [5.6, 88.0, 101.0, 173.0],
}
_TIMESTAMP_STRINGS = [
    "2021",
    "2021-03",
    "2021-03-04",
    "2021-03-04T23:30:00",
    "2021-03-04T23:30:00.250Z",
    "2021-12-31T23:30:00-05:00",
    "2021-02-30",
    "04/03/2021",
    "soon",
    "",
    None,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small tables with nulls, duplicates, ties, boundary values and skew (one ID has a third of the facts)."""
    rng = random.Random(seed)
    pick = rng.choice
    ids = [f"p{i:02x}" for i in range(48)]
    timestamps = [
        at(f"{year}-01-01") + timedelta(seconds=offset)
        for year in range(2019, 2027)
        for offset in (-1, 0)
    ]
    timestamps += [at("2023-05-01") + timedelta(hours=12 * step) for step in range(12)]
    timestamps += [
        at("1969-12-31T23:59:59"),
        at("2023-06-05T12:00"),
        at("2026-08-18T23:59:59"),
        at("2031-01-01"),
        None,
    ]
    load_times = [
        at("2019-03-01"),
        at("2021-12-31T23:59:59"),
        at("2022-01-01"),
        at("2023-05-08"),
        at("2024-01-01"),
    ]
    ages = [-1, 0, 3, 18, 19, 29, 30, 31, 39, 40, 45, 55, 60, 70, 75, 76, 120, 126]
    birth_dates = [AS_OF - timedelta(days=365 * age) for age in ages] + [None]

    def pick_subject_id() -> str:
        return ids[0] if rng.random() < 1 / 3 else pick([*ids, "", "P01", "nobody"])

    def make_rows_with_duplicates(count: int, row_factory) -> list[dict]:
        rows = [{**row_factory(), "loaded_at": pick(load_times)} for _ in range(count)]
        return rows + [
            {**row, "loaded_at": pick(load_times)}
            for row in rng.sample(rows, count // 8)
        ]

    def make_patient() -> dict:
        return {
            "patient_id": pick([*ids, ids[0], ids[0], None, None, ""]),
            "full_name": pick(_NAMES),
            "gender": pick(_GENDERS),
            "birth_date": pick(birth_dates),
            "city": pick(_CITIES),
            "state": pick(_STATES),
            "deceased": rng.random() < 0.08,
        }

    def make_condition() -> dict:
        return {
            "patient_id": pick_subject_id(),
            "condition_code": pick(["A", "A", "B", "B", "C", "a", "É", "", None]),
            "condition_label": pick(_LABELS + ["Cough"] * 8),
            "onset_date": pick(timestamps),
            "clinical_status": pick(["active", "resolved", None]),
        }

    def make_observation() -> dict:
        metric = pick(list(_VALUES))
        return {
            "patient_id": pick_subject_id(),
            "obs_code": pick(
                [CODE_BY_METRIC[metric]] * 12
                + [CODE_BY_METRIC[metric] + " ", "LOCAL", None]
            ),
            "obs_label": pick([metric, None]),
            "value": pick([*_VALUES[metric], math.nan, None]),
            "unit": pick(["u", "u", "U", "", None]),
            "effective_date": pick(timestamps),
        }

    def make_encounter() -> dict:
        start = pick(timestamps)
        duration = timedelta(hours=pick([-1, 0, 12, 24, 36, 24 * 400]))
        return {
            "patient_id": pick_subject_id(),
            "encounter_class": pick(
                ["inpatient", "inpatient", "INPATIENT", "inpatient ", "home", None]
            ),
            "start_date": start,
            "end_date": (
                start + duration if start and rng.random() < 0.95 else pick(timestamps)
            ),
        }

    def make_screening(screening_id: int) -> dict:
        measures = {
            name: pick([*_VALUES[name], math.nan, None])
            for name in ("bmi", "systolic_bp", "hba1c")
        }
        flags = {
            name: pick([True, False, None]) for name in ("diabetes", "hypertension")
        }
        return {
            "screening_id": screening_id,
            "age": pick([*ages, 54, 69, 999, None]),
            **measures,
            **flags,
        }

    def make_filter_choice(choice_id: int) -> dict:
        return {
            "choice_id": choice_id,
            "genders": pick(
                [
                    None,
                    [],
                    [None],
                    [""],
                    ["male", "male", None],
                    ["female", "other"],
                    ["FEMALE"],
                ]
            ),
            "age_min": pick([None, None, 30, 76]),
            "age_max": pick([None, None, 30, 75]),
            "only_diabetes": rng.random() < 0.3,
            "only_hypertension": rng.random() < 0.3,
        }

    def make_measurement() -> dict:
        metric = pick(list(_VALUES))
        codes = pick(
            [[CODE_BY_METRIC[metric]]] * 4
            + [["LOCAL", CODE_BY_METRIC[metric], CODE_BY_METRIC["bmi"]], ["LOCAL"], []]
        )
        quantity = {"value": pick([*_VALUES[metric], 7, "7", True, None]), "unit": "u"}
        code = codeable_concept(*codes, display=pick([metric, "", None]))
        return {"code": code, "valueQuantity": pick([quantity] * 9 + [None])}

    def make_resource() -> object:
        reference = (
            pick(
                [
                    "Patient/",
                    "urn:uuid:",
                    "urn:uuid:Patient/",
                    "",
                    "http://host.invalid/Patient/",
                ]
            )
            + pick_subject_id()
        )
        subject_field = {
            "subject": pick([{"reference": reference}] * 9 + [{}, None, "text"])
        }
        patient = make_patient()
        return pick(
            [
                {
                    "resourceType": "Patient",
                    "id": patient["patient_id"],
                    "name": pick(
                        [
                            [{"given": ["\tAl", "B"], "family": patient["full_name"]}],
                            [{}],
                            [],
                            None,
                            "Al",
                        ]
                    ),
                    "gender": patient["gender"],
                    "birthDate": pick(
                        [str(patient["birth_date"])] * 6
                        + ["1950", "1950-06", "1950-13-01"]
                    ),
                    "address": pick(
                        [
                            [
                                {"city": patient["city"], "state": patient["state"]},
                                {"city": "Z"},
                            ],
                            [],
                            {},
                        ]
                    ),
                    "deceasedDateTime": pick([None, None, "", "2020"]),
                    "deceasedBoolean": pick([None, False, True, "true"]),
                },
                {
                    "resourceType": "Condition",
                    **subject_field,
                    "code": pick(
                        [
                            {
                                **codeable_concept("A", "B", display=pick(_LABELS)),
                                "text": pick(_LABELS),
                            }
                        ]
                        * 5
                        + [[]]
                    ),
                    "onsetDateTime": pick(_TIMESTAMP_STRINGS),
                    "clinicalStatus": pick(
                        [codeable_concept("active"), codeable_concept(), "active"]
                    ),
                },
                *(
                    dict(
                        resourceType="Observation",
                        **subject_field,
                        **make_measurement(),
                        effectiveDateTime=pick(_TIMESTAMP_STRINGS),
                        **extra_fields,
                    )
                    for extra_fields in (
                        {},
                        {},
                        {"component": [make_measurement(), None, make_measurement()]},
                    )
                ),
                {
                    "resourceType": "Encounter",
                    **subject_field,
                    "class": pick([{"code": "home"}, [{"code": "home"}], None]),
                    "period": {
                        "start": pick(_TIMESTAMP_STRINGS),
                        "end": pick(_TIMESTAMP_STRINGS),
                    },
                },
                pick(
                    [
                        {
                            "resourceType": "Location",
                            "name": "Ward",
                            "contained": [patient_resource("inner")],
                        },
                        None,
                        3,
                    ]
                ),
            ]
        )

    bodies = [
        bundle(*(make_resource() for _ in range(rng.randrange(25)))) for _ in range(45)
    ]
    bodies += [
        bodies[0],
        bodies[0],
        bodies[1][:-1],
        bodies[2] + bodies[2],
        "",
        "[]",
        "null",
        "{}",
        '{"entry": 5}',
    ]
    file_names = [f"{i:02}.json" for i in range(len(bodies))] + [
        "old/00.json",
        "0.JSON",
        "0.json.tmp",
    ]
    keywords = [
        ("sugar", "diabet"),
        ("sugar", "diabetes"),
        ("sugar", "diabète"),
        ("heart", "heart"),
        ("heart", "heart"),
        ("odd", "50%"),
        ("odd", "u.a."),
        ("odd", "(severe)"),
        ("upper", "Cough"),
    ]
    metric_by_code = {**METRIC_CODES, "LOCAL": "bmi", "UNUSED": "waist"}
    return {
        "patients": make_rows_with_duplicates(130, make_patient),
        "conditions": make_rows_with_duplicates(260, make_condition),
        "observations": make_rows_with_duplicates(1500, make_observation),
        "encounters": make_rows_with_duplicates(300, make_encounter),
        "screenings": [make_screening(i) for i in range(150)],
        "filter_choices": [make_filter_choice(i) for i in range(40)],
        "bundle_files": [
            {"file_name": name, "body": body}
            for name, body in zip(file_names, bodies + bodies)
        ],
        "disease_keywords": [
            {"flag_name": flag, "keyword": keyword} for flag, keyword in keywords
        ],
        "metric_codes": [
            {"obs_code": code, "metric": metric}
            for code, metric in metric_by_code.items()
        ],
    }
