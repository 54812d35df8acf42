"""Explicit schemas that map column names to Spark SQL types. No job relies on schema inference."""

from collections.abc import Mapping

Schema = Mapping[str, str]

PATIENT_SCHEMA: Schema = {
    "patient_id": "string",
    "full_name": "string",
    "gender": "string",
    "birth_date": "date",
    "city": "string",
    "state": "string",
    "deceased": "boolean",
}
CONDITION_SCHEMA: Schema = {
    "patient_id": "string",
    "condition_code": "string",
    "condition_label": "string",
    "onset_date": "timestamp",
    "clinical_status": "string",
}
OBSERVATION_SCHEMA: Schema = {
    "patient_id": "string",
    "obs_code": "string",
    "obs_label": "string",
    "value": "double",
    "unit": "string",
    "effective_date": "timestamp",
}
ENCOUNTER_SCHEMA: Schema = {
    "patient_id": "string",
    "encounter_class": "string",
    "start_date": "timestamp",
    "end_date": "timestamp",
}
COHORT_SCHEMA: Schema = {
    **PATIENT_SCHEMA,
    "age": "bigint",
    "diabetes": "boolean",
    "hypertension": "boolean",
    "bmi": "double",
    "diastolic_bp": "double",
    "glucose": "double",
    "hba1c": "double",
    "systolic_bp": "double",
    "risk_score": "bigint",
    "risk_category": "string",
}

_LOAD_TIME_SCHEMA: Schema = {"loaded_at": "timestamp"}

# Schemas of the tables in a data directory.
TABLE_SCHEMAS: Mapping[str, Schema] = {
    "bundle_files": {"file_name": "string", "landed_at": "timestamp", "body": "string"},
    "patients": {**PATIENT_SCHEMA, **_LOAD_TIME_SCHEMA},
    "conditions": {**CONDITION_SCHEMA, **_LOAD_TIME_SCHEMA},
    "observations": {**OBSERVATION_SCHEMA, **_LOAD_TIME_SCHEMA},
    "encounters": {**ENCOUNTER_SCHEMA, **_LOAD_TIME_SCHEMA},
    "screenings": {
        "screening_id": "bigint",
        "age": "bigint",
        "bmi": "double",
        "systolic_bp": "double",
        "hba1c": "double",
        "diabetes": "boolean",
        "hypertension": "boolean",
    },
    "filter_choices": {
        "choice_id": "bigint",
        "genders": "array<string>",
        "age_min": "bigint",
        "age_max": "bigint",
        "only_diabetes": "boolean",
        "only_hypertension": "boolean",
    },
    "disease_keywords": {"flag_name": "string", "keyword": "string"},
    "metric_codes": {"obs_code": "string", "metric": "string"},
}

_SUBJECT_TYPE = "struct<reference:string>"
_CONCEPT_TYPE = "struct<coding:array<struct<code:string,display:string>>,text:string>"
# Keep the value as a variant to distinguish the number 7 from the string "7".
_QUANTITY_TYPE = "struct<value:variant,unit:string>"

# Fields read from each FHIR resource type. All are optional.
RESOURCE_FIELDS: Mapping[str, Schema] = {
    "Patient": {
        "id": "string",
        "name": "array<struct<given:array<string>,family:string>>",
        "gender": "string",
        "birthDate": "string",
        "address": "array<struct<city:string,state:string>>",
        "deceasedDateTime": "string",
        "deceasedBoolean": "variant",
    },
    "Condition": {
        "subject": _SUBJECT_TYPE,
        "code": _CONCEPT_TYPE,
        "onsetDateTime": "string",
        "clinicalStatus": "struct<coding:array<struct<code:string>>>",
    },
    "Observation": {
        "subject": _SUBJECT_TYPE,
        "code": _CONCEPT_TYPE,
        "valueQuantity": _QUANTITY_TYPE,
        "effectiveDateTime": "string",
        "component": f"array<struct<code:{_CONCEPT_TYPE},valueQuantity:{_QUANTITY_TYPE}>>",
    },
    "Encounter": {
        "subject": _SUBJECT_TYPE,
        "class": "struct<code:string>",
        "period": "struct<start:string,end:string>",
    },
}
RESOURCE_TYPES = tuple(RESOURCE_FIELDS)


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any embedded backticks."""
    return f"`{name.replace('`', '``')}`"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for a DataFrame reader."""
    return ",".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in schema.items()
    )


def to_struct_type(schema: Schema) -> str:
    """Convert a schema to a struct type string for use in a cast."""
    return (
        "struct<"
        + ",".join(f"`{name}`:{data_type}" for name, data_type in schema.items())
        + ">"
    )
