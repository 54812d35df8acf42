"""Flatten bundle files into the four entity tables. All transformations are narrow, so there is no shuffle."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.definitions import METRIC_CODES, Codes
from cohortwise.functions import fhir
from cohortwise.functions.clinical import map_lookup
from cohortwise.functions.dates import parse_date, parse_instant
from cohortwise.operators.bundles import (
    REJECTED,
    get_load_time_columns,
    filter_by_resource_type,
    parse_resources,
    rejected_files,
)
from cohortwise.operators.cohort import with_age
from cohortwise.schemas import (
    CONDITION_SCHEMA,
    ENCOUNTER_SCHEMA,
    OBSERVATION_SCHEMA,
    PATIENT_SCHEMA,
    RESOURCE_TYPES,
    Schema,
)

# A row's source file and entry position, which together uniquely identify it.
LINEAGE_COLUMNS = ("file_name", "entry_pos")


def _patient_columns(resource: Column) -> dict[str, Column]:
    address = F.get(resource["address"], 0)
    return {
        "patient_id": resource["id"],
        "full_name": fhir.full_name(F.get(resource["name"], 0)),
        "gender": resource["gender"],
        "birth_date": parse_date(resource["birthDate"]),
        "city": address["city"],
        "state": address["state"],
        "deceased": fhir.is_deceased(
            resource["deceasedDateTime"], resource["deceasedBoolean"]
        ),
    }


def _condition_columns(resource: Column) -> dict[str, Column]:
    return {
        "patient_id": fhir.subject_id(resource["subject"]),
        "condition_code": fhir.concept_code(resource["code"]),
        "condition_label": fhir.concept_label(resource["code"]),
        "onset_date": parse_instant(resource["onsetDateTime"]),
        "clinical_status": fhir.concept_code(resource["clinicalStatus"]),
    }


def _observation_columns(resource: Column) -> dict[str, Column]:
    return {
        "patient_id": fhir.subject_id(resource["subject"]),
        "obs_code": fhir.concept_code(resource["code"]),
        "obs_label": fhir.concept_label(resource["code"]),
        "value": fhir.quantity_value(resource["valueQuantity"]),
        "unit": resource["valueQuantity"]["unit"],
        "effective_date": parse_instant(resource["effectiveDateTime"]),
    }


def _encounter_columns(resource: Column) -> dict[str, Column]:
    return {
        "patient_id": fhir.subject_id(resource["subject"]),
        "encounter_class": resource["class"]["code"],
        "start_date": parse_instant(resource["period"]["start"]),
        "end_date": parse_instant(resource["period"]["end"]),
    }


_COLUMN_BUILDERS = {
    "Patient": _patient_columns,
    "Condition": _condition_columns,
    "Observation": _observation_columns,
    "Encounter": _encounter_columns,
}


def flatten_bundles(
    files: DataFrame, types: Sequence[str] = RESOURCE_TYPES
) -> DataFrame:
    """Parse bundles once and return one flat row per resource of the given types, plus one per rejected file.

    The schema combines the columns of all requested types; ``resource_type`` indicates which apply to a row.
    """
    # Types share fields, so mask the resource by type. Otherwise an observation would also populate condition_label.
    columns_by_type = {
        type_name: _COLUMN_BUILDERS[type_name](
            F.when(F.col("resource_type") == type_name, F.col("resource"))
        )
        for type_name in types
    }
    columns = {
        name: column
        for type_name in types
        for name, column in columns_by_type[type_name].items()
    }
    columns["patient_id"] = F.coalesce(
        *(
            F.when(F.col("resource_type") == t, columns_by_type[t]["patient_id"])
            for t in types
        )
    )
    flat_columns = [column.alias(name) for name, column in columns.items()]
    resources = parse_resources(files, types, without=["component"])
    return resources.select(
        *LINEAGE_COLUMNS, *flat_columns, *get_load_time_columns(files), "resource_type"
    )


def flatten_bundles_with_load_time(
    files: DataFrame, types: Sequence[str] = RESOURCE_TYPES
) -> DataFrame:
    """Run :func:`flatten_bundles` with ``loaded_at`` set to the file's landing time, or the current time if unknown."""
    landed_columns = ["landed_at"] if "landed_at" in files.columns else []
    return flatten_bundles(
        files.withColumn(
            "loaded_at", F.coalesce(*landed_columns, F.current_timestamp())
        ),
        types,
    )


def prune_columns(flat: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and the resource type from flattened rows, keeping the file name only for rejected files."""
    file_name = F.when(F.col("resource_type") == REJECTED, F.col("file_name"))
    return flat.select(file_name.alias("file_name"), *columns, "resource_type")


def _select_entity_rows(
    flat: DataFrame, resource_type: str, schema: Schema
) -> DataFrame:
    """Select the rows and columns of one resource type, skipping columns dropped by :func:`prune_columns`."""
    available_columns = set(flat.columns)
    return filter_by_resource_type(flat, resource_type).select(
        *(name for name in (*LINEAGE_COLUMNS, *schema) if name in available_columns),
        *get_load_time_columns(flat),
    )


def extract_patients(flat: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return flattened Patient rows, using the first listed name and address, with the age on ``as_of``."""
    return with_age(_select_entity_rows(flat, "Patient", PATIENT_SCHEMA), as_of)


def conditions_of(flat: DataFrame) -> DataFrame:
    """Return the Condition rows from :func:`flatten_bundles`, using the first coding."""
    return _select_entity_rows(flat, "Condition", CONDITION_SCHEMA)


def observations_of(flat: DataFrame) -> DataFrame:
    """Return the Observation rows from :func:`flatten_bundles`, using the first coding and top-level quantity."""
    return _select_entity_rows(flat, "Observation", OBSERVATION_SCHEMA)


def encounters_of(flat: DataFrame) -> DataFrame:
    """Return the Encounter rows from :func:`flatten_bundles`, with class and period as recorded."""
    return _select_entity_rows(flat, "Encounter", ENCOUNTER_SCHEMA)


def build_entity_tables(
    flat: DataFrame, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Build the four entity tables and the rejected files table, keyed by table name."""
    return {
        "patients": extract_patients(flat, as_of),
        "conditions": conditions_of(flat),
        "observations": observations_of(flat),
        "encounters": encounters_of(flat),
        "rejected_files": rejected_files(flat),
    }


def missed_measurements(resources: DataFrame, codes: Codes = METRIC_CODES) -> DataFrame:
    """Extract the tracked readings in parsed resources that :func:`observations_of` does not capture.

    These are panel components, with a zero-based ``component_pos``, and observations whose tracked code
    is not their first coding, with ``component_pos`` set to -1.
    """
    # Prepend the observation to its components as a matching struct, so a single explode handles both.
    measurements_expr = "concat(array(struct(resource.code, resource.valueQuantity)), nvl(resource.component, array()))"
    tracked_codes = F.array_intersect("place.code.coding.code", F.lit(list(codes)))
    is_first_code_tracked = map_lookup(
        fhir.concept_code(F.col("place.code")), codes
    ).isNotNull()
    return (
        filter_by_resource_type(resources, "Observation")
        .filter("size(resource.component) > 0 OR size(resource.code.coding) > 1")
        .selectExpr(
            *LINEAGE_COLUMNS,
            "resource.subject",
            "resource.effectiveDateTime",
            f"posexplode({measurements_expr}) AS (i, place)",
        )
        .filter((F.col("i") > 0) | ~is_first_code_tracked)
        .select(
            *LINEAGE_COLUMNS,
            F.expr("i - 1 AS component_pos"),
            fhir.subject_id(F.col("subject")).alias("patient_id"),
            map_lookup(F.get(tracked_codes, 0), codes).alias("metric"),
            fhir.quantity_value(F.col("place.valueQuantity")).alias("value"),
            "place.valueQuantity.unit",
            parse_instant("effectiveDateTime").alias("effective_date"),
        )
        .filter("metric IS NOT NULL AND value IS NOT NULL")
    )
