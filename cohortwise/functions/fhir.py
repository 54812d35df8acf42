"""Column expressions for FHIR data types. Missing fields never raise an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes to strip from a subject reference, in order.
_SUBJECT_PREFIXES = ("urn:uuid:", "Patient/")


def subject_id(subject: Column) -> Column:
    """Extract the patient id from a subject reference, or '' if the subject is missing.

    Prefixes are removed wherever they occur, so an absolute URL keeps its base and matches no patient.
    """
    reference = F.coalesce(subject["reference"], F.lit(""))
    for prefix in _SUBJECT_PREFIXES:
        reference = F.replace(reference, F.lit(prefix))
    return reference


def full_name(name: Column) -> Column:
    """Join the given and family names with spaces and trim the result. Returns '' if the name is missing."""
    return F.regexp_replace(
        F.concat_ws(" ", name["given"], name["family"]), r"(?U)\A\s+|\s+\z", ""
    )


def is_deceased(death_time: Column, death_flag: Column) -> Column:
    """Check whether ``death_time`` is non-empty or the variant ``death_flag`` is JSON true."""
    return F.coalesce(
        (death_time != "") | (F.to_json(death_flag) == "true"), F.lit(False)
    )


def concept_code(concept: Column) -> Column:
    """Return the code of a CodeableConcept's first coding."""
    return F.get(concept["coding"], 0)["code"]


def concept_label(concept: Column) -> Column:
    """Return the first coding's display, falling back to the concept's text if it is null or empty."""
    display = F.get(concept["coding"], 0)["display"]
    return F.when(display != "", display).otherwise(concept["text"])


def quantity_value(quantity: Column) -> Column:
    """Return a Quantity's value if it is a JSON number, otherwise null. Numeric strings are not coerced."""
    value = quantity["value"]
    is_string_or_boolean = F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    return F.when(~is_string_or_boolean, F.try_variant_get(value, "$", "double"))
