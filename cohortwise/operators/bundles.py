"""Parse bundle files, given as (file_name, body) rows, into one row per FHIR resource.

Each body is parsed once as a variant and then cast to the declared schema. The cast is lenient per field,
so a malformed resource loses only the mismatched fields and never causes its file to be rejected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.schemas import RESOURCE_FIELDS, RESOURCE_TYPES, to_struct_type

# The resource_type of the single placeholder row emitted for a file that is not exactly one JSON object.
REJECTED = "rejected"
# Spark builds variants recursively and could overflow the stack beyond this depth. Deeper files are rejected.
MAX_NESTING = 2500

# The fast parser has fixed limits: 128 MiB in total, 20 million characters per string (e.g. a scanned attachment),
# and 1,000 digits or nesting levels. Anything it rejects is retried by a fallback parser with these options.
_FALLBACK_PARSER_OPTIONS = {
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(MAX_NESTING + 2),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "failure",
}


def is_bundle_name() -> Column:
    """Return whether ``file_name`` identifies a bundle: a '.json' file at the top level of the delivery."""
    return F.expr("endswith(file_name, '.json') AND NOT contains(file_name, '/')")


def with_bundle(files: DataFrame, resource_schema: str) -> DataFrame:
    """Add ``bundle``, the body parsed as a struct with an ``entry`` array; null unless it is exactly one JSON object.

    Duplicate keys within an entry are an error unless the session allows them; see
    :func:`cohortwise.session.allow_duplicate_json_keys`.
    """
    # The parser ignores any content after the first value. To detect it, wrap the body in an array followed
    # by a sentinel that the body cannot contain: its own hash. The sentinel is the second element only if the
    # body was exactly one value.
    wrapped_json = F.expr("""concat('[', body, ',{"seal":', string(_seal), '}]')""")
    schema = (
        f"array<struct<entry:array<struct<resource:{resource_schema}>>,seal:bigint>>"
    )
    parsed = F.coalesce(
        F.try_variant_get(F.try_parse_json(wrapped_json), "$", schema),
        *(
            _parse_with_fallback(wrapped_json, dtype).try_cast(schema)
            for dtype in ("variant", "array<variant>")
        ),
    )
    return (
        files.withColumn("_seal", F.xxhash64("body"))
        .withColumn("_parts", parsed)
        .withColumn(
            "bundle", F.expr("if(get(_parts, 1).seal = _seal, get(_parts, 0), NULL)")
        )
        .drop("_seal", "_parts")
    )


def _parse_with_fallback(wrapped_json: Column, entry_type: str) -> Column:
    """Parse a wrapped body that exceeds the fast parser's limits, returning null on any error.

    This parser does not distinguish type mismatches from syntax errors. Any value fits a variant or a string,
    so the first attempt uses those types and validates only the syntax. A second attempt, as an array of variants,
    is needed only when ``entry`` is too large for a single variant.
    """
    schema = f"parts array<struct<entry:{entry_type},seal:string>>, failure string"
    parsed = F.from_json(
        F.concat(F.lit('{"parts":'), wrapped_json, F.lit("}")),
        schema,
        _FALLBACK_PARSER_OPTIONS,
    )
    return F.get(
        F.filter(F.array(parsed), lambda result: result["failure"].isNull()), 0
    )["parts"]


def _replace_strings_with_binary(schema: str) -> str:
    """Replace string types with binary so that non-string values, such as an array for a city, become null.

    Any JSON value casts to string, but only JSON strings cast to binary.
    """
    return schema.replace(":string", ":binary").replace("<string>", "<binary>")


def get_load_time_columns(df: DataFrame) -> list[str]:
    """Return ``["loaded_at"]`` if ``df`` has that column, which propagates from a file to all rows derived from it."""
    return ["loaded_at"] if "loaded_at" in df.columns else []


def _explode_bundle_entries(files: DataFrame, resource_schema: str) -> DataFrame:
    metadata_cols = ["file_name", *get_load_time_columns(files)]
    parsed = with_bundle(files.filter(is_bundle_name()), resource_schema).selectExpr(
        *metadata_cols,
        "bundle IS NULL AS rejected",
        "bundle.entry.resource AS resources",
    )
    # An outer explode retains rejected files. It also prevents Spark from inferring a filter for non-empty
    # arrays, which would parse every body a second time.
    return parsed.selectExpr(
        *metadata_cols,
        "rejected",
        "posexplode_outer(resources) AS (entry_pos, resource)",
    )


def parse_resources(
    files: DataFrame, types: Sequence[str] = RESOURCE_TYPES, without: Sequence[str] = ()
) -> DataFrame:
    """Return one row per resource of the given types, with its declared fields in the ``resource`` struct.

    Each rejected file also yields one row, of type :data:`REJECTED`, so a single pass produces both. Spark converts
    every field even if it is unused downstream, so callers can list fields to skip in ``without``.
    """
    fields = {"resourceType": "string"}
    for resource_type in types:
        fields.update(
            {
                name: dtype
                for name, dtype in RESOURCE_FIELDS[resource_type].items()
                if name not in without
            }
        )
    return (
        _explode_bundle_entries(
            files, _replace_strings_with_binary(to_struct_type(fields))
        )
        .selectExpr(
            "file_name",
            "entry_pos",
            f"CAST(resource AS {to_struct_type(fields)}) AS resource",
            f"if(rejected, '{REJECTED}', string(resource.resourceType)) AS resource_type",
            *get_load_time_columns(files),
        )
        .filter(F.col("resource_type").isin(*types, REJECTED))
    )


def filter_by_resource_type(resources: DataFrame, *types: str) -> DataFrame:
    """Filter parsed or flattened resources to the given types."""
    return resources.filter(F.col("resource_type").isin(*types))


def rejected_files(resources: DataFrame) -> DataFrame:
    """Return the names of the files rejected by :func:`parse_resources`."""
    return filter_by_resource_type(resources, REJECTED).select("file_name")


def extract_resources(
    files: DataFrame, types: Sequence[str] = RESOURCE_TYPES
) -> DataFrame:
    """Return one row per resource of the given types, with its file name, entry position and full JSON content."""
    return (
        _explode_bundle_entries(files, "variant")
        .selectExpr(
            "file_name",
            "entry_pos",
            "try_variant_get(resource, '$.resourceType', 'string') AS resource_type",
            "string(try_variant_get(resource, '$.id', 'binary')) AS resource_id",
            "to_json(resource) AS resource_json",
        )
        .filter(F.col("resource_type").isin(*types))
    )
