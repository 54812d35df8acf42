"""Read and write the cohort CSV export: UTF-8 with a header and RFC 4180 quoting.

All values round-trip except empty strings, which CSV cannot distinguish from null.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.schemas import COHORT_SCHEMA, Schema, to_ddl
from cohortwise.sources import folders
from cohortwise.sources.output import validate_overwrite_path

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Set explicitly because auto-detection also normalizes line breaks inside values.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_cohort_csv(cohort: DataFrame, path: str) -> None:
    """Write a cohort as a folder of CSV part files, each with a header, overwriting any previous export."""
    validate_overwrite_path(cohort.sparkSession, path)
    cohort.write.mode("overwrite").options(**_CSV_OPTIONS, emptyValue="").csv(str(path))


def read_cohort_csv(
    spark: SparkSession, path: str, schema: Schema = COHORT_SCHEMA
) -> DataFrame:
    """Read a cohort export from a folder of part files or a single file, using the types in ``schema``.

    The header determines the columns and their order; columns missing from ``schema`` are read as strings.
    A value that cannot be parsed as its type fails the job instead of becoming null.
    """
    if not folders.exists(spark, path):
        raise FileNotFoundError(
            f"No cohort export at '{path}'. Run the 'dataset' job first to build it."
        )
    if folders.exists(spark, folders.join_path(path, "_temporary")):
        raise FileNotFoundError(
            f"The cohort export at '{path}' is unfinished. Run the 'dataset' job again."
        )

    escaped_path = folders.escape_glob(path)
    header = spark.read.options(**_CSV_OPTIONS).csv(escaped_path).columns
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    if header and header[-1].endswith("\r"):
        reader = reader.option("lineSep", "\r\n")
    column_names = [name.removesuffix("\r") for name in header]
    return reader.schema(
        to_ddl({name: schema.get(name, "string") for name in column_names})
    ).csv(escaped_path)
