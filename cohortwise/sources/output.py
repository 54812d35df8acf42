"""Parquet writes that only ever overwrite previous Spark output."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.sources import folders

# The column used to partition a table on disk.
PARTITION_COLUMN = "slice"

# Matches what Spark writes to an output directory: data files, markers, checksums and uncommitted attempts.
_SPARK_OUTPUT_GLOB = f"{{part-*,{PARTITION_COLUMN}=*,_SUCCESS,_metadata,_common_metadata,.*.crc,_temporary,.spark-staging-*}}"
# Versioned tables require the _SUCCESS marker and a full overwrite, regardless of the cluster's defaults.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    "partitionOverwriteMode": "static",
}


def validate_overwrite_path(spark: SparkSession, path: str) -> None:
    """Raise if the output path contains anything other than files from a previous Spark write."""
    if not folders.exists(spark, path):
        return
    unexpected_count = folders.count_matching(
        spark, path, "*"
    ) - folders.count_matching(spark, path, _SPARK_OUTPUT_GLOB)
    if unexpected_count or not folders.is_folder(spark, path):
        raise FileExistsError(
            f"'{path}' holds something other than earlier output; choose another path"
        )


def write_parquet(df: DataFrame, path: str, sliced: bool = False) -> None:
    """Write a DataFrame as Parquet, partitioned by :data:`PARTITION_COLUMN` if ``sliced`` is true."""
    validate_overwrite_path(df.sparkSession, path)
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).parquet(
        str(path), partitionBy=PARTITION_COLUMN if sliced else None
    )
