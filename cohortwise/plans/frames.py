"""DataFrame helpers for literal tables, unions, unpivoting and filling in missing groups."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwise.functions import ColumnOrName, as_column
from cohortwise.schemas import Schema, to_ddl


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: Schema
) -> DataFrame:
    """Create a small local DataFrame via Arrow, so it has a known size and needs no Python worker."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], to_arrow_schema(spark_schema)
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` to the default parallelism if ``df`` has fewer partitions than that."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions, key)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stack_cases(
    label_col: str, cases: Mapping[str, Mapping[str, ColumnOrName]]
) -> Column:
    """Return a generator column that emits one row per case: its label in ``label_col``, then its columns."""
    structs = [
        F.struct(
            F.lit(label).alias(label_col),
            *(as_column(value).alias(key) for key, value in columns.items()),
        )
        for label, columns in cases.items()
    ]
    return F.inline(F.array(*structs))


def melt(df: DataFrame, keys: Sequence[str], variable_col: str) -> DataFrame:
    """Unpivot all columns except ``keys`` into ``variable_col`` and ``value``, casting values to double."""
    value_cols = [column for column in df.columns if column not in keys]
    numeric_df = df.selectExpr(
        *keys, *(f"double(`{column}`) AS `{column}`" for column in value_cols)
    )
    return numeric_df.unpivot(list(keys), value_cols, variable_col, "value")


def fill_missing_labels(
    groups: DataFrame, label_col: str, labels: Sequence[str], *count_cols: str
) -> DataFrame:
    """Return each label's single row from ``groups``, or a row of nulls with 0 in ``count_cols`` if missing."""
    labels_df = groups.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(labels))).alias(label_col)
    )
    # Filter first to limit the broadcast size to the number of labels.
    joined_df = labels_df.join(
        F.broadcast(groups.where(F.col(label_col).isin(*labels))), label_col, "left"
    )
    return joined_df.fillna(0, list(count_cols)) if count_cols else joined_df
