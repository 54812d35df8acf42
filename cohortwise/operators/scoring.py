"""The cardio-metabolic risk score, from 0 to 16. It is illustrative and not clinically validated.

Any DataFrame can be scored. Null values, NaN values and missing input columns contribute zero points.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.definitions import DIAGNOSIS_POINTS
from cohortwise.functions.risk import (
    categorize_risk_score,
    diagnosis_points,
    threshold_points,
)

# Output points column for each measurement column.
POINTS_COLUMNS = {
    "age": "age_points",
    "bmi": "bmi_points",
    "systolic_bp": "systolic_points",
    "hba1c": "hba1c_points",
}


def _points_columns(df: DataFrame) -> dict[str, Column]:
    available_columns = df.columns
    measurement_exprs = {
        points_column: (
            threshold_points(name)
            if name in available_columns
            else F.lit(0).cast("bigint")
        )
        for name, points_column in POINTS_COLUMNS.items()
    }
    diagnosis_expr = diagnosis_points(
        flag for flag in DIAGNOSIS_POINTS if flag in available_columns
    )
    return {**measurement_exprs, "diagnosis_points": diagnosis_expr}


def with_points(df: DataFrame) -> DataFrame:
    """Add a points column for each component of the risk score."""
    return df.withColumns(_points_columns(df))


def with_risk_score(df: DataFrame) -> DataFrame:
    """Add ``risk_score`` and ``risk_category``."""
    score = reduce(add, _points_columns(df).values())
    return df.withColumn("risk_score", score).withColumn(
        "risk_category", categorize_risk_score("risk_score")
    )
