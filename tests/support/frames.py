"""Helpers for building small DataFrames and comparing their rows as multisets."""

from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Count each distinct row, optionally selecting DataFrame ``columns``. Floats are rounded."""
    if isinstance(rows, DataFrame):
        rows = (
            row.values() for row in collect_records(rows.selectExpr(*columns or "*"))
        )
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def evaluate_expression(
    spark: SparkSession, expression: str, schema: str, rows: Iterable[tuple]
) -> list:
    """Evaluate a SQL expression on each row and return the results in input order."""
    return [
        row["v"]
        for row in collect_records(
            frame(spark, schema, rows).selectExpr(f"{expression} AS v")
        )
    ]
