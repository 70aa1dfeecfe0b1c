"""Helpers that apply named SQL expressions to a DataFrame."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyport.functions.sql import Sql, Value, literal


def _alias_expressions(expressions: dict[str, Sql]) -> list[Sql]:
    return [
        name if sql == name else f"{sql} AS {name}" for name, sql in expressions.items()
    ]


def project(frame: DataFrame, /, *kept: str, **derived: Sql) -> DataFrame:
    """Select the ``kept`` columns followed by the ``derived`` ones."""
    return frame.selectExpr(*kept, *_alias_expressions(derived))


def with_columns(frame: DataFrame, /, **derived: Sql) -> DataFrame:
    """Add or replace columns, preserving column order. Expressions see the original values."""
    return project(frame, **{name: name for name in frame.columns} | derived)


def summarize(frame: DataFrame, keys: Sequence[str], /, **measures: Sql) -> DataFrame:
    """Group by ``keys`` and compute the aggregate ``measures``."""
    return frame.groupBy(*keys).agg(*map(F.expr, _alias_expressions(measures)))


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Union ``frames`` by column name, filling missing columns with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Repartition ``frame`` across all cores unless it already has more partitions than cores.

    Use this before work that costs far more per row than a shuffle, such as parsing.
    """
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(parallelism)
        if frame.rdd.getNumPartitions() <= parallelism
        else frame
    )


def values(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[Value]]
) -> DataFrame:
    """Create a small DataFrame of literals, such as the rows a report needs even without data."""
    rows_sql = ", ".join("(" + ", ".join(map(literal, row)) + ")" for row in rows)
    if not rows_sql:
        return values(spark, columns, [[None] * len(columns)]).limit(0)
    return spark.sql(
        f"SELECT * FROM VALUES {rows_sql} AS constants({', '.join(columns)})"
    )
