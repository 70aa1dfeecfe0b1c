"""Read the seller's invoice table over JDBC with partitioned, parallel reads."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyport.functions.sql import Sql, regex_replace
from tallyport.operators.frames import with_columns, project
from tallyport.operators.windows import add_row_number
from tallyport.schemas import INPUT_TABLES, InputError
from tallyport.storage.scratch import materialize_pass


@dataclass(frozen=True)
class DatabaseTable:
    """JDBC settings for a table. Put credentials in ``properties``, which is omitted from the repr.

    ``split_column`` is the integer column used to range-partition the read across ``connections``
    connections; without one, a single connection reads the table. ``columns`` maps invoice column
    names to database column names where the two differ.
    """

    url: str = field(repr=False)
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_column: str | None = "row_id"
    connections: int = 16
    columns: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full table with its source schema."""
        options = {"fetchsize": "10000", **self.properties}
        if self.split_column is None or self.connections == 1:
            return spark.read.jdbc(self.url, self.table, properties=options)
        column = self.columns.get(self.split_column, self.split_column)
        bounds_query = f"(SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {self.table}) e"
        lower_bound, upper_bound = spark.read.jdbc(
            self.url, bounds_query, properties=options
        ).first()
        return spark.read.jdbc(
            self.url,
            self.table,
            column=column,
            lowerBound=int(lower_bound or 0),
            upperBound=int(upper_bound or 0),
            numPartitions=self.connections,
            properties=options,
        )


def to_invoices(source_df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename and cast the seller's columns to the invoice schema, reading ``source_df`` only once.

    ``column_mapping`` maps invoice column names to case-insensitive source names. A lossy cast
    raises ``InputError``. If the source has no ``row_id``, one is generated by sorting on all
    columns, so the same input always gets the same IDs.
    """
    schema = INPUT_TABLES["invoices"]
    source_types = {name.lower(): dtype for name, dtype in source_df.dtypes}
    source_columns = {name: column_mapping.get(name, name).lower() for name in schema}
    if "row_id" not in {*column_mapping, *source_types}:
        del source_columns["row_id"]
    mapping_errors = [
        f"{name} is no invoice column" for name in column_mapping if name not in schema
    ]
    _raise_if_errors(
        mapping_errors
        + [
            f"{name} is missing"
            for name in source_columns.values()
            if name not in source_types
        ]
    )

    staged_df = materialize_pass(
        project(source_df, **{n: f"`{source}`" for n, source in source_columns.items()})
    )
    cast_exprs = {
        name: _convert_column(name, dtype, schema[name])
        for name, dtype in staged_df.dtypes
    }
    lossy_count_exprs = {
        name: f"count({name}) - count_if({_is_lossless_conversion(name, dtype, cast_exprs[name])})"
        for name, dtype in staged_df.dtypes
        if schema[name] != "string"
    }
    lossy_counts = project(staged_df, **lossy_count_exprs).first().asDict().items()
    _raise_if_errors(
        [
            f"{n} values of {name} do not fit {schema[name]}"
            for name, n in lossy_counts
            if n
        ]
    )

    invoices_df = project(staged_df, **cast_exprs)
    if "row_id" in source_columns:
        return invoices_df
    keyed_df = with_columns(
        invoices_df, everything="true", copy="monotonically_increasing_id()"
    )
    numbered_df = add_row_number(
        keyed_df, ["everything"], [*source_columns, "copy"], "row_id"
    )
    return with_columns(numbered_df, row_id="bigint(row_id)").select(*schema)


def _raise_if_errors(errors: list[str]) -> None:
    if errors:
        raise InputError("table invoices: " + "; ".join(errors))


def _convert_column(column: str, source_type: str, target_type: str) -> Sql:
    """Build a cast. String targets get dates as ``yyyyMMdd`` and float codes in plain notation."""
    if target_type == "string" and source_type.startswith(("date", "timestamp")):
        return f"date_format({column}, 'yyyyMMdd')"
    if target_type == "string" and source_type in ("float", "double"):
        digits = regex_replace(f"string({_to_exact_decimal(column)})", r"\.?0*\z")
        return f"if({_is_lossless_conversion(column, source_type, _to_exact_decimal(column))}, {digits}, string({column}))"
    return f"try_cast({_to_exact_decimal(column) if source_type == 'float' else column} AS {target_type})"


def _to_exact_decimal(number: Sql) -> Sql:
    return f"try_cast(string({number}) AS decimal(38,18))"


def _significant_digits(number: Sql) -> Sql:
    """Extract the significant digits, used to detect rounding at any decimal place."""
    digits = regex_replace(f"string({number})", r"[eE].*|\D")
    return f"trim(BOTH '0' FROM {digits})"


def _is_lossless_conversion(column: str, source_type: str, converted: Sql) -> Sql:
    if source_type == "string":
        return f"{_significant_digits(converted)} = {_significant_digits(column)}"
    return f"try_cast({converted} AS {source_type}) = {column}"
