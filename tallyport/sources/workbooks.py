"""Decode workbook files into DataFrames of sheet rows and cells."""

from collections.abc import Collection, Iterable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallyport.functions.dates import excel_serial_to_timestamp
from tallyport.functions.sql import Sql, case_when, literal
from tallyport.operators.frames import project, repartition_if_small, summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.sources import xlsx
from tallyport.storage.scratch import materialize

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def read_sheets(
    workbooks_df: DataFrame,
    sheets: Collection[str | int] | None = None,
    header_row: int | None = None,
) -> DataFrame:
    """Decode each (file_name, modified_at, content) workbook into sheet rows.

    ``sheets`` selects sheets by name or number and defaults to all. The result contains:

    * one row per non-empty sheet row, with ``row_no`` and the arrays ``cells`` and ``is_number``;
    * one metadata row per sheet, with a null ``row_no``, so that empty sheets still appear;
    * one row per file with no matching sheet, with ``error`` set if the file was unreadable.

    ``header`` holds the cells of row ``header_row`` on all later rows and on the metadata row.
    The file format limits the size of a sheet, so files are the unit of parallelism.
    """
    files_df = repartition_if_small(
        project(workbooks_df, "file_name", "modified_at", "content")
    )
    decode = partial(xlsx.decode_workbooks, sheets=sheets, header_row=header_row)
    return files_df.mapInArrow(
        decode, from_arrow_schema(xlsx.ROW_SCHEMA, prefer_timestamp_ntz=True)
    )


def _header_index(header: str) -> Sql:
    return f"int(array_position(header, {literal(header)})) - 1"


def under(header: str) -> Sql:
    """Return the row's cell text in column ``header``, or null if the sheet has no such header."""
    return f"get(cells, {_header_index(header)})"


def time_under(header: str) -> Sql:
    """The same, but a cell that is stored as a date reads ``2021-07-05 13:30:00``."""
    timestamp = case_when(
        (
            f"get(is_number, {_header_index(header)})",
            excel_serial_to_timestamp(under(header)),
        )
    )
    return f"coalesce(string({timestamp}), {under(header)})"


def lacking_headers(headers: Iterable[str]) -> Sql:
    """Return an array of the ``headers`` that are missing from the row's sheet."""
    return f"array_except(array({', '.join(map(literal, headers))}), header)"


def unusable_sheets(sheet_rows_df: DataFrame, missing_headers: Sql) -> DataFrame:
    """Return files with no readable matching sheet and sheets with missing headers, with the reason."""
    reason = case_when(
        ("error IS NOT NULL", "concat('unreadable: ', error)"),
        ("sheet IS NULL", "'no such sheet'"),
        (
            f"size({missing_headers}) > 0",
            f"concat('no header ', array_join({missing_headers}, ', '))",
        ),
    )
    sheets_df = project(
        sheet_rows_df.where("row_no IS NULL"), "file_name", "sheet", reason=reason
    )
    return sheets_df.where("reason IS NOT NULL")


def explode_cells(sheet_rows_df: DataFrame) -> DataFrame:
    """Explode sheet rows into one row per non-null cell, with its address."""
    address_columns = ("file_name", "sheet_no", "sheet", "row_no")
    exploded_df = project(
        sheet_rows_df, *address_columns, "posexplode(arrays_zip(cells, is_number))"
    )
    return project(
        exploded_df.where("col.cells IS NOT NULL"),
        *address_columns,
        column_no="pos + 1",
        cell_value="col.cells",
        is_number="col.is_number",
    )


def unreadable_files(sheet_rows_df: DataFrame) -> DataFrame:
    """Return the files that could not be decoded, with the error message."""
    return project(sheet_rows_df.where("error IS NOT NULL"), "file_name", "error")


def find_duplicate_files(workbooks_df: DataFrame) -> DataFrame:
    """Return byte-identical duplicate files, each with the earliest copy as ``original_file``."""
    hashes_df = materialize(
        project(workbooks_df, "file_name", "modified_at", digest="sha2(content, 256)")
    )
    originals_df = summarize(
        hashes_df,
        ["digest"],
        original_file="min(struct(modified_at, file_name)).file_name",
    )
    return (
        skew_safe_join(hashes_df, originals_df, ["digest"])
        .where("file_name != original_file")
        .drop("digest")
    )
