"""Parse brokers' export workbooks into raw declaration lines."""

from pyspark.sql import DataFrame

from tallyport.functions.dates import format_day_first, from_day_serial
from tallyport.functions.sql import Sql, case_when, literal, is_in
from tallyport.operators.frames import with_columns, project
from tallyport.schemas import EXPORT_COLUMNS, LEGACY_EXPORT_COLUMNS
from tallyport.sources.workbooks import read_sheets

EXPORT_SHEET = "Sheet1"
HEADER_ROW = 2

# Header labels vary, so the layout is detected from the header's column count alone.
LAYOUTS_BY_COLUMN_COUNT = {
    len(columns): columns for columns in (EXPORT_COLUMNS, LEGACY_EXPORT_COLUMNS)
}

_IS_KNOWN_LAYOUT = is_in("size(header)", LAYOUTS_BY_COLUMN_COUNT)


def read_export_sheets(workbooks_df: DataFrame) -> DataFrame:
    """Decode each export sheet for ``extract_export_lines`` and ``rejected_exports``."""
    return read_sheets(workbooks_df, [EXPORT_SHEET], HEADER_ROW)


def _column_index(column: str) -> Sql:
    """Return the index of ``column`` in the row's layout, or null if the layout lacks it."""
    return case_when(
        *(
            (f"width = {column_count}", literal(columns.index(column)))
            for column_count, columns in LAYOUTS_BY_COLUMN_COUNT.items()
            if column in columns
        )
    )


def extract_export_lines(sheet_rows_df: DataFrame) -> DataFrame:
    """Extract the data rows of every export with a known layout, keeping values as raw strings."""
    lines_df = with_columns(
        sheet_rows_df.filter(f"row_no > {HEADER_ROW} AND {_IS_KNOWN_LAYOUT}"),
        width="size(header)",
    ).filter("size(cells) <= width OR array_max(slice(cells, 1, width)) IS NOT NULL")

    column_exprs = {
        column: f"get(cells, {_column_index(column)})" for column in EXPORT_COLUMNS
    }
    raw_date = column_exprs["entry_date"]
    formatted_date = format_day_first(from_day_serial(raw_date))
    date_if_numeric = case_when(
        (f"get(is_number, {_column_index('entry_date')})", formatted_date)
    )
    column_exprs["entry_date"] = f"coalesce({date_if_numeric}, {raw_date})"
    return project(lines_df, "file_name", "row_no", **column_exprs)


def to_declarations(sheet_rows_df: DataFrame) -> DataFrame:
    """Convert export lines to the raw declarations schema. ``row_id`` is the sheet row number."""
    lines_df = extract_export_lines(sheet_rows_df)
    return project(
        lines_df,
        "bigint(row_no) AS row_id",
        "file_name AS source_file",
        *EXPORT_COLUMNS,
    )


def rejected_exports(sheet_rows_df: DataFrame) -> DataFrame:
    """Return the files that are unreadable, lack the export sheet or have an unknown layout."""
    reason = case_when(
        ("error IS NOT NULL", "concat('unreadable: ', error)"),
        ("sheet IS NULL", literal(f"no sheet named {EXPORT_SHEET}")),
        (
            f"NOT {_IS_KNOWN_LAYOUT}",
            "concat('unknown layout of ', size(header), ' columns')",
        ),
    )
    files_df = project(
        sheet_rows_df.filter("row_no IS NULL"), "file_name", reason=reason
    )
    return files_df.filter("reason IS NOT NULL")
