"""Ingest raw files from brokers, carriers and internal teams into the input tables.

The tables are written to a store, whose folder is then used as the data folder for all other jobs.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyport.operators.frames import with_columns, project
from tallyport.operators.joins import skew_safe_join
from tallyport.operators.windows import add_row_number
from tallyport.schemas import INPUT_TABLES, InputError, conform_to_schema
from tallyport.sources import exports, tariff_sheets, workbooks
from tallyport.sources.xlsx import MAX_ROWS
from tallyport.storage.scratch import materialize
from tallyport.storage.store import Store

# Tables delivered as plain worksheets, mapped to their timestamp columns.
SHEET_TABLES = {
    "origin_map": (),
    "shipments_a": ("received",),
    "shipments_b": ("received_at",),
}

_MAX_ERRORS_SHOWN = 10


def ingest_exports(files: DataFrame, store: Store) -> None:
    """Append new export workbooks to ``declarations``; quarantine bad ones in ``rejected_exports``.

    Each file is allocated the next free block of ``MAX_ROWS`` row ids (the maximum sheet size), so
    its rows can be numbered without a shuffle.
    """
    if store.folder.exists("declarations.parquet"):
        raise InputError(
            "the folder already has a declarations.parquet, which this would hide"
        )
    if "declarations" in store:
        ingested_files = project(
            store.read("declarations"), file_name="source_file"
        ).distinct()
        files = skew_safe_join(files, ingested_files, ["file_name"], "anti")
    used_blocks = -(-_get_max_value(store, "declarations", "row_id") // MAX_ROWS)
    sheets = materialize(exports.read_export_sheets(files))
    row_id_offsets = project(
        _number_files_by_arrival(sheets.filter("row_no IS NULL")),
        source_file="file_name",
        start=f"({used_blocks}L + place - 1) * {MAX_ROWS}",
    )
    lines = with_columns(
        skew_safe_join(
            exports.to_declarations(sheets), row_id_offsets, ["source_file"]
        ),
        row_id="start + row_id",
    )
    with store.revise() as revision:
        revision.append("declarations", conform_to_schema(lines, "declarations"))
        revision.merge(
            "rejected_exports", exports.rejected_exports(sheets), ["file_name"], sheets
        )


def ingest_pages(files: DataFrame, store: Store) -> None:
    """Overwrite ``classification_pages`` from page ``files``, which need a ``country`` column."""
    numbered = skew_safe_join(
        files, _number_files_by_arrival(files), ["file_name", "modified_at"]
    )
    pages = with_columns(numbered, export_id="bigint(place)", exported_at="modified_at")
    store.replace(classification_pages=conform_to_schema(pages, "classification_pages"))


def ingest_rates(files: DataFrame, store: Store) -> None:
    """Overwrite ``tariffs`` and ``special_tariffs`` with the rates in the workbook ``files``."""
    sheets = materialize(tariff_sheets.read_tariff_sheets(files))
    _raise_on_invalid_sheets(tariff_sheets.unusable_sheets(sheets), store)
    store.replace(
        tariffs=conform_to_schema(
            tariff_sheets.extract_general_rates(sheets), "tariffs"
        ),
        special_tariffs=conform_to_schema(
            tariff_sheets.special_rates(sheets), "special_tariffs"
        ),
    )


def ingest_sheets(
    table: str,
    files: DataFrame,
    store: Store,
    headers: Mapping[str, str] | None = None,
    sheet: str | int = 1,
) -> None:
    """Overwrite one of ``SHEET_TABLES`` from a ``sheet`` (name or number) of the workbook ``files``.

    ``headers`` maps column names to sheet headers where the two differ.
    """
    header_by_column = {column: column for column in INPUT_TABLES[table]} | dict(
        headers or {}
    )
    sheets = materialize(workbooks.read_sheets(files, [sheet], header_row=1))
    _raise_on_invalid_sheets(
        workbooks.unusable_sheets(
            sheets, workbooks.lacking_headers(header_by_column.values())
        ),
        store,
    )
    columns = {
        column: (
            workbooks.time_under if column in SHEET_TABLES[table] else workbooks.under
        )(header)
        for column, header in header_by_column.items()
    }
    store.replace(
        **{
            table: conform_to_schema(
                project(sheets.filter("row_no > 1"), **columns), table
            )
        }
    )


def _number_files_by_arrival(files: DataFrame) -> DataFrame:
    listing = project(files, "file_name", "modified_at", everything="true")
    numbered = add_row_number(
        listing, ["everything"], ["modified_at", "file_name"], "place"
    )
    return numbered.drop("everything")


def _get_max_value(store: Store, table: str, column: str) -> int:
    return (
        (store.read(table).selectExpr(f"max({column})").first()[0] or 0)
        if table in store
        else 0
    )


def _raise_on_invalid_sheets(invalid_sheets: DataFrame, store: Store) -> None:
    """Record any invalid sheets and raise, so a full overwrite cannot silently drop their rows."""
    if invalid_sheets.isEmpty():
        return
    store.replace(unusable_sheets=invalid_sheets)
    errors = project(
        store.read("unusable_sheets"), fault="concat_ws(': ', file_name, sheet, reason)"
    )
    (location,) = store.locations("unusable_sheets")
    summary = f"{errors.count()} unusable sheets, all listed in {location}, among them:"
    raise InputError(
        "\n".join([summary, *(row.fault for row in errors.take(_MAX_ERRORS_SHOWN))])
    )
