"""Upsert declaration lines into a table where a corrected filing replaces the entire earlier entry.

A filing is the set of lines for one entry in one file. Each line carries its file's ``arrival``,
a sort key that totally orders the files, so the result does not depend on merge order.
"""

from pyspark.sql import DataFrame

from tallyport.functions.numbers import to_number
from tallyport.functions.sql import Sql, literal, present
from tallyport.operators.frames import project, summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.plans.declarations import build_filled_lines
from tallyport.plans.pairs import ENTRY_KEY
from tallyport.schemas import EXPORT_COLUMNS
from tallyport.sources.exports import (
    to_declarations,
    read_export_sheets,
    rejected_exports,
)
from tallyport.storage.scratch import materialize
from tallyport.storage.store import Revision, Store

FILING_KEY = [*ENTRY_KEY, "arrival"]


def _arrival_order_expr(modified_at: Sql = "NULL", last_row: Sql = "NULL") -> Sql:
    """Build the ``arrival`` sort key. Files loaded as rows have no timestamp, so they sort first."""
    return (
        f"struct(cast({modified_at} AS timestamp_ntz) AS modified_at, "
        f"bigint({last_row}) AS last_row, source_file)"
    )


def get_loaded_file_arrivals(declarations: DataFrame) -> DataFrame:
    """Return the ``arrival`` of each file in raw declarations, based on its highest ``row_id``."""
    return summarize(
        declarations,
        ["source_file"],
        arrival=_arrival_order_expr(last_row="max(row_id)"),
    )


def get_workbook_arrivals(workbooks: DataFrame) -> DataFrame:
    """Return each workbook's ``arrival``, which sorts after all loaded rows, by time then name."""
    files = project(workbooks, "modified_at", source_file="file_name")
    return project(
        files, "source_file", arrival=_arrival_order_expr(modified_at="modified_at")
    )


def merge_declarations(declarations: DataFrame, store: Store) -> None:
    """Upsert raw declaration lines, ordering their files by highest ``row_id``."""
    with store.revise() as revision:
        _upsert_latest_filings(
            declarations, get_loaded_file_arrivals(declarations), store, revision
        )


def merge_workbooks(workbooks: DataFrame, store: Store) -> None:
    """Upsert export workbooks, ordering them after all loaded rows, by modification time and name."""
    sheets = materialize(read_export_sheets(workbooks))
    with store.revise() as revision:
        revision.merge(
            "rejected_files",
            rejected_exports(sheets),
            ["file_name"],
            outdated=workbooks,
        )
        _upsert_latest_filings(
            to_declarations(sheets), get_workbook_arrivals(workbooks), store, revision
        )


def _upsert_latest_filings(
    declarations: DataFrame, file_arrivals: DataFrame, store: Store, revision: Revision
) -> None:
    lines = materialize(
        skew_safe_join(
            build_filled_lines(declarations, *EXPORT_COLUMNS),
            file_arrivals,
            ["source_file"],
        )
    )
    has_entry = present(*ENTRY_KEY)
    revision.merge(
        "lines_without_entry",
        lines.filter(f"NOT {has_entry}"),
        ["arrival"],
        outdated=file_arrivals,
    )

    incoming = project(lines.filter(has_entry), *FILING_KEY).distinct()
    existing = incoming.limit(0)
    if "filings" in store:
        # Entry numbers increase over time, so a min/max filter lets the scan skip most stored rows.
        bounds = incoming.selectExpr("min(entry_no)", "max(entry_no)").first()
        existing = store.read("filings").filter(
            "entry_no BETWEEN {} AND {}".format(*map(literal, bounds))
        )
    revision.append(
        "filings",
        skew_safe_join(incoming, existing, FILING_KEY, "anti").orderBy("entry_no"),
    )

    latest_incoming = summarize(incoming, ENTRY_KEY, arrival="max(arrival)")
    matched_existing = skew_safe_join(existing, latest_incoming, ENTRY_KEY, "semi")
    compared = skew_safe_join(
        latest_incoming,
        summarize(matched_existing, ENTRY_KEY, stored="max(arrival)"),
        ENTRY_KEY,
    )
    filings_to_upsert = compared.filter("stored IS NULL OR arrival > stored")
    revision.merge(
        "lines", skew_safe_join(lines, filings_to_upsert, FILING_KEY, "semi"), ENTRY_KEY
    )


def get_current_filings(store: Store) -> DataFrame:
    """Return one row per stored entry with its latest filing and its total number of filings."""
    lines = project(
        store.read("lines"), *ENTRY_KEY, "source_file", amount=to_number("line_amount")
    )
    current_filings = summarize(
        lines,
        [*ENTRY_KEY, "source_file"],
        line_count="count(*)",
        line_amount="sum(amount)",
    )
    filing_counts = summarize(store.read("filings"), ENTRY_KEY, filing_count="count(*)")
    columns = ("source_file", "filing_count", "line_count", "line_amount")
    return project(current_filings.join(filing_counts, ENTRY_KEY), *ENTRY_KEY, *columns)
