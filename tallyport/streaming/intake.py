"""Streaming ingestion of brokers' export workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyport.operators.frames import project
from tallyport.plans.declarations import (
    get_dated_lines,
    build_filled_lines,
    get_undated_lines,
)
from tallyport.schemas import HEADER_COLUMNS
from tallyport.sources.exports import (
    to_declarations,
    read_export_sheets,
    rejected_exports,
)
from tallyport.storage.scratch import materialize
from tallyport.storage.store import Revision, Store
from tallyport.streaming import sink

_INTAKE_COLUMNS = (
    *HEADER_COLUMNS,
    "product_no",
    "hts",
    "quantity",
    "line_amount",
    "duty",
    "vat",
)


def start_declaration_intake(
    workbooks: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends each workbook's dated lines to the ``lines`` table.

    Rejected files are written to ``rejected_files`` and undated lines to ``rejected_lines``.
    """

    def rename_source_columns(lines_df: DataFrame) -> DataFrame:
        other_columns = lines_df.drop("source_file", "row_id").columns
        return project(
            lines_df,
            "source_file AS file_name",
            "int(row_id) AS row_no",
            *other_columns
        )

    def ingest_batch(files_df: DataFrame, revision: Revision) -> None:
        sheets_df = materialize(read_export_sheets(files_df))
        revision.append("rejected_files", rejected_exports(sheets_df))
        filled_df = materialize(
            build_filled_lines(to_declarations(sheets_df), *_INTAKE_COLUMNS)
        )
        revision.append("lines", rename_source_columns(get_dated_lines(filled_df)))
        revision.append(
            "rejected_lines", rename_source_columns(get_undated_lines(filled_df))
        )

    return sink.start(workbooks, store, ingest_batch, every)
