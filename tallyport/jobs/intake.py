"""Jobs that each load one raw source into a stored table and quarantine invalid input."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyport.plans import shipments
from tallyport.schemas import conform_to_schema
from tallyport.sources import classification, exports, tariff_sheets, workbooks
from tallyport.sources.database import DatabaseTable, to_invoices
from tallyport.storage.scratch import materialize
from tallyport.storage.store import Store


def snapshot_invoices(source: DatabaseTable | DataFrame, store: Store) -> DataFrame:
    """Take a full snapshot of the seller's invoice table so downstream jobs need not query it."""
    if isinstance(source, DatabaseTable):
        return import_invoices(source.read(store.spark), source.columns, store)
    store.replace(invoices=conform_to_schema(source, "invoices"))
    return store.read("invoices")


def import_invoices(
    source_df: DataFrame, columns: Mapping[str, str], store: Store
) -> DataFrame:
    """Overwrite the invoice table from ``source_df``, which uses the seller's ``columns`` and types.

    A missing column or a lossy cast raises an error and leaves the existing table unchanged.
    """
    return snapshot_invoices(to_invoices(source_df, columns), store)


def load_cells(files: DataFrame, store: Store) -> DataFrame:
    """Store every cell of the workbook ``files``, and record failures in ``unreadable_files``."""
    rows = materialize(workbooks.read_sheets(files))
    store.replace(
        cells=workbooks.explode_cells(rows),
        unreadable_files=workbooks.unreadable_files(rows),
    )
    return store.read("cells")


def load_exports(files: DataFrame, store: Store) -> DataFrame:
    """Store the lines of brokers' export workbooks, and quarantine the ``rejected_files``."""
    rows = materialize(exports.read_export_sheets(files))
    store.replace(
        lines=exports.extract_export_lines(rows),
        rejected_files=exports.rejected_exports(rows),
    )
    return store.read("lines")


def load_rates(files: DataFrame, store: Store) -> None:
    """Load tariff workbooks into the ``rates``, ``special_rates`` and ``unusable_sheets`` tables."""
    rows = materialize(tariff_sheets.read_tariff_sheets(files))
    store.replace(
        rates=tariff_sheets.extract_general_rates(rows),
        special_rates=tariff_sheets.special_rates(rows),
        unusable_sheets=tariff_sheets.unusable_sheets(rows),
    )


def load_classification(pages: DataFrame, store: Store) -> DataFrame:
    """Store the product rows of classification pages, and record the ``pages_without_table``."""
    store.replace(
        classification=classification.read_classification(pages),
        pages_without_table=classification.pages_without_table(pages),
    )
    return store.read("classification")


def load_receipts(feed_a: DataFrame, feed_b: DataFrame, store: Store) -> DataFrame:
    """Store the receipts from both logistics feeds.

    Feed A notices with invalid timestamps are quarantined in ``mistimed_notices``.
    """
    feed_a = conform_to_schema(feed_a, "shipments_a")
    feed_b = conform_to_schema(feed_b, "shipments_b")
    store.replace(
        receipts=shipments.union_feeds(feed_a, feed_b),
        mistimed_notices=shipments.mistimed_notices(feed_a),
    )
    return store.read("receipts")
