"""Queries that ingest raw sources into tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.jobs import intake
from tallyport.queries.wiring import open_store
from tallyport.sources.tables import Tables
from tallyport.sources.workbooks import find_duplicate_files


def read_workbooks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse the export workbooks into cells, keeping file, sheet, row and column."""
    workbooks_df = Tables(spark, data_dir)["declaration_workbooks"]
    return intake.load_cells(workbooks_df, open_store(spark, target))


def read_declaration_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Read the export workbooks, in the current or legacy layout, as raw declared lines."""
    workbooks_df = Tables(spark, data_dir)["declaration_workbooks"]
    return intake.load_exports(workbooks_df, open_store(spark, target))


def duplicate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate export workbooks with different file names, which would be double-counted."""
    return find_duplicate_files(Tables(spark, data_dir)["declaration_workbooks"])


def read_tariffs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Read duty and VAT rates from the country sheets of the tariff workbooks."""
    store = open_store(spark, target)
    intake.load_rates(Tables(spark, data_dir)["tariff_workbooks"], store)
    return store.read("rates")


def read_special_tariffs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Read Chile's rates by tariff code and shipping reference from the tariff workbooks."""
    store = open_store(spark, target)
    intake.load_rates(Tables(spark, data_dir)["tariff_workbooks"], store)
    return store.read("special_rates")


def read_classification(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Extract products and their master tariff codes from the classification pages."""
    pages_df = Tables(spark, data_dir)["classification_pages"]
    return intake.load_classification(pages_df, open_store(spark, target))


def read_invoice_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Take a full snapshot of the seller's invoice table."""
    return intake.snapshot_invoices(
        Tables(spark, data_dir)["invoices"], open_store(spark, target)
    )


def union_shipment_feeds(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Union the two logistics feeds into one typed receipts table."""
    tables = Tables(spark, data_dir)
    store = open_store(spark, target)
    return intake.load_receipts(tables["shipments_a"], tables["shipments_b"], store)
