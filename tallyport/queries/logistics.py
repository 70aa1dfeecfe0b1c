"""Queries that reconcile the audit data with the logistics feeds."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.analysis import logistics
from tallyport.plans.pairs import INVOICE_KEY
from tallyport.queries.wiring import open_audit


def airway_bill_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the carrier's airway bill with the declared one."""
    return logistics.check_airway_bills(open_audit(spark, data_dir).shipments)


def declarations_without_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invoices declared in the period whose goods are not reported as fully received."""
    audit = open_audit(spark, data_dir)
    declared_df = audit.declared_in_period(*INVOICE_KEY)
    return logistics.find_unreceived_declarations(
        declared_df, audit.tables["invoices"], audit.receipts
    )


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two logistics feeds per delivery."""
    return logistics.compare_receipt_feeds(open_audit(spark, data_dir).receipts)


def clearance_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead times in days from invoice to entry and from entry to receipt."""
    audit = open_audit(spark, data_dir)
    return logistics.compute_lead_times(
        audit.declared(*INVOICE_KEY), audit.tables["invoices"], audit.receipts
    )
