"""Queries that analyse the seller's invoices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyport.analysis import invoices, outliers, volumes
from tallyport.plans.pairs import INVOICE_KEY
from tallyport.queries.wiring import DEFAULT_AS_OF, open_audit
from tallyport.sources.tables import Tables


def invoice_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each invoice's lines add up to its stated total."""
    return invoices.check_invoice_totals(Tables(spark, data_dir)["invoices"])


def undeclared_invoice_aging(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List the invoices never declared in their country, with their age."""
    audit = open_audit(spark, data_dir)
    return invoices.find_undeclared_invoices(
        audit.tables["invoices"], audit.filled(*INVOICE_KEY), as_of
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice lines whose unit price is an outlier for their product."""
    return outliers.find_unit_price_outliers(Tables(spark, data_dir)["invoices"])


def approx_distinct_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of invoices, deliveries and products per country and month."""
    return volumes.estimate_distinct_counts(Tables(spark, data_dir)["invoices"])
