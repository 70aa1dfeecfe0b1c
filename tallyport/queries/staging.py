"""Queries that clean the inputs and determine the reporting period."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.analysis import classification
from tallyport.jobs import staging
from tallyport.operators.frames import project
from tallyport.plans import declarations, invoices
from tallyport.plans.period import compute_periods_by_scope
from tallyport.queries.wiring import open_audit, open_store
from tallyport.schemas import HEADER_COLUMNS
from tallyport.sources.tables import Tables


def stage_inputs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the four staged tables that the audits read, and return a summary of them."""
    store = open_store(spark, target)
    staging.stage_inputs(Tables(spark, data_dir), store)
    return staging.summarize_staged_tables(store)


def stage_declarations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean the declared lines, flag those in the period and quarantine those without a date."""
    return staging.stage_declarations(
        Tables(spark, data_dir), open_store(spark, target)
    )


def stage_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the invoice lines, then flag and classify those declared in the period."""
    audit = open_audit(spark, data_dir)
    declared_df = audit.declared_in_period("invoice_no")
    return invoices.stage_invoices(audit.invoiced, declared_df, audit.master_codes)


def validate_declarations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """List every export cell that staging would reject or set to null."""
    return staging.validate_declarations(
        Tables(spark, data_dir), open_store(spark, target)
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the header columns within each export file."""
    raw_df = Tables(spark, data_dir)["declarations"]
    return declarations.fill_headers(
        project(raw_df, "row_id", "source_file", *HEADER_COLUMNS)
    )


def reporting_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the observed date range of the latest declared month, overall and per country."""
    return compute_periods_by_scope(open_audit(spark, data_dir).declared("country"))


def lookup_batches(
    spark: SparkSession, data_dir: str, target: str | None = None, size: int = 400
) -> DataFrame:
    """Write the period's products in batches for lookup in the classification system."""
    invoiced_df = open_audit(spark, data_dir).invoiced_in_period
    store = open_store(spark, target)
    store.replace(batches=classification.build_lookup_batches(invoiced_df, size))
    return store.read("batches")
