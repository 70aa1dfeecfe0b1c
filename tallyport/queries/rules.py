"""Queries that run individual audit steps, for tracing a value in the line report."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.analysis import rules
from tallyport.operators.frames import project
from tallyport.plans import entries
from tallyport.plans.pairs import ENTRY_KEY, INVOICE_KEY
from tallyport.profiles import ARGENTINA, CHILE, COLOMBIA, MEXICO
from tallyport.queries.wiring import open_audit

_TAX_BASE_COLUMNS = ("hts", "line_amount", "fee", "fx")


def attach_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates of each of the period's invoice lines, along with their source tariff."""
    audit = open_audit(spark, data_dir)
    pairs_df = audit.pairs("hts", "ship_ref")
    return rules.trace_rate_sources(
        pairs_df, audit.tables["tariffs"], audit.special_tariffs, audit.profiles
    )


def override_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Argentine lines taxed at the declared code's rates.

    Taxes are reported both with and without the override.
    """
    audit = open_audit(spark, data_dir, [ARGENTINA])
    return rules.compare_overridden_taxes(
        audit.pairs(*_TAX_BASE_COLUMNS), audit.tables["tariffs"], audit.profiles
    )


def vat_exemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the VAT-exempt Colombian lines, with the VAT waived and any VAT paid."""
    audit = open_audit(spark, data_dir, [COLOMBIA])
    pairs_df = audit.pairs(*_TAX_BASE_COLUMNS, "unit_price", "vat")
    return rules.compute_waived_vat(pairs_df, audit.tables["tariffs"], audit.profiles)


def dominant_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Chilean entries in which a dominant origin applies to all lines."""
    pairs_df = open_audit(spark, data_dir, [CHILE]).pairs("entry_no", "line_amount")
    return project(
        entries.find_dominant_origins(pairs_df, ENTRY_KEY), *ENTRY_KEY, "winner.*"
    )


def declared_invoice_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the partial invoice totals declared on the lines of each Mexican invoice."""
    pairs_df = open_audit(spark, data_dir, [MEXICO]).pairs("invoice_total")
    return entries.compute_declared_totals(
        pairs_df.filter("declared_row_id IS NOT NULL"), INVOICE_KEY
    )


def end_users_per_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the end users of each of the period's entries, as the line report does."""
    pairs_df = open_audit(spark, data_dir).pairs("entry_no", "end_user")
    return entries.end_users_per_entry(pairs_df, ENTRY_KEY)
