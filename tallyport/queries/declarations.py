"""Queries that analyse the customs declarations alone."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyport.analysis import classification, end_users, entries, outliers, volumes
from tallyport.plans.declarations import get_dated_lines, parse_values
from tallyport.plans.pairs import ENTRY_KEY
from tallyport.queries.wiring import DEFAULT_AS_OF, open_audit
from tallyport.sources.tables import Tables
from tallyport.storage.scratch import materialize

_CHARGE_COLUMNS = ("line_amount", "duty", "vat")


def month_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count declared lines per month number, most frequent first."""
    return volumes.build_month_histogram(open_audit(spark, data_dir).declared())


def trailing_period(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each country's daily declared volume over the 30 days before ``as_of``."""
    declared_df = open_audit(spark, data_dir).declared(*ENTRY_KEY, "line_amount")
    return volumes.compute_trailing_daily_volumes(declared_df, as_of)


def duty_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up declared value, duty and VAT by country, month and tariff heading."""
    filled_df = open_audit(spark, data_dir).filled(
        *ENTRY_KEY, "entry_date", "hts", *_CHARGE_COLUMNS
    )
    return volumes.build_duty_rollup(get_dated_lines(filled_df))


def frequent_products_and_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products and tariff codes that make up a large share of the declared lines."""
    return volumes.find_frequent_codes(Tables(spark, data_dir)["declarations"])


def entry_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each entry's lines, invoices and number of distinct end users."""
    filled_df = open_audit(spark, data_dir).filled(*ENTRY_KEY, "end_user", "invoice_no")
    return entries.summarize_entries(filled_df)


def refiled_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what brokers changed when they refiled an entry."""
    filled_df = open_audit(spark, data_dir).filled(
        *ENTRY_KEY, *entries.FILING_VALUE_COLUMNS
    )
    return entries.diff_refiled_entries(filled_df)


def declared_tax_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute duty and VAT from each declared line's own amounts and rates."""
    columns = (*ENTRY_KEY, *_CHARGE_COLUMNS, "fee", "fx", "duty_pct", "vat_pct")
    return entries.check_declared_taxes(open_audit(spark, data_dir).declared(*columns))


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each broker's reporting delay and count entries reported after their month ends."""
    declared_df = open_audit(spark, data_dir).declared(
        *ENTRY_KEY, "vendor_code", "recorded_date"
    )
    return entries.compute_reporting_delays(declared_df)


def inconsistent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products declared under multiple tariff codes within a country."""
    declared_df = open_audit(spark, data_dir).declared("country", "product_no", "hts")
    return classification.find_inconsistent_codes(declared_df)


def review_sample(
    spark: SparkSession, data_dir: str, seed: str = "review", size: int = 50
) -> DataFrame:
    """Draw a reproducible random sample of each country's entries in the period."""
    declared_df = open_audit(spark, data_dir).declared_in_period(*ENTRY_KEY)
    return entries.sample_entries(declared_df, seed, size)


def fx_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries whose exchange rate deviates from the typical rate on their entry date."""
    return outliers.find_exchange_rate_outliers(
        open_audit(spark, data_dir).declared(*ENTRY_KEY, "fx")
    )


def entry_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per entry from its value, tax burden, origins and product mix."""
    filled_df = open_audit(spark, data_dir).filled(
        *ENTRY_KEY, "origin", "hts", "fx", *_CHARGE_COLUMNS
    )
    return outliers.score_entries(parse_values(filled_df))


def end_user_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve spelling variants of end user names to companies."""
    return end_users.resolve_companies(
        open_audit(spark, data_dir).filled("end_user", "end_user_2")
    )


def firms_per_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each entry's end users both by name variant and by resolved company."""
    filled_df = materialize(
        open_audit(spark, data_dir).filled(*ENTRY_KEY, "end_user", "end_user_2")
    )
    return end_users.count_companies_per_entry(
        filled_df, end_users.resolve_companies(filled_df)
    )
