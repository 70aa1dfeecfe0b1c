"""Queries on the tax impact and root causes of the line report's findings."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.analysis import causes, findings
from tallyport.queries.wiring import open_audit
from tallyport.storage.scratch import materialize


def discrepancy_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every failed check with the party responsible for resolving it."""
    return findings.list_discrepancies(open_audit(spark, data_dir).lines)


def explain_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each difference with its likely cause to isolate real misdeclarations."""
    audit = open_audit(spark, data_dir)
    pairs_df = materialize(audit.pairs())
    return causes.explain_differences(pairs_df, audit.report_on(pairs_df))


def tax_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the underpaid or overpaid duty and VAT for each entry in the period."""
    return findings.compute_tax_exposure(open_audit(spark, data_dir).broker_lines)


def top_exposure_products(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return each country's top products by misdeclared duty."""
    return findings.rank_products_by_exposure(
        open_audit(spark, data_dir).broker_lines, limit
    )


def failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the combinations of checks that fail on the same line."""
    return findings.count_failure_patterns(open_audit(spark, data_dir).broker_lines)


def hts_confusion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tariff codes that brokers declared instead of the invoiced ones."""
    return findings.find_code_mismatches(open_audit(spark, data_dir).lines)


def broker_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each broker's weekly line error rate over the period."""
    audit = open_audit(spark, data_dir)
    return findings.compute_weekly_broker_trend(
        audit.broker_lines, audit.tables["declarations"]
    )
