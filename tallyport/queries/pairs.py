"""Queries that match and compare declared and invoiced lines, before country rules are applied."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.analysis import gaps, matching
from tallyport.functions.numbers import round_amount
from tallyport.functions.verdicts import TextMatchRule
from tallyport.plans import comparisons, entries
from tallyport.plans.monthly import MonthlyAudit
from tallyport.plans.pairs import LINE_KEY
from tallyport.profiles import (
    CHILE,
    PRICE_WITHIN_TEN,
    WITHIN_THREE_PERCENT,
    in_countries,
)
from tallyport.queries.wiring import open_audit

_PRICE_COLUMNS = ("line_amount", "unit_price")


def _get_period_lines(
    audit: MonthlyAudit, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return the period's declared and invoiced lines, one row per line, without lookup joins."""
    declared_df = audit.declared_in_period(*LINE_KEY, "line_amount", *columns)
    return declared_df.filter(in_countries()), audit.invoiced_in_period


def align_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the period's declared and invoiced lines one-to-one by position."""
    return open_audit(spark, data_dir).pairs()


def compare_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product, origin, incoterm and currency on every aligned pair."""
    fields = ("product_number", "country_origin", "incoterms", "currency")
    pairs_df = open_audit(spark, data_dir).pairs("incoterm", "currency")
    return comparisons.grade_pairs(pairs_df, fields, TextMatchRule())


def compare_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each aligned pair's amounts with a tolerance of 10, flagging invoiced zeros."""
    pairs_df = open_audit(spark, data_dir).pairs(*_PRICE_COLUMNS)
    return comparisons.grade_pairs(
        pairs_df, _PRICE_COLUMNS, PRICE_WITHIN_TEN, round_amount
    )


def compare_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each aligned pair's amounts with a tolerance of 3% of their mean."""
    pairs_df = open_audit(spark, data_dir).pairs(*_PRICE_COLUMNS)
    return comparisons.grade_pairs(
        pairs_df, _PRICE_COLUMNS, WITHIN_THREE_PERCENT, round_amount
    )


def compare_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the tariff code of each of the period's invoice lines against its master code."""
    return comparisons.grade_classification(open_audit(spark, data_dir).classified)


def origin_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each origin's share of a Chilean entry's invoiced amount and flag it if dominant."""
    pairs_df = open_audit(spark, data_dir, [CHILE]).pairs("entry_no", "line_amount")
    return entries.compute_origin_shares(
        pairs_df.filter("entry_no IS NOT NULL"), ["entry_no"]
    )


def tolerance_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the line amounts that tighter or looser tolerances would flag."""
    return gaps.tolerance_sensitivity(open_audit(spark, data_dir).pairs("line_amount"))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the declared vs. invoiced differences, per country and field."""
    return gaps.estimate_diff_quantiles(
        open_audit(spark, data_dir).pairs(*_PRICE_COLUMNS)
    )


def unmatched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the period's declared and invoiced lines that have no match on the other side."""
    return matching.find_unmatched_lines(
        *_get_period_lines(open_audit(spark, data_dir))
    )


def best_match_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the period's lines by closest amount instead of by position."""
    return matching.pair_by_closest_amount(
        *_get_period_lines(open_audit(spark, data_dir))
    )


def regrouped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the period's products whose lines were split or merged but whose totals match."""
    return matching.find_regrouped_lines(
        *_get_period_lines(open_audit(spark, data_dir), "quantity")
    )


def key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate join keys (invoice and product) in the declared or invoiced lines."""
    audit = open_audit(spark, data_dir)
    return matching.find_duplicate_keys(
        audit.filled(*LINE_KEY), audit.tables["invoices"]
    )


def near_match_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely invoiced product for each product number a broker mistyped."""
    audit = open_audit(spark, data_dir)
    return matching.suggest_products(audit.filled(*LINE_KEY), audit.tables["invoices"])


def overdeclared_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find goods whose declared quantity exceeds the invoiced one, over all entries and dates."""
    audit = open_audit(spark, data_dir)
    declared_df = audit.declared(*LINE_KEY, "entry_no", "quantity")
    return matching.find_overdeclared_quantities(declared_df, audit.invoiced)


def document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster invoices that are linked through shared entries or deliveries."""
    audit = open_audit(spark, data_dir)
    filled_df = audit.filled("country", "entry_no", "invoice_no")
    return matching.cluster_documents(filled_df, audit.tables["invoices"])
