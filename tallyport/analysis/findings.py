"""Discrepancy lists and summaries derived from the line report."""

from pyspark.sql import DataFrame

from tallyport.functions.numbers import safe_ratio, total
from tallyport.functions.sql import Sql, case_when, literal, is_in
from tallyport.functions.verdicts import BROKER_FAULTS, DIFFERENT, EQUAL, KNOWN_PAIR
from tallyport.operators.frames import with_columns, project, summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.operators.windows import over
from tallyport.plans.line_report import has_any_verdict
from tallyport.plans.pairs import ENTRY_KEY
from tallyport.profiles import CHECKS, Check
from tallyport.schemas import ROUNDED_SUM_TYPE
from tallyport.storage.scratch import materialize


def _is_different(field: str) -> Sql:
    return f"compare_{field} = {literal(DIFFERENT)}"


def list_discrepancies(report: DataFrame) -> DataFrame:
    """Return one row per failed check, with both values as strings and the responsible party."""

    def failure_expr(check: Check) -> Sql:
        fields = (
            f"{literal(check.criterion)} AS criterion, {check.column} AS verdict, "
            f"string({check.invoiced}) AS value_gts, string({check.other}) AS value_other"
        )
        return case_when((f"{check.column} != {literal(EQUAL)}", f"struct({fields})"))

    id_cols = (
        *ENTRY_KEY,
        "invoice_number_cusres",
        "product_number_cusres",
        "declared_row_id",
    )
    failures = project(
        report, *id_cols, f"inline(array({', '.join(map(failure_expr, CHECKS))}))"
    )
    return with_columns(
        failures.filter("verdict IS NOT NULL"),
        assigned_to=f"if({is_in('verdict', BROKER_FAULTS)}, 'broker', 'seller')",
    )


def compute_tax_exposure(broker_lines: DataFrame) -> DataFrame:
    """Sum underpaid and overpaid duty and VAT per entry, without netting them against each other."""
    aggregations = {}
    for tax in ("duty", "vat"):
        shortfall = f"if({_is_different(tax)}, {tax}_gts - {tax}_cusres, 0)"
        aggregations[f"{tax}_underpaid"] = total(
            f"greatest({shortfall}, 0)", ROUNDED_SUM_TYPE
        )
        aggregations[f"{tax}_overpaid"] = total(
            f"greatest(-{shortfall}, 0)", ROUNDED_SUM_TYPE
        )
    mismatched_lines = broker_lines.filter(
        f"{_is_different('duty')} OR {_is_different('vat')}"
    )
    return summarize(mismatched_lines, ENTRY_KEY, line_count="count(*)", **aggregations)


def rank_products_by_exposure(broker_lines: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` products per country by total absolute duty difference."""
    mismatched_lines = with_columns(
        broker_lines.filter(_is_different("duty")), product_no="product_number_cusres"
    )
    products = materialize(
        summarize(
            mismatched_lines,
            ["country", "product_no"],
            line_count="count(*)",
            entry_count="count(DISTINCT entry_no)",
            duty_gap=total("abs(duty_gts - duty_cusres)", ROUNDED_SUM_TYPE),
        )
    )
    # Spark applies the limit within each partition before it shuffles by country.
    rank_expr = f"row_number() {over(['country'], ['duty_gap DESC', 'product_no'])}"
    top_products = with_columns(products, gap_rank=rank_expr).filter(
        f"gap_rank <= {limit:d}"
    )
    return project(
        skew_safe_join(
            top_products,
            summarize(products, ["country"], whole="sum(duty_gap)"),
            ["country"],
        ),
        "country",
        "gap_rank",
        "product_no",
        "line_count",
        "entry_count",
        "duty_gap",
        gap_share=safe_ratio("duty_gap", "whole"),
    )


def count_failure_patterns(broker_lines: DataFrame) -> DataFrame:
    """Count how often each combination of checks fails together, which suggests a common cause."""
    failure_flags = {
        check.column: is_in(check.column, BROKER_FAULTS) for check in CHECKS
    }
    flagged_lines = project(broker_lines, "country", **failure_flags)
    patterns = summarize(flagged_lines, flagged_lines.columns, line_count="count(*)")
    failed_check_names = ", ".join(
        case_when((check.column, literal(check.criterion))) for check in CHECKS
    )
    return project(
        patterns,
        "country",
        failed_checks=f"concat_ws(', ', {failed_check_names})",
        check_count=" + ".join(f"int({flag})" for flag in failure_flags),
        line_count="line_count",
        share=f"line_count / sum(line_count) {over(['country'])}",
    )


def find_code_mismatches(report: DataFrame) -> DataFrame:
    """Count mismatched invoiced and declared tariff codes, and how often each matches the master."""
    mismatched_lines = report.filter(is_in("compare_hts", (DIFFERENT, KNOWN_PAIR)))
    return summarize(
        with_columns(mismatched_lines, verdict="compare_hts"),
        ["country", "hts_gts", "hts_cusres", "verdict"],
        line_count="count(*)",
        product_count="count(DISTINCT product_number_cusres)",
        master_backs_invoice="count_if(master_hts = hts_gts)",
        master_backs_declared="count_if(master_hts = hts_cusres)",
    )


def compute_weekly_broker_trend(
    broker_lines: DataFrame, declarations: DataFrame
) -> DataFrame:
    """Compute each broker's weekly line error rate, alongside the previous week's rate."""
    lines = project(
        broker_lines,
        "country",
        row_id="declared_row_id",
        week_start="date_sub(entry_date, weekday(entry_date))",
        faulty=has_any_verdict(BROKER_FAULTS),
    )
    broker_key = ["country", "vendor_code"]
    weekly_stats = summarize(
        lines.join(project(declarations, "row_id", "vendor_code"), "row_id"),
        [*broker_key, "week_start"],
        line_count="count(*)",
        faulty_lines="count_if(faulty)",
        faulty_share="count_if(faulty) / count(*)",
    )
    previous_week_window = over(
        broker_key,
        ["unix_date(week_start)"],
        "RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING",
    )
    return with_columns(
        weekly_stats, previous_share=f"max(faulty_share) {previous_week_window}"
    )
