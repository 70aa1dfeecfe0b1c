"""Invoice-level checks for issues that the line report cannot detect."""

from datetime import date

from pyspark.sql import DataFrame

from tallyport.functions.dates import parse_compact
from tallyport.functions.numbers import total
from tallyport.functions.sql import case_when, literal, present
from tallyport.operators.frames import with_columns, project, summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.plans.pairs import INVOICE_KEY
from tallyport.profiles import WITHIN_TEN, in_countries
from tallyport.storage.scratch import materialize

FIRST_INVOICE_DATE = f"min({parse_compact('invoice_date')})"


def check_invoice_totals(invoices: DataFrame) -> DataFrame:
    """Reconcile each invoice's line sum with its stated total to detect missing or duplicate lines."""
    totals = summarize(
        invoices.filter(present(*INVOICE_KEY)),
        INVOICE_KEY,
        line_count="count(*)",
        line_sum=total("line_amount"),
        lowest_total="min(invoice_total)",
        highest_total="max(invoice_total)",
    )
    status = case_when(
        ("lowest_total IS NULL", "'no_total'"),
        ("lowest_total != highest_total", "'conflicting'"),
        (WITHIN_TEN.accepts("line_sum", "lowest_total"), "'equal'"),
        otherwise="'different'",
    )
    return with_columns(totals, status=status)


def find_undeclared_invoices(
    invoices: DataFrame, filled_declarations: DataFrame, as_of: date
) -> DataFrame:
    """Find invoices never declared in their own country, with their age in days on ``as_of``."""
    declared_keys = materialize(
        project(
            filled_declarations.filter(present(*INVOICE_KEY)), *INVOICE_KEY
        ).distinct()
    )
    issued_invoices = summarize(
        invoices.filter(f"{in_countries()} AND invoice_no IS NOT NULL"),
        INVOICE_KEY,
        invoice_date=FIRST_INVOICE_DATE,
        age_days=f"datediff({literal(as_of)}, {FIRST_INVOICE_DATE})",
        line_count="count(*)",
        line_amount="sum(line_amount)",
    )
    declared_in_any_country = project(
        declared_keys, "invoice_no", declared_elsewhere="true"
    ).distinct()
    undeclared_invoices = skew_safe_join(
        skew_safe_join(issued_invoices, declared_keys, INVOICE_KEY, "anti"),
        declared_in_any_country,
        ["invoice_no"],
    )
    return with_columns(
        undeclared_invoices, declared_elsewhere="declared_elsewhere IS NOT NULL"
    )
