"""Root cause analysis of mismatches, to separate real misdeclarations from audit artifacts."""

from pyspark.sql import DataFrame

from tallyport.functions.sql import Sql, any_of, case_when, literal, present
from tallyport.functions.verdicts import DIFFERENT, EQUAL
from tallyport.operators.frames import project, union_by_name, summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.plans.pairs import ENTRY_KEY, LINE_KEY
from tallyport.profiles import CHECKS, Check

# Fields that can be summed over a product's lines, and fields affected by incorrect line pairing.
_ADDITIVE_FIELDS = ("line_amount", "line_qty", "duty", "vat")
_PAIRING_DEPENDENT_FIELDS = (*_ADDITIVE_FIELDS, "unit_price")

# The checked fields that each tax is computed from.
_TAX_INPUTS = {
    "duty": ("line_amount", "duty_rate"),
    "vat": ("line_amount", "duty_rate", "vat_rate"),
}

# Declared and invoiced totals match if their absolute difference is below these thresholds.
_AMOUNT_DIFF_THRESHOLD = 10
_QUANTITY_DIFF_THRESHOLD = 1


def explain_differences(pairs: DataFrame, report: DataFrame) -> DataFrame:
    """Return one row per declared line and mismatched check in ``report``, the audit of ``pairs``.

    The ``cause`` is the first of these that applies:

    - ``lookup_conflict``: conflicting lookup rows duplicated the line, and another copy matches.
    - ``regrouped``: the product's lines were split or merged, but their totals match.
    - ``mispaired``: an invoice line has the same amount and price, but is not paired with the line.
    - ``follows_input``: a tax differs and so does one of its inputs.
    - ``unexplained``: none of the above, so probably a real misdeclaration.

    ``pairs`` is read several times and should be materialized.
    """
    lines = skew_safe_join(
        _get_mismatched_lines(report), _flag_pairing_issues(pairs), ["declared_row_id"]
    )
    causes_expr = f"inline(array({', '.join(map(_cause_expr, CHECKS))}))"
    line_causes = project(lines, "declared_row_id", *ENTRY_KEY, causes_expr).filter(
        present("cause")
    )
    return project(line_causes, "declared_row_id", "criterion", *ENTRY_KEY, "cause")


def _cause_expr(check: Check) -> Sql:
    conditions = {
        "lookup_conflict": f"equal_{check.name}",
        "regrouped": "regrouped" if check.name in _ADDITIVE_FIELDS else "false",
        "mispaired": (
            "mispaired" if check.name in _PAIRING_DEPENDENT_FIELDS else "false"
        ),
        "follows_input": any_of(
            f"differs_{name}" for name in _TAX_INPUTS.get(check.name, ())
        ),
    }
    branches = ((condition, literal(name)) for name, condition in conditions.items())
    cause = case_when(*branches, otherwise="'unexplained'")
    finding = f"struct({literal(check.criterion)} AS criterion, {cause} AS cause)"
    return case_when((f"differs_{check.name}", finding))


def _get_mismatched_lines(report: DataFrame) -> DataFrame:
    """Return mismatched declared lines, flagging per check whether any copy differs or is equal."""
    verdict_flags = {
        f"{prefix}_{check.name}": f"bool_or({check.column} = {literal(verdict)})"
        for prefix, verdict in (("differs", DIFFERENT), ("equal", EQUAL))
        for check in CHECKS
    }
    lines = summarize(report, ["declared_row_id", *ENTRY_KEY], **verdict_flags)
    return lines.filter(any_of(f"differs_{check.name}" for check in CHECKS))


def _flag_pairing_issues(pairs: DataFrame) -> DataFrame:
    """Flag whether each declared line is ``regrouped`` or ``mispaired``; null means false."""
    declared_lines = _get_side_lines(pairs, "declared_row_id", "cusres")
    invoice_lines = _get_side_lines(pairs, "invoice_row_id", "gts")
    join_keys = [*LINE_KEY, "amount", "price"]
    lines = skew_safe_join(
        declared_lines,
        project(invoice_lines, *join_keys, has_twin="true").distinct(),
        join_keys,
    )
    return project(
        skew_safe_join(
            lines, _find_regrouped_keys(declared_lines, invoice_lines), LINE_KEY
        ),
        "regrouped",
        declared_row_id="row_id",
        mispaired="has_twin AND NOT paired_with_twin",
    )


def _get_side_lines(pairs: DataFrame, row_id_col: str, side: str) -> DataFrame:
    """Return one side's unrounded lines, removing duplicates introduced by lookup joins."""
    is_exact_match = (
        "line_amount_gts = line_amount_cusres AND unit_price_gts = unit_price_cusres"
    )
    fields = {
        "row_id": row_id_col,
        "amount": f"line_amount_{side}",
        "price": f"unit_price_{side}",
        "quantity": f"cast(line_qty_{side} AS decimal(24,4))",
    }
    lines = project(
        pairs.filter(present(row_id_col)), *LINE_KEY, **fields, alike=is_exact_match
    )
    return summarize(
        lines, [*fields, *LINE_KEY], paired_with_twin="count_if(alike) > 0"
    )


def _find_regrouped_keys(
    declared_lines: DataFrame, invoice_lines: DataFrame
) -> DataFrame:
    """Return keys whose two sides have different line counts, no null values and matching totals."""
    columns = (*LINE_KEY, "amount", "quantity")
    signed_lines = union_by_name(
        project(declared_lines, *columns, side="1"),
        project(invoice_lines, *columns, side="-1"),
    )
    conditions = (
        "sum(side) != 0",
        f"every({present('amount', 'quantity')})",
        f"abs(sum(if(side > 0, amount, -amount))) < {_AMOUNT_DIFF_THRESHOLD}",
        f"abs(sum(if(side > 0, quantity, -quantity))) < {_QUANTITY_DIFF_THRESHOLD}",
    )
    return summarize(signed_lines, LINE_KEY, regrouped=" AND ".join(conditions)).filter(
        "regrouped"
    )
