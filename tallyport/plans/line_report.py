"""Line report: each declared line with its matching invoice line and a verdict for each check."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tallyport.functions.sql import Sql, any_of, literal, is_in
from tallyport.functions.verdicts import INVOICE_FAULTS
from tallyport.operators.frames import project
from tallyport.plans.entries import add_entry_values
from tallyport.plans.pricing import COPIED_AMOUNTS, price_pairs
from tallyport.profiles import (
    CHECKS,
    CLASS_CHECK,
    FIELD_CHECKS,
    CountryProfile,
    Profiles,
    case_by_country,
)
from tallyport.schemas import ROUNDED_TYPE
from tallyport.storage.scratch import materialize

# Document number prefixes of sales invoices and credit notes; other documents are not audited.
AUDITED_DOCUMENT_TYPES = ("9", "CR")


def get_check_columns() -> list[str]:
    """Return the (invoiced, declared, verdict) column names of each field check in report order."""
    columns = [
        c for check in FIELD_CHECKS for c in (check.invoiced, check.other, check.column)
    ]
    columns.insert(columns.index("duty_rate_gts"), "statistical_value")
    return columns


REPORT_COLUMNS = (
    "country",
    "entry_no",
    "end_user",
    "entry_date",
    "invoice_number_gts",
    "invoice_number_cusres",
    *get_check_columns(),
    "fee",
    CLASS_CHECK.other,
    CLASS_CHECK.column,
    "ship_ref",
    "end_user_count",
    "declared_row_id",
)


def build_line_report(
    pairs_df: DataFrame,
    tariffs_df: DataFrame,
    special_tariffs_df: DataFrame | None,
    profiles: Profiles,
    scope_keys: Sequence[str] = (),
) -> DataFrame:
    """Audit the aligned pairs for all countries in ``profiles`` in a single pass.

    The order of the steps affects the result: entry-level values are computed from rounded amounts
    and over all pairs, including those later filtered out for having no declared invoice or an
    unaudited document type.
    """
    priced_df = build_priced_lines(
        pairs_df, tariffs_df, special_tariffs_df, profiles, scope_keys
    )
    return grade_lines(priced_df, profiles, scope_keys)


def build_priced_lines(
    pairs_df: DataFrame,
    tariffs_df: DataFrame,
    special_tariffs_df: DataFrame | None,
    profiles: Profiles,
    scope_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute and materialise the per-pair values (first step of ``build_line_report``)."""
    priced_df = price_pairs(pairs_df, tariffs_df, special_tariffs_df, profiles)
    output_cols = [*scope_keys, *REPORT_COLUMNS]
    return materialize(
        project(priced_df, *(c for c in priced_df.columns if c in output_cols))
    )


def grade_lines(
    priced_df: DataFrame, profiles: Profiles, scope_keys: Sequence[str] = ()
) -> DataFrame:
    """Add entry and invoice aggregates, then verdicts (second step of ``build_line_report``)."""
    output_cols = [*scope_keys, *REPORT_COLUMNS]
    audited_df = add_entry_values(priced_df, profiles, scope_keys).filter(
        any_of(
            f"startswith(invoice_number_cusres, {literal(prefix)})"
            for prefix in AUDITED_DOCUMENT_TYPES
        )
    )
    derived_exprs = {
        **build_verdict_exprs(profiles),
        **{
            amount_col: f"cast({amount_col} AS {ROUNDED_TYPE})"
            for amount_col in COPIED_AMOUNTS
        },
        "ship_ref": case_by_country(
            profiles, lambda p: "ship_ref" if p.special_codes else "string(NULL)"
        ),
    }
    return project(
        audited_df,
        **{column: derived_exprs.get(column, column) for column in output_cols},
    )


def build_verdict_exprs(profiles: Profiles) -> dict[str, Sql]:
    """Map each check's column to an expression that applies the rule for the row's country."""
    return {
        check.column: case_by_country(
            profiles, lambda p: p.rule_for(check)(check.invoiced, check.other)
        )
        for check in CHECKS
    }


def has_any_verdict(labels: Iterable[str]) -> Sql:
    """Build a predicate that is true if any of a report row's verdicts is in ``labels``."""
    labels = tuple(labels)
    return any_of(is_in(check.column, labels) for check in CHECKS)


def filter_broker_lines(report_df: DataFrame) -> DataFrame:
    """Keep the rows that a broker can act on: those with no seller-side errors."""
    return report_df.filter(f"NOT {has_any_verdict(INVOICE_FAULTS)}")


def select_country_columns(report_df: DataFrame, profile: CountryProfile) -> DataFrame:
    """Select one country's report columns, keeping ``ship_ref`` only if its rates depend on it."""
    return report_df if profile.special_codes else report_df.drop("ship_ref")
