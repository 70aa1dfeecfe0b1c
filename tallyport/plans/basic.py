"""Basic audit: exact comparison of one month's invoice lines with their declared lines."""

import re

from pyspark.sql import DataFrame

from tallyport.functions.numbers import round_amount, to_number
from tallyport.functions.sql import literal
from tallyport.functions.text import (
    substring_before_last,
    empty_to_null,
    normalize_currency,
)
from tallyport.functions.verdicts import same_and_present
from tallyport.operators.frames import with_columns, project
from tallyport.operators.joins import skew_safe_join, fan_out
from tallyport.plans.declarations import STAGED_COLUMNS, fill_headers, parse_values
from tallyport.plans.line_report import get_check_columns
from tallyport.plans.lookups import map_origin
from tallyport.plans.pairs import (
    DECLARED_CHARGES,
    DECLARED_SIDE,
    INVOICE_KEY,
    INVOICE_SIDE,
    LINE_KEY,
    NUMERIC_PAIR_COLUMNS,
    TEXT_PAIR_COLUMNS,
)
from tallyport.plans.pricing import (
    TARIFF_TAX_INPUTS,
    join_rates,
    compute_taxes,
    normalize_codes,
)
from tallyport.profiles import (
    BASIC_PROFILES,
    FIELD_CHECKS,
    Profiles,
    declared_country,
    in_countries,
)
from tallyport.storage.scratch import materialize

DECIMAL_PLACES = 2

_REPORT_HEADER_COLUMNS = ("country", "entry_no", "invoice_date")
ROW_ID_COLUMNS = ("invoice_row_id", "declared_row_id")


def match_lines(
    declarations_df: DataFrame,
    invoices_df: DataFrame,
    month: str,
    profiles: Profiles = BASIC_PROFILES,
) -> DataFrame:
    """Join each line of the declared invoices for ``month`` (yyyyMM) to its declared lines.

    Unlike alignment, this is a many-to-many join: a product repeated on both sides yields every
    combination of its lines.
    """
    if not re.fullmatch(r"\d{4}(0[1-9]|1[0-2])", month):
        raise ValueError(f"the month must be written yyyyMM, not {month!r}")

    invoiced_df = with_columns(
        invoices_df.filter(
            f"{in_countries(profiles)} AND contains(invoice_date, {literal(month)})"
        ),
        product_no=substring_before_last("product_no", "#"),
        quantity=to_number("quantity"),
    )
    filled_df = fill_headers(project(declarations_df, *STAGED_COLUMNS), INVOICE_KEY)
    filled_df = with_columns(filled_df, country=declared_country("country")).filter(
        in_countries(profiles)
    )
    in_month_df = skew_safe_join(
        filled_df, project(invoiced_df, *INVOICE_KEY).distinct(), INVOICE_KEY, "semi"
    )
    declared_df = with_columns(
        parse_values(in_month_df), product_no=substring_before_last("product_no", " ")
    )
    declared_df = materialize(
        project(declared_df, *LINE_KEY, "entry_no", **DECLARED_SIDE)
    )
    declared_invoices_df = skew_safe_join(
        invoiced_df, project(declared_df, *INVOICE_KEY).distinct(), INVOICE_KEY, "semi"
    )
    matched_df = fan_out(
        project(declared_invoices_df, *LINE_KEY, "invoice_date", **INVOICE_SIDE),
        declared_df,
        LINE_KEY,
    )
    return project(
        matched_df,
        *ROW_ID_COLUMNS,
        *_REPORT_HEADER_COLUMNS,
        *TEXT_PAIR_COLUMNS,
        *NUMERIC_PAIR_COLUMNS,
        *DECLARED_CHARGES,
    )


def build_basic_report(
    matched_df: DataFrame,
    origin_map_df: DataFrame,
    tariffs_df: DataFrame,
    profiles: Profiles = BASIC_PROFILES,
) -> DataFrame:
    """Run the 13 field checks on the matched lines, with all numbers rounded to two decimals."""
    optional_cols = (
        "country_origin_gts",
        "country_origin_cusres",
        "hts_gts",
        "hts_cusres",
    )
    cleaned_df = with_columns(
        map_origin(matched_df, origin_map_df, "country_origin_cusres"),
        currency_gts=normalize_currency("currency_gts"),
        **{column: empty_to_null(column) for column in optional_cols},
    )
    with_rates_df = normalize_codes(
        join_rates(cleaned_df, tariffs_df, None, profiles), profiles
    )
    with_taxes_df = compute_taxes(
        with_rates_df,
        profiles,
        TARIFF_TAX_INPUTS,
        "duty_gts",
        "vat_gts",
        DECIMAL_PLACES,
    )
    decimal_cols = [
        column for column, dtype in with_taxes_df.dtypes if dtype.startswith("decimal")
    ]
    rounded_df = with_columns(
        with_taxes_df,
        **{column: round_amount(column, DECIMAL_PLACES) for column in decimal_cols},
    )

    verdict_exprs = {
        check.column: same_and_present(check.invoiced, check.other)
        for check in FIELD_CHECKS
    }
    output_cols = (
        *_REPORT_HEADER_COLUMNS,
        *TEXT_PAIR_COLUMNS[:2],
        *get_check_columns(),
        "fee",
        *ROW_ID_COLUMNS,
    )
    return project(
        rounded_df,
        **{column: verdict_exprs.get(column, column) for column in output_cols},
    )
