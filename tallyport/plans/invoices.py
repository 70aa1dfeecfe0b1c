"""Cleaning and staging of invoice lines from the seller's raw invoice table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyport.functions.numbers import truncate_quantity
from tallyport.functions.text import (
    empty_to_null,
    normalize_currency,
    normalize_product,
)
from tallyport.operators.frames import with_columns, project
from tallyport.operators.joins import skew_safe_join
from tallyport.plans.lookups import PRODUCT_KEY
from tallyport.profiles import PROFILES, Profiles, in_countries


def clean_invoices(invoices_df: DataFrame, profiles: Profiles = PROFILES) -> DataFrame:
    """Keep the lines shipped to the audited countries and normalise their values for comparison."""
    return with_columns(
        invoices_df.filter(in_countries(profiles)),
        product_no=normalize_product("product_no"),
        origin=empty_to_null("origin"),
        currency=normalize_currency("currency"),
        hts=empty_to_null("hts"),
        quantity=truncate_quantity("quantity"),
    )


def filter_declared_invoices(
    invoices_df: DataFrame, declared_df: DataFrame, scope_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the lines whose invoice number is in ``declared_df``, once per scope it appears in.

    Country is not part of the join key, so an invoice that is cleared in the wrong country is
    still audited.
    """
    invoice_numbers_df = project(declared_df, *scope_keys, "invoice_no").distinct()
    return skew_safe_join(
        invoices_df,
        invoice_numbers_df,
        ["invoice_no"],
        "inner" if scope_keys else "semi",
    )


def add_master_hts(invoices_df: DataFrame, master_hts_df: DataFrame) -> DataFrame:
    """Add ``master_hts`` with a left join, so unclassified products are kept with a null code."""
    return skew_safe_join(invoices_df, master_hts_df, PRODUCT_KEY)


def stage_invoices(
    invoices_df: DataFrame, declared_df: DataFrame, master_hts_df: DataFrame
) -> DataFrame:
    """Return all lines, flagging declared invoices as ``in_period`` and adding their master codes."""
    invoice_numbers_df = project(declared_df, "invoice_no", in_period="true").distinct()
    flagged_df = with_columns(
        skew_safe_join(invoices_df, invoice_numbers_df, ["invoice_no"]),
        in_period="in_period IS NOT NULL",
    )
    return skew_safe_join(
        flagged_df,
        with_columns(master_hts_df, in_period="true"),
        [*PRODUCT_KEY, "in_period"],
    )
