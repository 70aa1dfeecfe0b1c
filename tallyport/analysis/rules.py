"""Analyze where country-specific rules apply and how they affect rates and taxes."""

from pyspark.sql import DataFrame

from tallyport.functions.sql import case_when, is_in
from tallyport.operators.frames import project
from tallyport.plans import pricing
from tallyport.plans.pairs import PAIR_KEY
from tallyport.profiles import Profiles, case_by_country


def trace_rate_sources(
    pairs: DataFrame,
    tariffs: DataFrame,
    special_tariffs: DataFrame | None,
    profiles: Profiles,
) -> DataFrame:
    """Return the rates and source tariff table for every pair that has an invoice line."""
    invoiced = pairs.filter("invoice_row_id IS NOT NULL")
    is_special = case_by_country(
        profiles, lambda profile: is_in("hts_gts", profile.special_codes)
    )
    return project(
        pricing.join_rates(invoiced, tariffs, special_tariffs, profiles),
        *PAIR_KEY,
        "hts_gts",
        "ship_ref",
        "duty_rate_gts",
        "vat_rate_gts",
        tariff=case_when((is_special, "'special'"), otherwise="'general'"),
    )


def compare_overridden_taxes(
    pairs: DataFrame, tariffs: DataFrame, profiles: Profiles
) -> DataFrame:
    """Return pairs taxed at the declared code's rates, with taxes before and after the override."""
    with_overrides = pricing.join_rate_overrides(
        _compute_taxes_at_tariff_rates(pairs, tariffs, profiles), tariffs, profiles
    )
    tax_cols = ("duty_gts", "vat_gts")
    with_taxes = pricing.compute_taxes(
        with_overrides.filter("overridden"),
        profiles,
        pricing.LEVIED_TAX_INPUTS,
        *tax_cols,
    )
    return project(
        with_taxes,
        *PAIR_KEY,
        "hts_gts",
        "hts_cusres",
        "tariff_duty",
        "tariff_vat",
        *tax_cols,
    )


def compute_waived_vat(
    pairs: DataFrame, tariffs: DataFrame, profiles: Profiles
) -> DataFrame:
    """Return VAT-exempt pairs, with the VAT at the tariff rate and the declared VAT."""
    is_exempt = case_by_country(profiles, pricing.is_exempt_from_vat)
    exempt_pairs = _compute_taxes_at_tariff_rates(pairs, tariffs, profiles).filter(
        is_exempt
    )
    return project(
        exempt_pairs,
        *PAIR_KEY,
        "hts_gts",
        "unit_price_gts",
        "fx",
        "tariff_vat",
        "vat_cusres",
    )


def _compute_taxes_at_tariff_rates(
    pairs: DataFrame, tariffs: DataFrame, profiles: Profiles
) -> DataFrame:
    with_rates = pricing.normalize_codes(
        pricing.join_rates(pairs, tariffs, None, profiles), profiles
    )
    return pricing.compute_taxes(
        with_rates, profiles, pricing.TARIFF_TAX_INPUTS, "tariff_duty", "tariff_vat"
    )
