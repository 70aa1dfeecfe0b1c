"""Pricing of aligned pairs: tariff rate lookup, expected duty and VAT, and rounding."""

from pyspark.sql import DataFrame

from tallyport.functions.numbers import round_amount, round_product, to_integer_quantity
from tallyport.functions.sql import Sql, is_in
from tallyport.functions.taxes import TaxInputs
from tallyport.functions.verdicts import is_known_pair
from tallyport.operators.frames import with_columns, project, union_by_name, summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.plans.lookups import TARIFF_KEY, drop_incomplete_rows, clean_tariffs
from tallyport.profiles import (
    CountryProfile,
    Profiles,
    case_by_country,
    in_countries,
    tariff_code,
)
from tallyport.schemas import EXCHANGE_RATE_TYPE, RATE_TYPE

COPIED_AMOUNTS = """
    line_amount_gts line_amount_cusres total_inv_amt_cusres statistical_value duty_cusres
    vat_cusres unit_price_gts unit_price_cusres fee
""".split()

TARIFF_TAX_INPUTS = TaxInputs(
    "line_amount_gts", "fee", "fx", "duty_rate_gts", "vat_rate_gts"
)
LEVIED_TAX_INPUTS = TARIFF_TAX_INPUTS._replace(
    duty_rate="if(overridden, override.duty_rate, duty_rate_gts)",
    vat_rate="if(overridden, override.vat_rate, vat_rate_gts)",
)


def price_pairs(
    pairs: DataFrame,
    tariffs: DataFrame,
    special_tariffs: DataFrame | None,
    profiles: Profiles,
) -> DataFrame:
    """Add the invoice side's rates and taxes, and normalize codes and amounts for reporting.

    ``special_tariffs`` may be None if none of ``profiles`` has special codes.
    """
    normalized = normalize_codes(
        join_rates(pairs, tariffs, special_tariffs, profiles), profiles
    )
    with_overrides = join_rate_overrides(normalized, tariffs, profiles)
    with_taxes = compute_taxes(
        with_overrides, profiles, LEVIED_TAX_INPUTS, "duty_gts", "vat_gts"
    )
    return round_amounts(apply_vat_exemptions(with_taxes, profiles), profiles)


def join_rates(
    pairs: DataFrame,
    tariffs: DataFrame,
    special_tariffs: DataFrame | None,
    profiles: Profiles,
) -> DataFrame:
    """Add ``duty_rate_gts`` and ``vat_rate_gts`` by joining on the invoiced tariff code.

    Special codes are looked up by shipping reference and never fall back to the general tariff.
    Both tariffs are unioned, with a null reference for general rates, so only one join is needed.
    """

    def is_special(code: Sql) -> Sql:
        return case_by_country(
            profiles, lambda profile: is_in(code, profile.special_codes)
        )

    general_rates = clean_tariffs(tariffs.filter(in_countries(profiles)), profiles)
    rates = with_columns(
        general_rates.filter(f"NOT {is_special('hts')}"), ship_ref="string(NULL)"
    )
    if any(profile.special_codes for profile in profiles):
        special_rates = drop_incomplete_rows(
            special_tariffs.filter(in_countries(profiles))
        )
        rates = union_by_name(rates, special_rates.filter(is_special("hts")))
        ship_ref_key = f"if({is_special('hts_gts')}, ship_ref, NULL)"
    else:
        ship_ref_key = "string(NULL)"

    lookup = project(
        rates,
        "country",
        _code="hts",
        _route="ship_ref",
        duty_rate_gts="duty_rate",
        vat_rate_gts="vat_rate",
    )
    keyed = with_columns(
        pairs, _code=tariff_code("hts_gts", profiles), _route=ship_ref_key
    )
    join_keys = ["country", "_code", "_route"]
    return skew_safe_join(keyed, lookup.distinct(), join_keys, nulls_match=True).drop(
        "_code", "_route"
    )


def normalize_codes(pairs: DataFrame, profiles: Profiles) -> DataFrame:
    """Normalize invoiced, declared and master tariff codes to each country's comparison format."""
    code_exprs = {
        "hts_gts": case_by_country(
            profiles, lambda profile: profile.reported_code("hts_gts")
        ),
        "hts_cusres": case_by_country(
            profiles, lambda profile: profile.declared_code("hts_cusres")
        ),
        "master_hts": case_by_country(
            profiles, lambda profile: profile.reported_code("master_hts")
        ),
    }
    return project(
        pairs, **{column: code_exprs.get(column, column) for column in pairs.columns}
    )


def join_rate_overrides(
    pairs: DataFrame, tariffs: DataFrame, profiles: Profiles
) -> DataFrame:
    """Add the declared code's lowest rates as ``override``; ``overridden`` flags where they apply.

    The reported rate columns still hold the invoiced code's rates.
    """
    override_codes = {
        declared for profile in profiles for _, declared in profile.rate_overrides
    }
    if not override_codes:
        null_override = (
            f"cast(NULL AS struct<duty_rate: {RATE_TYPE}, vat_rate: {RATE_TYPE}>)"
        )
        return with_columns(pairs, overridden="false", override=null_override)

    valid_tariffs = clean_tariffs(tariffs.filter(in_countries(profiles)), profiles)
    override_tariffs = valid_tariffs.filter(is_in("hts", sorted(override_codes)))
    min_rates = summarize(
        override_tariffs, TARIFF_KEY, override="min(struct(duty_rate, vat_rate))"
    )
    is_overridden = case_by_country(
        profiles, lambda p: is_known_pair("hts_gts", "hts_cusres", p.rate_overrides)
    )
    # Safe to broadcast: at most one row per country and override code, regardless of tariff size.
    overrides = min_rates.withColumnRenamed("hts", "hts_cusres").hint("broadcast")
    return skew_safe_join(
        with_columns(pairs, overridden=is_overridden),
        overrides,
        ["country", "hts_cusres"],
    )


def compute_taxes(
    lines: DataFrame,
    profiles: Profiles,
    inputs: TaxInputs,
    duty_col: str,
    vat_col: str,
    places: int = 1,
) -> DataFrame:
    """Add ``duty_col`` and ``vat_col``, computed with the tax formula of each row's country."""

    def build_term(name: str, data_type: str) -> Sql:
        return case_by_country(
            profiles,
            lambda p: f"cast({getattr(p.tax_formula(inputs), name)} AS {data_type})",
        )

    with_terms = with_columns(
        lines,
        _duty=build_term("duty", "decimal(37,16)"),
        _vat_base=build_term("vat_base", "decimal(37,16)"),
        _vat_factor=build_term("vat_factor", EXCHANGE_RATE_TYPE),
    )
    tax_exprs = {
        duty_col: round_amount("_duty", places),
        vat_col: round_product("_vat_base", "_vat_factor", places),
    }
    return project(with_terms, *lines.columns, **tax_exprs)


def is_exempt_from_vat(profile: CountryProfile) -> Sql:
    """Return the country's VAT exemption predicate. A null price is treated as 0."""
    if profile.vat_exemption is None:
        return "false"
    local_price = "coalesce(bround(unit_price_gts, 1) * bround(fx, 1), 0)"
    is_exempt_code = is_in("hts_gts", profile.vat_exemption.codes)
    return f"({is_exempt_code} AND {local_price} < {profile.vat_exemption.limit})"


def apply_vat_exemptions(pairs: DataFrame, profiles: Profiles) -> DataFrame:
    """Set VAT and its rate to 0 on exempt goods."""
    is_exempt = case_by_country(profiles, is_exempt_from_vat)
    return with_columns(
        pairs,
        vat_gts=f"if({is_exempt}, 0BD, vat_gts)",
        vat_rate_gts=f"if({is_exempt}, 0BD, vat_rate_gts)",
    )


def round_amounts(pairs: DataFrame, profiles: Profiles) -> DataFrame:
    """Round amounts to one decimal and quantities to integers, converting totals where needed.

    Amounts keep their compact decimal type, which Spark stores as a long, until the final report
    projection.
    """

    def round_invoice_total(profile: CountryProfile) -> Sql:
        fx_conversion = " * fx" if profile.splits_invoice_total else ""
        return round_amount(f"total_inv_amt_gts{fx_conversion}")

    return with_columns(
        pairs,
        **{column: f"bround({column}, 1)" for column in COPIED_AMOUNTS},
        total_inv_amt_gts=case_by_country(profiles, round_invoice_total),
        line_qty_cusres=to_integer_quantity("line_qty_cusres"),
    )
