"""Per-country configuration: code formats, tax formulas, tolerances and special rules.

All countries are audited in one query plan, where each rule is a ``CASE`` on the country. Adding a
country only requires a new profile.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from tallyport.functions import taxes
from tallyport.functions.sql import Sql, case_when, literal, is_in
from tallyport.functions.text import (
    hts_drop_fraction,
    hts_prefix,
    hts_remove_dots,
    unchanged,
)
from tallyport.functions.verdicts import (
    Rule,
    ClassificationMatchRule,
    TextMatchRule,
    ToleranceRule,
    Zero,
    same_number,
    within_amount,
    within_percent,
)

WITHIN_TEN = ToleranceRule(within_amount, 10)
WITHIN_THREE_PERCENT = ToleranceRule(within_percent, 3)
PRICE_WITHIN_TEN = replace(WITHIN_TEN, zero=Zero.AGAINST_VALUE_OR_BLANK)
_PRICE_WITHIN_THREE_PERCENT = replace(
    WITHIN_THREE_PERCENT, zero=Zero.AGAINST_VALUE_OR_BLANK
)
_TAX_WITHIN_TEN = replace(WITHIN_TEN, zero=Zero.AGAINST_VALUE)


@dataclass(frozen=True)
class Check:
    """A line report comparison: two value columns and the default rule for comparing them."""

    name: str
    invoiced: str
    other: str
    rule: Rule

    @property
    def column(self) -> str:
        """The report column that holds the verdict."""
        return f"compare_{self.name}"

    @property
    def criterion(self) -> str:
        """The check's display name on scorecards and work lists."""
        return self.column.upper()


def _make_check(name: str, rule: Rule) -> Check:
    return Check(name, f"{name}_gts", f"{name}_cusres", rule)


# The checks between an invoice line and its declared line, in report order.
FIELD_CHECKS = (
    _make_check("product_number", TextMatchRule()),
    _make_check("country_origin", TextMatchRule()),
    _make_check("incoterms", TextMatchRule()),
    _make_check("currency", TextMatchRule()),
    _make_check("hts", TextMatchRule()),
    _make_check("line_amount", PRICE_WITHIN_TEN),
    _make_check("total_inv_amt", PRICE_WITHIN_TEN),
    _make_check("duty_rate", same_number),
    _make_check("duty", same_number),
    _make_check("vat_rate", same_number),
    _make_check("vat", same_number),
    _make_check("line_qty", same_number),
    _make_check("unit_price", PRICE_WITHIN_TEN),
)
CLASS_CHECK = Check("hts_class", "hts_gts", "master_hts", ClassificationMatchRule())
CHECKS = (*FIELD_CHECKS, CLASS_CHECK)

CodeNormalizer = Callable[[Sql], Sql]


@dataclass(frozen=True)
class VatExemption:
    """VAT exemption for goods in ``codes`` with a unit price below ``limit`` in local currency."""

    codes: tuple[str, ...]
    limit: int


@dataclass(frozen=True)
class CountryProfile:
    """The audit rules of one country.

    Attributes:
        code: The two-letter code used on invoices and in every output.
        name: The English name used by logistics feed A.
        declared_as: Country code aliases used by brokers.
        tariff_code: Normalizes invoiced codes for the tariff lookup.
        reported_code: Normalizes invoiced and master codes for reporting and comparison.
        declared_code: Normalizes declared codes for reporting and comparison.
        tax_formula: The formula for expected duty and VAT.
        rules: Overrides of the default comparison rules, keyed by check name.
        special_codes: Codes whose rates depend on the shipping reference.
        rate_overrides: (invoiced, declared) code pairs taxed at the declared code's rates.
        vat_exemption: The VAT exemption for low-priced goods, if any.
        dominant_origin: Whether the origin with most of an entry's value applies to all its lines.
        splits_invoice_total: Whether each line declares its share of the total, in local currency.
    """

    code: str
    name: str
    declared_as: tuple[str, ...] = ()
    tariff_code: CodeNormalizer = unchanged
    reported_code: CodeNormalizer = unchanged
    declared_code: CodeNormalizer = unchanged
    tax_formula: taxes.TaxFormula = taxes.in_invoice_currency
    rules: Mapping[str, Rule] = field(default_factory=dict)
    special_codes: tuple[str, ...] = ()
    rate_overrides: tuple[tuple[str, str], ...] = ()
    vat_exemption: VatExemption | None = None
    dominant_origin: bool = False
    splits_invoice_total: bool = False

    def rule_for(self, check: Check) -> Rule:
        """Return this country's rule for ``check``, falling back to the check's default."""
        return self.rules.get(check.name, check.rule)


Profiles = Sequence[CountryProfile]

# Monitors and processing units that Argentina clears as parts of a whole computer system.
_MONITOR_IN_SYSTEM = ("85285220000F", "84714900200J")
_PROCESSOR_IN_SYSTEM = ("84715010900N", "84714900200J")

# Codes whose rates in Chile depend on the shipping reference.
_CHILE_SPECIAL = (
    "84439930",
    "84439990",
    "84717000",
    "84718000",
    "85044000",
    "85285230",
    "90138000",
)

ARGENTINA = CountryProfile(
    "AR",
    "Argentina",
    declared_code=hts_remove_dots,
    rules={
        "hts": TextMatchRule(known_pairs=(_MONITOR_IN_SYSTEM, _PROCESSOR_IN_SYSTEM)),
        "duty": _TAX_WITHIN_TEN,
        "vat": _TAX_WITHIN_TEN,
    },
    rate_overrides=(_MONITOR_IN_SYSTEM,),
)
CHILE = CountryProfile(
    "CL",
    "Chile",
    reported_code=hts_prefix,
    declared_code=hts_prefix,
    rules={
        "line_amount": _PRICE_WITHIN_THREE_PERCENT,
        "duty": WITHIN_THREE_PERCENT,
        "vat": WITHIN_THREE_PERCENT,
        "line_qty": WITHIN_TEN,
        "unit_price": _PRICE_WITHIN_THREE_PERCENT,
    },
    special_codes=_CHILE_SPECIAL,
    dominant_origin=True,
)
COLOMBIA = CountryProfile(
    "CO",
    "Colombia",
    tariff_code=hts_drop_fraction,
    reported_code=hts_drop_fraction,
    declared_code=hts_drop_fraction,
    tax_formula=taxes.in_local_currency,
    rules={"duty": WITHIN_THREE_PERCENT, "vat": WITHIN_THREE_PERCENT},
    vat_exemption=VatExemption(codes=("8471490000", "8471300000"), limit=1_900_200),
)
MEXICO = CountryProfile(
    "MX",
    "Mexico",
    tax_formula=taxes.vat_in_local_currency,
    rules={"duty": _TAX_WITHIN_TEN, "vat": _TAX_WITHIN_TEN},
    splits_invoice_total=True,
)
PERU = CountryProfile(
    "PE",
    "Peru",
    declared_as=("PER",),
    tariff_code=hts_prefix,
    reported_code=hts_prefix,
    declared_code=hts_prefix,
    rules={"hts_class": ClassificationMatchRule(by_value=True)},
)
PROFILES = (ARGENTINA, CHILE, COLOMBIA, MEXICO, PERU)

# The basic audit covers four countries and uses only their code formats and tax formulas.
BASIC_PROFILES = (
    CountryProfile("AR", "Argentina", declared_code=hts_remove_dots),
    CountryProfile("CO", "Colombia", tax_formula=taxes.vat_in_local_currency),
    CountryProfile("MX", "Mexico"),
    PERU,
)


def country_codes(profiles: Iterable[CountryProfile] = PROFILES) -> list[str]:
    """Return the country codes of ``profiles``."""
    return [profile.code for profile in profiles]


def get_profiles(codes: Iterable[str], available: Profiles = PROFILES) -> Profiles:
    """Return the profiles for the given country ``codes``. Raise ValueError on an unknown code."""
    requested = set(codes)
    if unknown := requested - set(country_codes(available)):
        raise ValueError(f"no audit rules for {', '.join(sorted(unknown))}")
    return tuple(profile for profile in available if profile.code in requested)


def in_countries(profiles: Iterable[CountryProfile] = PROFILES) -> Sql:
    """Return a predicate matching rows whose ``country`` is covered by ``profiles``."""
    return is_in("country", country_codes(profiles))


def case_by_country(
    profiles: Profiles,
    build_expr: Callable[[CountryProfile], Sql],
    otherwise: Sql | None = None,
) -> Sql:
    """Build a ``CASE`` on the row's country, with each branch generated by ``build_expr``.

    Countries with the same expression share a branch. Without ``otherwise``, the most common
    expression becomes the default, so all rows must belong to ``profiles``.
    """
    profiles_by_expr: dict[Sql, list[CountryProfile]] = {}
    for profile in profiles:
        profiles_by_expr.setdefault(build_expr(profile), []).append(profile)
    if otherwise is None:
        otherwise = max(profiles_by_expr, key=lambda expr: len(profiles_by_expr[expr]))
    profiles_by_expr.pop(otherwise, None)
    return case_when(
        *((in_countries(group), sql) for sql, group in profiles_by_expr.items()),
        otherwise=otherwise,
    )


def tariff_code(code: Sql, profiles: Profiles = PROFILES) -> Sql:
    """Normalize ``code`` to the tariff lookup key format of the row's country."""
    return case_by_country(
        profiles, lambda profile: profile.tariff_code(code), otherwise=code
    )


def declared_country(text: Sql) -> Sql:
    """Map a broker's country alias to its country code; other values pass through unchanged."""
    aliases = [
        (is_in(text, p.declared_as), literal(p.code)) for p in PROFILES if p.declared_as
    ]
    return case_when(*aliases, otherwise=text)


def country_from_name(text: Sql) -> Sql:
    """Map an exact English country name to its code; other values pass through unchanged."""
    branches = [
        (f"{text} = {literal(profile.name)}", literal(profile.code))
        for profile in PROFILES
    ]
    return case_when(*branches, otherwise=text)
