"""Normalization of product numbers, tariff codes, currencies and document numbers."""

import re

from tallyport.functions.sql import Sql, literal, regex_replace

# All Unicode whitespace characters.
WHITESPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder for missing values in reports.
BLANK = "Blank"


def unchanged(text: Sql) -> Sql:
    """Return ``text`` unchanged. Used for countries without a country-specific rule."""
    return text


def trim_whitespace(text: Sql) -> Sql:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def empty_to_null(text: Sql) -> Sql:
    """Convert empty strings to null."""
    return f"nullif({text}, '')"


def fill_blank(text: Sql) -> Sql:
    """Replace null with the ``BLANK`` placeholder."""
    return f"coalesce({text}, {literal(BLANK)})"


def substring_before_last(text: Sql, delimiter: str) -> Sql:
    """Return the text before the last ``delimiter`` character, or all of it if there is none."""
    escaped = re.escape(delimiter)
    return regex_replace(text, rf"{escaped}[^{escaped}]*+\z")


def normalize_product(text: Sql) -> Sql:
    """Strip the option suffix from a product number. Not idempotent: reapplying may strip more."""
    stripped = substring_before_last(substring_before_last(text, "#"), " ")
    return f"if(contains({text}, '#') OR contains({text}, ' '), {stripped}, {text})"


def normalize_currency(text: Sql) -> Sql:
    """Normalize the seller's currency to the spelling that brokers use."""
    trimmed = trim_whitespace(text)
    return f"if({text} = 'USD' OR {trimmed} = 'US Dollar', 'USD', {trimmed})"


def hts_prefix(code: Sql) -> Sql:
    """Return the first eight characters of a tariff code."""
    return f"substring({code}, 1, 8)"


def hts_remove_dots(code: Sql) -> Sql:
    """Remove the dots that separate the levels of a tariff code."""
    return f"replace({code}, '.', '')"


def hts_drop_fraction(code: Sql) -> Sql:
    """Drop the ``.0`` suffix added when a spreadsheet treats a tariff code as a number."""
    return substring_before_last(code, ".")


def hts_level(code: Sql, digits: int) -> Sql:
    """Return the chapter (2 digits), heading (4) or subheading (6) of a tariff code."""
    return f"substring({hts_remove_dots(code)}, 1, {digits})"


def normalize_delivery_id(text: Sql) -> Sql:
    """Remove one trailing ``.0`` from a delivery number."""
    return regex_replace(text, r"\.0\z")


def strip_leading_zeros(text: Sql) -> Sql:
    """Remove leading zeros from ``text``."""
    return f"trim(LEADING '0' FROM {text})"
