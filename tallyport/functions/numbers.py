"""Parsing and exact rounding of amounts. Money is decimal throughout, never floating point."""

from tallyport.functions.sql import Sql, case_when, literal, regex_full_match
from tallyport.schemas import MONEY_TYPE, MONEY_SUM_TYPE, RATE_TYPE

_NUMBER_PATTERN = r" *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *"
_SHORT_NUMBER_PATTERN = r"\d{1,18}+(?:\.\d{1,18}+)?+"
_INTEGER_PART_PATTERN = r"\A[\h\v]*+([+-]?\d++)(?:\.[^.]*+|[\h\v]*+)\z"


def is_number(text: Sql) -> Sql:
    """Check whether ``text`` is a plain number, unlike ``1.204,50``, ``18.40-`` or ``19%``."""
    return regex_full_match(text, _NUMBER_PATTERN)


def to_number(text: Sql, kind: str = MONEY_TYPE) -> Sql:
    """Cast a numeric string to type ``kind``, rounding half up; null if malformed or on overflow."""
    # Casting to double detects extreme exponents cheaply; a decimal cast would expand every digit.
    magnitude = f"abs(try_cast({text} AS double))"
    bounded_text = case_when((f"{magnitude} = 0", "'0'"), (f"{magnitude} < 1e38", text))
    return case_when(
        (regex_full_match(text, _SHORT_NUMBER_PATTERN), f"try_cast({text} AS {kind})"),
        (is_number(text), f"try_cast({bounded_text} AS {kind})"),
    )


def truncate_quantity(text: Sql) -> Sql:
    """Extract the integer part of a padded quantity string such as ``' 2.960 '``."""
    return f"try_cast(regexp_extract({text}, {literal(_INTEGER_PART_PATTERN)}, 1) AS bigint)"


def to_integer_quantity(quantity: Sql) -> Sql:
    """Round a declared quantity to one decimal place, then truncate it, so 2.96 becomes 3."""
    return f"cast(bround({quantity}, 1) AS bigint)"


def percent_to_fraction(percent: Sql) -> Sql:
    """Convert a percentage to a fraction, so 19 becomes 0.19."""
    return f"cast({percent} * 0.01 AS {RATE_TYPE})"


def round_amount(amount: Sql, places: int = 1) -> Sql:
    """Round ``amount`` half to even and cast it to the decimal type used in reports."""
    return f"cast(bround({amount}, {places}) AS decimal(24,{places}))"


def round_product(amount: Sql, factor: Sql, places: int = 1) -> Sql:
    """Round ``amount * factor`` half to even, with no intermediate rounding.

    ``amount`` is a decimal(37,16) and ``factor`` a decimal(12,6). Their product can exceed Spark's
    38-digit precision, and losing the last digits could turn a near tie into a tie. Large amounts
    are therefore multiplied in two parts, and only the fractional part is rounded.
    """
    int_amount = f"cast({amount} AS decimal(21,0))"
    remainder = f"cast({amount} - {int_amount} AS decimal(17,16))"
    int_product = f"cast({int_amount} * {factor} AS decimal(28,0))"
    fraction = f"cast({int_amount} * {factor} - {int_product} AS decimal(7,6)) + {remainder} * {factor}"
    direct_product = f"cast({amount} AS decimal(25,16)) * {factor}"
    return case_when(
        (f"abs({amount}) < 1000000000", round_amount(direct_product, places)),
        otherwise=f"cast({int_product} + bround({fraction}, {places}) AS decimal(24,{places}))",
    )


def safe_ratio(numerator: Sql, denominator: Sql) -> Sql:
    """Return ``numerator / denominator`` as a double, or 0 for nulls and division by zero."""
    return f"coalesce(try_divide(cast({numerator} AS double), cast({denominator} AS double)), 0D)"


def total(amount: Sql, kind: str = MONEY_SUM_TYPE) -> Sql:
    """Sum ``amount`` and cast it to type ``kind``, returning 0 if there are no non-null values."""
    return f"cast(coalesce(sum({amount}), 0) AS {kind})"
