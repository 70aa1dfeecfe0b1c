"""Comparison rules that check an invoiced value against the corresponding declared value.

Reports call the seller's side GTS and the broker's side Cusres. Each rule returns the verdict of
the first matching branch and never returns null.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from enum import Enum

from tallyport.functions.numbers import to_number
from tallyport.functions.sql import Sql, any_of, case_when, literal
from tallyport.functions.text import BLANK

EQUAL = "Equal"
DIFFERENT = "Different"
BLANK_DECLARED = "Blanks in Cusres"
BLANK_INVOICED = "Blanks in GTS"
BLANK_MASTER = "Blanks in class"
BLANK_EITHER = "Blanks"
ZERO_INVOICED = "Zero in GTS"
ERROR_INVOICED = "Error GTS"
KNOWN_PAIR = "SYSTEM"

INVOICE_FAULTS = (BLANK_INVOICED, ZERO_INVOICED, ERROR_INVOICED)
BROKER_FAULTS = (DIFFERENT, BLANK_DECLARED)

SHIPMENT_COMPLETE = "EQUAL"
SHIPMENT_NOT_INVOICED = "MISSING IN GTS"
SHIPMENT_NOT_DECLARED = "MISSING IN CUSRES"

# The seller must not invoice these imports under the "delivered duty paid" Incoterm.
FORBIDDEN_TERMS = "DDP"

Rule = Callable[[Sql, Sql], Sql]


def _verdict_expr(*branches: tuple[Sql, str], otherwise: str = DIFFERENT) -> Sql:
    return case_when(
        *((condition, literal(label)) for condition, label in branches),
        otherwise=literal(otherwise),
    )


def _equal_or_blank_branches(
    invoiced: Sql, other: Sql, other_blank_verdict: str
) -> list[tuple[Sql, str]]:
    return [
        (f"{invoiced} <=> {other}", EQUAL),
        (f"{other} IS NULL", other_blank_verdict),
        (f"{invoiced} IS NULL", BLANK_INVOICED),
    ]


def is_known_pair(
    invoiced: Sql, declared: Sql, pairs: Iterable[tuple[str, str]]
) -> Sql:
    """Check whether the two values match one of the (invoiced, declared) ``pairs``."""
    return any_of(
        f"{invoiced} = {literal(a)} AND {declared} = {literal(b)}" for a, b in pairs
    )


@dataclass(frozen=True)
class TextMatchRule:
    """Require an exact text match, except for the system substitutions in ``known_pairs``."""

    known_pairs: tuple[tuple[str, str], ...] = ()

    def __call__(self, invoiced: Sql, declared: Sql) -> Sql:
        blank = literal(BLANK)
        return _verdict_expr(
            (f"{invoiced} = {literal(FORBIDDEN_TERMS)}", ERROR_INVOICED),
            (is_known_pair(invoiced, declared, self.known_pairs), KNOWN_PAIR),
            (f"coalesce({invoiced}, {blank}) = coalesce({declared}, {blank})", EQUAL),
            (f"coalesce({declared}, {blank}) = {blank}", BLANK_DECLARED),
            (f"coalesce({invoiced}, {blank}) = {blank}", BLANK_INVOICED),
        )


def same_number(invoiced: Sql, declared: Sql) -> Sql:
    """Require the two numbers to be equal."""
    return _verdict_expr(*_equal_or_blank_branches(invoiced, declared, BLANK_DECLARED))


def within_amount(a: Sql, b: Sql, limit: Sql) -> Sql:
    """Check whether two numbers differ by less than ``limit``."""
    return f"abs({a} - {b}) < {limit}"


def within_percent(a: Sql, b: Sql, limit: Sql) -> Sql:
    """Check whether two numbers differ by at most ``limit`` percent of their mean, without dividing."""
    return f"abs({a} - {b}) * 200 <= abs({a} + {b}) * {limit}"


class Zero(Enum):
    """Policy for when an invoiced zero is flagged as a seller error instead of being compared."""

    NEVER = "never"
    AGAINST_VALUE = "against a declared value other than zero"
    AGAINST_VALUE_OR_BLANK = "against anything but a declared zero"


@dataclass(frozen=True)
class ToleranceRule:
    """Require two numbers to be within the tolerance defined by ``test`` and ``limit``."""

    test: Callable[[Sql, Sql, Sql], Sql]
    limit: int
    zero: Zero = Zero.NEVER

    def __call__(self, invoiced: Sql, declared: Sql) -> Sql:
        zero_conditions = {
            Zero.NEVER: "false",
            Zero.AGAINST_VALUE: f"{invoiced} = 0 AND {declared} != 0",
            Zero.AGAINST_VALUE_OR_BLANK: f"{invoiced} = 0 AND NOT {declared} <=> 0",
        }
        return _verdict_expr(
            (zero_conditions[self.zero], ZERO_INVOICED),
            *_equal_or_blank_branches(invoiced, declared, BLANK_DECLARED),
            (self.accepts(invoiced, declared), EQUAL),
        )

    def accepts(self, a: Sql, b: Sql) -> Sql:
        """Check whether two numbers are within the tolerance."""
        return self.test(a, b, literal(self.limit))


@dataclass(frozen=True)
class ClassificationMatchRule:
    """Require the invoiced tariff code to match the product's master code.

    With ``by_value``, two numeric codes are compared as numbers, so leading zeros are ignored.
    """

    by_value: bool = False

    def __call__(self, invoiced: Sql, master: Sql) -> Sql:
        branches = _equal_or_blank_branches(invoiced, master, BLANK_MASTER)
        if self.by_value:
            difference = (
                f"{to_number(invoiced, 'double')} - {to_number(master, 'double')}"
            )
            branches.append((f"{difference} = 0", EQUAL))
        return _verdict_expr(*branches)


def same_and_present(invoiced: Sql, declared: Sql) -> Sql:
    """Require equal values and flag a null on either side. This is the basic audit's only rule."""
    return _verdict_expr(
        (f"{invoiced} IS NULL OR {declared} IS NULL", BLANK_EITHER),
        (f"{invoiced} = {declared}", EQUAL),
    )


def shipment_status(invoiced_no: Sql, declared_no: Sql) -> Sql:
    """Classify a shipment as missing its invoice, missing its declaration, or complete."""
    return _verdict_expr(
        (f"{invoiced_no} IS NULL", SHIPMENT_NOT_INVOICED),
        (f"{declared_no} IS NULL", SHIPMENT_NOT_DECLARED),
        otherwise=SHIPMENT_COMPLETE,
    )
