"""Country-specific formulas for the duty and VAT on an imported line.

All arithmetic is exact, and nulls propagate: a missing fee gives a null tax rather than counting
as zero.
"""

from collections.abc import Callable
from typing import NamedTuple

from tallyport.functions.sql import Sql


class TaxInputs(NamedTuple):
    """Input expressions for a line's tax calculation. Rates are fractions."""

    amount: Sql
    fee: Sql
    fx: Sql
    duty_rate: Sql
    vat_rate: Sql


class Taxes(NamedTuple):
    """Unrounded duty, and VAT as two factors whose product may exceed 38 digits."""

    duty: Sql
    vat_base: Sql
    vat_factor: Sql


TaxFormula = Callable[[TaxInputs], Taxes]


def in_invoice_currency(line: TaxInputs) -> Taxes:
    """Compute duty on the amount plus the harbour fee, and VAT on that sum plus the duty."""
    duty_base = f"({line.amount} + {line.fee})"
    return Taxes(
        f"{duty_base} * {line.duty_rate}",
        f"{duty_base} * (1 + {line.duty_rate})",
        line.vat_rate,
    )


def vat_in_local_currency(line: TaxInputs) -> Taxes:
    """Compute duty in the invoice currency, and convert VAT at the declared exchange rate."""
    duty, vat_base, vat_rate = in_invoice_currency(line)
    return Taxes(duty, f"{vat_base} * {vat_rate}", line.fx)


def in_local_currency(line: TaxInputs) -> Taxes:
    """Compute both taxes in local currency. The fee is added to the VAT base unconverted."""
    duty = f"cast({in_invoice_currency(line).duty} * {line.fx} AS decimal(36,16))"
    return Taxes(
        duty, f"{duty} + ({line.amount} * {line.fx} + {line.fee})", line.vat_rate
    )
