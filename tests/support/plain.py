"""Pure-Python reference cleaning rules, for jobs that cannot be expressed in SQL."""

import re
from collections.abc import Iterable, Iterator
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from tallyport.schemas import HEADER_COLUMNS

_NUMBER_PATTERN = r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *"


def forward_fill(lines: Iterable[dict]) -> Iterator[dict]:
    last_values = {}
    for line in lines:
        last_values |= {
            column: line[column]
            for column in HEADER_COLUMNS
            if line[column] is not None
        }
        yield line | last_values | (
            {"country": "PE"} if last_values.get("country") == "PER" else {}
        )


def reference_parse_number(text: str | None) -> Decimal | None:
    if not re.fullmatch(_NUMBER_PATTERN, text or "") or abs(Decimal(text)) >= 1e12:
        return None
    return Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def reference_parse_date(text: str | None) -> date | None:
    try:
        return datetime.strptime(text or "", "%d.%m.%Y").date()
    except ValueError:
        return None
