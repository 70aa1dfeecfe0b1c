"""Helpers for testing queries against a few hand-written rows."""

from collections import Counter
from collections.abc import Callable
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from tests.support.frames import to_multiset, collect_records


def shown(df: DataFrame, *columns: str) -> Counter:
    """Return the rows as a multiset, with decimals as floats and dates and timestamps as strings."""
    converters: dict[type, Callable] = {Decimal: float, date: str}

    def normalize(value: object) -> object:
        return next(
            (
                convert(value)
                for value_type, convert in converters.items()
                if isinstance(value, value_type)
            ),
            value,
        )

    return to_multiset(
        map(normalize, row.values())
        for row in collect_records(df.selectExpr(*columns or "*"))
    )
