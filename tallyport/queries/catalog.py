"""Registry of public query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyport.queries import (
    audit,
    declarations,
    findings,
    invoices,
    logistics,
    lookups,
    models,
    pairs,
    rules,
    sources,
    staging,
    streams,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    sources,
    staging,
    audit,
    rules,
    pairs,
    findings,
    declarations,
    invoices,
    lookups,
    logistics,
    updates,
    streams,
    models,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
