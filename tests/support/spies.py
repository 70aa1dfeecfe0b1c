"""Test spies scoped to one SparkSession, since other tests may run concurrently in their own."""

from collections.abc import Iterator
from contextlib import contextmanager
from types import ModuleType
from unittest.mock import patch

from pyspark.sql import SparkSession


@contextmanager
def calls_in(
    spark: SparkSession, module: ModuleType, name: str
) -> Iterator[list[tuple]]:
    """Spy on a function, recording positional arguments when the first is a DataFrame of ``spark``."""
    original, calls = getattr(module, name), []

    def spy(df, *args, **kwargs):
        if df.sparkSession is spark:
            calls.append((df, *args))
        return original(df, *args, **kwargs)

    with patch.object(module, name, spy):
        yield calls
