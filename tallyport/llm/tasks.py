"""Helpers for running NumPy code in Spark tasks on size-bounded batches of rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = Iterable[tuple]

# Batches of this size keep the arrays derived from them in the CPU cache.
SLICE_BYTES = 1 << 19

# Fixed per-row overhead, so that a batch of empty texts is also bounded.
_BYTES_PER_ROW = 256

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size unless it is already configured, and return ``df``.

    The executor and its Python worker both hold an Arrow batch in memory, although only a small
    slice is processed at a time.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    return df


def batch_by_bytes(rows: Rows, size: int = SLICE_BYTES) -> Iterator[list[tuple]]:
    """Yield batches of consecutive rows with about ``size`` bytes of binary data. No row is split."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += _BYTES_PER_ROW + sum(
            len(value) for value in row if isinstance(value, bytes)
        )
        if batch_bytes >= size:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_text_batches(
    text: Column | str, func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to batches of whole texts as an Arrow UDF of the given ``return_type``."""

    def process_batch(texts: pa.Array) -> pa.Array:
        batches = batch_by_bytes((value.as_py(),) for value in texts)
        results = [func([value for (value,) in rows]) for rows in batches]
        release_memory()
        return pa.concat_arrays(results)

    return F.arrow_udf(process_batch, return_type)(to_utf8_bytes(text))


def map_rows(df: DataFrame, func: Callable[[Rows], Rows], schema: str) -> DataFrame:
    """Stream each partition through ``func``. Best suited to rows that hold a text or an array."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            tuple(value.as_py() for value in row)
            for batch in batches
            for row in zip(*batch.columns)
        )
        for output_rows in batch_by_bytes(func(rows)):
            yield pa.record_batch(
                [list(column) for column in zip(*output_rows)], schema=arrow_schema
            )
        release_memory()

    return limit_arrow_batch_size(df).mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    func: Callable[[int, Rows], Rows],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Group by the first column and call ``func`` with each key and a stream of its rows.

    The rows exclude the key column. Unlike ``applyInArrow``, this has no per-group overhead and does
    not materialize a group in memory.
    """
    key_column = df.columns[0]

    def process_groups(rows: Rows) -> Rows:
        for key, group_rows in groupby(rows, itemgetter(0)):
            yield from func(key, (row[1:] for row in group_rows))

    return map_rows(
        df.repartition(key_column).sortWithinPartitions(key_column, *order_by),
        process_groups,
        schema,
    )


def release_memory() -> None:
    """Release unused memory to the OS, so a long-lived process does not stay at its peak usage."""
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()
