"""Ordered window functions that stay parallel on skewed groups.

Small groups use a regular window. A skewed group is range-partitioned into consecutive slices; each
slice is computed independently and then adjusted by a one-row aggregate of the preceding slices.
The operators count the groups first, so their input should be cheap to read twice.
Rows are sorted ascending by the ``order_by`` expressions, nulls last, and there must be no ties.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.functions.sql import Sql
from tallyport.operators.frames import with_columns, project, summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.operators.skew import build_skew_predicate
from tallyport.storage.scratch import materialize

ROWS_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
ROWS_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

_SLICES_PER_SHUFFLE_PARTITION = 4


class _PrefixScan(NamedTuple):
    """A window function and the expressions that carry its state across slices.

    ``summary`` aggregates a slice, ``carry`` aggregates the ``_summary`` of the preceding slices,
    and ``combine`` merges that ``_carry`` with the function's ``_local`` value within the slice.
    """

    function: Sql
    summary: Sql
    carry: Sql = "sum(_summary)"
    combine: Sql = "coalesce(_carry, 0) + _local"
    frame: str = ROWS_THROUGH_CURRENT


def over(keys: Sequence[str], order_by: Sequence[Sql] = (), frame: str = "") -> Sql:
    """Build an ``OVER`` clause partitioned by ``keys``, ascending by ``order_by`` with nulls last."""
    order_clause = (
        "ORDER BY " + ", ".join(f"{expr} NULLS LAST" for expr in order_by)
        if order_by
        else ""
    )
    return f"OVER (PARTITION BY {', '.join(keys)} {order_clause} {frame})"


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Sql],
    output_col: str,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Add the 1-based row number within each group as ``output_col``.

    ``cluster_by`` is a subset of the keys. Repartitioning by that subset lets a downstream
    aggregation on the same keys avoid another shuffle.
    """
    return _scan(
        df,
        keys,
        order_by,
        output_col,
        _PrefixScan("row_number()", "count(*)"),
        cluster_by,
    )


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Sql],
    value: Sql,
    output_col: str,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value`` within each group. ``value`` must not be null."""
    return _scan(
        df, keys, order_by, output_col, _PrefixScan(f"sum({value})", f"sum({value})")
    )


def add_previous_value(
    df: DataFrame, keys: Sequence[str], order_by: Sql, value: Sql, output_col: str
) -> DataFrame:
    """Add the previous row's ``value`` in each group. ``value`` and ``order_by`` must not be null."""
    lag_scan = _PrefixScan(
        function=f"lag({value})",
        summary=f"max_by({value}, {order_by})",
        carry="last(_summary)",
        combine="coalesce(_local, _carry)",
        frame="",
    )
    return _scan(df, keys, [order_by], output_col, lag_scan)


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Sql],
    output_col: str,
    scan: _PrefixScan,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    window_exprs = {output_col: f"{scan.function} {over(keys, order_by, scan.frame)}"}
    skew_predicate = build_skew_predicate(df, keys)
    if skew_predicate is None:
        return with_columns(
            df.repartition(*cluster_by) if cluster_by else df, **window_exprs
        )

    sliced_df = _assign_range_slices(df.filter(skew_predicate), keys, order_by)
    slice_keys = [*keys, "_slice"]
    carry_df = project(
        summarize(sliced_df, slice_keys, _summary=scan.summary),
        *slice_keys,
        _carry=f"{scan.carry} {over(keys, ['_slice'], ROWS_BEFORE_CURRENT)}",
    )
    local_scan_df = with_columns(
        skew_safe_join(sliced_df, carry_df, slice_keys, "inner", nulls_match=True),
        _local=f"{scan.function} {over(slice_keys, order_by, scan.frame)}",
    )
    skewed_result_df = project(local_scan_df, *df.columns, **{output_col: scan.combine})
    return with_columns(df.filter(f"NOT {skew_predicate}"), **window_exprs).unionByName(
        skewed_result_df
    )


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Sql]
) -> DataFrame:
    """Add a ``_slice`` id that increases with ``order_by``. Checkpointing pins the range boundaries."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.expr(expr).asc_nulls_last() for expr in (*keys, *order_by)]
    partitioned_df = df.repartitionByRange(
        num_partitions * _SLICES_PER_SHUFFLE_PARTITION, *sort_cols
    )
    return materialize(with_columns(partitioned_df, _slice="spark_partition_id()"))
