"""Exact quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyport.functions.sql import any_of
from tallyport.operators.frames import summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.operators.windows import add_running_total
from tallyport.storage.scratch import materialize


def lower_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, /, **percentiles: int
) -> DataFrame:
    """Return each group's ``size`` and the requested nearest-rank ``percentiles`` of ``column``.

    ``column`` must not contain nulls. Spark's exact percentile buffers all of a group's values and
    returns a double; this uses a cumulative histogram instead and preserves the column's type.
    """
    histogram_df = materialize(summarize(df, [*keys, column], copies="count(*)"))
    sizes_df = summarize(histogram_df, keys, size="sum(copies)")
    cumulative_df = add_running_total(histogram_df, keys, [column], "copies", "reached")
    rank_conditions = {
        name: f"size * {percentile:d} BETWEEN (reached - copies) * 100 + 1 AND reached * 100"
        for name, percentile in percentiles.items()
    }
    quantile_rows_df = skew_safe_join(
        cumulative_df, sizes_df, keys, "inner", nulls_match=True
    ).filter(any_of(rank_conditions.values()))
    quantile_aggs = {
        name: f"min(if({condition}, {column}, NULL))"
        for name, condition in rank_conditions.items()
    }
    # Checkpointing drops this join's partitioning, so a later skewed join on the result can be split.
    return materialize(summarize(quantile_rows_df, [*keys, "size"], **quantile_aggs))


def lower_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's ``size`` and ``median``, using the lower middle value for even sizes."""
    return lower_quantiles(df, keys, column, median=50)
