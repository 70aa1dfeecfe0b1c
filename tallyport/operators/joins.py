"""Skew-safe joins that let Spark split a hot key across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.functions.sql import present


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``lookup_df``, which has few rows per key, to ``df``, which may be heavily skewed.

    Use this instead of a window partitioned by the key, which would put all of a key's rows in one
    task. Adaptive query execution splits a skewed join only if both sides come directly from a
    shuffle, which is not the case for an aggregate joined on its own grouping keys. Null-safe
    equality hashes the keys differently and so forces that shuffle on each side, unless that side
    was itself just joined this way on the same keys.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. Null keys match only with ``nulls_match``.
    """
    aliases = {key: f"_fact_{key}" for key in keys}
    if not nulls_match:
        lookup_df = lookup_df.filter(present(*keys))
    # Keys are listed from coarse to fine, and sorting is faster with the most selective key first.
    join_condition = " AND ".join(f"{key} <=> {aliases[key]}" for key in reversed(keys))
    joined_df = df.join(
        lookup_df.withColumnsRenamed(aliases), F.expr(join_condition), how
    )
    return joined_df if how in ("semi", "anti") else joined_df.drop(*aliases.values())


def fan_out(left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``right_df`` to ``left_df`` when either side may be skewed.

    Spark cannot split the right side of a left outer join, so this unions an inner join for matched
    rows with an anti join for unmatched rows. ``right_df`` is read twice.
    """
    unmatched_df = skew_safe_join(
        left_df, right_df.select(*keys).distinct(), keys, "anti"
    )
    return skew_safe_join(left_df, right_df, keys, "inner").unionByName(
        unmatched_df, allowMissingColumns=True
    )
