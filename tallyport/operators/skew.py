"""Detection of skewed groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyport.functions.sql import Sql, is_in
from tallyport.operators.frames import project, summarize

GROUP_LIMIT_SETTING = "spark.tallyport.maxRowsPerGroup"
DEFAULT_GROUP_LIMIT = 20_000

_MAX_LISTED_GROUPS = 1_000


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group to process together. It never affects results."""
    limit = int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))
    if limit < 1:
        raise ValueError(f"{GROUP_LIMIT_SETTING} must be positive, not {limit}")
    return limit


def build_skew_predicate(df: DataFrame, keys: Sequence[str]) -> Sql | None:
    """Return a predicate matching every group above the size limit, or None if there are none.

    Groups are counted by a hash of their keys to keep the shuffled rows narrow. The predicate may
    also match some small groups, and it matches all groups if there are too many skewed ones to
    list, so callers must only use it to choose between two exact strategies.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    sizes_df = summarize(project(df, digest=key_hash), ["digest"], size="count(*)")
    skewed_groups = sizes_df.filter(f"size > {get_group_limit(df.sparkSession)}").take(
        _MAX_LISTED_GROUPS + 1
    )
    if not skewed_groups:
        return None
    if len(skewed_groups) > _MAX_LISTED_GROUPS:
        return "true"
    return is_in(key_hash, [group.digest for group in skewed_groups])
