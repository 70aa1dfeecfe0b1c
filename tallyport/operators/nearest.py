"""Exact greedy nearest-value matching of two tables, without a cross join per key."""

from collections.abc import Sequence
from functools import partial
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyport.functions.sql import Sql, case_when, present
from tallyport.operators import greedy
from tallyport.operators.alignment import pair_by_position
from tallyport.operators.frames import with_columns, project, union_by_name, summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.operators.skew import get_group_limit
from tallyport.operators.windows import (
    ROWS_BEFORE_CURRENT,
    add_row_number,
    over,
    add_running_total,
)
from tallyport.storage.scratch import materialize, materialize_pass

# Pickle by value so that this package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(greedy)

# A point is only a few numeric fields, so a task can hold many more points than regular rows.
_POINTS_PER_ROW = 10

_SIDE_FILTERS = ("is_left", "NOT is_left")
_SIDE_ID_COLUMNS = {
    "left_id": "if(is_left, id, NULL)",
    "right_id": "if(is_left, NULL, id)",
}


def pair_by_nearest(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Within each key, pair the closest unmatched left and right points until one side is exhausted.

    ``points_df`` has the keys, ``is_left``, a bigint ``value`` and a bigint ``id`` that is unique
    per side. It must not contain nulls and is read more than once. Ties are broken by the lowest
    left id, then the lowest right id. The result has the keys, ``left_id``, ``right_id``, ``gap``
    and ``pick_no``; an unmatched point has only its keys and its own id.

    Equal values are paired by position, which handles most points without a Python UDF. A key's
    remaining points are paired in a single task if they fit. Otherwise they are split into slices,
    each of which emits the pairs that no other slice can affect, until the remainder fits.
    """
    exact_match_df = materialize(
        pair_by_position(
            project(points_df.where("is_left"), *keys, "value", left_id="id"),
            project(points_df.where("NOT is_left"), *keys, "value", right_id="id"),
            [*keys, "value"],
            ["left_id"],
            ["right_id"],
        )
    )
    is_matched = present("left_id", "right_id")
    remaining_df = project(
        exact_match_df.where(f"NOT {is_matched}"),
        *keys,
        "value",
        is_left="left_id IS NOT NULL",
        id="coalesce(left_id, right_id)",
    )
    nearest_df = _pair_unequal_values(remaining_df, keys)
    pairs_df = union_by_name(
        project(
            exact_match_df.where(is_matched), *keys, "0L AS gap", "left_id", "right_id"
        ),
        nearest_df,
    )
    unmatched_df = project(
        _exclude_paired_points(remaining_df, nearest_df), *keys, **_SIDE_ID_COLUMNS
    )
    return union_by_name(
        add_row_number(pairs_df, keys, ["gap", "left_id", "right_id"], "pick_no"),
        unmatched_df,
    )


def _pair_unequal_values(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    capacity = get_group_limit(points_df.sparkSession) * _POINTS_PER_ROW
    pair_dfs = []
    for iteration in count():
        sizes_df = summarize(
            points_df, keys, _size="count(*)", _lefts="count_if(is_left)"
        )
        two_sided_keys_df = sizes_df.where("_lefts > 0 AND _lefts < _size")
        matchable_df = materialize(
            skew_safe_join(points_df, two_sided_keys_df, keys, "inner")
        )
        small_groups_df = with_columns(
            matchable_df.where(f"_size <= {capacity}"), _part="0L", unsure="false"
        )
        pair_dfs.append(_pair_within_partitions(small_groups_df, keys))

        points_df = matchable_df.where(f"_size > {capacity}").drop("_size", "_lefts")
        if points_df.isEmpty():
            break
        pair_dfs.append(
            _pair_skewed_keys(
                points_df, keys, capacity // 2, shifted=iteration % 2 == 1
            )
        )
        points_df = materialize_pass(_exclude_paired_points(points_df, pair_dfs[-1]))
    return union_by_name(*pair_dfs)


def _pair_within_partitions(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    partition_keys = [*keys, "_part"]
    sorted_df = (
        project(points_df, *partition_keys, *greedy.POINT_COLUMNS)
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys, "value", "id")
    )
    schema = project(
        points_df, *keys, gap="value", left_id="id", right_id="id"
    ).schema.toNullable()
    pair_batches = partial(greedy.pair_slices, schema=to_arrow_schema(schema))
    return materialize(sorted_df.mapInArrow(pair_batches, schema))


def _pair_skewed_keys(
    points_df: DataFrame, keys: Sequence[str], half_capacity: int, shifted: bool
) -> DataFrame:
    """Run one matching pass over the keys too large for one task, range-partitioned by value.

    Points flagged ``unsure`` represent what a partition cannot see: the points outside its range,
    and the duplicates of a value beyond ``half_capacity``. Alternate passes shift the boundaries by
    half a partition, so a key's closest pair cannot be split in two consecutive passes.
    """
    value_keys = [*keys, "value"]
    numbered_df = materialize(add_row_number(points_df, value_keys, ["id"], "_copy"))
    capped_df = numbered_df.where(f"_copy <= {half_capacity}")
    histogram_df = materialize(
        summarize(capped_df, [*value_keys, "is_left"], id="min(id)", _copies="count(*)")
    )
    cumulative_df = add_running_total(
        histogram_df, keys, ["value"], "_copies", "_reached"
    )
    partitioned_df = materialize(
        with_columns(
            cumulative_df,
            _part=f"(_reached + {half_capacity * shifted}) DIV {2 * half_capacity}",
        )
    )

    assigned_df = skew_safe_join(
        capped_df, project(partitioned_df, *value_keys, "_part"), value_keys, "inner"
    )
    boundary_df = _find_boundary_points(partitioned_df, keys)
    adjacent_df = skew_safe_join(
        points_df,
        _find_adjacent_values(union_by_name(partitioned_df, boundary_df), keys),
        value_keys,
        "inner",
    )
    return union_by_name(
        _pair_within_partitions(
            union_by_name(
                with_columns(assigned_df, unsure=f"_copy = {half_capacity}"),
                boundary_df,
            ),
            keys,
        ),
        _pair_adjacent_runs(materialize(adjacent_df), keys),
    ).distinct()


def _find_boundary_points(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the nearest left and right points below and above each partition, flagged ``unsure``."""
    endpoint_aggs, nearest_exprs = {}, []
    for agg_func, order_expr in (("max", "_part"), ("min", "-_part")):
        for side in ("true", "false"):
            name = f"_{agg_func}_{side}"
            endpoint_aggs[name] = (
                f"{agg_func}(struct(value, is_left, id)) FILTER (WHERE is_left = {side})"
            )
            nearest_exprs.append(
                f"last({name}, true) {over(keys, [order_expr], ROWS_BEFORE_CURRENT)}"
            )
    partition_keys = [*keys, "_part"]
    boundary_df = project(
        summarize(histogram_df, partition_keys, **endpoint_aggs),
        *partition_keys,
        outside=f"array({', '.join(nearest_exprs)})",
    )
    return project(
        boundary_df, *partition_keys, "inline(array_compact(outside))", unsure="true"
    )


def _find_adjacent_values(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the values that have a unique nearest opposite-side value, added as ``_partner``.

    ``_rival`` is the distance to the nearest opposite-side value in the other direction, if any.
    """

    def last_opposite_value(order_expr: Sql) -> Sql:
        window = over([*keys, "_part"], [order_expr], ROWS_BEFORE_CURRENT)
        last_left, last_right = (
            f"last(if({side_filter}, value, NULL), true) {window}"
            for side_filter in _SIDE_FILTERS
        )
        return f"if(is_left, {last_right}, {last_left})"

    neighbours_df = with_columns(
        histogram_df,
        _below=last_opposite_value("value"),
        _above=last_opposite_value("-value"),
    )
    nearest_value = case_when(
        ("_below IS NULL OR _above - value < value - _below", "_above"),
        ("_above IS NULL OR _above - value > value - _below", "_below"),
    )
    adjacent_df = project(
        neighbours_df.where(present("_copies")),
        *keys,
        "value",
        _partner=nearest_value,
        _rival=f"_above - _below - abs(value - {nearest_value})",
    )
    return adjacent_df.where(present("_partner"))


def _pair_adjacent_runs(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair adjacent left-only and right-only runs of any length, from their boundary outwards.

    Pairing stops at the first pair for which a point beyond either run is at least as close.
    """
    run_keys = [*keys, "_partner", "_is_below"]
    points_df = with_columns(points_df, _is_below="value < _partner")
    boundaries_df = summarize(
        points_df, run_keys, _border="least(max(value), _partner)"
    )
    ranked_df = add_row_number(
        points_df, run_keys, ["abs(value - _partner)", "id"], "_rank"
    )
    id_aggs = {name: f"max({id_expr})" for name, id_expr in _SIDE_ID_COLUMNS.items()}
    pairs_df = summarize(
        skew_safe_join(ranked_df, boundaries_df, run_keys, "inner"),
        [*keys, "_border", "_rank"],
        gap="max(value) - min(value)",
        _rival="min(_rival)",
        **id_aggs,
    )
    confirmed_df = pairs_df.where(
        f"{present(*id_aggs)} AND (_rival IS NULL OR gap < _rival)"
    )
    return materialize(project(confirmed_df, *keys, "gap", *id_aggs))


def _exclude_paired_points(points_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    paired_ids_df = project(
        pairs_df, "stack(2, true, left_id, false, right_id) AS (is_left, id)"
    )
    return skew_safe_join(points_df, paired_ids_df, ["is_left", "id"], "anti")
