"""Distributed forward fill for files whose rows may span many partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyport.functions.sql import Sql
from tallyport.operators.frames import with_columns, project, summarize
from tallyport.operators.skew import get_group_limit
from tallyport.operators.windows import ROWS_BEFORE_CURRENT, ROWS_THROUGH_CURRENT, over
from tallyport.storage.scratch import materialize

# Minimum block size for summaries, which keeps the recursion shallow even with a low group limit.
_MIN_SUMMARIES_PER_BLOCK = 256


def last_value(column: str, position: str) -> Sql:
    """Return an aggregate for the last non-null value of ``column``, ordered by ``position``."""
    return f"max_by({column}, if({column} IS NULL, NULL, {position}))"


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    file_column: str,
    position: str,
    start: int | None = None,
) -> DataFrame:
    """Replace each null in ``columns`` with the last preceding non-null value in the same file.

    ``file_column`` identifies the file and ``position`` is an integer column that is unique within
    it; neither may be null. Files are split into blocks of consecutive positions. One summary row
    per block provides the values carried into later blocks, so the rows are shuffled once and no
    task holds a whole file. If a file is so long or its positions so sparse that it has too many
    summaries, these are split into blocks recursively.

    Rows before position ``start`` supply fill values but are neither shuffled nor returned.
    """
    file_ranges = summarize(
        df, [file_column], low=f"min({position})", high=f"max({position})"
    )
    if start is not None:
        file_ranges = file_ranges.filter(f"high >= {start}")
    min_position, max_span = file_ranges.selectExpr(
        "min(low)", "max(double(high) - low)"
    ).first()
    relevant_rows = df.filter(f"{position} >= {min_position or 0}")
    size = get_group_limit(df.sparkSession)
    return _fill_in_blocks(
        relevant_rows,
        columns,
        file_column,
        position,
        ROWS_THROUGH_CURRENT,
        size,
        max_span or 0,
        start,
    )


def _fill_in_blocks(
    df: DataFrame,
    columns: Sequence[str],
    file_column: str,
    position: str,
    frame: str,
    size: int,
    max_span: float,
    start: int | None = None,
) -> DataFrame:
    """Fill each row with the last non-null values in its window ``frame``.

    ``max_span`` is an upper bound on the range of positions in any file.
    """
    block_column = f"_{position}_block"
    block_key = [block_column, file_column]
    offset = f"({position} - {start or 0})"
    with_blocks = with_columns(
        df, **{block_column: f"({offset} - pmod({offset}, {size})) DIV {size}"}
    )

    summaries = summarize(
        with_blocks, block_key, **{c: last_value(c, position) for c in columns}
    )
    max_summaries = max(size, _MIN_SUMMARIES_PER_BLOCK)
    if max_span / size > max_summaries:
        initial_values = _fill_in_blocks(
            materialize(summaries),
            columns,
            file_column,
            block_column,
            ROWS_BEFORE_CURRENT,
            max_summaries,
            max_span / size,
        )
    else:
        preceding_window = over([file_column], [block_column], ROWS_BEFORE_CURRENT)
        initial_values = with_columns(
            summaries, **{c: f"last({c}, true) {preceding_window}" for c in columns}
        )
    carried = project(
        initial_values, *block_key, **{f"_carried_{c}": c for c in columns}
    )

    output_rows = (
        with_blocks if start is None else with_blocks.filter(f"{position} >= {start}")
    )
    block_window = over(block_key, [position], frame)
    fill_exprs = {
        c: f"coalesce(last({c}, true) {block_window}, _carried_{c})" for c in columns
    }
    return project(
        output_rows.join(carried.hint("shuffle_hash"), block_key),
        **{column: fill_exprs.get(column, column) for column in df.columns},
    )
