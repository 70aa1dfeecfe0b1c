"""One-to-one pairing of rows from two tables with duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyport.functions.sql import present
from tallyport.operators.frames import with_columns, project, union_by_name, summarize
from tallyport.operators.windows import add_row_number


def pair_by_position(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: Sequence[str],
    right_order: Sequence[str],
) -> DataFrame:
    """Pair the n-th left row of each key with its n-th right row.

    A key with l left rows and r right rows yields max(l, r) rows, numbered by ``occurrence``, with
    nulls for the missing side. Rows with a null key are dropped. The inputs must have no columns in
    common except the keys. They are unioned rather than joined, so numbering and pairing share a
    single shuffle.
    """
    value_columns = {
        "_left": [column for column in left.columns if column not in keys],
        "_right": [column for column in right.columns if column not in keys],
    }

    def pack_side(df: DataFrame, side: str) -> DataFrame:
        struct_column = {side: f"struct({', '.join(value_columns[side])})"}
        return project(
            df.filter(present(*keys)),
            *keys,
            _is_left=str(side == "_left"),
            **struct_column,
        )

    # Spark sorts fastest when the 8-byte sort prefix decides the order, so lead with a key hash.
    unioned = with_columns(
        union_by_name(pack_side(left, "_left"), pack_side(right, "_right")),
        _hash=f"xxhash64({', '.join(keys)})",
    )
    numbered = add_row_number(
        unioned,
        ["_hash", *keys, "_is_left"],
        [*(f"_left.{c}" for c in left_order), *(f"_right.{c}" for c in right_order)],
        "occurrence",
        cluster_by=["_hash"],
    )
    paired = summarize(
        numbered,
        ["_hash", *keys, "occurrence"],
        **{side: f"first({side}, true)" for side in value_columns},
    )
    return project(paired, *keys, "occurrence", "_left.*", "_right.*")
