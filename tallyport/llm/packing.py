"""Pack document pieces into as few training sequences as the packing plan allows.

Only the length histogram is collected to the driver, and only the resulting plan is broadcast back.
The n-th piece of a given length takes the plan's n-th slot for that length, so pieces are not
shuffled and a dominant length causes no skew.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.llm.packing_plan import Layout, plan_layouts
from tallyport.llm.workspace import keep
from tallyport.operators.frames import with_columns, project, summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.operators.windows import ROWS_THROUGH_CURRENT, over

# Maximum number of runs (three numbers each) to broadcast. Above this, a shuffle join is used.
MAX_BROADCAST_RUNS = 500_000

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "first_sequence",
    "first_offset",
    "copies",
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Raises
    ``ValueError`` if a ``length`` is null or not between 1 and ``capacity``. Pieces of equal length,
    including duplicate rows, are placed in storage order. Existing ``sequence_id`` and ``offset``
    columns are replaced, all others are preserved, and empty input produces empty output.
    """
    spark = pieces.sparkSession
    nested = project(
        pieces.drop("sequence_id", "offset"), piece="struct(*)", length="int(length)"
    )
    id_columns = {
        "part": "spark_partition_id()",
        "row_no": "monotonically_increasing_id()",
    }
    # Sort by hash first, since ascending lengths would make a Parquet writer build huge pages.
    numbered = keep(
        with_columns(
            nested.sortWithinPartitions(F.hash("length"), "length"), **id_columns
        )
    )

    # A run is all pieces of one length in one partition; their row numbers are consecutive.
    runs = summarize(
        numbered, ["part", "length"], first_row="min(row_no)", size="count(*)"
    )
    preceding_count = (
        f"sum(size) {over(['length'], ['part'], ROWS_THROUGH_CURRENT)} - size"
    )
    runs = keep(
        project(runs, "part", "length", "size", shift=f"{preceding_count} - first_row")
    )
    placements = np.array(
        [*_iter_placements(plan_layouts(_build_length_histogram(runs, capacity)))],
        np.int64,
    )
    placements = spark.createDataFrame(
        pa.table(
            list(placements.reshape(-1, len(_PLACEMENT_COLUMNS)).T), _PLACEMENT_COLUMNS
        )
    )
    if runs.count() <= MAX_BROADCAST_RUNS:
        runs = F.broadcast(runs)

    ranked = with_columns(
        skew_safe_join(numbered, runs, ["part", "length"], "inner"),
        rank="row_no + shift",
    )
    joined = ranked.join(F.broadcast(placements), "length")
    return project(
        joined.filter("rank BETWEEN first_rank AND last_rank"),
        "piece.*",
        sequence_id="first_sequence + (rank - first_rank) DIV copies",
        offset="first_offset + (rank - first_rank) % copies * length",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = "sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    return project(
        summarize(packed, ["sequence_id"], pieces=sorted_pieces),
        "sequence_id",
        ids="aggregate(pieces.ids, X'', (so_far, next) -> concat(so_far, next))",
        doc_ids="pieces.doc_id",
        lengths="pieces.length",
    )


def _build_length_histogram(runs: DataFrame, capacity: int) -> np.ndarray:
    normalized_runs = with_columns(
        runs, length=f"if(length BETWEEN 1 AND {capacity}, length, 0)"
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in summarize(
        normalized_runs, ["length"], size="sum(size)"
    ).collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _iter_placements(layouts: list[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield a placement per layout and length, with the rank range of the pieces assigned to it."""
    assigned_counts, sequence_id = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.pieces.items():
            first_rank = assigned_counts[length]
            assigned_counts[length] += copies * layout.repeats
            yield length, first_rank, assigned_counts[
                length
            ] - 1, sequence_id, offset, copies
            offset += copies * length
        sequence_id += layout.repeats
