"""Greedy nearest-neighbour matching of a bounded slice of 1-D points within a Spark task.

This module is pickled by value for the executors, so it must not import the rest of the package.
"""

import heapq
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa

POINT_COLUMNS = ("value", "is_left", "id", "unsure")

_ROWS_PER_BATCH = 10_000


def pair_slices(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Match sorted (keys, slice, point columns) rows into (keys, gap, left id, right id) batches."""
    num_point_cols = len(POINT_COLUMNS)
    rows = (
        row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))
    )
    output_rows = (
        (*group_key[:-1], *pair)
        for group_key, group_rows in groupby(rows, lambda row: row[:-num_point_cols])
        for pair in find_certain_pairs(row[-num_point_cols:] for row in group_rows)
    )
    while chunk := list(islice(output_rows, _ROWS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def find_certain_pairs(
    points: Iterable[tuple[int, bool, int, bool]],
) -> Iterator[tuple[int, int, int]]:
    """Yield the (gap, left id, right id) pairs that do not depend on any unresolved point.

    Points must be sorted by value and id, and points with the same value must be on the same side.
    Unresolved points (flagged ``unsure``) represent rows whose match is decided by other slices. A
    pair is deferred if an unresolved point would be a better match for either endpoint, and both
    endpoints then become unresolved too.
    """
    unresolved_by_side: dict[bool, list[tuple[int, int]]] = {True: [], False: []}
    values, is_left, pending_ids = [], [], []
    for value, side, row_id, is_unresolved in points:
        if is_unresolved:
            unresolved_by_side[side].append((value, row_id))
        elif values and values[-1] == value:
            pending_ids[-1].append(row_id)
        else:
            values.append(value)
            is_left.append(side)
            pending_ids.append(deque([row_id]))

    def get_sort_key(idx: int, other_value: int, other_id: int) -> tuple[int, int, int]:
        gap = abs(values[idx] - other_value)
        head_id = pending_ids[idx][0]
        return (gap, head_id, other_id) if is_left[idx] else (gap, other_id, head_id)

    def has_better_unresolved_match(idx: int, pair: tuple[int, int, int]) -> bool:
        candidates = unresolved_by_side[not is_left[idx]]
        gap = pair[0]
        at_bound_idx = bisect_left(candidates, (values[idx] - gap,))
        past_bound_idx = bisect_left(candidates, (values[idx] - gap + 1,))
        return any(
            get_sort_key(idx, *candidates[i]) < pair
            for i in (at_bound_idx, past_bound_idx)
            if i < len(candidates)
        )

    # The closest pair is always adjacent in sort order, so only adjacent pairs go on the heap.
    heap: list[tuple[tuple[int, int, int], int, int]] = []
    prev_idx = {idx: idx - 1 for idx in range(len(values) + 1)}
    next_idx = {idx: idx + 1 for idx in range(-1, len(values))}

    def link_and_push(low: int, high: int) -> None:
        next_idx[low], prev_idx[high] = high, low
        if low >= 0 and high < len(values) and is_left[low] != is_left[high]:
            heapq.heappush(
                heap, (get_sort_key(low, values[high], pending_ids[high][0]), low, high)
            )

    for idx in range(1, len(values)):
        link_and_push(idx - 1, idx)
    while heap:
        pair, low, high = heapq.heappop(heap)
        if not (pending_ids[low] and pending_ids[high]):
            continue
        if pair == get_sort_key(low, values[high], pending_ids[high][0]):
            if has_better_unresolved_match(low, pair) or has_better_unresolved_match(
                high, pair
            ):
                for idx in (low, high):
                    insort(
                        unresolved_by_side[is_left[idx]],
                        (values[idx], pending_ids[idx][0]),
                    )
                    pending_ids[idx].clear()
            else:
                pending_ids[low].popleft()
                pending_ids[high].popleft()
                yield pair
        link_and_push(
            low if pending_ids[low] else prev_idx[low],
            high if pending_ids[high] else next_idx[high],
        )
