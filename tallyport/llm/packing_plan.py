"""Plan sequence layouts from a histogram of piece lengths, using non-negative least squares.

Implements Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Lengths
are binned so that all patterns of a few pieces can be enumerated even for long sequences. Neither
the running time nor the size of the plan depends on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from operator import attrgetter
from typing import NamedTuple

import numpy as np

# Reserve one in this many pieces of each length, so leftovers can be packed with pieces of any size.
_RESERVE = 10


class Layout(NamedTuple):
    """``repeats`` identical sequences, with their piece counts by length and free space (``room``)."""

    room: int
    repeats: int
    pieces: Counter

    def adding(self, length: int, copies: int, repeats: int) -> "Layout":
        """Return a layout of ``repeats`` sequences, each with ``copies`` more pieces of ``length``."""
        return Layout(
            self.room - length * copies,
            repeats,
            self.pieces + Counter({length: copies}),
        )


def plan_layouts(histogram: np.ndarray, bins: int = 64, depth: int = 6) -> list[Layout]:
    """Return layouts holding exactly ``histogram[n]`` pieces of each length n, from 1 to the capacity.

    Every pattern of up to ``depth`` bins that fills a sequence gets a repeat count, which is fitted
    to the histogram and rounded. Leftover pieces are packed by best fit. Plans are built with and
    without reserving pieces for the best-fit step, and the one with fewer sequences is returned.
    """
    capacity = len(histogram) - 1
    bins = min(bins, capacity)
    bin_by_length = np.rint(np.arange(capacity + 1) * bins / capacity).astype(int)
    patterns = np.array(
        [
            [*parts, *[0] * (depth - len(parts))]
            for parts in _integer_partitions(bins, depth)
        ]
    )

    def build_plan(reserve: np.ndarray | int) -> list[Layout]:
        remaining, layouts = histogram - reserve, []
        repeats = np.rint(fit_repeats(patterns, np.bincount(bin_by_length, remaining)))
        for pattern_idx in np.flatnonzero(repeats):
            slots = [
                np.flatnonzero(bin_by_length == size)
                for size in patterns[pattern_idx]
                if size
            ]
            layouts += _fill_pattern(slots, int(repeats[pattern_idx]), remaining)
        return _pack_best_fit(remaining + reserve, layouts)

    plans = build_plan(0), build_plan(histogram // _RESERVE)
    return min(plans, key=lambda layouts: sum(layout.repeats for layout in layouts))


def _integer_partitions(
    total: int, max_terms: int, max_value: int | None = None
) -> Iterator[tuple[int, ...]]:
    """Yield the partitions of ``total`` into at most ``max_terms`` non-increasing terms."""
    if total == 0:
        yield ()
        return
    for first in range(min(total, max_value or total), (total - 1) // max_terms, -1):
        yield from (
            (first, *rest)
            for rest in _integer_partitions(total - first, max_terms - 1, first)
        )


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts for ``patterns`` (rows of bins) that best match ``counts``.

    Uses the Lawson-Hanson active-set method. Each bin's error is weighted by its size, because a
    long leftover piece costs more than a short one. Bin 0, which pads patterns, has zero weight.
    """
    sizes = np.arange(len(counts))
    target = counts * sizes
    active = np.empty(0, int)
    repeats = np.empty(0)
    residual = target
    for _ in range(20 * len(counts)):
        gains = (residual * sizes)[patterns].sum(axis=1)
        gains[active] = 0
        if gains.max() <= 1e-9 * target.sum():
            break
        active = np.append(active, gains.argmax())
        repeats = np.append(repeats, 0)
        while True:
            design_matrix = (patterns[active][:, :, None] == sizes).sum(
                axis=1
            ).T * sizes[:, None]
            solution = np.linalg.lstsq(design_matrix, target)[0]
            if (solution > 0).all():
                break
            step_sizes = np.where(
                solution > 0, np.inf, repeats / np.maximum(repeats - solution, 1e-30)
            )
            repeats = np.delete(
                repeats + step_sizes.min() * (solution - repeats), step_sizes.argmin()
            )
            active = np.delete(active, step_sizes.argmin())
        repeats = solution
        residual = target - design_matrix @ solution
    return np.bincount(active, repeats, len(patterns))


def _fill_pattern(
    slots: list[np.ndarray], repeats: int, remaining: np.ndarray
) -> Iterator[Layout]:
    """Yield layouts of exact lengths for a pattern whose ``slots`` are bins of lengths.

    The pieces used are subtracted from ``remaining`` in place.
    """
    while repeats and (layout := _choose_slot_lengths(slots, remaining.copy())):
        num_sequences = min(
            repeats,
            *(int(remaining[n]) // copies for n, copies in layout.pieces.items()),
        )
        for length, copies in layout.pieces.items():
            remaining[length] -= copies * num_sequences
        repeats -= num_sequences
        yield layout._replace(repeats=num_sequences)


def _choose_slot_lengths(
    slots: list[np.ndarray], available: np.ndarray
) -> Layout | None:
    """Build one full sequence of the pattern from the ``available`` pieces, or return None.

    Each slot takes the length that lets the later slots waste the least space, with ties broken by
    the highest available count.
    """
    layout = Layout(len(available) - 1, 1, Counter())
    for slot_idx in range(len(slots)):
        lengths, *later_slots = (
            options[available[options] > 0] for options in slots[slot_idx:]
        )
        if not all(map(len, later_slots)):
            return None
        lengths = lengths[
            lengths + sum(options[0] for options in later_slots) <= layout.room
        ]
        if not len(lengths):
            return None
        free_space = layout.room - lengths
        if len(later_slots) == 1:
            waste = (
                free_space
                - later_slots[0][
                    np.searchsorted(later_slots[0], free_space, side="right") - 1
                ]
            )
        else:
            waste = (free_space - sum(options[-1] for options in later_slots)).clip(
                min=0
            )
        length = int(lengths[np.lexsort((-available[lengths], waste))[0]])
        layout = layout.adding(length, 1, 1)
        available[length] -= 1
    return None if layout.room else layout


def _pack_best_fit(remaining: np.ndarray, layouts: list[Layout]) -> list[Layout]:
    """Pack the ``remaining`` pieces using best-fit decreasing, adding new sequences as needed."""
    capacity = len(remaining) - 1
    by_free_space = attrgetter("room")
    layouts = sorted(layouts, key=by_free_space)
    for length in np.flatnonzero(remaining)[::-1].tolist():
        num_pending = int(remaining[length])
        while num_pending:
            best_fit_idx = bisect_left(layouts, length, key=by_free_space)
            empty_layout = Layout(capacity, num_pending, Counter())
            layout = (
                layouts.pop(best_fit_idx)
                if best_fit_idx < len(layouts)
                else empty_layout
            )
            copies = min(layout.room // length, num_pending)
            num_filled = min(layout.repeats, num_pending // copies)
            num_pending -= copies * num_filled
            insort(
                layouts, layout.adding(length, copies, num_filled), key=by_free_space
            )
            if layout.pieces and num_filled < layout.repeats:
                insort(
                    layouts,
                    layout._replace(repeats=layout.repeats - num_filled),
                    key=by_free_space,
                )
    return layouts
