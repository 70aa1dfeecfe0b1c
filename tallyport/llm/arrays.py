"""NumPy helpers for ragged arrays, stored as one flat array split into segments of given sizes."""

import numpy as np
import pandas as pd
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct ``values``. Sorting is faster than ``np.unique``'s hashing."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def number(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize ``values`` into the sorted distinct values and each value's index among them."""
    codes, uniques = pd.factorize(values, size_hint=min(len(values), 1 << 18))
    order = np.argsort(uniques)
    ranks = np.empty(len(uniques), np.int32)
    ranks[order] = np.arange(len(uniques), dtype=np.int32)
    return uniques[order], ranks[codes]


def find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the ascending ``sorted_values``, or -1 if not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.searchsorted(sorted_values, targets).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == targets, indices, -1)


def bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    offsets = bounds(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each segment along the last axis. Empty segments sum to 0."""
    sums = np.zeros((*values.shape[:-1], len(sizes)), values.dtype)
    non_empty = sizes > 0
    sums[..., non_empty] = np.add.reduceat(
        values, bounds(sizes)[:-1][non_empty], axis=-1
    )
    return sums


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Convert the segments to an Arrow list array."""
    return pa.ListArray.from_arrays(bounds(sizes).astype(np.int32), values)


def from_list_array(lists: pa.ChunkedArray) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each list in an Arrow column."""
    return [item.values.to_numpy() for item in lists]


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.sum(axis=1) > adjacency.diagonal()
    while unvisited.any():
        root = unvisited.argmax()
        frontier = [root]
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
