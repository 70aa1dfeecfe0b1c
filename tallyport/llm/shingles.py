"""Hashed word shingle sets, their MinHash signatures and their pairwise intersection sizes."""

import hashlib
from collections.abc import Sequence

import numpy as np

from tallyport.llm.arrays import bounds, distinct, splitmix64, owners, segment_positions
from tallyport.llm.words import split_words

SKETCH_TOKENS = 128

_SHINGLES_PER_BATCH = 2_048


def compute_shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``width`` words.

    A shorter text has a single shingle of all its words, and a text without words has none.
    """
    words = split_words(texts)
    hashes = np.pad(words.hashes(), (0, width))
    remaining_words = np.repeat(words.counts, words.counts) - segment_positions(
        words.counts
    )
    shingles = np.zeros(len(remaining_words), np.uint64)
    for offset in range(width):
        shingles = splitmix64(
            shingles
            + hashes[offset : offset + len(shingles)] * (remaining_words > offset)
        )
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        distinct(shingles[start : start + size])
        for start, size in zip(bounds(words.counts), sizes)
    ]


def set_id(shingles: np.ndarray) -> bytes:
    """Return a 128-bit fingerprint for detecting identical shingle sets."""
    return hashlib.sha256(shingles).digest()[:16]


def compute_minhash_tokens(shingles: np.ndarray, trees: int) -> tuple[list[int], bytes]:
    """Return one 64-bit MinHash token per tree and a sketch of extra tokens reduced to a byte each.

    The probability that two sets agree on a token equals their Jaccard similarity.
    """
    multipliers = (
        splitmix64(np.arange(1, trees + SKETCH_TOKENS + 1, dtype=np.uint64)) | 1
    )
    root_tokens = _compute_min_hashes(shingles, multipliers[:trees])
    sketch = _compute_min_hashes(
        shingles.astype(np.uint32), multipliers[trees:].astype(np.uint32)
    )
    return (
        root_tokens.view(np.int64).tolist(),
        splitmix64(sketch.astype(np.uint64)).astype(np.uint8).tobytes(),
    )


def _compute_min_hashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum hash under the pseudorandom permutation defined by each odd multiplier."""
    starts = range(0, len(shingles), _SHINGLES_PER_BATCH)
    batches = (shingles[start : start + _SHINGLES_PER_BATCH] for start in starts)
    return np.min(
        [(multipliers[:, None] * batch).min(axis=1) for batch in batches], axis=0
    )


def compute_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes of ``sets``."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    is_duplicate = np.pad(np.diff(shingles[order]) == 0, 1)
    is_shared = is_duplicate[1:] | is_duplicate[:-1]
    rows = owners(sizes)[order[is_shared]]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, columns[-1] + 1 if len(columns) else 0, _SHINGLES_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_BATCH]))
        incidence = np.zeros((len(sets), columns[batch][-1] - start + 1), np.float32)
        incidence[rows[batch], columns[batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
