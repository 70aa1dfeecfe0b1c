"""Vectorized word splitting and hashing for batches of UTF-8 texts."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyport.llm.arrays import bounds, splitmix64, segment_positions, segment_sums

WHITESPACE = b" \t\n\v\f\r"
WHITESPACE_AND_PUNCTUATION = bytes(
    code for code in range(128) if not chr(code).isalnum()
)

_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64
)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words of a batch of texts as byte ranges of ``data``, with the word count per text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def beginnings(self, size: int) -> "Words":
        """Return the ``size``-byte prefix of each word, skipping shorter words."""
        has_prefix = self.lengths >= size
        counts = segment_sums(has_prefix.astype(np.intp), self.counts)
        return Words(
            self.data, self.starts[has_prefix], np.full(counts.sum(), size), counts
        )

    def hashes(self, keep_case: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each word, lowercasing A-Z unless ``keep_case`` is set."""
        lengths = self.lengths
        data = self.data if keep_case else self.data.lower()
        chunks = np.ndarray(len(data) - _CHUNK_BYTES + 1, "<u8", data, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            content_hashes = splitmix64(
                chunks[starts] & _CHUNK_MASKS[np.minimum(remaining_bytes, _CHUNK_BYTES)]
            )
            return splitmix64(
                content_hashes + remaining_bytes.astype(np.uint64) * _GOLDEN_RATIO
            )

        hashes = hash_chunks(self.starts, lengths)
        long_indices = np.flatnonzero(lengths > _CHUNK_BYTES)
        tail_counts = (lengths[long_indices] - 1) // _CHUNK_BYTES
        word_indices = np.repeat(long_indices, tail_counts)
        offsets = _CHUNK_BYTES * (segment_positions(tail_counts) + 1)
        tail_hashes = hash_chunks(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_indices] += segment_sums(tail_hashes, tail_counts)
        return hashes


def split_words(texts: Sequence[bytes], separators: bytes = WHITESPACE) -> Words:
    """Split texts into non-empty words on any byte in ``separators``, which must include space."""
    data = b" ".join([b"", *texts, b" " * _CHUNK_BYTES])
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = word_boundaries[::2].copy()
    text_boundaries = bounds(np.array([len(text) + 1 for text in texts]))
    return Words(
        data,
        starts,
        word_boundaries[1::2] - starts,
        np.diff(np.searchsorted(starts, text_boundaries)),
    )
