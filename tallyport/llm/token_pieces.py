"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import re
from collections.abc import Sequence
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyport.llm.arrays import (
    bounds,
    find_sorted_indices,
    number,
    segment_positions,
    segment_sums,
)
from tallyport.llm.tasks import Rows, batch_by_bytes, map_rows, to_utf8_bytes
from tallyport.llm.words import split_words

TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 1 << 20
_MAX_CACHED_IDS = 8 << 20
_WORDS_PER_CALL = 256
_PUNCTUATION_AFTER_LETTER = re.compile(rb"[.,;:!?](?<=[A-Za-z].)")
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``capacity`` ids.

    Each output row has ``doc_id``, the zero-based ``piece`` index, the piece's ``start`` offset in
    its document, its ``length`` and its ``ids`` as little-endian 32-bit integers. Only the last
    piece of a document can be shorter than ``capacity``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and only needs to exist on the driver. Set
    ``by_word`` if the tokenizer ignores whitespace and never merges across whitespace or between a
    letter and a punctuation mark. Each task then encodes every distinct word once, which is several
    times faster.

    A null or empty text yields only ``end_id``. Null and duplicate document ids are passed through,
    other columns are ignored, and empty input produces empty output.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenize = partial(
        _tokenize_partition,
        definition=definition,
        capacity=capacity,
        end_id=end_id,
        by_word=by_word,
    )
    return map_rows(
        docs.select(F.col("doc_id").cast("bigint"), to_utf8_bytes("text")),
        tokenize,
        _PIECES_SCHEMA,
    )


class _TextEncoder:
    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return [
            np.array(encode(text.decode(errors="replace")).ids, TOKEN_ID_DTYPE)
            for text in texts
        ]


class _CachedWordEncoder(_TextEncoder):
    """Caches token ids per word, mapping sorted word hashes to (offset, length) in a flat array."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._forget()
        # The tokenizer sees each word only once, so its own cache would just hold worker memory.
        if resize_cache := getattr(self._tokenizer.model, "_resize_cache", None):
            resize_cache(0)

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        if len(self._ids) + len(self._hashes) > _MAX_CACHED_IDS:
            self._forget()
        words = split_words(
            [_PUNCTUATION_AFTER_LETTER.sub(rb" \g<0>", text) for text in texts]
        )
        # Special tokens are case-sensitive even if the tokenizer lowercases all other text.
        hashes, inverse = number(words.hashes(keep_case=True))
        word_indices = np.empty(len(hashes), np.intp)
        word_indices[inverse] = np.arange(len(inverse))
        if (is_miss := find_sorted_indices(self._hashes, hashes) < 0).any():
            spans = (
                column[word_indices[is_miss]].tolist()
                for column in (words.starts, words.lengths)
            )
            self._learn(
                hashes[is_miss],
                [words.data[start : start + size] for start, size in zip(*spans)],
            )

        cache_indices = find_sorted_indices(self._hashes, hashes)
        starts, sizes = (column[cache_indices][inverse] for column in self._spans)
        ids = self._ids[np.repeat(starts, sizes) + segment_positions(sizes)]
        return np.split(ids, bounds(segment_sums(sizes, words.counts))[1:-1])

    def _forget(self) -> None:
        self._hashes, self._spans = np.empty(0, np.uint64), np.empty((2, 0), np.int32)
        self._ids = np.empty(0, TOKEN_ID_DTYPE)

    def _learn(self, hashes: np.ndarray, words: Sequence[bytes]) -> None:
        encoded_batches = map(self._encode_words, batched(words, _WORDS_PER_CALL))
        ids, sizes = map(np.concatenate, zip(*encoded_batches))
        insert_indices = np.searchsorted(self._hashes, hashes)
        starts = len(self._ids) + bounds(sizes)[:-1]
        self._hashes = np.insert(self._hashes, insert_indices, hashes)
        self._spans = [
            np.insert(old, insert_indices, new)
            for old, new in zip(self._spans, (starts, sizes))
        ]
        self._ids = np.append(self._ids, ids)

    def _encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words in one call and return the concatenated ids and the count per word."""
        prefixed_words = [" " + word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(
            "".join(prefixed_words), add_special_tokens=False
        )
        starts = [start for start, _ in encoding.offsets]
        word_boundaries = np.searchsorted(starts, bounds([*map(len, prefixed_words)]))
        return np.array(encoding.ids, TOKEN_ID_DTYPE), np.diff(word_boundaries)


def _tokenize_partition(
    rows: Rows, definition: str, capacity: int, end_id: int, by_word: bool
) -> Rows:
    encoder = None
    for batch in batch_by_bytes(rows, _SLICE_BYTES):
        encoder = encoder or (_CachedWordEncoder if by_word else _TextEncoder)(
            definition
        )
        doc_ids, texts = zip(*batch)
        for doc_id, encoded in zip(doc_ids, encoder.encode(texts)):
            ids = np.append(encoded, TOKEN_ID_DTYPE.type(end_id))
            for piece_index, start in enumerate(range(0, len(ids), capacity)):
                piece_ids = ids[start : start + capacity]
                yield doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes()
