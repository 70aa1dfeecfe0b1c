"""Tokenization of text batches, and mergeable unigram and bigram counts."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np

from tallyport.llm.arrays import bounds, splitmix64, number
from tallyport.llm.tasks import batch_by_bytes
from tallyport.llm.words import split_words

Columns = list[np.ndarray]

# Hash of the end-of-text token, which is also the context of the next text's first word.
BOUNDARY = 0


def hash_bigrams(contexts: np.ndarray, dishes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each (context, next word) pair of word hashes."""
    return splitmix64(splitmix64(~contexts) + dishes)


def scatter_add(indices: np.ndarray, amounts: np.ndarray, size: int) -> np.ndarray:
    """Sum the integer ``amounts`` by index into an array of length ``size``."""
    return np.bincount(indices, amounts, size).astype(np.int64)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts.

    ``words`` is the sorted vocabulary of word hashes, ``places`` holds each token's index into it,
    and ``sizes`` holds the token count of each text.
    """

    words: np.ndarray
    places: np.ndarray
    sizes: np.ndarray

    def contexts(self) -> np.ndarray:
        """Return the vocabulary index of each token's preceding token."""
        return np.roll(self.places, 1)

    def pairs(self) -> Columns:
        """Return the context hash and the word hash of each token."""
        return [self.words[self.contexts()], self.words[self.places]]


def tokenize(texts: Sequence[bytes]) -> TokenizedTexts:
    """Split each text on whitespace, lowercase A-Z and append an end-of-text token."""
    hashes, sizes = [], []
    for batch in batch_by_bytes(zip(texts)):
        words = split_words([text for (text,) in batch])
        hashes.append(np.insert(words.hashes(), bounds(words.counts)[1:], BOUNDARY))
        sizes.append(words.counts + 1)
    return TokenizedTexts(*number(np.concatenate(hashes)), np.concatenate(sizes))


class BigramCounts(NamedTuple):
    """Counts of (context, next word) pairs; ``contexts`` and ``dishes`` index into ``words``."""

    words: np.ndarray
    contexts: np.ndarray
    dishes: np.ndarray
    counts: np.ndarray

    def tally(self, token_counts: np.ndarray, table_counts: np.ndarray) -> Columns:
        """Aggregate per-bigram counts by word.

        Returns the word hashes, ``token_counts`` summed by next word, and ``table_counts`` summed
        by context and by next word.
        """
        amounts = (
            (self.dishes, token_counts),
            (self.contexts, table_counts),
            (self.dishes, table_counts),
        )
        return [
            self.words,
            *(scatter_add(*amount, len(self.words)) for amount in amounts),
        ]


def encode_bigrams(
    contexts: np.ndarray, dishes: np.ndarray, counts: np.ndarray
) -> BigramCounts:
    """Encode pairs of word hashes as indices into their shared vocabulary."""
    vocabulary, indices = number(np.concatenate([contexts, dishes]))
    return BigramCounts(vocabulary, *np.split(indices, 2), counts)


def sum_by_pair(
    contexts: np.ndarray, dishes: np.ndarray, counts: np.ndarray
) -> Columns:
    """Sum ``counts`` per distinct pair of word hashes, sorted by bigram hash."""
    hashes = hash_bigrams(contexts, dishes)
    order = np.argsort(hashes)
    group_starts = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
    first_indices = order[group_starts]
    return [
        contexts[first_indices],
        dishes[first_indices],
        np.add.reduceat(counts[order], group_starts, dtype=np.int64),
    ]


def sum_by_word(hashes: np.ndarray, *amounts: np.ndarray) -> Columns:
    """Sum each column of ``amounts`` per distinct word hash, sorted by hash."""
    vocabulary, indices = number(hashes)
    return [
        vocabulary,
        *(scatter_add(indices, amount, len(vocabulary)) for amount in amounts),
    ]


def aggregate_batches(
    batches: Iterable[Columns], aggregate_fn: Callable[..., Columns]
) -> Columns:
    """Aggregate incrementally, so that keys repeated across batches use no extra memory."""
    totals = []
    for batch in batches:
        totals = aggregate_fn(
            *(map(np.concatenate, zip(totals, batch)) if totals else batch)
        )
    return totals
