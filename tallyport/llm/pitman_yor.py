"""A hierarchical Pitman-Yor language model, fitted to a whole corpus by Gibbs sampling.

This is a bigram version of Teh, "A Hierarchical Bayesian Language Model based on Pitman-Yor
Processes" (2006). In Chinese restaurant franchise terms, each context word has a restaurant whose
dishes are the words that follow it. Each of its tables is a customer of the shared parent (unigram)
restaurant, whose base distribution is uniform over the vocabulary plus one unknown word.

The model is a sharded DataFrame and is never collected to the driver. Each shard owns a range of
word hashes and a range of bigram hashes, so a very frequent context is spread over all shards.

Each sweep resamples the table counts of every bigram, then those of every word in the parent. As in
Newman et al., "Distributed Algorithms for Topic Models" (2009), restaurant totals are held fixed
during a sweep. Sampling is seeded by sweep and shard, so task retries are deterministic.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from enum import IntEnum, auto
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.llm.bigrams import (
    BigramCounts,
    encode_bigrams,
    hash_bigrams,
    sum_by_pair,
    sum_by_word,
    aggregate_batches,
    tokenize,
)
from tallyport.llm.mail import (
    MESSAGE_SCHEMA,
    Inbox,
    Message,
    MessageRouter,
    collect_sorted_by_sender,
    deliver,
    filter_by_topics,
    iter_record_batches,
)
from tallyport.llm.parcels import serialize_arrays, deserialize_arrays
from tallyport.llm.seating import PitmanYorParams
from tallyport.llm.tasks import Rows, batch_by_bytes, map_rows, to_utf8_bytes
from tallyport.llm.workspace import Workspace, keep

# Target size of the text blocks that a task processes. The model has one shard per block.
BLOCK_BYTES = 6 << 20

Totals = tuple[int, int]


class MessageType(IntEnum):
    """The payload type of a message. A task receives its messages in this order."""

    LONE_PAIRS = (
        auto()
    )  # Keys of singleton bigrams. Each has one table and needs no sampling.
    PAIRS = auto()  # Counts of a block's bigrams, or of a shard's repeated bigrams.
    PAIR_TABLES = auto()  # Table counts of the repeated bigrams after a sweep.
    TALLY = (
        auto()
    )  # Per-word token counts, and table counts as context and as next word.
    WORD_TABLES = (
        auto()
    )  # The same counts after a sweep, plus the parent's table counts.
    TEXTS = auto()  # A block of texts to score.
    PAIR_MODEL = (
        auto()
    )  # Final bigram keys, counts and table counts summed over all samples.
    PAIR_QUESTION = auto()
    PAIR_ANSWER = auto()
    WORD_MODEL = (
        auto()
    )  # Final words, token counts and the three table counts of each sample.
    WORD_QUESTION = auto()
    WORD_ANSWER = auto()


@dataclass(frozen=True)
class ModelConfig:
    """Settings shared by all tasks: both levels' hyperparameters and the training corpus size."""

    context: PitmanYorParams
    parent: PitmanYorParams
    post: MessageRouter
    tokens: int = 0
    vocabulary: int = 0

    @property
    def shards(self) -> int:
        """The number of ranges that the hash space is partitioned into."""
        return self.post.addressees

    def owners(self, hashes: np.ndarray) -> np.ndarray:
        """Range-partition hashes into shards, so responses sorted by sender are in hash order."""
        return ((hashes >> 32) * np.uint64(self.shards) >> 32).astype(np.int64)

    def send(
        self, topic: MessageType, sender: int, *columns: np.ndarray
    ) -> Iterator[Message]:
        """Route each record to the shard that owns the hash in its first column."""
        return self.post.send(topic, sender, self.owners(columns[0]), *columns)

    def from_parent(
        self, customers: np.ndarray, tables: np.ndarray, totals: Totals
    ) -> np.ndarray:
        """Return each word's parent probability, given its counts and the parent's ``totals``."""
        return self.parent.predict(
            customers, tables, *totals, 1 / (self.vocabulary + 1)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the sharded ``table`` and the parent's customer and table totals per sample."""

    franchise: ModelConfig
    samples: tuple[Totals, ...]
    table: DataFrame


def fit_language_model(
    docs: DataFrame,
    context_params: PitmanYorParams = PitmanYorParams(discount=0.8, strength=10.0),
    parent_params: PitmanYorParams = PitmanYorParams(discount=0.7, strength=10.0),
    burn_in: int = 3,
    samples: int = 3,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = 1_024,
) -> LanguageModel:
    """Fit the model to ``text``, retaining ``samples`` Gibbs samples after ``burn_in`` sweeps.

    A null or empty text contributes only its end token, and duplicate rows count each time.
    ``fan_out`` caps the number of shards that a task writes to directly; it never affects results.
    """
    if burn_in < 1 or samples < 1 or fan_out < 2:
        raise ValueError("need a sweep of burn-in, a sample and a fan-out of two")
    texts = docs.select(to_utf8_bytes("text").alias("text"))
    router = MessageRouter(
        1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes, fan_out
    )
    franchise = ModelConfig(context_params, parent_params, router)

    with Workspace(docs.sparkSession) as workspace:
        block_counts = router.relay(
            map_rows(
                texts,
                partial(_emit_pair_counts, franchise, block_bytes),
                MESSAGE_SCHEMA,
            )
        )
        pairs = workspace.keep(
            deliver([block_counts], partial(_count_pairs, franchise))
        )
        words = workspace.keep(
            deliver(
                [router.relay(filter_by_topics(pairs, MessageType.TALLY))], _count_words
            )
        )
        num_tokens, vocab_size = _collect_totals(words)
        franchise = replace(franchise, tokens=num_tokens, vocabulary=vocab_size)

        states, totals = [], [(0, 0)]
        with Workspace(docs.sparkSession) as burn_in_workspace:
            for iteration in range(burn_in + samples):
                sweep = _GibbsSweep(franchise, iteration, totals[-1])
                responses = [
                    router.relay(filter_by_topics(previous, MessageType.WORD_ANSWER))
                    for previous in states[-1:]
                ]
                pair_updates = deliver(
                    [filter_by_topics(pairs, MessageType.PAIRS), *responses],
                    sweep.seat_pairs,
                )
                state = deliver([words, router.relay(pair_updates)], sweep.seat_words)
                states.append(
                    (burn_in_workspace if iteration < burn_in else workspace).keep(
                        state
                    )
                )
                totals.append(_collect_totals(states[-1]))

        parts = [
            filter_by_topics(sample, MessageType.PAIR_TABLES, MessageType.WORD_TABLES)
            for sample in states[burn_in:]
        ]
        parts.append(filter_by_topics(pairs, MessageType.LONE_PAIRS, MessageType.PAIRS))
        model_df = keep(deliver(parts, partial(_finalize_shard, franchise)))
        return LanguageModel(franchise, tuple(totals[-samples:]), model_df)


def _collect_totals(messages: DataFrame) -> Totals:
    return tuple(
        messages.selectExpr(
            *(f"coalesce(sum(totals[{i}]), 0)" for i in range(2))
        ).first()
    )


def _emit_pair_counts(
    franchise: ModelConfig, block_bytes: int, texts: Rows
) -> Iterator[Message]:
    for block in batch_by_bytes(texts, block_bytes):
        tokens = tokenize([text for (text,) in block])
        pairs = sum_by_pair(*tokens.pairs(), np.ones_like(tokens.places))
        checksum = int(tokens.words.sum() >> 1)
        target_shards = franchise.owners(hash_bigrams(*pairs[:2]))
        yield from franchise.post.send(
            MessageType.PAIRS, checksum, target_shards, *pairs
        )


def _count_pairs(franchise: ModelConfig, shard: int, inbox: Inbox) -> Iterator[Message]:
    _, messages = next(inbox)
    pairs = aggregate_batches(
        (batch[2:] for batch in iter_record_batches(messages)), sum_by_pair
    )
    contexts, next_words, counts = pairs
    is_singleton = counts == 1
    repeated = encode_bigrams(*(column[~is_singleton] for column in pairs))
    yield Message(
        shard,
        MessageType.LONE_PAIRS,
        serialize_arrays(
            hash_bigrams(contexts[is_singleton], next_words[is_singleton])
        ),
        0,
    )
    yield Message(shard, MessageType.PAIRS, serialize_arrays(*repeated), 0)
    yield from franchise.send(
        MessageType.TALLY, shard, *encode_bigrams(*pairs).tally(counts, is_singleton)
    )


def _count_words(shard: int, inbox: Inbox) -> Iterator[Message]:
    """Aggregate the shard's constant per-word counts into one message that every sweep reuses."""
    _, messages = next(inbox)
    words, token_counts, *tables = aggregate_batches(
        (batch[2:] for batch in iter_record_batches(messages)), sum_by_word
    )
    shard_ids = np.full(len(words), shard)
    payload = serialize_arrays(shard_ids, shard_ids, words, token_counts, *tables)
    yield Message(
        shard, MessageType.TALLY, payload, totals=(token_counts.sum(), len(words))
    )


@dataclass(frozen=True)
class _GibbsSweep:
    """One Gibbs sweep over both levels.

    ``totals`` holds the parent's customer and table counts before the sweep.
    """

    franchise: ModelConfig
    number: int
    totals: Totals

    def seat_pairs(self, shard: int, inbox: Inbox) -> Iterator[Message]:
        """Resample table counts for a shard's repeated bigrams and send them to the word shards."""
        franchise = self.franchise
        params = self.franchise.context
        _, (pairs_message,) = next(inbox)
        pairs = BigramCounts(*deserialize_arrays(pairs_message.parcel))
        # The first sweep has no responses yet, so start from the power law implied by the discount.
        tables = np.rint(pairs.counts**params.discount).astype(np.int64)
        for _, responses in inbox:
            context_tables, *parent_counts = collect_sorted_by_sender(responses)
            parent_probs = franchise.from_parent(*parent_counts, self.totals)
            new_table_weight = params.urge(
                context_tables[pairs.contexts], parent_probs[pairs.dishes]
            )
            tables = params.draw_tables(
                pairs.counts, new_table_weight, self._random(shard, 1)
            )
        yield Message(
            shard, MessageType.PAIR_TABLES, serialize_arrays(tables), self.number
        )
        yield from franchise.send(
            MessageType.TALLY, shard, *pairs.tally(0 * tables, tables)
        )
        yield from franchise.send(MessageType.WORD_QUESTION, shard, pairs.words)

    def seat_words(self, shard: int, inbox: Inbox) -> Iterator[Message]:
        """Resample parent table counts for a shard's words and answer the bigram shards' lookups."""
        params = self.franchise.parent
        vocab_size = self.franchise.vocabulary
        new_table_weight = params.urge(
            max(self.totals[1], vocab_size), 1 / (vocab_size + 1)
        )
        for topic, messages in inbox:
            if topic == MessageType.PAIR_TABLES:
                yield from messages
            elif topic == MessageType.TALLY:
                partial_counts = (batch[2:] for batch in iter_record_batches(messages))
                words, token_counts, context_tables, customers = aggregate_batches(
                    partial_counts, sum_by_word
                )
                tables = params.draw_tables(
                    customers, new_table_weight, self._random(shard, 0)
                )
                state = context_tables, customers, tables
                payload = serialize_arrays(words, token_counts, *state)
                totals = (customers.sum(), tables.sum())
                yield Message(
                    shard, MessageType.WORD_TABLES, payload, self.number, totals
                )
            else:
                for _, senders, requested_words in iter_record_batches(messages):
                    indices = np.searchsorted(words, requested_words)
                    responses = (column[indices] for column in state)
                    yield from self.franchise.post.send(
                        MessageType.WORD_ANSWER, shard, senders, *responses
                    )

    def _random(self, shard: int, level: int) -> np.random.Generator:
        return np.random.default_rng([self.number, level, shard])


def _finalize_shard(
    franchise: ModelConfig, shard: int, inbox: Inbox
) -> Iterator[Message]:
    payloads = {
        topic: [deserialize_arrays(message.parcel) for message in messages]
        for topic, messages in inbox
    }
    if pair_samples := payloads.get(MessageType.PAIR_TABLES):
        [(singleton_keys,)], [(words, contexts, next_words, counts)] = (
            payloads[topic] for topic in (MessageType.LONE_PAIRS, MessageType.PAIRS)
        )
        singleton_counts = np.ones(len(singleton_keys), np.int64)
        keys = np.append(
            singleton_keys, hash_bigrams(words[contexts], words[next_words])
        )
        tables = np.append(
            singleton_counts * len(pair_samples),
            sum(sample for (sample,) in pair_samples),
        )
        order = np.argsort(keys, kind="stable")
        payload = serialize_arrays(
            keys[order], np.append(singleton_counts, counts)[order], tables[order]
        )
        yield Message(shard, MessageType.PAIR_MODEL, payload, 0)
    if word_samples := payloads.get(MessageType.WORD_TABLES):
        tables = (column for sample in word_samples for column in sample[2:])
        yield Message(
            shard,
            MessageType.WORD_MODEL,
            serialize_arrays(*word_samples[0][:2], *tables),
            0,
        )
