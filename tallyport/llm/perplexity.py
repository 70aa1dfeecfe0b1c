"""Score texts with a sharded Pitman-Yor model that is too large for a single machine.

Each block of texts sends the model shards lookup requests for its distinct words and bigrams, so a
frequent word costs only one lookup per block. Responses come back in request order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.llm.arrays import distinct, find_sorted_indices, segment_sums
from tallyport.llm.bigrams import TokenizedTexts, hash_bigrams, tokenize
from tallyport.llm.mail import (
    MESSAGE_SCHEMA,
    Inbox,
    Message,
    MessageRouter,
    collect_sorted_by_sender,
    deliver,
    iter_record_batches,
)
from tallyport.llm.parcels import serialize_arrays, deserialize_arrays
from tallyport.llm.pitman_yor import (
    BLOCK_BYTES,
    ModelConfig,
    LanguageModel,
    MessageType,
    Totals,
)
from tallyport.llm.tasks import Rows, batch_by_bytes, map_rows, to_utf8_bytes
from tallyport.llm.workspace import Workspace, keep
from tallyport.operators.frames import with_columns, union_by_name

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

# A model that is small relative to the corpus is replicated until it has a shard per this many blocks.
_BLOCKS_PER_SHARD = 4

# Blocks are scored in this many waves, so only one wave's messages are on disk at a time.
_NUM_WAVES = 2


def score_texts(
    docs: DataFrame, model: LanguageModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per row of ``docs``, with the probability of its full text.

    ``n_tokens`` counts the words plus the end-of-text token, and ``n_known`` counts the tokens seen
    in training. ``score`` is the log10 probability of the text, with each token's probability
    averaged over the model's samples, and ``perplexity`` is derived from it. ``base_score`` is a
    baseline: the log10 probability under a unigram model with add-one smoothing.

    A null or empty text has only the end-of-text token. A model trained on no text gives every text
    probability 1. Null and duplicate ids are passed through, other columns are ignored, and empty
    input produces empty output.
    """
    config = model.franchise
    texts = docs.select(F.col("doc_id").cast("bigint"), to_utf8_bytes("text"))
    with Workspace(docs.sparkSession) as workspace:
        blocks = map_rows(
            texts, partial(_serialize_blocks, size=block_bytes), MESSAGE_SCHEMA
        )
        blocks = workspace.keep(
            with_columns(blocks, to="monotonically_increasing_id()")
        )
        num_blocks = blocks.count()
        num_replicas = 1 + num_blocks // (_BLOCKS_PER_SHARD * config.shards)
        router = MessageRouter(
            max(num_blocks, num_replicas * config.shards), config.post.fan_out
        )
        scorer = _Scorer(config, model.samples, router, num_replicas)

        replica_addresses = (
            f"explode(sequence(to * {num_replicas}, (to + 1) * {num_replicas} - 1))"
        )
        shards = with_columns(model.table, to=replica_addresses)
        score_dfs = []
        for wave in range(_NUM_WAVES):
            wave_blocks = blocks.filter(f"pmod(xxhash64(to), {_NUM_WAVES}) = {wave}")
            requests = router.relay(map_rows(wave_blocks, scorer.ask, MESSAGE_SCHEMA))
            with Workspace(docs.sparkSession) as wave_workspace:
                responses = router.relay(
                    wave_workspace.keep(deliver([shards, requests], scorer.answer))
                )
                score_dfs.append(
                    workspace.keep(
                        deliver([wave_blocks, responses], scorer.score, _SCORES_SCHEMA)
                    )
                )
        return keep(
            with_columns(
                union_by_name(*score_dfs), perplexity="pow(10, -score / n_tokens)"
            )
        )


def _serialize_blocks(rows: Rows, size: int) -> Iterator[Message]:
    for block in batch_by_bytes(rows, size):
        doc_ids, texts = zip(*block)
        id_columns = np.array(
            [(doc_id or 0, doc_id is None) for doc_id in doc_ids], np.int64
        ).T
        yield Message(
            0, MessageType.TEXTS, serialize_arrays(*id_columns, *tokenize(texts)), 0
        )


@dataclass(frozen=True)
class _Scorer:
    """The three scoring steps: send lookup requests, serve them, and compute the scores.

    Each shard has ``copies`` replicas, at consecutive addresses.
    """

    franchise: ModelConfig
    samples: tuple[Totals, ...]
    post: MessageRouter
    copies: int

    def ask(self, blocks: Rows) -> Iterator[Message]:
        for block in map(Message._make, blocks):
            tokens = TokenizedTexts(*deserialize_arrays(block.parcel)[2:])
            replica = np.random.default_rng(block.to).integers(self.copies)
            bigrams = distinct(hash_bigrams(*tokens.pairs()))
            for topic, keys in (MessageType.PAIR_QUESTION, bigrams), (
                MessageType.WORD_QUESTION,
                tokens.words,
            ):
                destinations = self.franchise.owners(keys) * self.copies + replica
                yield from self.post.send(topic, block.to, destinations, keys)

    def answer(self, shard: int, inbox: Inbox) -> Iterator[Message]:
        """Look up each requested key. Missing keys map to a zero appended to every column."""
        lookup_specs = {
            MessageType.PAIR_QUESTION: (
                MessageType.PAIR_MODEL,
                2,
                MessageType.PAIR_ANSWER,
            ),
            MessageType.WORD_QUESTION: (
                MessageType.WORD_MODEL,
                1 + 3 * len(self.samples),
                MessageType.WORD_ANSWER,
            ),
        }
        shard_data = {}
        for topic, messages in inbox:
            if topic not in lookup_specs:
                shard_data = {topic: deserialize_arrays(next(messages).parcel)}
                continue
            model_topic, num_columns, response_topic = lookup_specs[topic]
            keys, *columns = shard_data.get(
                model_topic, np.empty((1 + num_columns, 0), np.int64)
            )
            for _, senders, requested_keys in iter_record_batches(messages):
                indices = find_sorted_indices(keys, requested_keys)
                response_columns = (np.append(column, 0)[indices] for column in columns)
                yield from self.post.send(
                    response_topic, shard, senders, *response_columns
                )

    def score(self, _: int, inbox: Inbox) -> Rows:
        config, (_, (block,)) = self.franchise, next(inbox)
        doc_ids, id_is_null, *token_arrays = deserialize_arrays(block.parcel)
        tokens = TokenizedTexts(*token_arrays)
        _, bigram_idx = np.unique(hash_bigrams(*tokens.pairs()), return_inverse=True)
        (bigram_counts, bigram_tables), (word_counts, *sample_stats) = (
            collect_sorted_by_sender(messages) for _, messages in inbox
        )
        context_idx = tokens.contexts()
        word_idx = tokens.places

        # The prediction is linear in the bigram's table count, so the mean can be used for every sample.
        bigram_stats = (
            bigram_counts[bigram_idx],
            bigram_tables[bigram_idx] / len(self.samples),
            word_counts[context_idx],
        )
        probs = np.zeros(len(word_idx))
        for sample_idx, totals in enumerate(self.samples):
            context_tables, *parent_stats = sample_stats[
                3 * sample_idx : 3 * sample_idx + 3
            ]
            parent_probs = config.from_parent(*parent_stats, totals)[word_idx]
            probs += config.context.predict(
                *bigram_stats, context_tables[context_idx], parent_probs
            )
        probs /= len(self.samples)

        unigram_log_probs = np.log10(
            (word_counts + 1) / (config.tokens + config.vocabulary + 1)
        )
        per_token = (
            word_counts.clip(max=1)[word_idx],
            unigram_log_probs[word_idx],
            np.log10(probs),
        )
        doc_sums = (segment_sums(values, tokens.sizes).tolist() for values in per_token)
        return zip(
            np.ma.array(doc_ids, mask=id_is_null).tolist(),
            tokens.sizes.tolist(),
            *doc_sums,
        )
