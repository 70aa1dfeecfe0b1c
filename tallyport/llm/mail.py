"""Shuffle billions of small records as compressed columnar batches.

One Spark row per record would cost several times the size of the data. However, batches stay large
only while each task writes to few destinations. With more destinations, records are routed through
relay tasks, which merge batches from many senders and narrow the set of destinations at each hop.
Each relay stage adds one shuffle; a billion destinations need two.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.llm.arrays import splitmix64
from tallyport.llm.parcels import serialize_arrays, deserialize_arrays
from tallyport.llm.tasks import Rows, map_groups
from tallyport.operators.frames import union_by_name

MESSAGE_SCHEMA = "to bigint, topic int, parcel binary, serial int, totals array<bigint>"

_RECORD_BATCH_SIZE = 1 << 20


class Message(NamedTuple):
    """A serialized payload (``parcel``) with its destination and topic.

    If ``serial`` is set, the payload holds a task's own arrays; otherwise it holds routed records.
    ``totals`` holds values for Spark to sum across all messages.
    """

    to: int
    topic: int
    parcel: bytes
    serial: int | None = None
    totals: tuple[int, ...] | None = None


Inbox = Iterator[tuple[int, Iterator[Message]]]


def filter_by_topics(messages_df: DataFrame, *topics: int) -> DataFrame:
    """Return the messages whose topic is in ``topics``."""
    return messages_df.filter(F.col("topic").isin(*map(int, topics)))


def deliver(
    message_dfs: Iterable[DataFrame],
    handler: Callable[[int, Inbox], Rows],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Call ``handler`` for each destination, with its messages grouped by ascending topic."""

    def handle_group(destination: int, rows: Rows) -> Rows:
        return handler(
            destination,
            groupby(
                (Message(destination, *row) for row in rows),
                lambda message: message.topic,
            ),
        )

    return map_groups(
        union_by_name(*message_dfs).select(*Message._fields),
        handle_group,
        schema,
        ["topic", "serial"],
    )


def iter_record_batches(messages: Iterable[Message]) -> Iterator[list[np.ndarray]]:
    """Yield the records in ``messages`` as bounded batches of destinations, senders and data columns."""
    buffer, num_records = [], 0
    for message in messages:
        buffer.append(deserialize_arrays(message.parcel))
        num_records += len(buffer[-1][0])
        if num_records >= _RECORD_BATCH_SIZE:
            yield _concat_columns(buffer)
            num_records = 0
    if buffer:
        yield _concat_columns(buffer)


def collect_sorted_by_sender(messages: Iterable[Message]) -> list[np.ndarray]:
    """Return the data columns of all records, sorted by sender and preserving each sender's order."""
    _, senders, *columns = _concat_columns(
        [deserialize_arrays(message.parcel) for message in messages]
    )
    order = np.argsort(senders, kind="stable")
    return [column[order] for column in columns]


def _concat_columns(batches: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Concatenate ``batches`` column by column. Clears the input list to free its memory."""
    columns = [np.concatenate(chunks) for chunks in zip(*batches)]
    batches.clear()
    return columns


@dataclass(frozen=True)
class MessageRouter:
    """Routes records among ``addressees`` destinations, each task writing to about ``fan_out`` of them."""

    addressees: int
    fan_out: int

    def send(
        self, topic: int, sender: int, destinations: np.ndarray, *columns: np.ndarray
    ) -> Iterator[Message]:
        """Build messages that carry one record of ``columns`` per entry in ``destinations``.

        The messages must be passed through ``relay`` before delivery.
        """
        return self._bundle(
            1,
            topic,
            sender,
            [destinations, np.full(len(destinations), sender), *columns],
        )

    def relay(self, messages_df: DataFrame) -> DataFrame:
        """Shuffle and rebatch messages until each is addressed to its records' final destination."""
        hop = 1
        while self.fan_out**hop < self.addressees:
            hop += 1
            messages_df = deliver([messages_df], partial(self._forward, hop=hop))
        return messages_df

    def _forward(self, relay_id: int, inbox: Inbox, hop: int) -> Iterator[Message]:
        for topic, messages in inbox:
            for has_serial, group in groupby(
                messages, lambda message: message.serial is not None
            ):
                if has_serial:
                    yield from group
                else:
                    for batch in iter_record_batches(group):
                        yield from self._bundle(hop, topic, relay_id, batch)

    def _bundle(
        self, hop: int, topic: int, source_id: int, batch: list[np.ndarray]
    ) -> Iterator[Message]:
        """Yield one message per next hop.

        Before the last hop, destinations are hashed into buckets. Each bucket is salted by source
        to spread its load over about as many relays as it has destinations.
        """
        next_hops = batch[0]
        num_buckets = self.fan_out**hop
        if num_buckets < self.addressees:
            salt = int(splitmix64(np.array([source_id], np.uint64))[0]) % -(
                -self.addressees // num_buckets
            )
            next_hops = (splitmix64(next_hops.astype(np.uint64)) % num_buckets).astype(
                np.int64
            ) + num_buckets * salt
        order = np.argsort(next_hops, kind="stable")
        starts = np.flatnonzero(np.diff(next_hops[order], prepend=-1)).tolist()
        for start, end in pairwise([*starts, len(order)]):
            payload = serialize_arrays(*(column[order[start:end]] for column in batch))
            yield Message(int(next_hops[order[start]]), topic, payload)
