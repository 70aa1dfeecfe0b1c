"""Tests for the shared array, tokenization, serialization and row helpers."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, strategies
from hypothesis import settings as trials

from tallyport.llm import corpus as rows
from tallyport.llm.arrays import (
    bounds,
    distinct,
    find_sorted_indices,
    label_connected_components,
    segment_sums,
)
from tallyport.llm.mail import (
    MESSAGE_SCHEMA,
    MessageRouter,
    collect_sorted_by_sender,
    deliver,
)
from tallyport.llm.parcels import serialize_arrays, deserialize_arrays
from tallyport.llm.tasks import batch_by_bytes, map_rows
from tallyport.llm.words import split_words
from tallyport.llm.workspace import Workspace, keep
from tallyport.operators.frames import project
from tests.llm.plain import make_corpus
from tests.support.frames import to_multiset, frame

HASH_LISTS = strategies.lists(strategies.integers(0, 2**64 - 1))


@given(strategies.lists(strategies.text("abAB \t\n\0Éé😀", max_size=60), min_size=1))
@trials(max_examples=300, deadline=None, database=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words([text.encode() for text in texts])
    expected = [text.encode().lower().split() for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    word_hash_pairs = set(zip(sum(expected, []), words.hashes().tolist(), strict=True))
    assert (
        len(word_hash_pairs)
        == len(dict(word_hash_pairs))
        == len({word_hash for _, word_hash in word_hash_pairs})
    )


def test_long_words_that_differ_anywhere_have_different_hashes():
    variants = [
        b"x" * position + b"y" + b"x" * (4_999 - position)
        for position in range(0, 5_000, 7)
    ]
    assert len(distinct(split_words(variants).hashes())) == len(variants)


@given(HASH_LISTS, strategies.lists(strategies.integers(-(2**31), 2**31 - 1)))
@trials(deadline=None, database=None)
def test_array_serialization_round_trips(hashes, numbers):
    arrays = (
        np.array(hashes, np.uint64),
        np.array(numbers * 9, np.int32),
        np.zeros(3, np.int64),
    )
    arrays += (np.sort(arrays[0]), arrays[0][::-2])
    assert [
        (a.dtype, a.tolist()) for a in deserialize_arrays(serialize_arrays(*arrays))
    ] == [(a.dtype, a.tolist()) for a in arrays]


@pytest.mark.side_by_side
def test_router_delivers_all_records_in_order_with_bounded_message_count(spark):
    router = MessageRouter(addressees=64, fan_out=4)

    def send_messages(senders):
        for (sender,) in senders:
            yield from router.send(
                1, sender, np.arange(192) % 64, 3 * sender + np.arange(192) // 64
            )

    def read_messages(recipient, inbox):
        return [
            (recipient, collect_sorted_by_sender(messages)[0].tolist())
            for _, messages in inbox
        ]

    sent_df = map_rows(spark.range(64), send_messages, MESSAGE_SCHEMA)
    relayed_df = keep(router.relay(sent_df))
    received_df = deliver(
        [relayed_df], read_messages, "to bigint, numbers array<bigint>"
    )
    assert dict(received_df.collect()) == dict.fromkeys(range(64), list(range(192)))
    assert max(sent_df.count(), relayed_df.count()) <= 64 * 4


def test_array_helpers_handle_empty_segments_and_missing_values():
    sizes = np.array([0, 2, 0, 1, 0])
    assert bounds(sizes).tolist() == [0, 0, 2, 2, 3, 3]
    assert segment_sums(np.array([1, 2, 4]), sizes).tolist() == [0, 3, 0, 4, 0]
    assert segment_sums(np.empty(0), np.array([0])).tolist() == [0]
    assert find_sorted_indices(np.array([2, 5]), np.array([1, 2, 5, 6])).tolist() == [
        -1,
        0,
        1,
        -1,
    ]


def test_connected_components_are_transitive():
    adjacency = np.eye(6, dtype=bool)
    adjacency[[1, 5, 2], [5, 3, 4]] = True
    assert label_connected_components(adjacency | adjacency.T).tolist() == [
        0,
        1,
        2,
        1,
        2,
        1,
    ]


def test_batch_by_bytes_limits_batch_size_without_splitting_rows():
    sizes = [
        len(batch) for batch in batch_by_bytes([(b"x" * 9_000,)] + [(b"",)] * 9, 1_000)
    ]
    assert sizes == [1, 4, 4, 1]


def test_workspace_deletes_only_its_own_tables(spark):
    with Workspace(spark) as workspace:
        temp_df = workspace.keep(spark.range(3))
        retained_df = keep(temp_df)
        temp_files = temp_df.inputFiles()
    assert retained_df.count() == 3
    assert not any(Path(urlparse(file).path).exists() for file in temp_files)


def test_row_key_joins_match_with_and_without_broadcast(spark, monkeypatch):
    docs_df = make_corpus(
        spark, [(1, "a"), (1, "b"), (None, "a"), (None, None), (2, "a"), (2, "a")]
    )
    keys_df = project(
        docs_df.filter("text <=> 'a' AND NOT doc_id <=> 2"), **rows.ROW_KEY
    )
    for broadcast_limit in (0, rows.MOST_BROADCAST_KEYS):
        monkeypatch.setattr(rows, "MOST_BROADCAST_KEYS", broadcast_limit)
        assert to_multiset(
            rows.semi_join_by_row_key(docs_df, keys_df), "doc_id", "text"
        ) == to_multiset([(1, "a"), (None, "a")])
        assert to_multiset(rows.anti_join_by_row_key(docs_df, keys_df)) + to_multiset(
            rows.semi_join_by_row_key(docs_df, keys_df)
        ) == to_multiset(docs_df)


def test_labelled_sample_respects_limit_and_skips_invalid_rows(spark):
    docs_df = make_corpus(
        spark, [(1, "a"), (1, "z"), (2, "a"), (3, None), (4, "b"), (5, "c"), (6, "d")]
    )
    label_rows = [
        (1, 1),
        (2, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (6, 1),
        (6, 1),
        (None, 1),
        (9, 0),
    ]
    labels_df = frame(spark, "doc_id bigint, label int", label_rows)
    assert to_multiset(
        rows.sample_labelled_texts(docs_df, labels_df, 9)
    ) == to_multiset([("a", 1, 0.5), ("d", 6, 1.0)])
    assert rows.sample_labelled_texts(docs_df, labels_df, 1).count() <= 1
