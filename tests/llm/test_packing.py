import math
import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, strategies
from hypothesis import settings as trials
from tokenizers import Tokenizer

from tallyport.llm.packing import assemble_sequences, pack_pieces
from tallyport.llm.packing_plan import fit_repeats, plan_layouts
from tallyport.llm.queries import TOKENIZER_FILE, packed_pieces
from tallyport.llm.token_pieces import tokenize_into_pieces
from tests.llm.plain import make_corpus, prose
from tests.support.frames import to_multiset, frame, collect_records
from tests.support.tables import read_table


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(rows, tokenizer_file: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(chunk), chunk.tobytes()))
    return pieces


def check_and_count_packed_sequences(packed: list[dict], capacity: int) -> int:
    """Assert that no sequence has gaps or exceeds capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def check_and_count_planned_sequences(histogram: np.ndarray) -> int:
    """Assert that the plan covers the histogram exactly, and return the sequence count."""
    layouts = plan_layouts(histogram)
    planned_counts = np.zeros_like(histogram)
    for free_space, repeats, pieces in layouts:
        assert repeats > 0 <= free_space == len(histogram) - 1 - sum(pieces.elements())
        planned_counts[list(pieces)] += repeats * np.array(list(pieces.values()))
    assert planned_counts.tolist() == histogram.tolist() and len(layouts) < 4 * len(
        histogram
    )
    return sum(layout.repeats for layout in layouts)


@given(
    strategies.lists(
        strategies.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=80
    )
)
@trials(max_examples=60, deadline=None, database=None)
def test_plan_covers_any_histogram(counts):
    histogram = np.array([0, *counts])
    assert check_and_count_planned_sequences(histogram) <= 2 * math.ceil(
        histogram @ np.arange(len(histogram)) / len(counts)
    )


def test_pattern_packing_outperforms_longest_first():
    histogram = np.bincount([51, 27, 26, 23], [600, 600, 600, 1_200], 101).astype(int)
    assert (
        sum(layout.repeats for layout in plan_layouts(histogram, bins=100, depth=4))
        == 900
    )


@pytest.mark.parametrize("scale", [1, 10**6])
@pytest.mark.parametrize("median", [60, 700])
def test_lognormal_lengths_pack_with_minimal_padding(median, scale):
    lengths = (
        np.random.default_rng(0).lognormal(math.log(median), 0.9, 50_000).astype(int)
    )
    histogram = np.bincount(lengths % 4_096 + 1, minlength=4_097) * scale
    assert (
        check_and_count_planned_sequences(histogram)
        <= 1.003 * (histogram @ np.arange(4_097)) / 4_096
    )


def test_fitted_repeats_satisfy_kkt_conditions():
    patterns = np.array(
        [[6, 0, 0], [5, 1, 0], [4, 2, 0], [4, 1, 1], [3, 3, 0], [3, 2, 1], [2, 2, 2]]
    )
    counts = np.array([0, 3, 0, 40, 25, 9, 1])
    sizes = np.arange(7)
    pattern_matrix = np.array(
        [np.bincount(pattern, minlength=7) * sizes for pattern in patterns]
    )
    repeats = fit_repeats(patterns, counts)
    gradient = pattern_matrix @ (repeats @ pattern_matrix - counts * sizes)
    assert (
        repeats.min() == 0 and gradient.min() > -1e-6 and abs(gradient @ repeats) < 1e-6
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_piece_token_ids_match_reference_tokenizer(spark, name, by_word):
    edge_case_text = "It's ΟΔΟΣ é ́x\xa0y z\x1c\0 <|endoftext|>😀 İ 12.5\r\n\t'll 　 "
    edge_case_text += "".join(
        random.Random(0).choices("aAsSé\u0301\u0344\u2003'.,!?<|1 ", k=20_000)
    )
    texts = [
        None,
        "",
        " \n",
        edge_case_text,
        "a " * 63,
        "a " * 64,
        prose(1, 20_000),
        "x" * 3_000,
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    pieces = tokenize_into_pieces(
        make_corpus(spark, rows), tokenizer_path(name), 64, 1, by_word
    )
    assert to_multiset(pieces) == to_multiset(
        reference_chunks(rows, tokenizer_path(name), 64)
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("partitions", [1, 3])
def test_case_variants_keep_their_own_token_ids(spark, partitions):
    texts = ["<|endoftext|>", "<|ENDOFTEXT|>", "a<|StartOfText|> a<|startoftext|>"]
    rows = [*enumerate([*texts, "J\u030c j\u030c"])]
    docs = make_corpus(spark, rows).repartition(partitions)
    pieces = tokenize_into_pieces(docs, tokenizer_path(), 64, 1, by_word=True)
    assert to_multiset(pieces) == to_multiset(
        reference_chunks(rows, tokenizer_path(), 64)
    )


@pytest.mark.side_by_side
def test_assembled_sequences_round_trip_all_documents(spark):
    rows = [(n, prose(n % 70, n % 70)) for n in range(200)] + [(None, "hot")] * 100
    pieces = tokenize_into_pieces(
        make_corpus(spark, rows).repartition(5), tokenizer_path(), 100, 1, True
    )
    packed = pack_pieces(pieces, 100)
    unpacked = Counter()
    check_and_count_packed_sequences(collect_records(packed), 100)
    for row in collect_records(assemble_sequences(packed)):
        chunks = np.split(
            np.frombuffer(row["ids"], "<u4"), np.cumsum(row["lengths"])[:-1]
        )
        unpacked.update(zip(row["doc_ids"], (chunk.tobytes() for chunk in chunks)))
    assert unpacked == to_multiset(pieces, "doc_id", "ids")


@pytest.mark.side_by_side
def test_passes_through_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "length int, part string, rank string, row_no string, offset string"
    packed = pack_pieces(frame(spark, schema, [(5, "a", "b", "c", "d")] * 2), 10)
    assert to_multiset(packed) == to_multiset(
        [(5, "a", "b", "c", 0, 0), (5, "a", "b", "c", 0, 5)]
    )
    with pytest.raises(ValueError, match="3 pieces have no length from 1 to 10"):
        pack_pieces(frame(spark, "length int", [(0,), (None,), (11,), (10,)]), 10)


@pytest.mark.side_by_side
def test_sample_packing_is_near_optimal(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_table(sample, "documents")]
    expected = reference_chunks(rows, tokenizer_path(), 4_096)
    packed = packed_pieces(spark, sample)
    assert to_multiset(packed, *packed.columns[:5]) == to_multiset(
        (*row[:4], crc32(row[4])) for row in expected
    )
    assert (
        check_and_count_packed_sequences(collect_records(packed), 4_096)
        <= sum(row[3] for row in expected) / 4_096 + 2
    )
