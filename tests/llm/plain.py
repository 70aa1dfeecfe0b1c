"""Synthetic corpora and brute-force reference implementations of the operators."""

import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tests.support.frames import frame

# Column names that the operators also use for intermediate results.
CONFLICTING_COLUMNS = (
    "score",
    "spans",
    "document",
    "text_hash",
    "words",
    "label",
    "length",
    "new",
    "set_id",
)


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a corpus from (doc_id, text) rows, with extra columns to expose name collisions."""
    docs_df = frame(spark, "doc_id bigint, text string", rows)
    return docs_df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def prose(seed: object, words: int, letters: str = "aehinorst") -> str:
    """Generate seeded random text with ``words`` words drawn from the alphabet ``letters``."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words)
    )


def split_on_whitespace(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def compute_shingles(text: str | None) -> frozenset:
    words = split_on_whitespace(text)
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def find_connected_components(
    rows: Sequence[tuple[int, str | None]], threshold: str
) -> dict[int, int]:
    """Map each document to the lowest ID in its component, using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: compute_shingles(text) for doc_id, text in rows}
    min_similarity = Fraction(threshold)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingle_sets.items(), 2):
        if components[id_a] is not components[id_b] and (
            overlap := len(shingles_a & shingles_b)
        ):
            if overlap >= min_similarity * (
                len(shingles_a) + len(shingles_b) - overlap
            ):
                components.update(
                    dict.fromkeys(merged := components[id_a] | components[id_b], merged)
                )
    return {doc_id: min(component) for doc_id, component in components.items()}


def compute_contamination(
    texts: Iterable[str | None], items: Iterable[tuple]
) -> list[tuple]:
    """Return each text's word count, matched word count and sorted matching benchmark item IDs."""

    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        item_words = tokenize(text)
        for start in range(max(len(item_words) - 12, bool(item_words))):
            ngram_index[item_words[start : start + 13]].add(item_id)

    results = []
    ngram_lengths = set(map(len, ngram_index))
    for doc_words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for length in ngram_lengths:
            for start in range(len(doc_words) - length + 1):
                if item_ids := ngram_index.get(doc_words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append(
            (len(doc_words), len(matched_positions), sorted(matched_ids - {None}))
        )
    return results


def find_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each match of the base rules, sorted by start offset."""
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment_pattern, 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_unigram_scores(
    texts: Iterable[str | None], training_texts: Iterable[str | None]
) -> list[tuple]:
    """Return each text's token count, known token count and add-one smoothed log10 probability."""
    counts = Counter(
        token for text in training_texts for token in [*split_on_whitespace(text), None]
    )
    denominator = counts.total() + len(counts) + 1
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            math.fsum(
                math.log10((counts[token] + 1) / denominator) for token in tokens
            ),
        )
        for tokens in ([*split_on_whitespace(text), None] for text in texts)
    ]
