"""Document quality scoring with k-nearest neighbours in a latent semantic space.

A text's terms are its words and its word-shape bigrams, so the space captures style as well as
topic. The space is the truncated singular value decomposition of the labelled texts' document-term
matrix (Deerwester et al., 1990).
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from tallyport.llm.arrays import (
    from_list_array,
    splitmix64,
    owners,
    segment_positions,
    to_list_array,
)
from tallyport.llm.corpus import sample_labelled_texts
from tallyport.llm.tasks import (
    Rows,
    batch_by_bytes,
    limit_arrow_batch_size,
    map_groups,
    map_rows,
    map_text_batches,
    release_memory,
    to_utf8_bytes,
)
from tallyport.llm.words import split_words
from tallyport.llm.workspace import Workspace

_BUCKETS_PER_KIND = 512
_NUM_TERMS = 2 * _BUCKETS_PER_KIND
_TEXTS_PER_BLOCK = 128

# Each fit task emits a term-by-term Gram matrix, row by row.
_NUM_FIT_TASKS = 4
_GRAM_ROW_SCHEMA = "term bigint, products binary"

# Word shapes map letters and digits to their character class and leave punctuation unchanged.
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


def _build_term_matrix(texts: Sequence[bytes]) -> np.ndarray:
    """Return one row per text with the square root of each hashed term's relative frequency."""
    words = split_words(texts)
    hashes = words.hashes()
    has_previous = segment_positions(words.counts) > 0
    char_classes = np.frombuffer(words.data.translate(_CHAR_SHAPE_TABLE), np.uint8)
    first_class = char_classes[words.starts]
    last_class = char_classes[words.starts + words.lengths - 1]
    is_repeat = has_previous & (hashes == np.roll(hashes, 1))
    shapes = (first_class.astype(np.uint64) << 8 | last_class) << 1 | is_repeat
    shape_bigrams = splitmix64(np.roll(shapes, 1) * has_previous << 32 | shapes)

    row_offsets = owners(words.counts) * _BUCKETS_PER_KIND
    num_cells = len(texts) * _BUCKETS_PER_KIND
    counts = [
        np.bincount(
            row_offsets + (terms % _BUCKETS_PER_KIND).astype(np.intp),
            minlength=num_cells,
        )
        for terms in (hashes, shape_bigrams)
    ]
    matrix = np.hstack([term_counts.reshape(len(texts), -1) for term_counts in counts])
    return np.sqrt(matrix / np.maximum(words.counts, 1)[:, None], dtype=np.float32)


def _compute_gram_rows(texts: Rows) -> Rows:
    """Return the nonzero rows of the Gram matrix of a partition's term matrix."""
    gram = np.zeros((_NUM_TERMS, _NUM_TERMS))
    for batch in batch_by_bytes(texts):
        matrix = _build_term_matrix([text for (text,) in batch]).astype(float)
        gram += matrix.T @ matrix
    return ((term, row.tobytes()) for term, row in enumerate(gram) if row.any())


def _sum_gram_rows(term: int, rows: Rows) -> Rows:
    yield term, sum(np.frombuffer(row) for (row,) in rows).tobytes()


def _fit_latent_basis(sample: DataFrame, dimensions: int) -> np.ndarray:
    """Compute the term matrix's leading right singular vectors without collecting the matrix."""
    partial_grams = map_rows(
        sample.select(to_utf8_bytes("text")).coalesce(_NUM_FIT_TASKS),
        _compute_gram_rows,
        _GRAM_ROW_SCHEMA,
    )
    gram = np.zeros((_NUM_TERMS, _NUM_TERMS))
    for term, row in map_groups(
        partial_grams, _sum_gram_rows, _GRAM_ROW_SCHEMA
    ).collect():
        gram[term] = np.frombuffer(row)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors[:, np.flatnonzero(eigenvalues > 1e-9)[::-1][:dimensions]]


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def predict_knn(
    vectors: np.ndarray, train_vectors: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Return the cosine-weighted mean label of each unit vector's ``k`` nearest ``train_vectors``.

    All neighbours tied at rank ``k`` are included. If no neighbour has a positive cosine similarity,
    the result is the mean of all labels, or 0.5 if there are no labels.
    """
    scores = np.full(len(vectors), labels.mean() if len(labels) else 0.5)
    kth_index = -min(k, len(train_vectors))
    for start in range(0, len(vectors) if len(train_vectors) else 0, _TEXTS_PER_BLOCK):
        block = slice(start, start + _TEXTS_PER_BLOCK)
        cosines = vectors[block] @ train_vectors.T
        kth_cosine = np.partition(cosines, kth_index, axis=1)[:, [kth_index]]
        row_idx, neighbour_idx = np.nonzero(
            cosines >= np.maximum(kth_cosine - 1e-12, 1e-12)
        )
        weights = cosines[row_idx, neighbour_idx]
        total_weight = np.bincount(row_idx, weights, len(cosines))
        positive_weight = np.bincount(
            row_idx, weights * labels[neighbour_idx], len(cosines)
        )
        np.divide(
            positive_weight, total_weight, out=scores[block], where=total_weight > 0
        )
    return scores


@dataclass(frozen=True)
class QualityModel:
    """A k-NN classifier. ``space`` broadcasts the latent basis, training vectors and labels."""

    space: Broadcast
    neighbours: int

    def score(self, text: Column | str) -> Column:
        """Return the weighted fraction of good documents among a text's neighbours, from 0 to 1."""
        broadcast_space = self.space
        num_neighbours = self.neighbours

        def score_batch(texts: Sequence[bytes]) -> pa.Array:
            basis, train_vectors, labels = broadcast_space.value
            vectors = _normalize_rows(_build_term_matrix(texts) @ basis)
            return pa.array(predict_knn(vectors, train_vectors, labels, num_neighbours))

        return map_text_batches(text, score_batch, "double")


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    dimensions: int = 32,
    num_neighbours: int = 7,
) -> QualityModel:
    """Fit a latent space of size ``dimensions`` and embed up to ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``, 1 for good and 0 for bad; see ``sample_labelled_texts``
    for how irregular labels are handled. The broadcast size is bounded by ``max_rows`` times
    ``dimensions``.
    """
    with Workspace(docs.sparkSession) as workspace:
        sample = workspace.keep(sample_labelled_texts(docs, labels, max_rows))
        basis = _fit_latent_basis(sample, dimensions)
        release_memory()

        def embed_batch(texts: Sequence[bytes]) -> pa.Array:
            vectors = _normalize_rows(_build_term_matrix(texts) @ basis)
            return to_list_array(vectors.ravel(), np.full(len(texts), basis.shape[1]))

        vector_col = map_text_batches("text", embed_batch, "array<double>").alias(
            "vector"
        )
        train_table = (
            sample.select("doc_id", "label", vector_col).toArrow().sort_by("doc_id")
        )
    space = (
        basis,
        np.array(from_list_array(train_table["vector"])),
        train_table["label"].to_numpy(),
    )
    return QualityModel(docs.sparkSession.sparkContext.broadcast(space), num_neighbours)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and the quality ``score`` of the full text for each row of ``docs``.

    A null or empty text has no neighbours and gets the mean label; a model without labels returns
    0.5. All neighbours tied at the cutoff are included. Null and duplicate ids are passed through,
    other columns are ignored, and empty input produces empty output.
    """
    return limit_arrow_batch_size(docs).select(
        "doc_id", model.score("text").alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep rows whose quality score is at least ``min_score``, preserving all columns."""
    return limit_arrow_batch_size(docs).filter(model.score("text") >= min_score)
