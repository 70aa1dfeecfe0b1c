"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a latent vector, and each pair of terms in a text contributes the
dot product of their vectors (Rendle, "Factorization Machines", 2010). This captures interactions
between words that are harmless on their own, such as an adjective and the name of a group.

Feature hashing maps every term into a fixed-size table, so no vocabulary selection is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyport.llm.arrays import (
    bounds,
    distinct,
    from_list_array,
    number,
    owners,
    segment_sums,
    to_list_array,
)
from tallyport.llm.corpus import sample_labelled_texts
from tallyport.llm.tasks import limit_arrow_batch_size, map_text_batches
from tallyport.llm.words import WHITESPACE_AND_PUNCTUATION, split_words
from tallyport.llm.workspace import Workspace

# Terms that hash to the same bucket share its weight and factors.
_NUM_BUCKETS = 1 << 20

# Word prefixes of these byte lengths are extra terms, shared by inflections and compounds.
_STEM_BYTES = (4, 6, 8)

# Length normalization: term values are scaled up slightly in short texts and down in long ones.
_USUAL_WORDS, _EXTRA_WORDS = 300, 50

# Terms whose association with the label is below this z-score are regularized more strongly.
_EVIDENCE_Z_THRESHOLD = 6.0

_MINIBATCH_SIZE = 128

# MinHash LSH: texts that share a band are near-duplicates if this fraction of their hashes match.
_NEAR_COPY, _MIN_HASHES, _BANDS = 0.7, 64, 16

# The bucket indices and values of one text.
_SparseVector = tuple[np.ndarray, np.ndarray]


class TermBags(NamedTuple):
    """Distinct term buckets and values for a batch of texts, with ``sizes`` entries per text."""

    terms: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow struct array with ``terms`` and ``values`` lists per text."""
        list_arrays = [
            to_list_array(column, self.sizes) for column in (self.terms, self.values)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["terms", "values"])


def _build_term_bags(texts: Sequence[bytes]) -> TermBags:
    """Hash the words and stems of each text, weighted by the square root of term frequency."""
    words = split_words(texts, WHITESPACE_AND_PUNCTUATION)
    hashes_by_type = [np.split(words.hashes(), bounds(words.counts)[1:-1])]
    for stems in map(words.beginnings, _STEM_BYTES):
        hashes_by_type.append(np.split(~stems.hashes(), bounds(stems.counts)[1:-1]))
    buckets_by_text = (
        (np.concatenate(hashes) % _NUM_BUCKETS).astype(np.int32)
        for hashes in zip(*hashes_by_type)
    )
    terms, counts = zip(
        *(np.unique(buckets, return_counts=True) for buckets in buckets_by_text)
    )
    sizes = np.array([*map(len, terms)])
    length_scale = (_USUAL_WORDS / (words.counts + _EXTRA_WORDS)) ** 0.25
    values = np.sqrt(np.concatenate(counts)) * np.repeat(length_scale, sizes)
    return TermBags(np.concatenate(terms), values.astype(np.float32), sizes)


@dataclass(frozen=True)
class FactorizationMachine:
    """A factorization machine with one weight and one column of ``factors`` per term bucket."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return a column with the probability that ``text`` is toxic."""

        def score_batch(texts: Sequence[bytes]) -> pa.Array:
            return pa.array(self.probabilities(_build_term_bags(texts)))

        return map_text_batches(text, score_batch, "double")

    def probabilities(self, bags: TermBags) -> np.ndarray:
        """Predict a probability for each bag. ``bags.terms`` are indices into ``weights``."""
        return self._output(bags, self._vectors(bags))

    def gradients(self, bags: TermBags, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean log loss gradients with respect to the bias, weights and factors."""
        vectors = self._vectors(bags)
        text_indices = owners(bags.sizes)
        errors = (self._output(bags, vectors) - labels) / len(labels)
        other_term_sums = (
            segment_sums(vectors, bags.sizes).take(text_indices, axis=1) - vectors
        )
        term_grads = errors[text_indices] * bags.values, *(
            other_term_sums * (errors[text_indices] * _normalize_values(bags))
        )
        num_buckets = len(self.weights)
        weight_grad, *factor_grads = (
            np.bincount(bags.terms, grad, num_buckets) for grad in term_grads
        )
        return [errors.sum(), weight_grad, np.reshape(factor_grads, self.factors.shape)]

    def _vectors(self, bags: TermBags) -> np.ndarray:
        return self.factors.take(bags.terms, axis=1) * _normalize_values(bags)

    def _output(self, bags: TermBags, vectors: np.ndarray) -> np.ndarray:
        linear = segment_sums(self.weights[bags.terms] * bags.values, bags.sizes)
        squared_norms = segment_sums(
            np.einsum("ft,ft->t", vectors, vectors), bags.sizes
        )
        interactions = (
            (segment_sums(vectors, bags.sizes) ** 2).sum(axis=0) - squared_norms
        ) / 2
        return (1 + np.tanh((self.bias + linear + interactions) / 2)) / 2


def _normalize_values(bags: TermBags) -> np.ndarray:
    """L2-normalize each text's values so that pairwise interactions do not dominate long texts."""
    return bags.values / np.repeat(
        np.sqrt(segment_sums(bags.values**2, bags.sizes)), bags.sizes
    )


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return ``doc_id`` and the toxicity ``score`` of the full text for each row of ``docs``.

    A null or empty text has no terms and is scored by the bias alone. A model fitted without labels
    returns 0.5. Identical texts get identical scores. Null and duplicate ids are passed through,
    other columns are ignored, and empty input produces empty output.
    """
    return limit_arrow_batch_size(docs).select(
        "doc_id", model.score("text").alias("score")
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    rank: int = 8,
    steps: int = 1_000,
) -> FactorizationMachine:
    """Fit a weight and ``rank`` latent factors per term on at most ``max_rows`` documents.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic, 0 for non-toxic). See
    ``sample_labelled_texts`` for how irregular labels are handled. A group of near-duplicates with
    the same label is weighted as a single text.
    """
    with Workspace(docs.sparkSession) as workspace:
        sample = workspace.keep(sample_labelled_texts(docs, labels, max_rows))
        bag_schema = "terms array<int>, values array<float>"
        bags = map_text_batches(
            "text", lambda texts: _build_term_bags(texts).to_arrow(), bag_schema
        )
        rows = sample.select("doc_id", "label", F.inline(F.array(bags))).toArrow()

    weights = np.zeros(_NUM_BUCKETS, np.float32)
    factors = np.zeros((rank, _NUM_BUCKETS), np.float32)
    model = FactorizationMachine(np.zeros(1), weights, factors)
    if len(rows):
        order = np.argsort(rows["doc_id"].to_numpy())
        texts = [*zip(from_list_array(rows["terms"]), from_list_array(rows["values"]))]
        _train(model, [texts[i] for i in order], rows["label"].to_numpy()[order], steps)
    return model


def _group_near_duplicates(
    texts: Sequence[_SparseVector], labels: np.ndarray
) -> list[np.ndarray]:
    """Partition the text indices into groups with the same label and nearly identical terms."""
    bin_starts = np.arange(0, _NUM_BUCKETS, _NUM_BUCKETS // _MIN_HASHES)
    wrapped_terms = (
        np.append(terms, terms[0] if len(terms) else 0) for terms, _ in texts
    )
    signatures = np.array(
        [
            wrapped[np.searchsorted(wrapped[:-1], bin_starts)]
            for wrapped in wrapped_terms
        ]
    )
    parents = np.arange(len(texts))
    for band in np.split(signatures, _BANDS, axis=1):
        keys = np.column_stack([labels, band])
        _, first_indices, inverse = np.unique(
            keys, axis=0, return_index=True, return_inverse=True
        )
        is_similar = (signatures == signatures[first_indices[inverse]]).mean(
            axis=1
        ) >= _NEAR_COPY
        np.minimum(parents, first_indices[inverse], out=parents, where=is_similar)
    while (parents != parents[parents]).any():
        parents = parents[parents]
    order = np.argsort(parents, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(parents[order])) + 1)


def _compute_term_evidence(
    texts: Sequence[_SparseVector], groups: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's group count and the absolute z-score of its association with the label.

    Counting texts instead of groups would make every word of a heavily duplicated text look like
    strong evidence for its label.
    """
    counts = np.zeros(_NUM_BUCKETS)
    toxic_counts = np.zeros(_NUM_BUCKETS)
    base_rate = labels.mean()
    for group, label in zip(groups, labels):
        terms = distinct(np.concatenate([texts[i][0] for i in group]))
        counts[terms] += 1
        toxic_counts[terms] += label
    stddev = np.sqrt((counts + 2) * max(base_rate * (1 - base_rate), 1e-9))
    return counts, np.abs(toxic_counts - base_rate * counts) / stddev


def _train(
    model: FactorizationMachine,
    texts: Sequence[_SparseVector],
    labels: np.ndarray,
    steps: int,
    learning_rate: float = 0.1,
    weight_l2: float = 0.02,
    factor_l2: float = 1.0,
) -> None:
    """Train ``model`` in place by minimising the L2-regularized log loss with proximal Adam.

    A weight's penalty rises steeply as its term's z-score falls. This keeps the many harmless words
    in a text from adding up to a high score, even with very few labels.
    """
    groups = _group_near_duplicates(texts, labels)
    rng = np.random.default_rng(0)
    labels = labels[[group[0] for group in groups]]
    group_sizes = np.array([*map(len, groups)])
    counts, z_scores = _compute_term_evidence(texts, groups, labels)
    weight_penalties = weight_l2 / (z_scores / _EVIDENCE_Z_THRESHOLD).clip(0.01, 1) ** 6

    # Store each bucket's weight and factors contiguously so that one lookup fetches both.
    params = np.zeros((_NUM_BUCKETS, 1 + len(model.factors)), np.float32)
    params[counts > 0, 1:] = rng.normal(
        0, 0.1, (np.count_nonzero(counts), len(model.factors))
    )
    bias_optimizer = _SparseAdam(model.bias[:, None])
    param_optimizer = _SparseAdam(params)

    for step in range(1, steps + 1):
        batch = rng.choice(
            len(groups), min(len(groups), _MINIBATCH_SIZE), replace=False
        )
        samples = zip(batch, rng.integers(group_sizes[batch]))
        terms, values = zip(
            *(texts[groups[group][member]] for group, member in samples)
        )
        buckets, inverse = number(np.concatenate(terms))
        bags = TermBags(
            inverse.astype(np.intp),
            np.concatenate(values),
            np.array([*map(len, terms)]),
        )
        batch_params = params.take(buckets, axis=0).T.copy()
        batch_model = FactorizationMachine(
            model.bias.astype(np.float32), batch_params[0], batch_params[1:]
        )
        bias_grad, *param_grads = batch_model.gradients(
            bags, labels[batch].astype(np.float32)
        )

        penalties = np.full(batch_params.T.shape, factor_l2 / len(groups), np.float32)
        penalties[:, 0] = weight_penalties[buckets] / len(groups)
        decayed_rate = learning_rate * (1 - step / steps)
        bias_optimizer.move(step, [0], bias_grad, decayed_rate, 0)
        param_optimizer.move(
            step,
            buckets,
            np.vstack(param_grads).T.astype(np.float32, "C"),
            decayed_rate,
            penalties,
        )
    model.weights[:], model.factors[:] = params[:, 0], params[:, 1:].T


class _SparseAdam:
    """Adam optimizer with sparse row updates. L2 penalties for skipped steps are applied lazily."""

    def __init__(self, values: np.ndarray):
        self._state = values, np.zeros_like(values), np.zeros_like(values)
        self._moves, self._last_step = np.zeros((2, len(values)), np.float32)

    def move(
        self,
        step: int,
        rows: ArrayLike,
        grads: ArrayLike,
        learning_rate: float,
        penalties: ArrayLike,
    ) -> None:
        update_counts = self._moves[rows] + 1
        elapsed_steps = step - self._last_step[rows]
        self._moves[rows], self._last_step[rows] = update_counts, step
        values, first_moment, second_moment = (
            state.take(rows, axis=0) for state in self._state
        )
        first_moment += (grads - first_moment) * np.maximum(0.1, 1 / update_counts)[
            :, None
        ]
        second_moment += (grads**2 - second_moment) * np.maximum(
            0.005, 1 / update_counts
        )[:, None]
        step_size = learning_rate / (np.sqrt(second_moment) + 1e-4)
        values = (values - step_size * first_moment) / (
            1 + step_size * penalties * elapsed_steps[:, None]
        )
        for state, updated in zip(self._state, (values, first_moment, second_moment)):
            # Flush tiny values to zero before they decay into subnormals, which are very slow.
            state[rows] = updated * (np.abs(updated) > 1e-12)
