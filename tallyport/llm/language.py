"""Language identification from averaged embeddings of hashed subwords.

The classifier follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
Part of the training sample is held out to calibrate its probabilities and rejection thresholds.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyport.llm.arrays import from_list_array, owners, segment_sums, to_list_array
from tallyport.llm.tasks import limit_arrow_batch_size, map_text_batches
from tallyport.operators.frames import project, summarize
from tallyport.operators.joins import skew_safe_join

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS = 17
_PADDING_BUCKET = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Augment the training data with a short excerpt of each text to improve accuracy on short inputs.
_EXCERPT_EXPR = (
    "substring_index(substring_index(text, ' ', 12), ' ', -1 - int(pmod(draw, 6)))"
)

_CALIBRATION_STRIDE = 5
_LOGIT_SCALE_GRID = 2.0 ** np.arange(-2, 3.5, 0.5)
_HALF_SATURATION_GRID = (0, 4, 16, 64, 256)
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, accepted: boolean>"


def _hash_subwords(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket for each subword length and position, and the padded text lengths.

    A word is a run of letters, with any non-letter as a boundary. Subwords never span two words.
    """
    end_padding = " " * _MAX_SUBWORD_LENGTH
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    characters = np.frombuffer(
        "".join([*padded, end_padding]).encode("utf-32-le"), "<U1"
    )
    is_letter = np.strings.isalpha(characters)
    codes = characters.view(np.uint32) * is_letter + np.uint32(1)
    size = len(codes) - len(end_padding)

    buckets = np.empty((_MAX_SUBWORD_LENGTH, size), np.intp)
    hashes = np.zeros(size, np.uint32)
    within_word = np.ones(size, bool)
    for offset in range(_MAX_SUBWORD_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15)) + codes[offset : offset + size]
        ) * _HASH_MULTIPLIER
        if offset > 1:
            within_word &= is_letter[offset - 1 : offset - 1 + size]
        valid = (
            within_word
            if offset > 1
            else is_letter[:size] | is_letter[offset : offset + size]
        )
        buckets[offset] = np.where(
            valid, hashes >> (32 - _BUCKET_BITS), _PADDING_BUCKET
        )
    return buckets, np.array([len(text) for text in padded])


def _count_subwords(texts: Sequence[bytes]) -> pa.Array:
    buckets, sizes = _hash_subwords(texts)
    keys = (buckets + (owners(sizes) << _BUCKET_BITS))[buckets != _PADDING_BUCKET]
    keys, counts = np.unique(keys, return_counts=True)
    buckets_per_text = np.bincount(keys >> _BUCKET_BITS, minlength=len(texts))
    columns = [
        to_list_array(values.astype(np.int32), buckets_per_text)
        for values in (keys % _PADDING_BUCKET, counts)
    ]
    return pa.StructArray.from_arrays(columns, ["buckets", "counts"])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Calibration:
    """Parameters for converting logits to probabilities and rejecting low-confidence predictions.

    Logits are scaled by a factor that approaches ``sharpness`` for long texts and is half of that
    at ``half_trust`` subwords. A prediction is accepted if its score is at least ``least_score``
    and the fraction of its subwords seen in training exceeds ``least_familiar``.
    """

    sharpness: float = 1.0
    half_trust: float = 0.0
    least_score: float = 0.0
    least_familiar: float = 0.0

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Return calibrated language probabilities for texts with the given ``subword_counts``."""
        length_factor = subword_counts / np.maximum(subword_counts + self.half_trust, 1)
        return _softmax(logits * (self.sharpness * length_factor)[:, None])


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with subword ``embeddings`` per bucket and softmax ``weights`` per language."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    learned: np.ndarray
    calibration: Calibration = Calibration()

    def guess(self, text: Column | str) -> Column:
        """Return a struct of the predicted language, its probability and whether it is accepted."""
        if not self.languages:
            return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(False)).cast(
                _PREDICTION_SCHEMA
            )
        embeddings, weights = self.embeddings, self.weights
        if len(self.languages) < len(weights):
            # Averaging is linear, so it can be done in the narrower of the two layers.
            embeddings, weights = embeddings @ weights, np.eye(len(self.languages))
        columns = np.pad(
            np.vstack([embeddings.T, self.learned]), [(0, 0), (0, 1)]
        ).copy(order="C")
        labels = np.array([*self.languages, UNDETERMINED])
        calibration = self.calibration

        def predict_batch(texts: Sequence[bytes]) -> pa.Array:
            buckets, sizes = _hash_subwords(texts)
            subword_counts = segment_sums(
                (buckets != _PADDING_BUCKET).sum(axis=0), sizes
            )
            sums = [
                segment_sums(column.take(buckets), sizes).sum(axis=0)
                for column in columns
            ]
            *hidden, known_fraction = sums / np.maximum(subword_counts, 1)
            probs = calibration.probabilities(
                np.transpose(hidden) @ weights, subword_counts
            )
            predicted = np.where(subword_counts > 0, probs.argmax(axis=1), -1)
            score = np.where(subword_counts > 0, probs.max(axis=1), 0.0)
            accepted = (score >= calibration.least_score) & (
                known_fraction > calibration.least_familiar
            )
            fields = {
                "lang_pred": labels[predicted],
                "score": score,
                "accepted": accepted,
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return map_text_batches(text, predict_batch, _PREDICTION_SCHEMA)


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``accepted`` for each row of ``docs``.

    The full text is used. Null text or text without letters gets ``und`` with score 0, as does
    every text if the model has no languages. Ties are broken alphabetically. A rejected prediction
    keeps its language but has ``accepted`` set to false. Null and duplicate ids are preserved,
    other columns are ignored, and empty input returns an empty result.
    """
    predictions = limit_arrow_batch_size(docs).select(
        "doc_id", model.guess("text").alias("guess")
    )
    return predictions.select("doc_id", "guess.*")


def fit_language_identifier(
    docs: DataFrame,
    max_rows: int = 4_000,
    dimensions: int = 16,
    steps: int = 40_000,
    learning_rate: float = 1.0,
    precision: float = 0.995,
) -> LanguageIdentifier:
    """Train a model on at most ``max_rows`` rows with non-null ``text`` and ``lang``.

    The sample is balanced across languages. The score threshold is the lowest one at which the
    accepted predictions reach ``precision`` on the holdout set.
    """
    sample = _build_training_examples(docs, max_rows)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), str), return_inverse=True
    )
    examples = list(
        zip(
            from_list_array(sample["buckets"]),
            from_list_array(sample["counts"]),
            labels,
        )
    )
    is_holdout = _get_holdout_mask(sample["draw"].to_numpy(), labels)

    rng = np.random.default_rng(0)
    model = LanguageIdentifier(
        tuple(languages.tolist()),
        embeddings=np.zeros((_PADDING_BUCKET, dimensions), np.float32),
        weights=rng.normal(0, 1, (dimensions, len(languages))).astype(np.float32),
        learned=np.zeros(_PADDING_BUCKET, bool),
    )
    if not examples:
        return model
    train_indices = rng.choice(np.flatnonzero(~is_holdout), steps)
    _train_sgd(
        model,
        (examples[i] for i in train_indices),
        np.linspace(learning_rate, 0, steps),
    )
    if not is_holdout.any():
        return model
    holdout_examples = [examples[i] for i in np.flatnonzero(is_holdout)]
    return replace(model, calibration=_calibrate(model, holdout_examples, precision))


def _build_training_examples(docs: DataFrame, max_rows: int) -> pa.Table:
    """Return subword counts for the sampled texts and their excerpts, in a deterministic order."""
    labelled = project(docs, "lang", "text", draw="xxhash64(lang, text)").dropna()
    hashes = labelled.select("lang", "draw").distinct()
    with_lang_size = skew_safe_join(
        hashes, summarize(hashes, ["lang"], size="count(*)"), ["lang"], "inner"
    )
    sampled_hashes = with_lang_size.orderBy(
        F.expr("abs(double(draw)) * size"), "draw"
    ).limit(max_rows)
    texts = labelled.join(
        F.broadcast(sampled_hashes.select("draw")), "draw", "semi"
    ).distinct()
    augmented = project(
        texts, "lang", "draw", f"posexplode(array(text, {_EXCERPT_EXPR}))"
    )
    counts = map_text_batches(
        "col", _count_subwords, "buckets array<int>, counts array<int>"
    )
    features = augmented.select("lang", "draw", "pos", F.inline(F.array(counts)))
    sample = features.filter("size(buckets) > 0").toArrow()
    return sample.sort_by([("draw", "ascending"), ("pos", "ascending")])


def _get_holdout_mask(text_hashes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return a mask selecting every fifth text of each language, together with its excerpt."""
    is_holdout = np.zeros(len(text_hashes), bool)
    for label in np.unique(labels):
        _, text_idx = np.unique(text_hashes[labels == label], return_inverse=True)
        is_holdout[labels == label] = (text_idx + 1) % _CALIBRATION_STRIDE == 0
    return is_holdout


def _train_sgd(
    model: LanguageIdentifier, examples: Iterator[tuple], learning_rates: np.ndarray
) -> None:
    """Train ``model`` in place with per-example stochastic gradient descent on cross-entropy."""
    embeddings = model.embeddings
    weights = model.weights
    for (buckets, counts, label), learning_rate in zip(
        examples, learning_rates.tolist()
    ):
        frequencies = (counts / counts.sum()).astype(np.float32)
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        error = _softmax(hidden @ weights)
        error[label] -= 1
        embeddings[buckets] = vectors - np.outer(
            frequencies, learning_rate * (weights @ error)
        )
        weights -= np.outer(hidden, learning_rate * error)
        model.learned[buckets] = True


def _calibrate(
    model: LanguageIdentifier, examples: list[tuple], precision: float
) -> Calibration:
    subword_counts = np.array([counts.sum() for _, counts, _ in examples])
    hidden = np.array(
        [counts @ model.embeddings[buckets] for buckets, counts, _ in examples]
    )
    known_counts = np.array(
        [counts @ model.learned[buckets] for buckets, counts, _ in examples]
    )
    logits = (hidden / subword_counts[:, None]) @ model.weights
    labels = np.array([label for _, _, label in examples])

    # Label smoothing with one pseudo-error prevents overconfidence if the holdout has no errors.
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(len(model.languages))[labels] * (1 - smoothing) + smoothing / len(
        model.languages
    )

    def cross_entropy(calibration: Calibration) -> float:
        return -(
            targets * np.log(calibration.probabilities(logits, subword_counts) + 1e-12)
        ).sum()

    param_grid = product(_LOGIT_SCALE_GRID.tolist(), _HALF_SATURATION_GRID)
    best = min((Calibration(*params) for params in param_grid), key=cross_entropy)

    probs = best.probabilities(logits, subword_counts)
    confidence_order = np.argsort(-probs.max(axis=1), kind="stable")
    is_correct = (probs.argmax(axis=1) == labels)[confidence_order]
    valid_cutoffs = np.flatnonzero(
        is_correct.cumsum() >= precision * np.arange(1, len(is_correct) + 1)
    )
    return replace(
        best,
        least_score=(
            probs[confidence_order[valid_cutoffs[-1]]].max()
            if len(valid_cutoffs)
            else np.inf
        ),
        least_familiar=np.quantile(known_counts / subword_counts, 1 - precision) / 2,
    )
