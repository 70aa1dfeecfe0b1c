import numpy as np
import pytest

from tallyport.llm.quality import (
    drop_low_quality,
    fit_quality,
    score_quality,
    predict_knn,
)
from tallyport.llm.queries import quality_scores, read_table
from tests.llm.plain import make_corpus, prose
from tests.support.frames import to_multiset, frame

LABEL_SCHEMA = "doc_id bigint, label int"


def junk(seed: object, words: int) -> str:
    """Generate synthetic spam text."""
    return prose(seed, words).upper().replace(" ", "?? ")


def test_knn_matches_brute_force_across_blocks():
    rng = np.random.default_rng(0)
    query_vectors, train_vectors = (
        v / np.linalg.norm(v, axis=1)[:, None] for v in rng.normal(size=(2, 300, 6))
    )
    labels = rng.integers(0, 2, 300).astype(float)
    nearest = [np.argsort(-train_vectors @ vector)[:5] for vector in query_vectors]
    expected = [
        np.average(labels[n], weights=train_vectors[n] @ v)
        for v, n in zip(query_vectors, nearest)
    ]
    assert predict_knn(query_vectors, train_vectors, labels, 5) == pytest.approx(
        expected
    )


def test_knn_includes_ties_and_ignores_negative_similarity():
    train_vectors = np.array([[1.0, 0]] * 4 + [[0, 1]])
    labels = np.array([1.0, 0, 0, 0, 1])
    assert predict_knn(
        np.array([[1.0, 0], [-1, 0]]), train_vectors, labels, 2
    ).tolist() == [0.25, 0.4]


@pytest.mark.side_by_side
def test_scores_and_filters_edge_case_documents(spark):
    docs = make_corpus(
        spark, [(n, (prose if n % 4 else junk)(n, 40)) for n in range(80)]
    )
    model = fit_quality(
        docs, frame(spark, LABEL_SCHEMA, [(n, int(n % 4 > 0)) for n in range(80)])
    )
    mostly_spam = f"{prose(1, 2_000)} {junk(2, 150_000)}"
    edge_cases = make_corpus(
        spark, [(1, None), (2, ""), (3, mostly_spam), *[(None, prose("new", 30))] * 2]
    )
    assert to_multiset(score_quality(edge_cases, model)) == to_multiset(
        [(1, 0.75), (2, 0.75), (3, 0), (None, 1), (None, 1)]
    )
    assert to_multiset(drop_low_quality(edge_cases, model, 0.75)) == to_multiset(
        edge_cases.filter("NOT doc_id <=> 3")
    )
    assert score_quality(make_corpus(spark, []), model).collect() == []


@pytest.mark.side_by_side
def test_model_without_labels_returns_neutral_score(spark):
    docs = make_corpus(spark, [(1, "some words")])
    assert to_multiset(
        score_quality(docs, fit_quality(docs, frame(spark, LABEL_SCHEMA, [])))
    ) == {(1, 0.5): 1}


@pytest.mark.side_by_side
def test_classifies_held_out_sample_documents(spark, sample):
    scores = quality_scores(spark, sample).join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    confusion = to_multiset(scores.filter("held_out"), "quality", "predicted")
    assert (
        confusion[1, 1] > 30 * confusion[1, 0] and confusion[0, 0] > 5 * confusion[0, 1]
    )
