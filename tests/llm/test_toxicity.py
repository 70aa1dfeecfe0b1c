import numpy as np
import pytest

from tallyport.llm.queries import read_table, toxicity_scores
from tallyport.llm.toxicity import (
    TermBags,
    FactorizationMachine,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.plain import make_corpus, prose
from tests.support.frames import to_multiset, frame, collect_records

LABEL_SCHEMA = "doc_id bigint, label int"

# Synthetic XOR data: each word appears equally in both classes, so only word pairs are predictive.
LABELED_TEXTS = [
    ("vile martians", 1),
    ("vile weather", 0),
    ("lovely martians", 0),
    ("lovely weather", 1),
]


@pytest.mark.side_by_side
@pytest.mark.parametrize(("rank", "accuracy"), [(4, (0.97, 1)), (0, (0, 0.8))])
def test_learning_term_interactions_requires_latent_factors(spark, rank, accuracy):
    docs = make_corpus(
        spark, [(n, f"{prose(n, 4)} {LABELED_TEXTS[n % 4][0]}") for n in range(800)]
    )
    labels = frame(
        spark, LABEL_SCHEMA, [(n, LABELED_TEXTS[n % 4][1]) for n in range(600)]
    )
    model = fit_toxicity(docs, labels, rank=rank, steps=400)
    held_out = collect_records(score_toxicity(docs.filter("doc_id >= 600"), model))
    actual_accuracy = np.mean(
        [
            (row["score"] > 0.5) == LABELED_TEXTS[row["doc_id"] % 4][1]
            for row in held_out
        ]
    )
    assert accuracy[0] <= actual_accuracy <= accuracy[1]


@pytest.mark.side_by_side
def test_scores_edge_case_documents(spark):
    docs = make_corpus(
        spark, [(n, prose(n, 30) + " blockhead" * (n % 5 == 0)) for n in range(300)]
    )
    labels = frame(spark, LABEL_SCHEMA, [(n, int(n % 5 == 0)) for n in range(300)])
    model = fit_toxicity(docs, labels, steps=300)
    long_text = prose("long", 150_000)
    long_toxic_text = long_text + " BLOCKHEAD!" * 50
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_toxic_text),
        *[(None, "blockhead")] * 2,
    ]
    scores = score_toxicity(make_corpus(spark, rows), model)
    assert to_multiset(scores, "doc_id", "score >= 0.7") == to_multiset(
        [(1, False), (2, False), (3, False), (4, True), (None, True), (None, True)]
    )
    assert len(to_multiset(scores.filter("doc_id < 3"), "score")) == 1
    assert score_toxicity(make_corpus(spark, []), model).collect() == []


@pytest.mark.side_by_side
def test_long_near_duplicates_do_not_displace_rare_toxic_terms(spark):
    # Synthetic data: twenty insults, each less frequent than any word in the duplicated text.
    insults = [f"{letter}oaf" for letter in "abcdefghijklmnopqrst"]
    long_text = prose("copied", 3_000)
    rows = [
        (n, prose(n, 20) + f" {insults[n // 4 % 20]}" * (n % 4 == 0))
        for n in range(2_400)
    ]
    near_duplicates = [(-n, f"{long_text} copy{n}") for n in range(1, 101)]
    label_rows = [(n, int(n < 0 or n % 4 == 0)) for n in range(-100, 2_000)]
    docs = make_corpus(spark, rows + near_duplicates)
    model = fit_toxicity(docs, frame(spark, LABEL_SCHEMA, label_rows), steps=300)
    scores = score_toxicity(docs.filter("doc_id >= 2000"), model)
    confusion = to_multiset(scores, "doc_id % 4 = 0", "score >= 0.7")
    assert confusion[True, True] >= 95 and confusion[False, True] == 0


@pytest.mark.side_by_side
def test_model_without_labels_returns_neutral_score(spark):
    docs = make_corpus(spark, [(1, "some words")])
    assert to_multiset(
        score_toxicity(docs, fit_toxicity(docs, frame(spark, LABEL_SCHEMA, [])))
    ) == {(1, 0.5): 1}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=1), rng.normal(size=5), rng.normal(size=(3, 5))
    model = FactorizationMachine(*parameters)
    features = TermBags(np.array([0, 1, 4, 1, 2]), rng.random(5), np.array([3, 0, 2]))
    labels = np.array([1.0, 0.0, 0.0])

    def log_loss() -> float:
        return -np.log(np.abs(1 - labels - model.probabilities(features))).mean()

    for parameter, gradient in zip(parameters, model.gradients(features, labels)):
        for index, derivative in enumerate(np.ravel(gradient)):
            base_loss = log_loss()
            parameter.flat[index] += 1e-7
            assert (log_loss() - base_loss) / 1e-7 == pytest.approx(
                derivative, abs=1e-4
            )


@pytest.mark.side_by_side
def test_auc_and_false_positive_rate_on_held_out_sample(spark, sample):
    scores = toxicity_scores(spark, sample).join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    held_out = collect_records(scores.filter("held_out"))
    non_toxic_scores, toxic_scores = (
        [row["score"] for row in held_out if row["toxic"] == label] for label in (0, 1)
    )
    assert np.greater.outer(toxic_scores, non_toxic_scores).mean() > 0.85
    assert np.mean(np.array(non_toxic_scores) >= 0.7) < 0.02
