import math
from collections import Counter
from itertools import pairwise
from zlib import crc32

import numpy as np
import pytest

from tallyport.llm.bigrams import hash_bigrams, tokenize
from tallyport.llm.perplexity import score_texts
from tallyport.llm.pitman_yor import fit_language_model
from tallyport.llm.queries import language_model_scores
from tallyport.llm.seating import PitmanYorParams
from tests.llm.plain import (
    make_corpus,
    prose,
    split_on_whitespace,
    compute_unigram_scores,
)
from tests.support.frames import to_multiset, collect_records
from tests.support.tables import read_table

CONTEXT = PitmanYorParams(0.6, 2.0)
PARENT = PitmanYorParams(0.4, 3.0)


def table_count_distribution(
    num_customers: int, discount: float, new_table_weight: float
) -> np.ndarray:
    """Compute the exact distribution of table counts in the Chinese restaurant process (CRP)."""
    log_weights = np.array([-np.inf, 0.0])
    for num_seated in range(1, num_customers):
        existing_table_log_weights = log_weights + np.log(
            num_seated - discount * np.arange(num_seated + 1)
        )
        log_weights = np.logaddexp(
            [*existing_table_log_weights, -np.inf],
            [-np.inf, *(log_weights + math.log(new_table_weight))],
        )
    return np.exp(log_weights - np.logaddexp.reduce(log_weights))


def sequential_gibbs_scores(training_texts: list[str], texts: list[str]) -> list[float]:
    """Score ``texts`` with a reference Gibbs sampler that resamples one CRP customer at a time."""
    rng = np.random.default_rng(0)
    tables = {}
    customer_counts = Counter()
    table_counts = Counter()
    bigrams = [
        [*pairwise([b"", *split_on_whitespace(text), b""])]
        for text in (*training_texts, *texts)
    ]
    customers = sum(bigrams[: len(training_texts)], [])
    base_prob = 1 / (len({word for _, word in customers}) + 1)

    def compute_table_weights(context, word) -> list[float]:
        params, parent_prob = (
            (PARENT, base_prob) if context is None else (CONTEXT, predict(None, word))
        )
        sizes = tables.get((context, word), [])
        return [
            *(size - params.discount for size in sizes),
            params.urge(table_counts[context], parent_prob),
        ]

    def predict(context, word) -> float:
        params = PARENT if context is None else CONTEXT
        return sum(compute_table_weights(context, word)) / (
            params.strength + customer_counts[context]
        )

    def update_seating(context, word, delta: int) -> None:
        sizes = tables.setdefault((context, word), [])
        cumulative_weights = np.cumsum(
            compute_table_weights(context, word) if delta > 0 else sizes
        )
        table_index = np.searchsorted(
            cumulative_weights, rng.random() * cumulative_weights[-1]
        )
        previous_num_tables = len(sizes)
        sizes.append(0)
        sizes[table_index] += delta
        sizes[:] = filter(None, sizes)
        customer_counts[context] += delta
        table_counts[context] += len(sizes) - previous_num_tables
        if len(sizes) != previous_num_tables and context is not None:
            update_seating(None, word, delta)

    sweep_probs = []
    for sweep in range(15):
        for customer in customers:
            for delta in (-1, 1) if sweep else (1,):
                update_seating(*customer, delta)
        sweep_probs.append(
            [
                [predict(*bigram) for bigram in text_bigrams]
                for text_bigrams in bigrams[len(training_texts) :]
            ]
        )
    return [
        np.log10(np.mean(text_probs, axis=0)).sum()
        for text_probs in zip(*sweep_probs[5:])
    ]


@pytest.mark.parametrize("customers", [1, 2, 30, 256, 257, 2_000])
@pytest.mark.parametrize("urge", [0.01, 5, 3_000])
def test_sampled_table_counts_match_crp_distribution(customers, urge):
    samples = CONTEXT.draw_tables(
        np.full(20_000, customers), np.array(urge), np.random.default_rng(0)
    )
    pmf = table_count_distribution(customers, CONTEXT.discount, urge)
    mean = pmf @ np.arange(len(pmf))
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(mean, rel=0.02, abs=0.03)
    assert samples.var() == pytest.approx(
        pmf @ (np.arange(len(pmf)) - mean) ** 2, rel=0.1, abs=0.1
    )


@pytest.mark.side_by_side
def test_sharded_sampler_matches_sequential_sampler(spark):
    training_texts = [prose(n, 25, "ab") + " the end" for n in range(80)]
    texts = [training_texts[0], prose("new", 60, "abc"), "the end the end"]
    model = fit_language_model(
        make_corpus(spark, enumerate(training_texts)),
        CONTEXT,
        PARENT,
        block_bytes=2_000,
    )
    scores = collect_records(
        score_texts(make_corpus(spark, enumerate(texts)), model, 100).orderBy("doc_id")
    )
    assert model.franchise.shards > 4
    expected = sequential_gibbs_scores(training_texts, texts)
    assert [row["score"] for row in scores] == pytest.approx(
        expected, rel=0.02, abs=0.3
    )


@pytest.mark.side_by_side
def test_scores_match_hand_computed_values_with_mostly_empty_shards(spark):
    training_df = make_corpus(spark, [(1, "a" * 20 + " b")])
    model = fit_language_model(
        training_df, CONTEXT, PARENT, burn_in=1, samples=2, block_bytes=1, fan_out=5
    )
    unknown_word_prob = (3 + 0.4 * 3) / 4 / (3 + 3)
    known_word_prob = (1 - 0.4) / (3 + 3) + unknown_word_prob
    seen_bigram_prob = (1 - 0.6 + 2.6 * known_word_prob) / 3
    backoff_weight = 2.6 / 3
    rows = [(1, "A" * 20 + "\nb"), (2, None), (None, "new"), (None, "new")]
    expected_probs = [
        seen_bigram_prob**3,
        backoff_weight * known_word_prob,
        *[backoff_weight * unknown_word_prob * known_word_prob] * 2,
    ]
    assert to_multiset(
        score_texts(make_corpus(spark, rows), model), "doc_id", "score"
    ) == to_multiset(
        (doc_id, math.log10(prob)) for (doc_id, _), prob in zip(rows, expected_probs)
    )


@pytest.mark.side_by_side
def test_token_counts_handle_edge_cases_and_very_long_texts(spark):
    training_texts = [None, "", "É é\0 x", "x " * 300_000 + "last", "twice", "twice"]
    texts = [*training_texts, "LAST unseen"]
    model = fit_language_model(
        make_corpus(spark, enumerate(training_texts)), burn_in=1, samples=1
    )
    scores_df = score_texts(
        make_corpus(spark, enumerate(texts)), model, block_bytes=1
    ).orderBy("doc_id")
    actual = scores_df.select("n_tokens", "n_known", "base_score").collect()
    assert np.array(actual) == pytest.approx(
        np.array(compute_unigram_scores(texts, training_texts))
    )


@pytest.mark.side_by_side
def test_unseen_bigram_does_not_inherit_counts_on_hash_prefix_collision(spark):
    seen, unseen = "w156 w397", "w2899 w1435"
    seen_hash, unseen_hash = (
        hash_bigrams(*tokenize([text.encode()]).pairs())[1] for text in (seen, unseen)
    )
    assert 0 < seen_hash ^ unseen_hash < 1 << 17
    training_df = make_corpus(
        spark, enumerate([seen] * 50 + ["w2899", "w1435", "other"])
    )
    model = fit_language_model(training_df, burn_in=1, samples=1)
    colliding_row, control_row = collect_records(
        score_texts(make_corpus(spark, [(1, unseen), (2, "w2899 other")]), model)
    )
    assert colliding_row["score"] == pytest.approx(control_row["score"])


@pytest.mark.side_by_side
def test_empty_training_set_gives_perplexity_of_one(spark):
    model = fit_language_model(make_corpus(spark, []), burn_in=1, samples=1)
    assert to_multiset(
        score_texts(make_corpus(spark, [(1, "a b")]), model)
    ) == to_multiset([(1, 3, 0, 0, 0, 1)])


@pytest.mark.side_by_side
def test_sample_counts_are_exact_and_bigrams_beat_unigrams_on_held_out_texts(
    spark, sample
):
    docs = sorted(read_table(sample, "documents"), key=lambda row: row["doc_id"])
    training_texts = [
        row["text"] for row in docs if crc32(b"%d" % row["doc_id"]) % 7 != 2
    ]
    scores = (
        language_model_scores(spark, sample).orderBy("doc_id").toArrow().to_pandas()
    )
    expected = compute_unigram_scores((row["text"] for row in docs), training_texts)
    assert scores[["n_tokens", "n_known", "base_score"]].values == pytest.approx(
        np.array(expected)
    )
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        0
        > scores.score[scores.held_out].sum()
        > scores.base_score[scores.held_out].sum()
    )
