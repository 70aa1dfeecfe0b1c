import random
from hashlib import sha256

import pytest

from tallyport.llm.decontamination import (
    redact_benchmark_passages,
    drop_contaminated,
    find_overlaps,
    measure_contamination,
)
from tallyport.llm.queries import benchmark_contamination
from tests.llm.plain import compute_contamination, make_corpus, prose
from tests.support.frames import to_multiset, frame, collect_records
from tests.support.tables import read_table

pytestmark = pytest.mark.side_by_side

QUESTION = prose("question", 13, "xyz")


def make_benchmark(spark, items):
    return frame(spark, "item_id bigint, text string", items).selectExpr(
        "*", "0 AS hash", "0 AS words"
    )


def test_overlaps_match_brute_force_for_any_item_length(spark):
    rng = random.Random(0)

    def generate_text(num_words: int) -> str:
        separators = [" ", " ", "_", "--", "\n", "\0"]
        return "".join(
            rng.choice("aAaAaAbÉé7") + rng.choice(separators) for _ in range(num_words)
        )

    items = list(
        enumerate(
            generate_text(num_words) for num_words in (0, 3, 4, 6, 6, 12, 13, 14, 40)
        )
    )
    items += [
        items[1],
        (20, items[1][1]),
        (None, "b b"),
        (21, None),
        (22, "?!"),
        (23, "solo"),
    ]
    texts = [
        generate_text(rng.randrange(40)) + rng.choice(items[:9])[1][2 * (n % 2) :]
        for n in range(200)
    ]
    texts += [None, "", "Solo", items[8][1] * 5_000]
    docs_df = make_corpus(spark, enumerate(texts))
    expected = compute_contamination(texts, items)

    result_df = measure_contamination(docs_df, make_benchmark(spark, items)).orderBy(
        "doc_id"
    )
    assert [
        (row["n_words"], row["n_hit"], row["items"])
        for row in collect_records(result_df)
    ] == expected
    chunked_df = find_overlaps(
        docs_df, make_benchmark(spark, items), broadcast_bytes=1_500
    ).orderBy("doc_id")
    assert [
        (row["n_words"], row["n_hit"], row["items"])
        for row in collect_records(chunked_df)
    ] == [result for result in expected if result[1]]


def test_five_percent_contamination_threshold_is_inclusive(spark):
    rows = [
        (1, f"{prose(1, 247)} {QUESTION}"),
        (1, f"{prose(2, 248)} {QUESTION}"),
        (2, None),
    ]
    docs_df = make_corpus(
        spark, [*rows, *[(None, QUESTION.upper())] * 2, *[(None, "clean")] * 2]
    )
    benchmark_df = make_benchmark(spark, [(1, QUESTION)])
    assert to_multiset(
        measure_contamination(docs_df, benchmark_df),
        "doc_id",
        "n_words",
        "contaminated",
    ) == to_multiset(
        [
            (1, 260, True),
            (1, 261, False),
            (2, 0, False),
            *[(None, 13, True), (None, 1, False)] * 2,
        ]
    )
    expected_df = make_corpus(spark, [*rows[1:], *[(None, "clean")] * 2])
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        expected_df
    )


def test_redacts_benchmark_passages_and_preserves_other_text(spark):
    cases = [
        (
            f"  Before, É: {QUESTION.title()}! After; {QUESTION} {QUESTION}",
            "  Before, É: |After; |",
        ),
        (f"{QUESTION} end", "|end"),
        *((text, text) for text in (None, "", "...", QUESTION.rpartition(" ")[0])),
    ]
    input_df, expected_df = (
        make_corpus(spark, enumerate(texts)) for texts in zip(*cases)
    )
    redacted_df = redact_benchmark_passages(
        input_df, make_benchmark(spark, [(1, QUESTION)]), marker="|"
    )
    assert to_multiset(redacted_df) == to_multiset(expected_df)


def test_empty_benchmark_produces_no_matches(spark):
    result_df = measure_contamination(
        make_corpus(spark, [(1, "a b")]), make_benchmark(spark, [])
    )
    assert to_multiset(
        result_df, "n_words", "n_hit", "size(items)", "contaminated"
    ) == {(2, 0, 0, False): 1}


def test_sample_contamination_matches_brute_force(spark, sample):
    docs = read_table(sample, "documents")
    items = read_table(sample, "benchmark")
    results = compute_contamination(
        (doc["text"] for doc in docs), (item.values() for item in items)
    )

    def build_expected_row(
        doc: dict, n_words: int, n_hit: int, item_ids: list[int]
    ) -> tuple:
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        return (
            doc["doc_id"],
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0 and 20 * n_hit >= n_words,
        )

    expected = (build_expected_row(doc, *result) for doc, result in zip(docs, results))
    assert to_multiset(benchmark_contamination(spark, sample)) == to_multiset(expected)
