import pytest

from tallyport.llm.language import fit_language_identifier, identify_languages
from tallyport.llm.queries import document_languages, read_table
from tests.llm.plain import make_corpus, prose
from tests.support.frames import to_multiset, frame, collect_records

pytestmark = pytest.mark.side_by_side

# Synthetic languages, two of which share most of their alphabet.
ALPHABETS = {"aa": "aehinorst", "bb": "aeinostuz", "cc": "абвгдежз"}
SCHEMA = "text string, lang string"


def make_training_data(spark, *extra_rows):
    rows = [
        (prose((lang, n), 30, letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(60)
    ]
    return frame(spark, SCHEMA, [*rows, *extra_rows])


def test_handles_edge_case_texts(spark):
    model = fit_language_identifier(
        make_training_data(spark, (None, "aa"), ("x", None), ("42", "zz")), steps=3_000
    )
    long_text = prose(1, 50, ALPHABETS["aa"]) + " " + prose(2, 150_000, ALPHABETS["bb"])
    short_text = prose(3, 20, ALPHABETS["cc"]).upper()
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (4, long_text),
        (None, short_text),
        (6, short_text),
        (6, short_text),
    ]
    predictions_df = identify_languages(
        make_corpus(spark, [*rows, (7, "これは日本語の文章です")]), model
    )
    known_df = predictions_df.filter("NOT doc_id <=> 7")
    assert to_multiset(
        known_df, "doc_id", "lang_pred", "round(score)", "accepted"
    ) == to_multiset(
        [(n, "und", 0, False) for n in (1, 2, 3)]
        + [(4, "bb", 1, True)]
        + [(n, "cc", 1, True) for n in (None, 6, 6)]
    )
    (unseen_language_row,) = collect_records(predictions_df.filter("doc_id = 7"))
    assert (
        unseen_language_row["lang_pred"] in ALPHABETS
        and not unseen_language_row["accepted"]
    )
    assert identify_languages(make_corpus(spark, []), model).collect() == []


def test_scores_are_calibrated_and_rejection_improves_precision(spark):
    model = fit_language_identifier(
        make_training_data(spark), steps=6_000, precision=0.999
    )
    rows = [
        (n, prose(n, 1 + n % 3, ALPHABETS["bb" if n % 2 else "aa"])) for n in range(600)
    ]
    predictions_df = identify_languages(make_corpus(spark, rows), model).selectExpr(
        "score",
        "accepted",
        "int(lang_pred = if(doc_id % 2 = 1, 'bb', 'aa')) AS correct",
    )
    accuracy, confidence, precision = predictions_df.selectExpr(
        "avg(correct)", "avg(score)", "avg(correct) FILTER (WHERE accepted)"
    ).first()
    assert 0.8 < accuracy < precision
    assert confidence == pytest.approx(accuracy, abs=0.08)


def test_training_sample_includes_rare_languages(spark):
    majority_rows = [(prose(n, 20), "aa") for n in range(1_000)]
    model = fit_language_identifier(
        make_training_data(spark, *majority_rows), max_rows=30, dimensions=2, steps=500
    )
    assert model.languages == tuple(ALPHABETS)
    predictions_df = identify_languages(make_corpus(spark, [(1, "где же")]), model)
    assert to_multiset(predictions_df, "lang_pred") == {("cc",): 1}


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_identifier(frame(spark, SCHEMA, []))
    predictions_df = identify_languages(make_corpus(spark, [(1, "some words")]), model)
    assert to_multiset(predictions_df) == to_multiset([(1, "und", 0.0, False)])


def test_held_out_sample_documents_are_identified(spark, sample):
    predictions_df = document_languages(spark, sample).join(
        read_table(spark, sample, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        > 0.98
    )
