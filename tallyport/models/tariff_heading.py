"""Predict the tariff heading from a goods description.

The model is a decision list (Yarowsky, 1994). Each feature of a description (a word, a bigram, the
first word or the full text) maps to the heading it co-occurred with most often. Only the most
reliable feature is used, so the many incidental words in a long description cannot outweigh it.
"""

from pyspark.sql import DataFrame

from tallyport.functions.sql import Sql, case_when, literal, regex_full_match, present
from tallyport.functions.text import hts_level
from tallyport.operators.frames import with_columns, project, summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.storage.store import Store

# Smoothing constant added to each feature's total count, to lower the reliability of rare features.
_DOUBT = 0.4

_CASEFOLDED_DESCRIPTION = "lower(upper(description))"
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def declared_heading(code: Sql) -> Sql:
    """Return the four-digit heading of a tariff code, or null if it has none."""
    heading = hts_level(code, 4)
    return case_when((regex_full_match(heading, r"\d{4}"), heading))


def _extract_features(texts: DataFrame) -> DataFrame:
    """Explode each ``text`` into one row per feature (``clue``), always including the empty one."""
    tokenized = with_columns(
        texts, _words=f"regexp_extract_all(text, {literal(_WORD_PATTERN)}, 0)"
    )
    bigrams = "transform(_words, (word, i) -> concat(if(i = 0, '^', _words[i - 1]), ' ', word))"
    features = (
        f"array_distinct(concat(array('', concat('=', text)), _words, {bigrams}))"
    )
    return project(tokenized, *texts.columns, clue=f"explode({features})")


def fit(examples: DataFrame, store: Store) -> None:
    """Fit rules that map ``description`` to ``declared_heading``, and save them in ``store``."""
    labelled = project(
        examples, text=_CASEFOLDED_DESCRIPTION, heading="declared_heading"
    )
    text_counts = summarize(
        labelled.filter(present("text", "heading")),
        ["text", "heading"],
        lines="count(*)",
    )
    feature_counts = summarize(
        _extract_features(text_counts), ["clue", "heading"], lines="sum(lines)"
    )
    rules = summarize(
        feature_counts,
        ["clue"],
        heading="min(struct(-lines, heading)).heading",
        reliability=f"max(lines) / (sum(lines) + {_DOUBT}D)",
    )
    with store.revise() as revision:
        revision.replace("rules", rules)


def predict(lines: DataFrame, store: Store) -> DataFrame:
    """Add ``predicted_heading`` and ``confidence``. Each distinct description is scored once."""
    keyed = with_columns(
        lines,
        text=_CASEFOLDED_DESCRIPTION,
        _digest=f"unhex(sha2({_CASEFOLDED_DESCRIPTION}, 256))",
    )
    features = _extract_features(project(keyed, "text", "_digest").distinct()).drop(
        "text"
    )
    rules = store.read("rules")
    best_rules = summarize(
        skew_safe_join(features.filter("clue != ''"), rules, ["clue"], "inner"),
        ["_digest"],
        _best="min(struct(-reliability AS rank, heading))",
    )
    scored = skew_safe_join(keyed, best_rules, ["_digest"])
    # Joining on the empty feature would send every text to one task, so apply its rule separately.
    if default_rule := rules.filter("clue = ''").first():
        fallback = f"struct({-default_rule.reliability}D AS rank, {literal(default_rule.heading)} AS heading)"
        scored = with_columns(
            scored, _best=f"if(text IS NULL, NULL, least(_best, {fallback}))"
        )
    return project(
        scored,
        *lines.columns,
        predicted_heading="_best.heading",
        confidence="coalesce(-_best.rank, 0D)",
    )
