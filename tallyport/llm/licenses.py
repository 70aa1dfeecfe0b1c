"""Detect licences by matching the sequence of known sentences in a text.

The method follows German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License
Identification of Source Code Files" (2010). It runs as a single projection of built-in functions
with no shuffle, and texts without legal terms skip sentence splitting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyport.functions.sql import (
    Sql,
    bind,
    case_when,
    literal,
    regex_full_match,
    regex_replace,
)
from tallyport.llm.license_rules import (
    CATEGORIES,
    FALLBACK_RULES,
    LEGAL_STEMS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from tallyport.operators.frames import project

# Placeholders for unrecognised sentences: those that mention a licence, and all others.
UNKNOWN, _PROSE = "Unknown", "Prose"

# A single line break does not end a sentence, as notices are wrapped. Nor does the dot in "v. 2.0".
_SENTENCE_END_PATTERN = r"(?:[!?]|\.(?<!\b[vV]\.))\s+|\n[\h\r#*/;-]*+\n"
_PUNCTUATION_PATTERN = r"[^\p{L}\p{N}.]+|\.(?<!\d\.)|\.(?!\d)"

# Filler allowed between two sentences of a rule, such as clause numbers.
_GAP_PATTERN = rf"(?:(?:{UNKNOWN}|{_PROSE}|Grant) ){{0,3}}"

# A grant applies to all licence names that directly follow it, as in "under MIT or Apache 2.0".
_GRANT_PREFIX_PATTERN = r"(?:Grant|Tag) (?:(?:\w+Name|Version\d|OrLater|\[\S+\]) ){0,8}"
_MATCHED_LICENSE_PATTERN = r"\[(\S+)\]"


def _has_legal_terms(text: Sql) -> Sql:
    return f"{text} RLIKE {literal(f'(?i){LEGAL_STEMS}')}"


def _normalize(sentence: Sql) -> Sql:
    """Normalise a sentence for pattern matching.

    "MIT" is expanded before lowercasing, since only its case distinguishes it from a common word.
    """
    expanded = regex_replace(sentence, r"\bMIT\b(?!\W{1,9}(?i:licen))", "MIT license")
    cleaned = regex_replace(
        f"replace(lower({expanded}), 'licence', 'license')", _PUNCTUATION_PATTERN, " "
    )
    return f"trim({regex_replace(cleaned, ' +', ' ')})"


def _extract_sentence_identifiers(sentence: Sql) -> Sql:
    """Return the identifiers of a sentence's matched patterns in order, or a single placeholder."""
    combined_pattern = rf"(?<![^ ])(?:{'|'.join(SENTENCE_PATTERNS.values())})(?![^ ])"
    identifier = case_when(
        *(
            (regex_full_match("part", pattern), literal(key))
            for key, pattern in SENTENCE_PATTERNS.items()
        )
    )
    matches = f"transform(regexp_extract_all(plain, {literal(combined_pattern)}, 0), part -> {identifier})"
    placeholder = f"array(if(contains(plain, 'license'), '{UNKNOWN}', '{_PROSE}'))"
    matches_or_placeholder = bind(
        "parts", matches, f"if(size(parts) > 0, parts, {placeholder})"
    )
    identifiers = bind("plain", _normalize(sentence), matches_or_placeholder)
    return f"if({_has_legal_terms(sentence)}, {identifiers}, array('{_PROSE}'))"


def _apply_rules(rules: Sequence[LicenseRule], sequence: Sql) -> Sql:
    """Apply ``rules`` to ``sequence`` in order, consuming matches, and return the licences found."""
    for rule in rules:
        pattern = _GAP_PATTERN.join(
            f"{identifier} " for identifier in rule.sentences.split()
        )
        prefix = _GRANT_PREFIX_PATTERN if rule.needs_grant else ""
        sequence = regex_replace(
            sequence, rf"\b({prefix}){pattern}", f"$1[{rule.license}] "
        )
    license_ids = f"regexp_extract_all({sequence}, {literal(_MATCHED_LICENSE_PATTERN)})"
    return f"sort_array(array_distinct({license_ids}))"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return the licences declared anywhere in the text of each row of ``docs``.

    ``licenses`` holds sorted, distinct SPDX identifiers, and ``category`` is the most restrictive
    of their categories. ``sentences`` lists the licence sentence identifiers in order, with
    ``Unknown`` marking those that need manual review. Text without a licence, including null or
    empty text, has category ``none``. Null and duplicate ids are preserved, other columns are
    ignored, and empty input returns an empty result.
    """
    sentences = f"split(text, {literal(_SENTENCE_END_PATTERN)})"
    identifiers = f"flatten(transform({sentences}, sentence -> {_extract_sentence_identifiers('sentence')}))"
    sequence = "concat(array_join(names, ' '), ' ')"
    licenses = f"if(size(named) > 0, named, {_apply_rules(FALLBACK_RULES, sequence)})"
    result_struct = (
        f"struct({bind('named', _apply_rules(RULES, sequence), licenses)} AS licenses,"
        f" array_remove(names, '{_PROSE}') AS sentences)"
    )
    scan_expr = f"if({_has_legal_terms('text')}, {bind('names', identifiers, result_struct)}, NULL)"
    scanned = project(docs, "doc_id", f"inline(array({scan_expr}))")

    def has_category(category: str) -> Sql:
        license_ids = [
            rule.license for rule in RULES + FALLBACK_RULES if rule.category == category
        ]
        return (
            f"arrays_overlap(licenses, array({', '.join(map(literal, license_ids))}))"
        )

    return project(
        scanned,
        "doc_id",
        licenses="coalesce(licenses, array())",
        category=case_when(
            *((has_category(c), literal(c)) for c in reversed(CATEGORIES)),
            otherwise="'none'",
        ),
        sentences="coalesce(sentences, array())",
    )
