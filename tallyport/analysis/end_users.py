"""Entity resolution for end users: group the name variants that refer to the same company."""

import unicodedata

from pyspark.sql import DataFrame

from tallyport.functions.sql import Sql, literal, present, regex_replace
from tallyport.operators.components import lowest_connected
from tallyport.operators.frames import with_columns, project, union_by_name, summarize
from tallyport.operators.fuzzy import fuzzy_join
from tallyport.operators.joins import skew_safe_join
from tallyport.plans.pairs import ENTRY_KEY
from tallyport.storage.scratch import materialize

_LATIN_LETTERS = map(chr, range(0xC0, 0x250))
_ACCENT_FOLDING_MAP = {
    letter: base
    for letter in _LATIN_LETTERS
    if (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def normalize_name(name: Sql) -> Sql:
    """Lowercase a name, strip its accents and remove non-alphanumeric characters."""
    accented, unaccented = (
        literal("".join(chars))
        for chars in (_ACCENT_FOLDING_MAP, _ACCENT_FOLDING_MAP.values())
    )
    return regex_replace(
        f"translate(lower({name}), {accented}, {unaccented})", r"[^\p{L}\p{N}]"
    )


def resolve_companies(
    filled_declarations: DataFrame, min_fuzzy_length: int = 8
) -> DataFrame:
    """Return one row per ``end_user`` variant, with its company and that company's most common name.

    Names that differ only in case, accents, spacing or punctuation resolve to the same company. So
    do names that differ by one deleted letter, except the last, which may distinguish legal forms.
    Any other single-letter edit matches only at the same street address, since it may be a
    different company. Names with fewer than ``min_fuzzy_length`` alphanumeric characters are
    excluded from fuzzy matching.
    """
    name_counts = summarize(
        filled_declarations.filter(present("end_user")),
        ["end_user", "end_user_2"],
        lines="count(*)",
    )
    match_key = f"coalesce(nullif({normalize_name('end_user')}, ''), end_user)"
    name_counts = materialize(
        with_columns(name_counts, key=match_key, address=normalize_name("end_user_2"))
    )

    candidates = with_columns(
        name_counts.filter(f"length(key) >= {min_fuzzy_length:d}"),
        digits=regex_replace("key", r"\D"),
    )
    fuzzy_matches = union_by_name(
        _find_fuzzy_name_pairs(candidates, "digits").filter(
            "length(key) > length(other) AND NOT startswith(key, other)"
        ),
        _find_fuzzy_name_pairs(candidates.filter("address != ''"), "digits", "address"),
    )
    components = project(
        lowest_connected(fuzzy_matches, "key", "other"), "root", key="node"
    )

    name_variants = summarize(
        with_columns(
            skew_safe_join(name_counts, components, ["key"]),
            firm_id="coalesce(root, key)",
        ),
        ["end_user", "firm_id"],
        line_count="sum(lines)",
    )
    companies = summarize(
        name_variants,
        ["firm_id"],
        firm_name="min(struct(-line_count, end_user)).end_user",
        firm_spellings="count(*)",
        firm_lines="sum(line_count)",
    )
    return skew_safe_join(name_variants, companies, ["firm_id"], "inner")


def _find_fuzzy_name_pairs(names: DataFrame, *blocking_keys: str) -> DataFrame:
    distinct_names = project(names, *blocking_keys, "key").distinct()
    return fuzzy_join(
        distinct_names,
        distinct_names.withColumnRenamed("key", "other"),
        blocking_keys,
        "key",
        "other",
        edits=1,
    )


def count_companies_per_entry(
    filled_declarations: DataFrame, companies: DataFrame
) -> DataFrame:
    """Count each entry's distinct end users by raw name, as in the line report, and by company."""
    name_variants = project(
        filled_declarations.filter(present(*ENTRY_KEY)), *ENTRY_KEY, "end_user"
    ).distinct()
    resolved_names = skew_safe_join(
        name_variants, project(companies, "end_user", "firm_id"), ["end_user"]
    )
    return summarize(
        summarize(resolved_names, [*ENTRY_KEY, "firm_id"], spellings="count(*)"),
        ENTRY_KEY,
        end_user_count="sum(spellings)",
        firm_count="count(*)",
    )
