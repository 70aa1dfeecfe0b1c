"""Standalone rule checks, which also cover lines that the line report may exclude."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyport.functions.sql import Sql
from tallyport.functions.text import unchanged
from tallyport.functions.verdicts import Rule
from tallyport.operators.frames import project
from tallyport.plans.pairs import PAIR_KEY
from tallyport.profiles import (
    CLASS_CHECK,
    FIELD_CHECKS,
    PROFILES,
    CountryProfile,
    case_by_country,
)


def grade_pairs(
    pairs_df: DataFrame,
    fields: Sequence[str],
    rule: Rule,
    preprocess: Callable[[Sql], Sql] = unchanged,
) -> DataFrame:
    """Apply one ``rule`` to the given ``fields`` of every aligned pair, regardless of country."""
    verdict_exprs = {
        check.column: rule(preprocess(check.invoiced), preprocess(check.other))
        for check in FIELD_CHECKS
        if check.name in fields
    }
    return project(pairs_df, *PAIR_KEY, **verdict_exprs)


def grade_classification(invoiced_df: DataFrame) -> DataFrame:
    """Check the tariff code of each classified invoice line against its master code."""

    def build_verdict_expr(profile: CountryProfile) -> Sql:
        return profile.rule_for(CLASS_CHECK)(
            *map(profile.reported_code, ("hts", "master_hts"))
        )

    line_cols = ("row_id", "country", "product_no", "hts", "master_hts")
    return project(
        invoiced_df,
        *line_cols,
        **{CLASS_CHECK.column: case_by_country(PROFILES, build_verdict_expr)}
    )
