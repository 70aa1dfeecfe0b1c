"""Differences between invoiced and declared amounts, independent of the configured tolerances."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyport.functions.numbers import total
from tallyport.functions.sql import present
from tallyport.functions.verdicts import within_amount, within_percent
from tallyport.operators.frames import (
    with_columns,
    project,
    union_by_name,
    summarize,
    values,
)
from tallyport.operators.joins import skew_safe_join
from tallyport.profiles import country_codes
from tallyport.schemas import MONEY_SUM_TYPE, ROUNDED_SUM_TYPE
from tallyport.storage.scratch import materialize

_DIFF_FIELDS = ("line_amount", "unit_price", "line_qty")
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_SKETCH_ACCURACY = 10_000


def tolerance_sensitivity(
    pairs: DataFrame,
    absolute_tolerances: Sequence[int] = (1, 5, 10, 50, 100),
    percent_tolerances: Sequence[int] = (1, 2, 3, 5, 10),
) -> DataFrame:
    """For each candidate tolerance, count flagged line amounts and sum the accepted differences."""
    rounded_amounts = project(
        pairs.filter(present("line_amount_gts", "line_amount_cusres")),
        "country",
        a="bround(line_amount_gts, 1)",
        b="bround(line_amount_cusres, 1)",
    )
    # Equal amounts pass every tolerance, so collapse them into a single count per country.
    pair_counts = summarize(
        with_columns(rounded_amounts, a="if(a = b, 0BD, a)", b="if(a = b, 0BD, b)"),
        ["country", "a", "b"],
        copies="count(*)",
    )
    placeholders = values(
        pairs.sparkSession,
        ["country", "copies"],
        ((country, 0) for country in country_codes()),
    )
    tolerance_structs = ", ".join(
        f"struct('{kind}' AS kind, {threshold:d} AS threshold)"
        for kind, thresholds in (
            ("absolute", absolute_tolerances),
            ("relative", percent_tolerances),
        )
        for threshold in thresholds
    )
    conditions = (
        predicate("a", "b", "threshold")
        for predicate in (within_amount, within_percent)
    )
    evaluated_pairs = with_columns(
        project(
            union_by_name(pair_counts, placeholders),
            "*",
            f"inline(array({tolerance_structs}))",
        ),
        passed=f"if(kind = 'absolute', {', '.join(conditions)})",
    )
    return summarize(
        evaluated_pairs,
        ["country", "kind", "threshold"],
        pair_count="sum(copies)",
        flagged_count="sum(if(passed, 0, copies))",
        passed_gap=total("if(passed, abs(a - b) * copies, NULL)", ROUNDED_SUM_TYPE),
    )


def estimate_diff_quantiles(pairs: DataFrame) -> DataFrame:
    """Estimate quantiles of the non-zero absolute differences per country and field.

    The sketch operates on doubles, so each estimate is mapped back to its original decimal value.
    """
    stack_args = ", ".join(
        f"'{field}', cast(abs({field}_gts - {field}_cusres) AS {MONEY_SUM_TYPE})"
        for field in _DIFF_FIELDS
    )
    unpivoted = project(
        pairs, "country", f"stack({len(_DIFF_FIELDS)}, {stack_args}) AS (field, gap)"
    )
    diffs = materialize(unpivoted.filter("gap > 0"))

    group_keys = ["country", "field"]
    probabilities = ", ".join(map(str, _QUANTILES.values()))
    quantiles_expr = (
        f"percentile_approx(double(gap), array({probabilities}), {_SKETCH_ACCURACY})"
    )
    return summarize(
        skew_safe_join(
            diffs,
            summarize(diffs, group_keys, estimates=quantiles_expr),
            group_keys,
            "inner",
        ),
        group_keys,
        gap_count="count(*)",
        **{
            name: f"min(if(double(gap) >= estimates[{index}], gap, NULL))"
            for index, name in enumerate(_QUANTILES)
        },
        max_gap="max(gap)",
    )
