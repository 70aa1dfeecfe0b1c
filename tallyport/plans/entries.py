"""Entry-level and invoice-level aggregates.

Each is aggregated and joined back rather than computed in a window, because the data can be skewed:
a single entry, or the lines with no entry, may account for a large share of all rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyport.functions.numbers import safe_ratio
from tallyport.functions.sql import present
from tallyport.operators.frames import with_columns, project, union_by_name, summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.operators.windows import over
from tallyport.plans.pairs import ENTRY_KEY
from tallyport.profiles import Profiles, in_countries


def compute_origin_shares(pairs_df: DataFrame, entry_keys: Sequence[str]) -> DataFrame:
    """Compute each invoiced origin's share of its entry's rounded line amounts.

    An origin is ``dominant`` if its exact share is above one half. Credit notes can make shares
    negative, so an entry may have several dominant origins.
    """
    amounts_df = project(
        pairs_df.filter("line_amount_gts IS NOT NULL"),
        *entry_keys,
        origin="country_origin_gts",
        amount="cast(bround(line_amount_gts, 1) AS decimal(14,1))",
    )
    origin_totals_df = summarize(
        amounts_df, [*entry_keys, "origin"], line_count="count(*)", amount="sum(amount)"
    )
    return project(
        with_columns(origin_totals_df, whole=f"sum(amount) {over(entry_keys)}"),
        *entry_keys,
        "origin",
        "line_count",
        amount="cast(amount AS decimal(38,1))",
        share=safe_ratio("amount", "whole"),
        dominant="if(whole > 0, amount * 2 > whole, whole < 0 AND amount * 2 < whole)",
    )


def find_dominant_origins(pairs_df: DataFrame, entry_keys: Sequence[str]) -> DataFrame:
    """Return each entry's dominant origin, if any, as ``winner``. Ties go to the greatest code.

    ``winner`` is a struct of origin and share, because a null origin can also be dominant.
    """
    dominant_df = compute_origin_shares(pairs_df, entry_keys).filter("dominant")
    return summarize(dominant_df, entry_keys, winner="max(struct(origin, share))")


def compute_declared_totals(
    pairs_df: DataFrame, invoice_keys: Sequence[str]
) -> DataFrame:
    """Sum the rounded partial totals declared on the lines of each invoice."""
    return summarize(
        pairs_df,
        invoice_keys,
        total_inv_amt_cusres="sum(bround(total_inv_amt_cusres, 1))",
    )


def end_users_per_entry(pairs_df: DataFrame, entry_keys: Sequence[str]) -> DataFrame:
    """Count the distinct end users per entry, counting null as a value."""
    return summarize(
        project(pairs_df, *entry_keys, "end_user").distinct(),
        entry_keys,
        end_user_count="count(*)",
    )


def add_entry_values(
    pairs_df: DataFrame, profiles: Profiles, scope_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``end_user_count``, and apply dominant origins and summed totals as each profile requires.

    ``pairs_df`` is read several times and should be materialised.
    """
    entry_keys = [*scope_keys, *ENTRY_KEY]
    lines_df = sum_declared_totals(pairs_df, profiles, scope_keys)
    entry_stats_df = end_users_per_entry(pairs_df, entry_keys)
    dominant_origin_profiles = [
        profile for profile in profiles if profile.dominant_origin
    ]
    if not dominant_origin_profiles:
        return skew_safe_join(lines_df, entry_stats_df, entry_keys, nulls_match=True)

    dominant_df = find_dominant_origins(
        pairs_df.filter(in_countries(dominant_origin_profiles)), entry_keys
    )
    entry_stats_df = summarize(
        union_by_name(entry_stats_df, dominant_df),
        entry_keys,
        end_user_count="max(end_user_count)",
        winner="max(winner)",
    )
    use_dominant_origin = present("winner", "line_amount_gts")
    return with_columns(
        skew_safe_join(lines_df, entry_stats_df, entry_keys, nulls_match=True),
        country_origin_gts=f"if({use_dominant_origin}, winner.origin, country_origin_gts)",
    ).drop("winner")


def sum_declared_totals(
    pairs_df: DataFrame, profiles: Profiles, scope_keys: Sequence[str] = ()
) -> DataFrame:
    """Replace partial totals with their sum in countries that split the invoice total by line."""
    split_total_profiles = [
        profile for profile in profiles if profile.splits_invoice_total
    ]
    if not split_total_profiles:
        return pairs_df

    invoice_keys = [*scope_keys, "country", "invoice_number_cusres"]
    partial_totals_df = pairs_df.filter(in_countries(split_total_profiles))
    with_totals_df = skew_safe_join(
        partial_totals_df.drop("total_inv_amt_cusres"),
        compute_declared_totals(partial_totals_df, invoice_keys),
        invoice_keys,
    )
    if len(split_total_profiles) == len(profiles):
        return with_totals_df
    return pairs_df.filter(f"NOT {in_countries(split_total_profiles)}").unionByName(
        with_totals_df
    )
