"""Data quality checks for manually maintained lookup tables, and tariff change impact analysis."""

from pyspark.sql import DataFrame

from tallyport.functions.numbers import total
from tallyport.functions.sql import Sql, literal, present
from tallyport.functions.text import normalize_currency, normalize_product
from tallyport.operators.frames import with_columns, project, union_by_name, summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.plans.lookups import TARIFF_KEY, drop_incomplete_rows, clean_tariffs
from tallyport.profiles import in_countries, tariff_code
from tallyport.schemas import ROUNDED_SUM_TYPE

_RATE_PAIR = "concat_ws('/', duty_rate, vat_rate)"


def _select_lookup_keys(
    df: DataFrame, lookup: str, code: Sql, **columns: Sql
) -> DataFrame:
    country = "string(NULL)" if lookup == "origin" else "country"
    return project(df, lookup=literal(lookup), country=country, code=code, **columns)


def find_missing_lookup_keys(
    declarations: DataFrame,
    invoices: DataFrame,
    origin_map: DataFrame,
    tariffs: DataFrame,
    classification: DataFrame,
) -> DataFrame:
    """Find origins, tariff codes and products missing from their lookup table, with line counts."""
    invoice_lines = invoices.filter(in_countries())
    source_flag = {"listed": "false"}
    lookup_flag = {"listed": "true"}
    all_keys = union_by_name(
        _select_lookup_keys(declarations, "origin", "origin", **source_flag),
        _select_lookup_keys(
            drop_incomplete_rows(origin_map), "origin", "origin", **lookup_flag
        ),
        _select_lookup_keys(
            invoice_lines.filter("hts != ''"),
            "tariff",
            tariff_code("hts"),
            **source_flag,
        ),
        _select_lookup_keys(clean_tariffs(tariffs), "tariff", "hts", **lookup_flag),
        _select_lookup_keys(
            invoice_lines,
            "classification",
            normalize_product("product_no"),
            **source_flag,
        ),
        _select_lookup_keys(
            classification.filter(present("master_hts")),
            "classification",
            "product_no",
            **lookup_flag,
        ),
    )
    key_counts = summarize(
        all_keys,
        ["lookup", "country", "code"],
        line_count="count(*)",
        listed="max(listed)",
    )
    return key_counts.filter("code IS NOT NULL AND NOT listed").drop("listed")


def find_lookup_conflicts(
    origin_map: DataFrame,
    tariffs: DataFrame,
    special_tariffs: DataFrame,
    classification: DataFrame,
) -> DataFrame:
    """Find lookup keys with multiple distinct values, which cause join fan-out of audited lines."""
    lookup_rows = union_by_name(
        _select_lookup_keys(
            origin_map.filter(present("origin")),
            "origin",
            "origin",
            value="mapped_origin",
        ),
        _select_lookup_keys(clean_tariffs(tariffs), "tariff", "hts", value=_RATE_PAIR),
        _select_lookup_keys(
            drop_incomplete_rows(special_tariffs),
            "special",
            "hts",
            value=_RATE_PAIR,
            ship_ref="ship_ref",
        ),
        _select_lookup_keys(
            classification, "classification", "product_no", value="master_hts"
        ),
    )
    lookup_key = ["lookup", "country", "code", "ship_ref"]
    value_counts = summarize(lookup_rows, [*lookup_key, "value"], copies="count(*)")
    key_counts = summarize(
        value_counts, lookup_key, value_count="count(*)", row_count="sum(copies)"
    )
    return key_counts.filter("value_count > 1")


def compute_tariff_change_impact(
    invoices: DataFrame, current_tariffs: DataFrame, revised_tariffs: DataFrame
) -> DataFrame:
    """Compute the change in duty on all invoiced goods when moving from current to revised rates.

    Codes in both tariff tables must already be normalized to the lookup format. If a code has
    conflicting rates, the highest is used.
    """
    rates = summarize(
        union_by_name(
            project(current_tariffs, *TARIFF_KEY, old_rate="duty_rate"),
            project(revised_tariffs, *TARIFF_KEY, new_rate="duty_rate"),
        ),
        TARIFF_KEY,
        old_rate="max(old_rate)",
        new_rate="max(new_rate)",
    )
    group_keys = [*TARIFF_KEY, "currency"]
    invoiced_totals = summarize(
        with_columns(
            invoices, hts=tariff_code("hts"), currency=normalize_currency("currency")
        ),
        group_keys,
        line_count="count(*)",
        line_amount=total("line_amount"),
    )
    return project(
        skew_safe_join(
            invoiced_totals, rates.filter("old_rate != new_rate"), TARIFF_KEY, "inner"
        ),
        *group_keys,
        "old_rate",
        "new_rate",
        "line_count",
        "line_amount",
        duty_change=f"cast(bround(line_amount * (new_rate - old_rate), 1) AS {ROUNDED_SUM_TYPE})",
    )
