"""Aggregate declared and invoiced volumes by month, day, tariff heading and code."""

from datetime import date, timedelta
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.functions.dates import month_start, parse_compact
from tallyport.functions.numbers import total
from tallyport.functions.sql import case_when, present
from tallyport.functions.text import hts_level, normalize_product
from tallyport.operators.frames import (
    with_columns,
    project,
    union_by_name,
    summarize,
    values,
)
from tallyport.operators.joins import skew_safe_join
from tallyport.plans.period import Period
from tallyport.profiles import country_codes, in_countries
from tallyport.schemas import MONEY_SUM_TYPE

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def build_month_histogram(declarations: DataFrame) -> DataFrame:
    """Count declared lines per month number and rank the months by frequency."""
    counts = summarize(
        project(declarations, month_no="month(entry_date)"),
        ["month_no"],
        lines="count(*)",
    )
    ranked_months = project(
        counts, ranking="sort_array(collect_list(struct(-lines AS n, month_no)))"
    )
    return project(
        project(ranked_months, "posexplode(ranking)"),
        "col.month_no",
        line_count="-col.n",
        frequency_rank="pos + 1",
    )


def compute_trailing_daily_volumes(
    declarations: DataFrame, as_of: date, days: int = 30
) -> DataFrame:
    """Return daily declared volume per country for the ``days`` before ``as_of``, zero-filled."""
    calendar = [as_of - timedelta(days_ago) for days_ago in range(days, 0, -1)]
    recent = declarations.filter(
        f"{in_countries()} AND {Period(calendar[0], calendar[-1]).covers('entry_date')}"
    )
    keys = ["country", "entry_date"]
    return summarize(
        union_by_name(
            recent,
            values(declarations.sparkSession, keys, product(country_codes(), calendar)),
        ),
        keys,
        line_count="count(row_id)",
        entry_count="count(DISTINCT entry_no)",
        line_amount=total("line_amount"),
    )


def build_duty_rollup(declarations: DataFrame) -> DataFrame:
    """Roll up declared value, duty and VAT by country, month and tariff heading, with subtotals."""
    amount_cols = ("line_amount", "duty", "vat")
    levels = ["country", "month_start", "heading"]
    lines = with_columns(
        declarations, month_start=month_start("entry_date"), heading=hts_level("hts", 4)
    )
    entries = summarize(
        lines.filter(present("country")),
        [*levels, "entry_no"],
        lines="count(*)",
        **{column: f"sum({column})" for column in amount_cols},
    )
    grain = case_when(
        ("grouping(month_start) = 1", "'country'"),
        ("grouping(heading) = 1", "'month'"),
        otherwise="'heading'",
    )
    totals = entries.groupingSets([levels, levels[:2], levels[:1]], *levels).agg(
        F.expr(grain).alias("grain"),
        F.sum("lines").alias("line_count"),
        F.count_distinct("entry_no").alias("entry_count"),
        *(F.sum(column).cast(MONEY_SUM_TYPE).alias(column) for column in amount_cols),
    )
    return project(totals, "grain", *levels, "line_count", "entry_count", *amount_cols)


def find_frequent_codes(declarations: DataFrame, min_pct: int = 1) -> DataFrame:
    """Return products and tariff subheadings on at least ``min_pct`` percent of declared lines.

    Counts are exact. Map-side partial aggregation keeps frequent codes cheap to shuffle.
    """
    stack_args = (
        f"'product_no', {normalize_product('product_no')}, 'hts', {hts_level('hts', 6)}"
    )
    codes = project(declarations, f"stack(2, {stack_args}) AS (field, code)")
    counts = summarize(
        codes.filter(present(*codes.columns)), codes.columns, line_count="count(*)"
    )
    field_totals = summarize(counts, ["field"], total_lines="sum(line_count)").hint(
        "broadcast"
    )
    with_totals = skew_safe_join(counts, field_totals, ["field"], "inner")
    return with_totals.filter(f"line_count * 100 >= total_lines * {min_pct:d}")


def estimate_distinct_counts(invoices: DataFrame) -> DataFrame:
    """Estimate distinct invoices, deliveries and products per country, by month and overall.

    The totals merge the monthly HyperLogLog sketches, so the input is scanned only once.
    """
    sketch_inputs = {
        "invoice_count": "invoice_no",
        "delivery_count": "delivery_id",
        "product_count": normalize_product("product_no"),
    }
    valid_invoices = invoices.filter(present("country", parse_compact("invoice_date")))
    # The sketch ignores empty strings, so prefix every value with a character.
    monthly_sketches = summarize(
        with_columns(valid_invoices, month="left(invoice_date, 6)"),
        ["country", "month"],
        line_count="count(*)",
        **{
            k: f"hll_sketch_agg(concat('=', {v}), {_HLL_LG_CONFIG_K})"
            for k, v in sketch_inputs.items()
        },
    )
    return summarize(
        with_columns(monthly_sketches, invoice_month="explode(array(month, 'ALL'))"),
        ["country", "invoice_month"],
        line_count="sum(line_count)",
        **{
            name: f"hll_sketch_estimate(hll_union_agg({name}))"
            for name in sketch_inputs
        },
    )
