"""Customs entry reports: summaries, tax validation, refilings, reporting delays and sampling."""

from pyspark.sql import DataFrame

from tallyport.functions.dates import month_start, parse_day_first
from tallyport.functions.numbers import (
    percent_to_fraction,
    round_amount,
    to_number,
    total,
)
from tallyport.functions.sql import literal, present
from tallyport.functions.taxes import TaxInputs
from tallyport.operators.frames import with_columns, project, summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.operators.windows import add_row_number, over, add_previous_value
from tallyport.plans.pairs import ENTRY_KEY
from tallyport.plans.pricing import compute_taxes
from tallyport.profiles import PROFILES, in_countries
from tallyport.storage.scratch import materialize

# String columns that must all match for lines from different filings to count as the same line.
FILING_VALUE_COLUMNS = (
    "invoice_no",
    "product_no",
    "hts",
    "quantity",
    "line_amount",
    "duty",
    "vat",
)


def summarize_entries(filled_declarations: DataFrame) -> DataFrame:
    """Return each entry's line, file, end user and invoice counts, and its list of invoices."""
    line_counts = summarize(
        filled_declarations.filter(present(*ENTRY_KEY)),
        [*ENTRY_KEY, "source_file", "end_user", "invoice_no"],
        lines="count(*)",
    )
    unpivot_expr = "stack(3, 'file', source_file, 'user', end_user, 'invoice', invoice_no) AS (facet, value)"
    distinct_values = summarize(
        project(line_counts, *ENTRY_KEY, "lines", unpivot_expr),
        [*ENTRY_KEY, "facet", "value"],
        lines="sum(lines)",
    )
    return summarize(
        with_columns(distinct_values, invoice_no="if(facet = 'invoice', value, NULL)"),
        ENTRY_KEY,
        line_count="sum(if(facet = 'file', lines, 0))",
        file_count="count_if(facet = 'file')",
        end_user_count="count_if(facet = 'user')",
        invoice_count="count(invoice_no)",
        invoice_list="listagg(invoice_no, ', ') WITHIN GROUP (ORDER BY invoice_no)",
    )


def check_declared_taxes(declared_lines: DataFrame) -> DataFrame:
    """Recompute each line's taxes from its own amounts and rates to detect calculation errors."""
    rates = map(percent_to_fraction, ("duty_pct", "vat_pct"))
    tax_inputs = TaxInputs("line_amount", "fee", "fx", *rates)
    computed_cols = ("computed_duty", "computed_vat")
    return project(
        compute_taxes(
            declared_lines.filter(in_countries()), PROFILES, tax_inputs, *computed_cols
        ),
        "row_id",
        *ENTRY_KEY,
        *computed_cols,
        duty_gap=round_amount("bround(duty, 1) - computed_duty"),
        vat_gap=round_amount("bround(vat, 1) - computed_vat"),
    )


def diff_refiled_entries(filled_declarations: DataFrame) -> DataFrame:
    """Summarize the changes between each refiling of an entry and its previous filing."""
    filing_key = [*ENTRY_KEY, "source_file"]
    lines = materialize(filled_declarations.filter(present(*ENTRY_KEY)))
    filings = materialize(summarize(lines, filing_key, first_row="min(row_id)"))
    numbered_filings = add_row_number(filings, ENTRY_KEY, ["first_row"], "filing_no")
    with_previous_file = add_previous_value(
        numbered_filings, ENTRY_KEY, "first_row", "source_file", "previous_file"
    )

    # Weight the later filing's lines +1 and the earlier filing's -1, so unchanged lines cancel out.
    signed_filings = project(
        with_previous_file.filter("filing_no > 1"),
        *ENTRY_KEY,
        "int(filing_no) AS filing_no",
        "source_file AS later_file",
        "previous_file",
        "stack(2, source_file, 1, previous_file, -1) AS (file, sign)",
    )
    comparison_key = [*ENTRY_KEY, "filing_no", "later_file", "previous_file"]
    signed_lines = skew_safe_join(
        lines,
        signed_filings.withColumnRenamed("file", "source_file"),
        filing_key,
        "inner",
    )
    changes = summarize(
        summarize(
            signed_lines, [*comparison_key, *FILING_VALUE_COLUMNS], surplus="sum(sign)"
        ),
        comparison_key,
        lines_added="sum(greatest(surplus, 0))",
        lines_removed="sum(greatest(-surplus, 0))",
        amount_change=total(f"surplus * {to_number('line_amount')}"),
        duty_change=total(f"surplus * {to_number('duty')}"),
        vat_change=total(f"surplus * {to_number('vat')}"),
    )
    return changes.withColumnRenamed("later_file", "source_file")


def compute_reporting_delays(declared_lines: DataFrame) -> DataFrame:
    """Compute the days from clearance to an entry's first report, per broker and entry month.

    Entries counted in ``after_month`` can miss their month's audit, and no later audit covers them.
    """
    broker_month_key = ["country", "vendor_code", "month_start"]
    lines = with_columns(
        declared_lines,
        month_start=month_start("entry_date"),
        day=parse_day_first("recorded_date"),
    )
    entries = summarize(
        lines.filter(present(*ENTRY_KEY, "day")),
        [*broker_month_key, "entry_no"],
        days="datediff(min(day), min(entry_date))",
        late="min(day) > last_day(month_start)",
    )
    return summarize(
        entries,
        broker_month_key,
        entry_count="count(*)",
        after_month="count_if(late)",
        mean_days="sum(days) / count(*)",
        max_days="max(days)",
    )


def sample_entries(declared_lines: DataFrame, seed: str, size: int) -> DataFrame:
    """Return a reproducible uniform random sample of ``size`` entries per country."""
    lines = declared_lines.filter(f"{in_countries()} AND entry_no IS NOT NULL")
    entries = materialize(summarize(lines, ENTRY_KEY, line_count="count(*)"))
    sample_hash = f"sha2(concat_ws('|', {literal(seed)}, country, entry_no), 256)"
    # Spark applies the limit within each partition before it shuffles by country.
    ranked_entries = with_columns(
        entries, draw_no=f"row_number() {over(['country'], [sample_hash])}"
    )
    population_sizes = summarize(entries, ["country"], population="count(*)")
    return project(
        skew_safe_join(
            ranked_entries.filter(f"draw_no <= {size:d}"), population_sizes, ["country"]
        ),
        "country",
        "draw_no",
        "entry_no",
        "line_count",
        "population",
        weight=f"population / least(population, {size:d})",
    )
