"""Broker scorecards (verdict counts per country and check) and their HTML notices."""

from collections.abc import Sequence
from datetime import date
from html import escape
from itertools import product

from pyspark.sql import DataFrame, Row

from tallyport.functions import verdicts
from tallyport.functions.dates import iso_week, format_period
from tallyport.functions.sql import Sql, literal
from tallyport.operators.frames import project, union_by_name, summarize, values
from tallyport.plans.period import Period
from tallyport.profiles import CHECKS, PROFILES, Profiles, country_codes

# Maps each scorecard count column to the verdict it counts.
COUNTED_VERDICTS = {
    "equal": verdicts.EQUAL,
    "different": verdicts.DIFFERENT,
    "blanks_in_cusres": verdicts.BLANK_DECLARED,
    "blanks_in_gts": verdicts.BLANK_INVOICED,
    "blanks_in_class": verdicts.BLANK_MASTER,
    "system_pairs": verdicts.KNOWN_PAIR,
}

# One table row in the broker's notice: the check name, then the equal, different and blank counts.
_HTML_ROW_TEMPLATE = "<tr> <td>%s</td> <td>%d</td><td>%d</td><td>%d</td></tr>"

_NOTICE_PAGE_TEMPLATE = """<!DOCTYPE html>
<html lang="en">
<head><meta charset="utf-8"><title>Customs audit: {country}</title></head>
<body>
<h1>Customs audit: <span id="country">{country}</span></h1>
<p>Week: <span id="week">{week}</span></p>
<p>Period: <span id="label">{label}</span></p>
<p>Lines audited: <span id="total_rows">{total_rows}</span></p>
<table border="1">
<tr><th>CRITERIO</th><th>QTY EQUAL</th><th>QTY DIFFERENT</th><th>QTY BLANKS IN CUSRES</th></tr>
{html_rows}
</table>
</body>
</html>
"""


def build_scorecard(
    broker_lines: DataFrame,
    profiles: Profiles = PROFILES,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Count the verdicts per country and check; a country without lines gets zeros.

    If ``months`` is given, counts are also grouped by ``month_start``, which the input must have.
    """
    dimensions = {} if months is None else {"month_start": months}
    dimensions["country"] = country_codes(profiles)
    keys = list(dimensions)
    verdict_columns = [check.column for check in CHECKS]

    verdict_counts = summarize(
        broker_lines, [*keys, *verdict_columns], lines="count(*)"
    )
    placeholders = values(
        broker_lines.sparkSession, keys, product(*dimensions.values())
    )
    check_structs = ", ".join(
        f"({literal(check.criterion)} AS criterion, {check_no} AS check_no, {check.column} AS verdict)"
        for check_no, check in enumerate(CHECKS, 1)
    )
    unpivoted = project(
        union_by_name(verdict_counts, placeholders),
        *keys,
        "lines",
        f"inline(array({check_structs}))",
    )
    return summarize(
        unpivoted,
        [*keys, "criterion", "check_no"],
        **{
            column: f"sum(if(verdict = {literal(label)}, lines, 0))"
            for column, label in COUNTED_VERDICTS.items()
        },
        total_rows="sum(coalesce(lines, 0))",
    )


def digest(scorecard: DataFrame, period: Period) -> DataFrame:
    """Build the broker notice content, one row per country. Does not send anything."""
    html_row = f"format_string({literal(_HTML_ROW_TEMPLATE)}, criterion, equal, different, blanks_in_cusres)"
    notices = summarize(
        scorecard,
        ["country"],
        total_rows="max(total_rows)",
        html_rows=f"listagg({html_row}) WITHIN GROUP (ORDER BY check_no)",
    )
    start, end = period.bounds
    return project(
        notices,
        "country",
        week=iso_week(end),
        label=format_period(start, end),
        total_rows="total_rows",
        html_rows="html_rows",
    )


def render_notice_page(notice: Row) -> str:
    """Render one ``digest`` row as an HTML page. Null fields are left empty."""
    escaped = {
        name: "" if v is None else escape(str(v)) for name, v in notice.asDict().items()
    }
    return _NOTICE_PAGE_TEMPLATE.format_map(escaped | {"html_rows": notice.html_rows})


def extract_notice_field(page: Sql, name: str) -> Sql:
    """Extract digest field ``name`` from ``render_notice_page`` HTML; null if missing or empty."""
    pattern = f'<span id="{name}">([^<]*)</span>'
    return f"nullif(regexp_extract({page}, {literal(pattern)}, 1), '')"
