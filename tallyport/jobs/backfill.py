"""Backfill scorecards for past months in a single audit pass."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyport.functions.dates import month_start
from tallyport.functions.sql import is_in
from tallyport.operators.frames import with_columns
from tallyport.plans.declarations import AUDITED_COLUMNS, clean_lines
from tallyport.plans.invoices import add_master_hts
from tallyport.plans.line_report import filter_broker_lines, build_line_report
from tallyport.plans.lookups import map_origin
from tallyport.plans.monthly import MonthlyAudit
from tallyport.plans.pairs import align_lines
from tallyport.plans.period import list_declared_months
from tallyport.plans.scorecards import build_scorecard
from tallyport.profiles import PROFILES, in_countries
from tallyport.sources.tables import Tables
from tallyport.storage.scratch import materialize, materialize_all
from tallyport.storage.store import Store

_SCOPE_COLUMNS = ["month_start"]


def backfill_scorecards(
    tables: Tables, store: Store, months: Sequence[date] | None = None
) -> DataFrame:
    """Overwrite the scorecards for ``months`` (default: all) and return the full history.

    Each month is audited as a separate period by including the month in every key.
    """
    audit = MonthlyAudit(tables)
    periods = list_declared_months(tables["declarations"])
    if months is None:
        months = [period.month for period in periods]
    months = sorted({month.replace(day=1) for month in months})
    first_row = min(
        (period.first_row for period in periods if period.month in months), default=None
    )

    cleaned_lines = clean_lines(audit.filled(*AUDITED_COLUMNS, first_row=first_row))
    month_lines = with_columns(
        cleaned_lines, month_start=month_start("entry_date")
    ).filter(is_in("month_start", months))
    declared, master_codes = materialize_all(
        map_origin(month_lines, tables["origin_map"]), audit.master_codes
    )
    invoiced = materialize(
        add_master_hts(audit.invoiced_for(declared, _SCOPE_COLUMNS), master_codes)
    )
    pairs = align_lines(declared.filter(in_countries()), invoiced, _SCOPE_COLUMNS)
    line_report = build_line_report(
        pairs, tables["tariffs"], audit.special_tariffs, PROFILES, _SCOPE_COLUMNS
    )
    with store.revise() as revision:
        scorecards = build_scorecard(filter_broker_lines(line_report), PROFILES, months)
        revision.replace_parts("scorecards", scorecards, "month_start", months)
    return store.read("scorecards")
