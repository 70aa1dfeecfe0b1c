"""Reporting period: the observed date range of the latest declared month, not wall-clock time."""

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from tallyport.functions.dates import (
    iso_week,
    month_start,
    parse_day_first,
    format_period,
)
from tallyport.functions.sql import Sql, literal
from tallyport.operators.frames import with_columns, project, summarize
from tallyport.profiles import in_countries
from tallyport.schemas import InputError


@dataclass(frozen=True)
class Period:
    """The first and last entry date of the audited month; both are None if no line has a date.

    ``first_row``, if known, is the period's minimum ``row_id``, which lets scans skip older rows.
    """

    start: date | None = None
    end: date | None = None
    first_row: int | None = field(default=None, compare=False)

    def __str__(self) -> str:
        return f"{self.start}/{self.end}" if self.start else "none"

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse a period from its ``str`` representation."""
        return (
            cls() if text == "none" else cls(*map(date.fromisoformat, text.split("/")))
        )

    @property
    def month(self) -> date | None:
        """The first day of the period's calendar month."""
        return self.start and self.start.replace(day=1)

    @property
    def bounds(self) -> tuple[Sql, Sql]:
        """The start and end as SQL date expressions."""
        return f"date({literal(self.start)})", f"date({literal(self.end)})"

    def covers(self, date_expr: Sql) -> Sql:
        """Return a predicate that ``date_expr`` is within the period, bounds included."""
        start, end = self.bounds
        return f"({date_expr} >= {start} AND {date_expr} <= {end})"

    def covers_time(self, timestamp_expr: Sql) -> Sql:
        """Return a predicate that a timestamp is between 00:00 on the first and last days."""
        start, end = (f"cast({bound} AS timestamp_ntz)" for bound in self.bounds)
        return f"({timestamp_expr} >= {start} AND {timestamp_expr} <= {end})"


def list_declared_months(declarations: DataFrame) -> list[Period]:
    """Return one period per month in raw ``declarations``, across all countries, sorted by date.

    Forward-filling only repeats existing dates, so reading the non-null ones is sufficient.
    """
    dated_rows = declarations.filter("entry_date IS NOT NULL")
    entry_dates = project(dated_rows, "row_id", day=parse_day_first("entry_date"))
    months = summarize(
        with_columns(entry_dates, month=month_start("day")),
        ["month"],
        start="min(day)",
        end="max(day)",
        first_row="min(row_id)",
    )
    periods = (
        Period(row.start, row.end, row.first_row)
        for row in months.collect()
        if row.month
    )
    return sorted(periods, key=lambda period: period.start)


def find_period(declarations: DataFrame, month: date | None = None) -> Period:
    """Return the period for ``month``, defaulting to the latest declared month."""
    periods = {period.month: period for period in list_declared_months(declarations)}
    if month is None:
        return periods[max(periods)] if periods else Period()
    if month.replace(day=1) not in periods:
        raise InputError(f"nothing was declared in {month:%Y-%m}")
    return periods[month.replace(day=1)]


def compute_periods_by_scope(dated_lines: DataFrame) -> DataFrame:
    """Compute the latest period overall (scope ``ALL``) and for each audited country."""
    daily_counts = summarize(dated_lines, ["country", "entry_date"], lines="count(*)")
    scoped = project(
        daily_counts,
        "entry_date",
        "lines",
        month=month_start("entry_date"),
        scope=f"explode(if({in_countries()}, array('ALL', country), array('ALL')))",
    )
    months = summarize(
        scoped.repartition("scope"),
        ["scope", "month"],
        period_start="min(entry_date)",
        period_end="max(entry_date)",
        line_count="sum(lines)",
    )
    latest = summarize(
        months, ["scope"], last="max(struct(period_start, period_end, line_count))"
    )
    return project(
        latest,
        "scope",
        "last.*",
        week=iso_week("last.period_end"),
        label=format_period("last.period_start", "last.period_end"),
    )
