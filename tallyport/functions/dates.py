"""Strict parsers for the source date formats, and date and period formatting.

Each parser validates the input format itself, so results do not depend on the session's time parser
policy or time zone. Invalid dates become null.
"""

from tallyport.functions.sql import Sql, case_when, regex_full_match, regex_replace

_YEAR_PATTERN = r"(?!0000)(\d{4})"
_DAY_FIRST_PATTERN = rf"(\d\d?)\.(\d\d?)\.{_YEAR_PATTERN}"
_COMPACT_DATE_PATTERN = rf"{_YEAR_PATTERN}(\d\d)(\d\d)"
_DATETIME_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d( \d\d:\d\d:\d\d)?"

# Excel serial dates count days from this epoch; the range covers the years 1 to 9999.
_EXCEL_EPOCH = "'1899-12-30'"
_EXCEL_SERIAL_RANGE = "-693593 AND 2958465"


def parse_day_first(text: Sql) -> Sql:
    """Parse a day-first date such as ``5.7.2021`` or ``05.07.2021``."""
    month = f"substring_index(substring_index({text}, '.', 2), '.', -1)"
    year, day = (f"substring_index({text}, '.', {index})" for index in (-1, 1))
    iso = f"concat({year}, '-', {month}, '-', {day})"
    return case_when(
        (regex_full_match(text, _DAY_FIRST_PATTERN), f"try_cast({iso} AS date)")
    )


def parse_compact(text: Sql) -> Sql:
    """Parse a ``yyyyMMdd`` date such as ``20210705``."""
    iso = regex_replace(text, _COMPACT_DATE_PATTERN, "$1-$2-$3")
    return case_when(
        (regex_full_match(text, _COMPACT_DATE_PATTERN), f"try_cast({iso} AS date)")
    )


def parse_timestamp(text: Sql) -> Sql:
    """The time in ``2021-07-05 13:30:00``; a bare date means midnight."""
    return case_when(
        (
            regex_full_match(text, _DATETIME_PATTERN),
            f"try_cast({text} AS timestamp_ntz)",
        )
    )


def from_day_serial(numeral: Sql) -> Sql:
    """Convert an Excel serial number or ISO timestamp string to a date."""
    days = f"try_cast(try_cast({numeral} AS double) AS int)"
    return case_when(
        (
            f"{days} BETWEEN {_EXCEL_SERIAL_RANGE}",
            f"date_add(DATE {_EXCEL_EPOCH}, {days})",
        ),
        (f"{numeral} LIKE '____-__-__%'", f"try_cast({numeral} AS date)"),
    )


def excel_serial_to_timestamp(numeral: Sql) -> Sql:
    """Convert an Excel serial number or ISO string to a timestamp with second precision."""
    days = f"try_cast({numeral} AS double)"
    timestamp = f"timestampadd(SECOND, bigint(round({days} * 86400)), TIMESTAMP_NTZ {_EXCEL_EPOCH})"
    return case_when(
        (f"{days} BETWEEN {_EXCEL_SERIAL_RANGE}", timestamp),
        (
            f"{numeral} LIKE '____-__-__%'",
            f"try_cast(left({numeral}, 19) AS timestamp_ntz)",
        ),
    )


def month_start(date_expr: Sql) -> Sql:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'month')"


def format_day_first(date_expr: Sql) -> Sql:
    """Format a date as ``05.07.2021``."""
    return f"date_format({date_expr}, 'dd.MM.yyyy')"


def iso_week(date_expr: Sql) -> Sql:
    """Return the ISO week number, zero-padded to two digits."""
    return f"lpad(cast(weekofyear({date_expr}) AS string), 2, '0')"


def format_period(start: Sql, end: Sql) -> Sql:
    """Format a date range for brokers, as in ``01.07.2021 al 31.07.2021``."""
    return f"concat({format_day_first(start)}, ' al ', {format_day_first(end)})"
