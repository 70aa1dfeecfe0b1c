"""Helpers for building SQL expression strings: literals, predicates, regexes and ``CASE``."""

from collections.abc import Iterable
from datetime import date
from decimal import Decimal

Sql = str
Value = str | int | float | Decimal | date | None


def literal(value: Value) -> Sql:
    """Render ``value`` as a literal of the matching SQL type."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    return str(value)


def is_in(value: Sql, choices: Iterable[Value]) -> Sql:
    """Check whether ``value`` is in ``choices``."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def any_of(conditions: Iterable[Sql]) -> Sql:
    """Combine ``conditions`` with ``OR``; false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def present(*values: Sql) -> Sql:
    """Check whether all ``values`` are non-null."""
    return "(" + " AND ".join(f"{value} IS NOT NULL" for value in values) + ")"


def regex_full_match(text: Sql, pattern: str) -> Sql:
    """Check whether ``text`` fully matches a regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def regex_replace(text: Sql, pattern: str, replacement: str = "") -> Sql:
    """Replace every match of a regular expression in ``text``."""
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def case_when(*branches: tuple[Sql, Sql], otherwise: Sql = "NULL") -> Sql:
    """Build a ``CASE`` expression from (condition, result) branches, evaluated in order."""
    if not branches:
        return otherwise
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"


def bind(name: str, value: Sql, body: Sql) -> Sql:
    """Bind ``value`` to ``name`` in ``body``, evaluating it once however often lambdas use it."""
    return f"transform(array({value}), {name} -> {body})[0]"
