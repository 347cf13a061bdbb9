"""Helpers for Spark SQL identifiers, literals and string expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def literal(value: str | date | datetime) -> str:
    """Render a SQL literal. Datetimes become ``TIMESTAMP_NTZ``, so the session time zone doesn't affect them."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    # The dollar sign is escaped because Spark substitutes ${...} in SQL text.
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def literals(values: Iterable[str]) -> str:
    return ", ".join(map(literal, values))


def is_blank(text: str) -> str:
    """Check whether a string is null or empty."""
    return f"coalesce({text}, '') = ''"


def url_encode(text: str) -> str:
    """URL-encode a query parameter, preserving letters, digits and ``-._~`` and encoding spaces as ``+``."""
    return f"replace(replace(url_encode({text}), '*', '%2A'), '%7E', '~')"


def format_decimal(number: str) -> str:
    """Format a double without an exponent and with digits on both sides of the point: ``999.0``, ``-0.0005``."""
    text = f"CAST({number} AS string)"
    digits = f"regexp_replace({text}, '^-|[.]|0*E.*', '')"
    exponent = f"int(substring_index({text}, 'E', -1))"
    small = f"concat('0.', repeat('0', -{exponent} - 1), {digits})"
    padded = f"rpad({digits}, greatest(length({digits}), {exponent} + 2), '0')"
    large = f"overlay({padded} PLACING '.' FROM {exponent} + 2 FOR 0)"
    fixed_point = (
        f"concat(if({number} < 0, '-', ''), if({exponent} < 0, {small}, {large}))"
    )
    return f"CASE WHEN contains({text}, 'E') THEN {fixed_point} ELSE {text} END"


def first_matching_case(cases: dict[str, str], default: str | None = None) -> str:
    """Build an expression for the name of the first case whose condition is true, or ``default`` if none is."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(name)}" for name, condition in cases.items()
    )
    fallback = "CAST(NULL AS string)" if default is None else literal(default)
    return f"CASE {branches} ELSE {fallback} END" if cases else fallback


def all_matching_cases(cases: dict[str, str]) -> str:
    """Build an array of the names of all cases whose condition is true."""
    names = ", ".join(
        f"CASE WHEN {condition} THEN {literal(name)} END"
        for name, condition in cases.items()
    )
    return f"array_compact(array({names}))"
