"""Safe casts from strings: an invalid value becomes null without affecting the rest of the row.

Spark's built-in casts are too permissive for source data (``1d``, ``NaN``, ``2025``, ``2025-1-1 anything``), so each
cast is guarded by a regex. Leading and trailing spaces are ignored.
"""

from __future__ import annotations

from contractflow.contract import SPARK_TYPES
from contractflow.functions.text import literal, literals

_NUMBER_PATTERN = r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
# Lookahead for at most ten significant digits, the maximum for a 32-bit integer.
_MAX_TEN_DIGITS_PATTERN = r"^(?=[ +-]*+[0.]*+(?:[0-9]\.?){0,10}+[0.]*+(?![1-9]))"
_ZERO_PATTERN = r"^[^1-9]*(?:[eE]|\z)"
_YMD_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_PATTERN = rf"^ *{_YMD_PATTERN} *\z"
_DATETIME_PATTERN = rf"^ *{_YMD_PATTERN}T[0-9]{{2}}:[0-9]{{2}}(?::[0-9]{{2}})? *\z"


def is_finite(number: str) -> str:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return f"abs({number}) < double('inf')"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null.

    ``number % inf`` is the number itself if it is finite, and NaN otherwise. Unlike a conditional, this references
    ``number`` once, so a nested cast is evaluated once and the generated code stays small enough to be compiled.
    """
    return f"nanvl({number} % double('inf'), NULL)"


def as_float(text: str) -> str:
    """Cast a finite decimal number, with optional sign and exponent, to a double."""
    return f"if({text} RLIKE r'{_NUMBER_PATTERN}', {finite_or_null(f'double({text})')}, NULL)"


def as_int(text: str) -> str:
    """Cast a whole number to a 32-bit integer: ``3.0`` and ``1e3`` are valid, ``2.5`` becomes null.

    ``2.0000000000000000001`` and ``1e-400`` also become null, although a double would round them to whole numbers.
    """
    number = f"try_cast({text} AS double)"
    is_exact = f"{text} RLIKE r'{_MAX_TEN_DIGITS_PATTERN}{_NUMBER_PATTERN}' AND ({number} != 0 OR {text} RLIKE r'{_ZERO_PATTERN}')"
    return (
        f"CASE WHEN {is_exact} AND {number} % 1 = 0 THEN try_cast({number} AS int) END"
    )


def has_fraction(text: str) -> str:
    """Check whether a finite number of any precision has a nonzero fractional part after applying its exponent."""
    last_nonzero_pos = (
        f"length(replace(regexp_extract({text}, '^[ +-]*([0-9.]*[1-9])'), '.'))"
    )
    decimal_pos = f"length(regexp_extract({text}, '^[ +-]*([0-9]*)'))"
    exponent = (
        f"try_cast(concat(regexp_extract({text}, '[eE]([^ ]+)'), '.0') AS double)"
    )
    has_fractional_digits = (
        f"{last_nonzero_pos} > greatest({decimal_pos} + {exponent}, 0)"
    )
    return f"({text} RLIKE '[.eE]' AND {as_float(text)} IS NOT NULL AND {has_fractional_digits})"


def as_date(text: str) -> str:
    """Cast a valid ``yyyy-MM-dd`` string to a date."""
    return (
        f"CASE WHEN {text} RLIKE r'{_DATE_PATTERN}' THEN try_cast({text} AS date) END"
    )


def as_datetime(text: str) -> str:
    """Cast a valid ``yyyy-MM-ddTHH:mm[:ss]`` string to ``timestamp_ntz``, independent of the session time zone."""
    return f"CASE WHEN {text} RLIKE r'{_DATETIME_PATTERN}' THEN try_cast({text} AS timestamp_ntz) END"


def parse_timestamp(text: str, pattern: str) -> str:
    """Parse a string to ``timestamp_ntz`` with a Spark datetime pattern. Parsing uses UTC to avoid DST gaps."""
    instant = f"try_to_timestamp(concat(trim({text}), ' Z'), {literal(pattern + ' X')})"
    return f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros({instant}) * INTERVAL 1 MICROSECOND"


_CASTS = {"int": as_int, "float": as_float, "date": as_date, "datetime": as_datetime}


def as_type(text: str, type_name: str, pattern: str | None = None) -> str:
    """Cast a string to the given contract base type."""
    if pattern and type_name in ("date", "datetime"):
        return f"CAST({parse_timestamp(text, pattern)} AS {SPARK_TYPES[type_name].simpleString()})"
    return _CASTS[type_name](text) if type_name in _CASTS else text


def base_type(declared_type: str) -> str:
    """Lowercase a declared type and strip its size. Unknown types default to ``string``."""
    type_name = f"lower(substring_index({declared_type}, '(', 1))"
    return f"CASE WHEN {type_name} IN ({literals(SPARK_TYPES)}) THEN {type_name} ELSE 'string' END"


def casts_by_type(text: str, type_name: str) -> dict[str, str]:
    """Build casts for a value whose base type comes from a column. Only the matching output column is populated."""
    return {
        "int_value": f"CASE WHEN {type_name} = 'int' THEN {as_int(text)} END",
        "float_value": f"CASE WHEN {type_name} = 'float' THEN {as_float(text)} END",
        "time_value": (
            f"CASE {type_name} WHEN 'date' THEN CAST({as_date(text)} AS timestamp_ntz) "
            f"WHEN 'datetime' THEN {as_datetime(text)} END"
        ),
        "text_value": f"CASE WHEN {type_name} = 'string' THEN {text} END",
    }
