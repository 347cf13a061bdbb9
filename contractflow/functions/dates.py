"""Calendar attribute expressions, independent of the session time zone and locale."""

from __future__ import annotations

from contractflow.functions.text import literals

MONDAY, SUNDAY = 1, 7

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = "January February March April May June July August September October November December".split()


def day_of_week(day: str, week_start: int | str = SUNDAY) -> str:
    """Return the 1-based day of the week. ``week_start`` ranges from 1 (Monday) to 7 (Sunday) and may be a column."""
    return f"(pmod(weekday({day}) + 1 - {week_start}, 7) + 1)"


def week_of_year(day: str, week_start: int | str = SUNDAY) -> str:
    """Return the week number, from 1 to 54. Week 1 contains 1 January and later weeks begin on ``week_start``."""
    year_start = f"trunc({day}, 'year')"
    return f"CAST((dayofyear({day}) + {day_of_week(year_start, week_start)} - 2) DIV 7 + 1 AS int)"


def is_weekend(day: str) -> str:
    return f"weekday({day}) >= 5"


def month_label(day: str) -> str:
    """Format a date as ``yyyy-MM``."""
    return f"substring_index(CAST({day} AS string), '-', 2)"


def month_number(day: str) -> str:
    """Return ``yyyyMM`` as an integer, the monthly partition value of final tables."""
    return f"year({day}) * 100 + month({day})"


def seconds_between(start: str, end: str) -> str:
    """Return the whole seconds between two ``timestamp_ntz`` values."""
    return f"CAST({end} - {start} AS bigint)"


def time_bucket(timestamp: str, bucket_seconds: int) -> str:
    """Return the index of the fixed-width time bucket that contains a ``timestamp_ntz`` value."""
    origin = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
    return f"{seconds_between(origin, timestamp)} DIV {bucket_seconds}"


def calendar_attributes(day: str, week_start: int | str = SUNDAY) -> dict[str, str]:
    """Return expressions for the 31 attributes of the calendar dimension, in column order.

    ``atr_week_iso`` pairs the calendar year with the ISO week, as existing reports expect. The last days of
    December can therefore share a label with the first days of that same year's January.
    """
    # Build formats from substrings of the ISO date, because date_format depends on the session time zone.
    iso = f"CAST({day} AS string)"
    yyyy = f"substring_index({iso}, '-', 1)"
    mm = f"substring({iso}, -5, 2)"
    dd = f"substring({iso}, -2, 2)"
    year_end = f"make_date(year({day}), 12, 31)"
    next_month = f"date_add(last_day({day}), 1)"
    weekday_number = day_of_week(day, week_start)
    week = week_of_year(day, week_start)
    return {
        "day": f"day({day})",
        "day_suffix": (
            f"CASE WHEN day({day}) IN (1, 21, 31) THEN 'st' WHEN day({day}) IN (2, 22) THEN 'nd' "
            f"WHEN day({day}) IN (3, 23) THEN 'rd' WHEN {day} IS NOT NULL THEN 'th' END"
        ),
        "day_name": f"elt(weekday({day}) + 1, {literals(DAY_NAMES)})",
        "day_of_week": weekday_number,
        "day_of_year": f"dayofyear({day})",
        "week": week,
        "iso_week": f"weekofyear({day})",
        "month": f"month({day})",
        "month_name": f"elt(month({day}), {literals(MONTH_NAMES)})",
        "quarter": f"quarter({day})",
        "year": f"year({day})",
        "first_of_month": f"trunc({day}, 'month')",
        "last_of_month": f"last_day({day})",
        "first_of_next_month": next_month,
        "last_of_next_month": f"last_day({next_month})",
        "first_of_year": f"trunc({day}, 'year')",
        "last_of_year": year_end,
        "is_leap_year": f"dayofyear({year_end}) = 366",
        "has_53_weeks": f"{week_of_year(year_end, week_start)} = 53",
        "has_53_iso_weeks": f"weekofyear({year_end}) = 53",
        "mmyyyy": f"concat({mm}, {yyyy})",
        "style101": f"concat({mm}, '/', {dd}, '/', {yyyy})",
        "style103": f"concat({dd}, '/', {mm}, '/', {yyyy})",
        "style112": f"concat({yyyy}, {mm}, {dd})",
        "style120": iso,
        "is_weekend": is_weekend(day),
        "first_of_week": f"date_add({day}, 1 - {weekday_number})",
        "last_of_week": f"date_add({day}, 7 - {weekday_number})",
        "atr_month": month_label(day),
        "atr_week": f"concat({month_label(day)}, '-W', lpad(CAST({week} AS string), 2, '0'))",
        "atr_week_iso": f"concat({yyyy}, '-IW', lpad(CAST(weekofyear({day}) AS string), 2, '0'))",
    }


def calendar_columns(
    day: str, *names: str, week_start: int | str = SUNDAY
) -> list[str]:
    """Return ``selectExpr`` expressions for the named attributes of ``day`` (default: all), avoiding a join."""
    if isinstance(week_start, int) and not MONDAY <= week_start <= SUNDAY:
        raise ValueError(
            f"week_start must be from 1 (Monday) to 7 (Sunday), not {week_start}"
        )
    attributes = calendar_attributes(day, week_start)
    return [f"{attributes[name]} AS {name}" for name in names or attributes]
