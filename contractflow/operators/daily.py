"""Transformations for daily time series.

The input has one row per series and ``date``. Each series is therefore bounded by its date range, regardless of how
many rows were ingested, so plain window functions are safe from skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractflow.functions.text import quote_identifiers
from contractflow.operators.lookup import as_lookup


def date_window(series_keys: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {quote_identifiers(series_keys)} ORDER BY date)"


def trailing_days_window(series_keys: Sequence[str], days: int) -> str:
    """Build a window clause covering ``days`` calendar days ending on the row's date. Missing days don't extend it."""
    return f"OVER (PARTITION BY {quote_identifiers(series_keys)} ORDER BY date RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW)"


def carry_forward(
    df: DataFrame, series_keys: Sequence[str], max_age_days: int | None = None
) -> DataFrame:
    """Forward-fill each series by repeating each row for every ``day`` until the next row.

    With ``max_age_days``, a row is filled at most that many days past its date, and the last row is also extended
    that far. This turns an as-of join into an equi-join on ``day``.
    """
    day_before_next = f"date_sub(lead(date) {date_window(series_keys)}, 1)"
    fill_end = (
        f"coalesce({day_before_next}, date)"
        if max_age_days is None
        else f"least({day_before_next}, date_add(date, {max_age_days}))"
    )
    return df.selectExpr("*", f"{fill_end} AS _until").selectExpr(
        "* EXCEPT (_until)", "explode(sequence(date, _until)) AS day"
    )


def with_streak(df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Add ``streak``, a gaps-and-islands group id shared by rows on consecutive dates within a series."""
    return df.selectExpr(
        "*", f"unix_date(date) - row_number() {date_window(series_keys)} AS streak"
    )


def find_missing_ranges(
    requested_df: DataFrame, stored_df: DataFrame, series_key: str
) -> DataFrame:
    """Return the maximal ranges with no stored ``date`` within each requested ``start_date`` to ``end_date`` range.

    Gaps are computed once per series, however many ranges are requested, and ranges are never exploded into days.
    Each requested series gets a sentinel null date, which sorts first and produces the gap before its first stored
    date. A series with no stored dates thus has a single unbounded gap. ``stored_df`` may contain duplicate dates.
    """
    gaps_df = (
        stored_df.select(series_key, "date")
        .unionByName(requested_df.selectExpr(series_key, "CAST(NULL AS date) AS date"))
        .distinct()
        .selectExpr(
            series_key,
            "date_add(date, 1) AS _from",
            f"date_sub(lead(date) {date_window([series_key])}, 1) AS _to",
        )
        .filter("coalesce(_from <= _to, true)")
    )
    clipped_bounds = {
        "start_date": F.expr("greatest(start_date, _from)"),
        "end_date": F.expr("least(end_date, _to)"),
    }
    overlaps_df = (
        requested_df.join(as_lookup(gaps_df), series_key)
        .withColumns(clipped_bounds)
        .filter("start_date <= end_date")
    )
    return overlaps_df.select(*requested_df.columns)
