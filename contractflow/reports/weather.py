"""Reports on the daily weather of each city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.functions.dates import is_weekend, month_label
from contractflow.operators.daily import (
    date_window,
    carry_forward,
    trailing_days_window,
    with_streak,
)
from contractflow.reports.facts import daily_weather

CITY_KEY = ["city"]

MIN_DAYS_FOR_SCORE = 10
DRY_DAY_THRESHOLD_MM = 1
MIN_DRY_SPELL_DAYS = 5


def weather_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperatures, precipitation and the most common weather code per city and month.

    ``missing_days`` indicates how complete a month's totals are.
    """
    hottest_date_expr = "min(if(temperature_2m_max IS NULL, NULL, struct(-temperature_2m_max, date))).date"
    return (
        daily_weather(spark, data_dir)
        .groupBy("city", F.expr("last_day(date) AS month_end"))
        .agg(
            F.expr("int(count(*)) AS days"),
            F.expr("avg(temperature_2m_mean) AS mean_temperature"),
            F.expr("min(temperature_2m_min) AS lowest"),
            F.expr("max(temperature_2m_max) AS highest"),
            F.expr(f"{hottest_date_expr} AS hottest_date"),
            F.expr("sum(precipitation_sum) AS precipitation"),
            F.expr(
                f"sum(if({is_weekend('date')}, precipitation_sum, NULL)) AS weekend_precipitation"
            ),
            F.expr("mode(weather_code, true) AS usual_code"),
        )
        .selectExpr(
            "city",
            f"{month_label('month_end')} AS atr_month",
            "days",
            "day(month_end) - days AS missing_days",
            "* EXCEPT (city, month_end, days)",
        )
    )


def weather_rolling_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day and 30-day measures and the year-over-year temperature change per city and date.

    Windows span calendar days rather than rows, so gaps reduce the number of values instead of extending the window.
    """
    window_7d = trailing_days_window(CITY_KEY, 7)
    window_30d = trailing_days_window(CITY_KEY, 30)
    yoy_window = "OVER (PARTITION BY city, month(date), day(date) ORDER BY date)"
    yoy_change_expr = f"temperature_2m_mean - lag(temperature_2m_mean) {yoy_window}"
    return (
        daily_weather(spark, data_dir)
        .selectExpr(
            "city",
            "date",
            "temperature_2m_mean",
            f"avg(temperature_2m_mean) {window_7d} AS temperature_7d",
            f"int(count(temperature_2m_mean) {window_7d}) AS values_7d",
            f"sum(precipitation_sum) {window_30d} AS precipitation_30d",
            f"max(wind_gusts_10m_max) {window_30d} AS gust_30d",
        )
        .selectExpr(
            "* EXCEPT (temperature_2m_mean)",
            f"CASE WHEN year(lag(date) {yoy_window}) = year(date) - 1 THEN {yoy_change_expr} END AS year_change",
        )
    )


def weather_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's temperature anomaly and z-score against the mean for its city and month of the year.

    A large z-score indicates extreme weather or a bad load. It is null if the baseline has too few days or no variance.
    """
    over_baseline = "(temperature_2m_mean) OVER (PARTITION BY city, month)"
    can_score_expr = f"reference_days >= {MIN_DAYS_FOR_SCORE} AND spread > 0"
    return (
        daily_weather(spark, data_dir)
        .filter("temperature_2m_mean IS NOT NULL")
        .selectExpr("city", "date", "temperature_2m_mean", "month(date) AS month")
        .selectExpr(
            "*",
            f"count{over_baseline} AS reference_days",
            f"avg{over_baseline} AS normal",
            f"stddev{over_baseline} AS spread",
        )
        .selectExpr(
            "* EXCEPT (month, spread)",
            "temperature_2m_mean - normal AS anomaly",
            f"CASE WHEN {can_score_expr} THEN (temperature_2m_mean - normal) / spread END AS z_score",
        )
    )


def weather_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each city's dry spells: at least five consecutive days with under 1 mm of precipitation per day.

    A day with missing data ends a spell, so spells cover only observed dry days.
    """
    dry_days_df = daily_weather(spark, data_dir).filter(
        f"precipitation_sum >= 0 AND precipitation_sum < {DRY_DAY_THRESHOLD_MM}"
    )
    return (
        with_streak(dry_days_df, CITY_KEY)
        .groupBy("city", "streak")
        .agg(
            F.expr("min(date) AS start_date"),
            F.expr("max(date) AS end_date"),
            F.expr("int(count(*)) AS days"),
            F.expr("max(temperature_2m_max) AS highest"),
        )
        .filter(f"days >= {MIN_DRY_SPELL_DAYS}")
        .drop("streak")
    )


def weather_gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each city's daily temperatures for consumers that need a continuous time series.

    Days between two observations are linearly interpolated, with the gap length in ``gap_days``. Values are never
    extrapolated.
    """
    bounds_df = (
        daily_weather(spark, data_dir)
        .selectExpr("city", "date", "temperature_2m_mean AS value")
        .selectExpr(
            "city", "date", "if(value IS NULL, NULL, struct(date, value)) AS seen"
        )
        .selectExpr(
            "city",
            "date",
            f"last(seen) IGNORE NULLS {date_window(CITY_KEY)} AS before",
            f"lead(seen) IGNORE NULLS {date_window(CITY_KEY)} AS after",
        )
    )
    is_observed_expr = "before.date = day"
    span_expr = "datediff(after.date, before.date)"
    interpolation_expr = f"before.value + (after.value - before.value) * datediff(day, before.date) / {span_expr}"
    return carry_forward(bounds_df, CITY_KEY).selectExpr(
        "city",
        "day AS date",
        f"if({is_observed_expr}, before.value, {interpolation_expr}) AS temperature",
        f"CASE WHEN {is_observed_expr} THEN 'observed' WHEN {span_expr} > 0 THEN 'interpolated' ELSE 'unfilled' END AS origin",
        f"if({is_observed_expr}, NULL, {span_expr} - 1) AS gap_days",
    )
