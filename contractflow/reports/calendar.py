"""Calendar enrichment for large tables and data quality checks for the calendar dimension."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.functions.casts import finite_or_null
from contractflow.functions.dates import (
    MONDAY,
    SUNDAY,
    calendar_attributes,
    calendar_columns,
    is_weekend,
)
from contractflow.operators.calendar import wanted_years
from contractflow.operators.conform import union_by_name
from contractflow.runtime import RUN_TIME
from contractflow.sources.tables import read_table

_DATE_ATTRIBUTES = (
    "day day_suffix day_name day_of_year month month_name quarter year first_of_month last_of_month "
    "first_of_next_month last_of_next_month first_of_year last_of_year is_leap_year "
    "mmyyyy style101 style103 style112 style120"
).split()
_WEEK_ATTRIBUTES = (
    "day_of_week week first_of_week last_of_week has_53_weeks iso_week has_53_iso_weeks is_weekend"
).split()
_LABEL_COLUMNS = ["atr_month", "atr_week", "atr_week_iso"]


def calendar_enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar attributes of each order's date.

    Attributes are computed inline, which avoids a join and also handles dates missing from the calendar table.
    """
    orders_df = read_table(spark, data_dir, "orders").selectExpr(
        "o_orderkey", "CAST(o_orderdate AS date) AS ordered"
    )
    return orders_df.selectExpr(
        "o_orderkey", *calendar_columns("ordered", *_DATE_ATTRIBUTES)
    )


def _aggregate_by_ship_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line items by ship date, so calendar attributes are computed per date rather than per line item."""
    return (
        read_table(spark, data_dir, "lineitem")
        .filter("l_shipdate IS NOT NULL")
        .groupBy(F.expr("CAST(l_shipdate AS date) AS ship_date"))
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr(f"sum({finite_or_null('l_quantity')}) AS quantity"),
        )
    )


def calendar_week_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ship date's week attributes for all seven possible week start days.

    Use this to assess the impact of changing the reporting convention. The ISO week and weekend flag are unaffected.
    """
    return (
        _aggregate_by_ship_date(spark, data_dir)
        .selectExpr(
            "ship_date",
            f"explode(sequence({MONDAY}, {SUNDAY})) AS week_start",
            "line_count",
        )
        .selectExpr(
            "*",
            *calendar_columns("ship_date", *_WEEK_ATTRIBUTES, week_start="week_start"),
        )
    )


def calendar_label_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line items by the month, week and ISO week reporting labels.

    Each label kind covers the same line items, so their totals match.
    """
    daily_df = _aggregate_by_ship_date(spark, data_dir)
    return (
        daily_df.selectExpr("*", *calendar_columns("ship_date", *_LABEL_COLUMNS))
        .unpivot(daily_df.columns, _LABEL_COLUMNS, "label_kind", "label")
        .groupBy("label_kind", "label")
        .agg(
            F.expr("sum(line_count) AS line_count"),
            F.expr(
                f"sum(if({is_weekend('ship_date')}, line_count, 0)) AS weekend_lines"
            ),
            F.expr("sum(quantity) AS quantity"),
            F.expr("min(ship_date) AS first_date"),
            F.expr("max(ship_date) AS last_date"),
        )
    )


def calendar_coverage(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count the dates missing from the calendar table, and the fact rows on those dates, per year.

    Unlike the pre-load check, which only looks at the first and last year, this also finds gaps within the range.
    """
    start_year, end_year = wanted_years(run_time)
    dates_df = union_by_name(
        read_table(spark, data_dir, "calendar_days").selectExpr(
            "date_id AS date", "true AS stored"
        ),
        read_table(spark, data_dir, "weather_facts").selectExpr("date", "true AS fact"),
        read_table(spark, data_dir, "fx_facts").selectExpr("date", "true AS fact"),
        spark.range(start_year, end_year + 1, numPartitions=1).selectExpr(
            "make_date(int(id), 1, 1) AS date"
        ),
    )
    is_required_year = f"year BETWEEN {start_year} AND {end_year}"
    return (
        dates_df.groupBy("date")
        .agg(F.expr("count(stored) > 0 AS stored"), F.expr("count(fact) AS facts"))
        .groupBy(F.expr("year(date) AS year"))
        .agg(
            F.expr("collect_list(if(stored, dayofyear(date), NULL)) AS present"),
            F.expr("sum(if(stored, 0, facts)) AS uncovered_facts"),
        )
        .selectExpr(
            "*",
            "array_except(sequence(1, dayofyear(make_date(year, 12, 31))), present) AS absent",
        )
        .selectExpr(
            "year",
            f"{is_required_year} AS wanted",
            "array_size(present) AS stored_days",
            "array_size(absent) AS missing_days",
            "date_add(make_date(year, 1, 1), array_min(absent) - 1) AS first_missing",
            "uncovered_facts",
            f"{is_required_year} AND array_size(absent) > 0 AS needs_refresh",
        )
    )


def calendar_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates with a null or incorrect value, and the affected fact rows, per calendar attribute.

    Use this to check whether recomputing the calendar would change downstream reports.
    """
    facts_df = union_by_name(
        *(
            read_table(spark, data_dir, name).select("date")
            for name in ("weather_facts", "fx_facts")
        )
    )
    attributes = calendar_attributes("date_id")
    stack_args = ", ".join(
        f"'{name}', {name} IS NULL, NOT ({name} <=> ({expr}))"
        for name, expr in attributes.items()
    )
    return (
        read_table(spark, data_dir, "calendar_days")
        .join(facts_df.groupBy(F.expr("date AS date_id")).count(), "date_id", "left")
        .selectExpr(
            "date_id",
            "count",
            f"stack({len(attributes)}, {stack_args}) AS (attribute, is_null, stale)",
        )
        .groupBy("attribute")
        .agg(
            F.expr("count_if(is_null) AS null_days"),
            F.expr("count_if(stale AND NOT is_null) AS wrong_days"),
            F.expr("min(if(stale, date_id, NULL)) AS first_stale"),
            F.expr("coalesce(sum(if(stale, count, 0)), 0) AS facts_affected"),
        )
    )
