"""Deduplicated views and data quality checks for the final fact tables."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.contract import FX, WEATHER
from contractflow.functions.casts import is_finite
from contractflow.functions.text import all_matching_cases
from contractflow.operators.conform import conform, union_by_name
from contractflow.operators.dedupe import get_latest_records
from contractflow.sources.tables import read_table

SECONDS_PER_DAY = 86400

_PLAUSIBILITY_CHECKS = {
    "temperature_order": (
        "temperature_2m_min > temperature_2m_max OR temperature_2m_mean < temperature_2m_min "
        "OR temperature_2m_mean > temperature_2m_max"
    ),
    "negative_amount": "precipitation_sum < 0 OR rain_sum < 0 OR snowfall_sum < 0",
    "rain_over_total": "rain_sum > precipitation_sum",
    "gust_below_wind": "wind_gusts_10m_max < wind_speed_10m_max",
    "sun_order": "sunset < sunrise",
    "daylight_range": f"daylight_duration NOT BETWEEN 0 AND {SECONDS_PER_DAY}",
}


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record (highest ID) per city and date, with non-finite values set to null."""
    return conform(
        get_latest_records(
            read_table(spark, data_dir, "weather_facts"), WEATHER.keys, ["id"]
        ),
        WEATHER.core,
    )


def read_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record (highest ID) per currency and date, if its rate is positive and finite."""
    latest_df = get_latest_records(
        read_table(spark, data_dir, "fx_facts"), FX.keys, ["id"]
    )
    return latest_df.filter(
        f"exchange_rate > 0 AND {is_finite('exchange_rate')}"
    ).select(*FX.schema.names)


def weather_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per weather record and failed plausibility check.

    This catches physically impossible values that pass type checks, such as a minimum above the maximum. Null and
    non-finite values never fail a check.
    """
    return (
        conform(read_table(spark, data_dir, "weather_facts"), WEATHER.core, lead=["id"])
        .filter(" OR ".join(_PLAUSIBILITY_CHECKS.values()))
        .selectExpr(
            "id",
            f"explode({all_matching_cases(_PLAUSIBILITY_CHECKS)}) AS rule",
            "city",
            "date",
        )
    )


def city_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of city names that differ only in case or trailing spaces.

    Many databases treat these as equal, so migrating the table would cause key collisions on dates they share.
    """
    daily_counts_df = (
        read_table(spark, data_dir, "weather_facts")
        .groupBy("city", "date")
        .count()
        .selectExpr("*", "rtrim(lower(city)) AS city_key")
    )
    return (
        daily_counts_df.groupingSets(
            [["city_key", "city"], ["city_key", "date"]], "city_key", "city", "date"
        )
        .agg(F.expr("sum(count) AS rows"), F.expr("count(*) AS members"))
        .filter("city IS NOT NULL OR members > 1")
        .groupBy("city_key")
        .agg(
            F.expr("count(city) AS spellings"),
            F.expr("sum(if(city IS NULL, 0, rows)) AS row_count"),
            F.expr(
                "min(if(city IS NULL, NULL, struct(-rows, city))).city AS main_spelling"
            ),
            F.expr("count(date) AS colliding_dates"),
        )
        .filter("spellings > 1")
    )


def fact_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referential integrity violations and duplicate keys in the fact tables.

    Parquet does not enforce key constraints. Each unknown source, date missing from the calendar, unlisted series or
    series with duplicate dates is reported with a row count and a sample ID. Facts are aggregated by join key before
    joining, so hot keys cause no skew.
    """
    facts_df = union_by_name(
        *(
            read_table(spark, data_dir, table_name).selectExpr(
                f"'{table_name}' AS fact_table",
                f"{series_column} AS series",
                "date",
                "source_id",
                "id",
            )
            for table_name, series_column in (
                ("weather_facts", "city"),
                ("fx_facts", "currency"),
            )
        )
    )
    cities_df = read_table(spark, data_dir, "feed_locations").selectExpr(
        "'weather_facts' AS fact_table", "city AS series"
    )
    currencies_df = read_table(spark, data_dir, "feed_contracts").selectExpr(
        "'fx_facts' AS fact_table", "explode(currencies) AS series"
    )

    def count_by(*columns: str) -> DataFrame:
        return facts_df.groupBy("fact_table", *columns).agg(
            F.expr("count(*) AS row_count"), F.expr("min(id) AS first_id")
        )

    def find_orphans(column: str, lookup_df: DataFrame) -> DataFrame:
        return (
            count_by(column)
            .join(lookup_df, lookup_df.columns, "left_anti")
            .withColumnRenamed(column, "offender")
        )

    violations = {
        "unknown_source": find_orphans(
            "source_id",
            read_table(spark, data_dir, "source_systems").select("source_id"),
        ),
        "date_not_in_calendar": find_orphans(
            "date",
            read_table(spark, data_dir, "calendar_days").selectExpr("date_id AS date"),
        ),
        "unlisted_series": find_orphans(
            "series", union_by_name(cities_df, currencies_df).distinct()
        ),
        "repeated_key": (
            count_by("series", "date")
            .filter("row_count > 1")
            .groupBy("fact_table", F.expr("series AS offender"))
            .agg(
                F.expr("sum(row_count - 1) AS row_count"),
                F.expr("min(first_id) AS first_id"),
            )
        ),
    }
    return union_by_name(
        *(
            df.selectExpr(
                "fact_table",
                f"'{name}' AS problem",
                "CAST(offender AS string)",
                "row_count",
                "first_id",
            )
            for name, df in violations.items()
        )
    )
