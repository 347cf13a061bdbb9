"""API request and backfill planning for the registered contracts."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.functions.dates import is_weekend
from contractflow.functions.text import (
    is_blank,
    first_matching_case,
    url_encode,
    literal,
    literals,
    format_decimal,
)
from contractflow.operators.daily import find_missing_ranges
from contractflow.operators.lookup import as_lookup
from contractflow.runtime import RUN_TIME
from contractflow.sinks.warehouse import Warehouse
from contractflow.sources.registry import LISTED_CURRENCIES, VALUE_ROLES, Registry
from contractflow.sources.tables import read_table
from contractflow.sources.weather import CONTEXT_COLUMNS

# Number of days before a day's data is complete in the weather archive.
WEATHER_LAG_DAYS = 5
# The query parameters of a weather request.
WEATHER_PARAMETERS = (
    "latitude",
    "longitude",
    "start_date",
    "end_date",
    "timezone",
    "daily",
)

RATE_SERVICE_URL = "https://rates.example/data/"
# The rate service's series key (frequency, any currency, base currency, average spot rate) and query string.
RATE_SERIES_KEY = "%s..%s.SP00.A"
RATE_QUERY = "?startPeriod=%s&endPeriod=%s&format=jsondata"


def last_complete_day(run_time: datetime) -> date:
    return run_time.date() - timedelta(days=WEATHER_LAG_DAYS)


def _get_weather_date_ranges(contracts_df: DataFrame, run_time: datetime) -> DataFrame:
    cutoff_date = literal(last_complete_day(run_time))
    return contracts_df.filter("feed_kind = 'weather'").selectExpr(
        "contract_id",
        "contract_url AS url",
        "date_start AS start_date",
        f"if(date_end > {cutoff_date}, {cutoff_date}, date_end) AS end_date",
    )


def _get_requested_variables(columns_df: DataFrame) -> DataFrame:
    """Return each contract's attributes followed by its measures, as the comma-separated list the API expects."""
    roles = literals(VALUE_ROLES)
    sort_struct = (
        f"struct(array_position(array({roles}), column_role), ordinal, column_name)"
    )
    return (
        columns_df.filter(
            f"column_role IN ({roles}) AND column_name NOT IN ({literals(CONTEXT_COLUMNS)})"
        )
        .groupBy("contract_id")
        .agg(
            F.expr(
                f"array_join(sort_array(collect_list({sort_struct})).column_name, ',') AS daily"
            )
        )
    )


def build_weather_requests(
    registry: Registry, run_time: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return one request per valid weather contract location, and the rejected locations with a ``reason``."""
    reason_expr = first_matching_case(
        {
            "no_url": is_blank("url"),
            "no_dates": "start_date IS NULL OR end_date IS NULL",
            "no_coordinates": "latitude IS NULL OR longitude IS NULL",
            "no_timezone": is_blank("timezone"),
            "empty_window": "end_date < start_date",
        }
    )
    feeds_df = _get_weather_date_ranges(registry.contracts, run_time).join(
        _get_requested_variables(registry.columns), "contract_id", "left"
    )
    validated_df = registry.locations.join(
        as_lookup(feeds_df), "contract_id"
    ).selectExpr("*", f"{reason_expr} AS reason")
    requests_df = (
        validated_df.filter("reason IS NULL")
        .fillna({"daily": ""})
        .select("location_id", "contract_id", "city", "url", *WEATHER_PARAMETERS)
    )
    return requests_df, validated_df.filter("reason IS NOT NULL").select(
        "location_id", "contract_id", "city", "reason"
    )


def with_query_string(requests_df: DataFrame) -> DataFrame:
    """Append the URL-encoded query parameters to each weather request's ``url``."""
    param_exprs = {
        name: url_encode(f"CAST({name} AS string)") for name in WEATHER_PARAMETERS
    }
    param_exprs |= {name: format_decimal(name) for name in ("latitude", "longitude")}
    query_pairs = ", ".join(
        f"concat('{name}=', {expr})" for name, expr in param_exprs.items()
    )
    return requests_df.withColumn(
        "url",
        F.expr(
            f"concat(url, if(contains(url, '?'), '&', '?'), concat_ws('&', {query_pairs}))"
        ),
    )


def build_fx_requests(
    contracts_df: DataFrame, base_url: str = RATE_SERVICE_URL
) -> DataFrame:
    """Build one wildcard request per FX contract.

    The response contains all currencies and is filtered to the contract's list downstream.
    """
    query_expr = f"format_string('{RATE_QUERY}', CAST(start_period AS string), CAST(end_period AS string))"
    return (
        contracts_df.filter(
            "feed_kind = 'fx' AND base_currency IS NOT NULL AND date_start <= date_end"
        )
        .selectExpr(
            "contract_id",
            f"format_string('{RATE_SERIES_KEY}', coalesce(frequency, 'D'), base_currency) AS series_key",
            "date_start AS start_period",
            "date_end AS end_period",
        )
        .selectExpr(
            "*", f"concat({literal(base_url)}, series_key, {query_expr}) AS url"
        )
    )


def weather_request_plan(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    root: str | None = None,
) -> DataFrame:
    """Return this run's request for each weather contract location.

    Each request covers the contract's variables and date range, capped at the archive's last complete day.
    Rejected locations are quarantined with the reason.
    """
    requests_df, rejected_df = build_weather_requests(
        Registry.read(spark, data_dir), run_time
    )
    Warehouse(spark, root).quarantine("locations", rejected_df, run_time.isoformat())
    return requests_df


def weather_request_refusals(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the weather contract locations rejected in this run, with the reason.

    Without this report, their cities would be silently missing from the fact table.
    """
    return build_weather_requests(Registry.read(spark, data_dir), run_time)[1]


def fx_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series key and request URL for each FX contract with a base currency and a valid date range.

    One request fetches all currencies against the base currency, regardless of how many the contract lists.
    """
    return build_fx_requests(read_table(spark, data_dir, "feed_contracts"))


def weather_backfill_plan(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the date ranges to backfill for each weather contract and city.

    Consecutive missing days are merged into one range to minimise the number of requests.
    """
    registry = Registry.read(spark, data_dir)
    cities_df = (
        registry.locations.filter("city IS NOT NULL")
        .select("contract_id", "city")
        .distinct()
    )
    date_ranges_df = (
        _get_weather_date_ranges(registry.contracts, run_time)
        .filter("start_date <= end_date")
        .drop("url")
    )
    gaps_df = find_missing_ranges(
        cities_df.join(date_ranges_df, "contract_id"),
        read_table(spark, data_dir, "weather_facts"),
        "city",
    )
    return gaps_df.selectExpr("*", "datediff(end_date, start_date) + 1 AS days")


def fx_backfill_plan(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the ranges of working days with no stored rate for each contract and currency, up to the run date.

    Rates are not quoted on weekends, so weekends neither count as gaps nor split them.
    """
    date_ranges_df = (
        read_table(spark, data_dir, "feed_contracts")
        .filter("feed_kind = 'fx' AND date_start <= date_end")
        .selectExpr(
            "contract_id",
            f"explode({LISTED_CURRENCIES}) AS currency",
            "date_start AS start_date",
            f"least(date_end, {literal(run_time.date())}) AS end_date",
        )
    )
    weekday_rates_df = read_table(spark, data_dir, "fx_facts").filter(
        f"NOT {is_weekend('date')}"
    )
    weekend_count_expr = "(datediff(end_date, start_date) + weekday(start_date)) DIV 7"
    return (
        find_missing_ranges(date_ranges_df, weekday_rates_df, "currency")
        .selectExpr(
            "contract_id",
            "currency",
            f"if({is_weekend('start_date')}, next_day(start_date, 'Monday'), start_date) AS start_date",
            "date_sub(end_date, greatest(weekday(end_date) - 4, 0)) AS end_date",
        )
        .filter("start_date <= end_date")
        .selectExpr(
            "*",
            f"int(datediff(end_date, start_date) + 1 - 2 * ({weekend_count_expr})) AS working_days",
        )
    )
