"""Validation of contract parameters before any request is sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.contract import STAGING_SCHEMA
from contractflow.functions.text import (
    all_matching_cases,
    is_blank,
    first_matching_case,
)
from contractflow.sources.registry import LISTED_CURRENCIES, MEDIUM, Registry

_UNKNOWN_MEDIUM = f"{MEDIUM} NOT IN ('DB', 'CSV')"
_INVALID_STAGING_SCHEMA = (
    f"{MEDIUM} = 'DB' AND lower(staging_schema) IS DISTINCT FROM '{STAGING_SCHEMA}'"
)
_MISSING_CSV_PATH = f"{MEDIUM} = 'CSV' AND {is_blank('data_csv_file')}"

_PARAMETER_CHECKS = {
    "no_dates": "date_start IS NULL OR date_end IS NULL",
    "reversed_dates": "date_end < date_start",
    "unknown_medium": _UNKNOWN_MEDIUM,
    "no_staging_target": _INVALID_STAGING_SCHEMA,
    "no_csv_path": _MISSING_CSV_PATH,
    "no_url": f"feed_kind = 'weather' AND {is_blank('contract_url')}",
    "no_locations": "feed_kind = 'weather' AND without_timezone IS NULL",
    "no_timezone": "feed_kind = 'weather' AND without_timezone > 0",
    "no_base_currency": f"feed_kind = 'fx' AND {is_blank('base_currency')}",
    "no_currencies": f"feed_kind = 'fx' AND coalesce(array_size({LISTED_CURRENCIES}), 0) = 0",
}

# Evaluates to 'loaded' if a contract's landed responses have a valid target, or to the failure reason otherwise.
DELIVERY_OUTCOME = first_matching_case(
    {
        "unknown_kind": "feed_kind NOT IN ('weather', 'fx')",
        "unknown_medium": _UNKNOWN_MEDIUM,
        "no_target": f"({_INVALID_STAGING_SCHEMA}) OR ({MEDIUM} = 'DB' AND table_name IS NULL) OR ({_MISSING_CSV_PATH})",
    },
    "loaded",
)


def find_parameter_problems(registry: Registry) -> DataFrame:
    """Return one row per contract and failed check. ``affected`` is the location count for ``no_timezone``, else 1."""
    missing_timezones_df = registry.locations.groupBy("contract_id").agg(
        F.expr(f"count_if({is_blank('timezone')}) AS without_timezone")
    )
    return (
        registry.contracts.join(missing_timezones_df, "contract_id", "left")
        .selectExpr("*", f"explode({all_matching_cases(_PARAMETER_CHECKS)}) AS problem")
        .selectExpr(
            "contract_id",
            "problem",
            "contract_name",
            "if(problem = 'no_timezone', without_timezone, 1) AS affected",
        )
    )


def contract_parameter_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid contract parameters so that owners can fix them before they cause a run to fail.

    Returns one row per problem with a contract's dates, target, URL, locations or currencies. Valid contracts
    produce no rows.
    """
    return find_parameter_problems(Registry.read(spark, data_dir))
