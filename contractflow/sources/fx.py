"""Parse FX responses into one observation per currency and day, and generate placeholder rates for offline runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractflow.functions.text import first_matching_case
from contractflow.sources.answers import (
    COMMON_RESPONSE_CHECKS,
    from_json,
    quote_json_numbers,
    parse_body_strict,
    get_valid_responses,
    with_parsed_payload,
)
from contractflow.sources.registry import LISTED_CURRENCIES

# The service's field names for an observation's currency, date and rate.
_OBSERVATION_SCHEMA = "struct<seriesKey: struct<CURRENCY: string>, obsDimension: string, obsValue: string>"
ALLOWED_OBSERVATION_COUNT = "array_size(filter(observations, o -> array_contains(currencies, o.seriesKey.CURRENCY)))"

# The placeholder rate on a contract's first day, and its daily increase.
_PLACEHOLDER_START, _PLACEHOLDER_STEP = 0.8, 0.001
_DAYS_PER_CHUNK = 366


def _parse_observations(element_type: str) -> str:
    return f"{parse_body_strict(f'struct<data: struct<observations: array<{element_type}>>>')}.data.observations"


def parse(responses: DataFrame) -> DataFrame:
    """Add the parsed ``observations``, and a failure ``reason`` where they are null.

    If an observation is malformed, the response is reparsed element by element to preserve the valid ones.
    """
    fallback_expr = f"transform({_parse_observations('string')}, text -> {from_json('text', _OBSERVATION_SCHEMA)})"
    parsed_df = with_parsed_payload(
        responses,
        "observations",
        f"coalesce({_parse_observations(_OBSERVATION_SCHEMA)}, {fallback_expr})",
    )
    reason_expr = first_matching_case(COMMON_RESPONSE_CHECKS, "no_observations")
    return parsed_df.selectExpr(
        "*", f"CASE WHEN observations IS NULL THEN {reason_expr} END AS reason"
    )


def with_raw_numbers(parsed_df: DataFrame, condition: str) -> DataFrame:
    """Reparse the observations of valid responses matching ``condition``, preserving the original number formatting."""
    json_strings_expr = f"{from_json(quote_json_numbers('body'), 'data struct<observations: array<string>>')}.data.observations"
    reparsed_expr = f"transform({json_strings_expr}, text -> {from_json('text', _OBSERVATION_SCHEMA)})"
    return parsed_df.withColumn(
        "observations",
        F.expr(f"if(reason IS NULL AND {condition}, {reparsed_expr}, observations)"),
    )


def flatten(parsed_df: DataFrame) -> DataFrame:
    """Return one row per observation: ``obs_index``, plus ``date``, ``currency`` and ``exchange_rate`` as strings."""
    return (
        get_valid_responses(parsed_df)
        .selectExpr(
            "* EXCEPT (body, observations)",
            "posexplode(observations) AS (obs_index, _observation)",
        )
        .selectExpr(
            "* EXCEPT (_observation)",
            "_observation.obsDimension AS date",
            "_observation.seriesKey.CURRENCY AS currency",
            "_observation.obsValue AS exchange_rate",
        )
    )


def filter_allowed_currencies(observations: DataFrame) -> DataFrame:
    """Keep observations whose currency is in their contract's allowlist, given by the ``currencies`` column."""
    return observations.filter("array_contains(currencies, currency)").drop(
        "currencies"
    )


def generate_placeholder_rates(contracts: DataFrame) -> DataFrame:
    """Generate a synthetic rate per FX contract, currency and day, so the job can run without the service.

    Date ranges are split into chunks of about a year and repartitioned first, so long contracts don't cause skew.
    """
    max_day_offset = "datediff(date_end, date_start)"
    return (
        contracts.filter(
            "feed_kind = 'fx' AND base_currency IS NOT NULL AND date_start <= date_end"
        )
        .selectExpr("*", f"explode({LISTED_CURRENCIES}) AS currency")
        .selectExpr(
            "*", f"explode(sequence(0, {max_day_offset}, {_DAYS_PER_CHUNK})) AS piece"
        )
        .repartition(
            contracts.sparkSession.sparkContext.defaultParallelism,
            "contract_id",
            "currency",
            "piece",
        )
        .selectExpr(
            "*",
            f"explode(sequence(piece, least(piece + {_DAYS_PER_CHUNK - 1}, {max_day_offset}))) AS elapsed",
        )
        .selectExpr(
            "contract_id",
            "contract_name",
            "source_system",
            "date_add(date_start, elapsed) AS date",
            "currency",
            "base_currency",
            f"CAST({_PLACEHOLDER_START} + {_PLACEHOLDER_STEP} * elapsed AS double) AS exchange_rate",
        )
    )
