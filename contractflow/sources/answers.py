"""Shared parsing and validation helpers for JSON API responses."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame

from contractflow.functions.text import literal

HTTP_OK = 200

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"
# from_json ignores anything after the first value, so wrap the body in an array whose second element must be a sentinel.
# The envelope and sentinel share a random key, so a body cannot bypass this by closing the array and opening another.
_SENTINEL_KEY = f"seal{secrets.token_hex(8)}"
_ENVELOPE = f"""concat('{{"{_SENTINEL_KEY}":[', body, ',{{"{_SENTINEL_KEY}":""}}]}}')"""

JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Group 1 captures everything up to the next number outside a JSON string; group 2 captures that number.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:{JSON_STRING_PATTERN}|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
)


def quote_json_numbers(json_expr: str, prefix: str = "") -> str:
    """Build SQL that quotes each JSON number, prepending ``prefix``. Unquoted, ``1.50`` would be parsed as ``1.5``."""
    return (
        f"""regexp_replace({json_expr}, r'{_NEXT_NUMBER_PATTERN}', '$1"{prefix}$2"')"""
    )


def from_json(json_expr: str, schema: str) -> str:
    return f"from_json({json_expr}, {literal(schema)}, {_STRICT_JSON_OPTIONS})"


def parse_body_strict(schema: str) -> str:
    """Build SQL that parses ``body``, yielding null unless it is exactly one JSON object fully matching ``schema``."""
    element_type = (
        schema.replace("struct<", f"struct<{_SENTINEL_KEY}: string, ", 1)
        if schema.startswith("struct<")
        else schema
    )
    envelope = from_json(
        _ENVELOPE, f"{_SENTINEL_KEY} array<{element_type}>, corrupt string"
    )
    is_valid = f"e.corrupt IS NULL AND get(e.{_SENTINEL_KEY}, 1)['{_SENTINEL_KEY}'] IS NOT NULL"
    return f"transform(array({envelope}), e -> CASE WHEN {is_valid} THEN e.{_SENTINEL_KEY}[0] END)[0]"


# Rejection reasons that apply to all responses, in order of precedence.
COMMON_RESPONSE_CHECKS = {
    "no_answer": "http_status IS NULL",
    "http_error": f"http_status != {HTTP_OK}",
    "bad_json": f"{parse_body_strict('map<string, string>')} IS NULL",
}


def with_parsed_payload(df: DataFrame, alias: str, payload_expr: str) -> DataFrame:
    """Add a column with the parsed payload of each successful response.

    The expression is wrapped in a generator (``explode``) because Catalyst would otherwise inline it into every filter
    on the column, parsing each body several times.
    """
    return df.selectExpr(
        "*",
        f"explode(array(CASE WHEN http_status = {HTTP_OK} THEN {payload_expr} END)) AS {alias}",
    )


def get_valid_responses(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL").drop("reason")


def get_invalid_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the responses to quarantine, with their raw bodies and rejection reasons."""
    return parsed_df.filter("reason IS NOT NULL").drop("daily", "observations")


def drop_parsed_bodies(parsed_df: DataFrame) -> DataFrame:
    """Null out the raw body of valid responses so that a checkpoint doesn't store each response twice."""
    return parsed_df.selectExpr(
        "* EXCEPT (body)", "CASE WHEN reason IS NOT NULL THEN body END AS body"
    )
