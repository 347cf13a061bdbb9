"""Parse weather responses, which hold one array per variable under ``daily``, with one element per day.

Values remain strings until they are conformed to a contract, so one bad value doesn't invalidate the whole response.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from contractflow.functions.text import first_matching_case, literal, quoted
from contractflow.sources.answers import (
    COMMON_RESPONSE_CHECKS,
    JSON_STRING_PATTERN,
    from_json,
    quote_json_numbers,
    parse_body_strict,
    get_valid_responses,
    with_parsed_payload,
)

# The request key: responses that match on these columns are attempts at the same request.
REQUEST_COLUMNS = ("contract_id", "city", "start_date", "end_date")
# Columns that come from the request or from the time axis, and never from a variable of that name.
CONTEXT_COLUMNS = ("city", "latitude", "longitude", "date")
DAY_COUNT = "array_size(daily['time'])"

_BODY_SCHEMA = "struct<daily: map<string, array<string>>>"
_ARRAY_LENGTHS_MATCH = f"{DAY_COUNT} IS NOT NULL AND forall(map_values(daily), cells -> array_size(cells) <=> {DAY_COUNT})"
_RESPONSE_CHECKS = {
    **COMMON_RESPONSE_CHECKS,
    "no_daily": f"{from_json('body', 'daily map<string, string>')}.daily IS NULL",
    "no_time": f"{from_json('body', 'daily struct<time: array<string>>')}.daily.time IS NULL",
}
# Matches everything up to and including the next bracket outside a JSON string.
_NEXT_BRACKET_PATTERN = rf'\G(?:{JSON_STRING_PATTERN}|[^"\[\]{{}}]++)*+[\[\]{{}}]'
# Nesting depth of the daily values: the body object, the daily object and the variable's array.
_CELL_DEPTH = 3


def parse(responses: DataFrame) -> DataFrame:
    """Add ``daily``, and a ``reason`` if a response can't be flattened. Diagnostic checks run only on failures."""
    reason_expr = f"CASE WHEN {_ARRAY_LENGTHS_MATCH} THEN NULL ELSE {first_matching_case(_RESPONSE_CHECKS, 'unequal_lengths')} END"
    return with_parsed_payload(
        responses, "daily", f"{parse_body_strict(_BODY_SCHEMA)}.daily"
    ).selectExpr("*", f"{reason_expr} AS reason")


def flatten(parsed_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Explode valid responses to one row per day: request columns, ``day_index``, ``date`` and the named variables.

    Variables missing from a response are null; variables not in ``column_names`` are dropped.
    """
    variables = [name for name in column_names if name not in CONTEXT_COLUMNS]
    arrays = ", ".join(
        f"coalesce(daily[{literal(name)}], array())" for name in ["time", *variables]
    )
    exploded_df = get_valid_responses(parsed_df).selectExpr(
        "* EXCEPT (body, daily)",
        f"posexplode(arrays_zip({arrays})) AS (day_index, _day)",
    )
    columns = (
        f"_day.`{index}` AS {quoted(name)}"
        for index, name in enumerate(["date", *variables])
    )
    return exploded_df.selectExpr("* EXCEPT (_day)", *columns)


def cells(variable_col: str) -> str:
    """Return SQL for the values of the variable named in ``variable_col``, or an array of nulls if it is missing."""
    return f"coalesce(daily[{variable_col}], array_repeat(CAST(NULL AS string), {DAY_COUNT}))"


def parse_verbatim_daily() -> str:
    """Return SQL that reparses ``daily``, keeping number, array and object values as raw text prefixed with ``#``.

    The JSON parser normalizes ``1.50`` to ``1.5`` and ``[1, 2]`` to ``[1,2]``. To prevent this, the body is tokenized
    at brackets and these values are quoted as strings before parsing.
    """
    escaped = r"""regexp_replace(part, r'["\\]', r'\\$0')"""
    for escape_char in "nrt":
        escaped = rf"replace({escaped}, '\{escape_char}', r'\{escape_char}')"
    quoted_numbers = quote_json_numbers("left(part, length(part) - 1)", "#")
    is_open_bracket = "right(part, 1) IN ('[', '{')"
    inside_value = f"""concat({escaped}, if(walk.depth = {_CELL_DEPTH + 1} AND NOT {is_open_bracket}, '"', ''))"""
    outside_value = f"""concat({quoted_numbers}, if(walk.depth = {_CELL_DEPTH} AND {is_open_bracket}, '"#', ''), right(part, 1))"""
    merge_expr = (
        f"named_struct('depth', walk.depth + if({is_open_bracket}, 1, -1), "
        f"'text', concat(walk.text, if(walk.depth > {_CELL_DEPTH}, {inside_value}, {outside_value})))"
    )
    tokens = f"regexp_extract_all(body, r'{_NEXT_BRACKET_PATTERN}', 0)"
    rewritten_body = f"aggregate({tokens}, named_struct('depth', 0, 'text', ''), (walk, part) -> {merge_expr}).text"
    return f"{from_json(rewritten_body, _BODY_SCHEMA)}.daily"


def with_verbatim_daily(parsed_df: DataFrame, condition: str = "true") -> DataFrame:
    """Add ``verbatim``, computed once per response matching ``condition``. See ``parse_verbatim_daily``."""
    return with_parsed_payload(
        parsed_df,
        "verbatim",
        f"CASE WHEN daily IS NOT NULL AND {condition} THEN {parse_verbatim_daily()} END",
    )


def verbatim_cells(variable_col: str) -> str:
    """Like ``cells``, but non-string values keep their original JSON text. Requires ``with_verbatim_daily``."""
    restore_raw_text = "(cell, text) -> if(cell != text, substr(text, 2), cell)"
    return f"zip_with({cells(variable_col)}, coalesce(verbatim[{variable_col}], array()), {restore_raw_text})"


def cells_by_json_type(variable_col: str) -> str:
    """Return SQL that splits a variable's values by type: numbers as ``number_value``, others as raw ``text_value``.

    The variable must be present in the response. Requires ``with_verbatim_daily``.
    """
    is_number = "cell != text AND left(cell, 1) NOT IN ('[', '{')"
    return (
        f"zip_with(daily[{variable_col}], verbatim[{variable_col}], (cell, text) -> named_struct("
        f"'number_value', CASE WHEN {is_number} THEN double(substr(text, 2)) END, "
        f"'text_value', CASE WHEN cell = text THEN cell WHEN NOT ({is_number}) THEN substr(text, 2) END))"
    )
