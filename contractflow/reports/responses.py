"""Reports on landed API responses: typed rows and deviations from their contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.contract import CORE_ROLES, FX, WEATHER
from contractflow.functions.casts import as_date, casts_by_type
from contractflow.functions.dates import calendar_columns
from contractflow.functions.text import literals
from contractflow.operators.conform import conform, projected_names, union_by_name
from contractflow.operators.lookup import as_lookup
from contractflow.operators.sequences import build_version_history
from contractflow.operators.validate import get_valid_typed_rows
from contractflow.runtime import checkpoint
from contractflow.sources import fx, weather
from contractflow.sources.answers import get_valid_responses
from contractflow.sources.registry import (
    LISTED_CURRENCIES,
    VALUE_ROLES,
    get_declared_columns,
)
from contractflow.sources.tables import read_responses, read_table


def weather_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid weather responses into typed daily rows with week and weekend columns.

    Reads landed responses without loading or deduplicating them, so a day appears once per response that contains it.
    """
    daily_df = weather.flatten(
        weather.parse(read_responses(spark, data_dir, "weather")), WEATHER.values
    )
    leading_cols = ["response_id", "day_index", "city", "latitude", "longitude"]
    typed_df = conform(
        daily_df,
        [field for field in WEATHER.core if field.name not in leading_cols],
        leading_cols,
    )
    return typed_df.selectExpr(
        "*", *calendar_columns("date", "week", "iso_week", "is_weekend", "atr_week")
    )


def contract_driven_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per response, day and declared variable, cast to the type in the response's contract.

    The output is in long format because contracts differ in columns and types and cannot share a wide schema. Each
    value is stored in the column for its data type.
    """
    declared_df = get_declared_columns(
        read_table(spark, data_dir, "contract_columns"), VALUE_ROLES
    )
    schemas_df = declared_df.groupBy("contract_id").agg(
        F.expr("collect_list(struct(column_name, base_type)) AS fields")
    )
    responses_df = get_valid_responses(
        weather.parse(read_responses(spark, data_dir, "weather"))
    ).join(as_lookup(schemas_df), "contract_id")
    values_expr = f"if(base_type = 'string', {weather.verbatim_cells('column_name')}, {weather.cells('column_name')})"
    return (
        weather.with_verbatim_daily(
            responses_df, "array_contains(fields.base_type, 'string')"
        )
        .selectExpr("response_id", "daily", "verbatim", "inline(fields)")
        .selectExpr(
            "response_id",
            "column_name",
            "base_type",
            f"posexplode({values_expr}) AS (day_index, cell)",
        )
        .selectExpr(
            "response_id",
            "day_index",
            "column_name",
            "base_type",
            *(
                f"{cast_expr} AS {alias}"
                for alias, cast_expr in casts_by_type("cell", "base_type").items()
            ),
        )
    )


def contract_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each valid weather response onto its contract's columns, keeping raw values and source order.

    A response's columns are its payload variables, with ``time`` renamed to ``date``, followed by the request's city
    and coordinates, which override variables of the same name. Values are not cast and missing columns are not added,
    so the result shows a load's input before any transformation.
    """
    declared_df = (
        read_table(spark, data_dir, "contract_columns")
        .filter(f"column_role IN ({literals(CORE_ROLES)})")
        .groupBy("contract_id")
        .agg(F.expr("collect_set(column_name) AS names"))
        .selectExpr("contract_id", "array_remove(names, 'time') AS names")
        .selectExpr(
            "contract_id",
            "if(array_contains(names, 'date'), array_append(names, 'time'), names) AS names",
        )
    )
    request_fields = {
        "city": ("NULL", "city"),
        "latitude": ("latitude", "NULL"),
        "longitude": ("longitude", "NULL"),
    }
    source_cols_expr = (
        f"array_union(map_keys(daily), array({literals(request_fields)}))"
    )
    request_cases = " ".join(
        f"WHEN '{name}' THEN array_repeat(struct({number} AS number_value, {text} AS text_value), {weather.DAY_COUNT})"
        for name, (number, text) in request_fields.items()
    )
    values_expr = (
        f"CASE member {request_cases} ELSE {weather.cells_by_json_type('member')} END"
    )
    responses_df = get_valid_responses(
        weather.parse(read_responses(spark, data_dir, "weather"))
    ).join(as_lookup(declared_df), "contract_id")
    return (
        weather.with_verbatim_daily(responses_df)
        .selectExpr(
            "*",
            f"posexplode({projected_names(source_cols_expr, 'names')}) AS (place, member)",
        )
        .selectExpr(
            "response_id",
            "place",
            "member",
            f"posexplode({values_expr}) AS (day_index, cell)",
        )
        .selectExpr(
            "response_id",
            "day_index",
            "place + 1 AS ordinal",
            "if(member = 'time', 'date', member) AS column_name",
            "cell.*",
        )
    )


def fetch_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weather requests for which every attempt failed or returned an invalid body.

    The attempt count and last HTTP status help distinguish an outage from a permanent failure.
    """
    return (
        weather.parse(read_responses(spark, data_dir, "weather", keep_copies=True))
        .selectExpr(
            *weather.REQUEST_COLUMNS,
            "response_id",
            "fetched_at",
            "http_status",
            "reason IS NULL AS usable",
        )
        .distinct()
        .groupBy(*weather.REQUEST_COLUMNS)
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr("min(fetched_at) AS first_attempt"),
            F.expr("max(fetched_at) AS last_attempt"),
            F.expr(
                "max_by(http_status, struct(fetched_at, response_id)) AS last_status"
            ),
            F.expr("bool_or(usable) AS answered"),
        )
        .filter("NOT answered")
        .drop("answered")
    )


def payload_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per contract: declared variables missing from responses, and undeclared extra ones.

    Loads silently fill missing variables with nulls and drop extra ones, so use this report to detect a renamed
    variable and see when it first appeared.
    """
    ignored_expr = f"array({literals(['time', *weather.CONTEXT_COLUMNS])})"
    declared_df = (
        read_table(spark, data_dir, "contract_columns")
        .filter(f"column_role IN ({literals(VALUE_ROLES)})")
        .groupBy("contract_id")
        .agg(
            F.expr(
                f"array_except(collect_set(column_name), {ignored_expr}) AS declared"
            )
        )
    )
    findings_expr = (
        "explode(map('missing', array_except(declared, sent), "
        "'extra', array_except(sent, coalesce(declared, array())))) AS (finding, names)"
    )
    return (
        get_valid_responses(
            weather.parse(read_responses(spark, data_dir, "weather", keep_copies=True))
        )
        .selectExpr(
            "response_id",
            "contract_id",
            "fetched_at",
            f"array_except(map_keys(daily), {ignored_expr}) AS sent",
        )
        .distinct()
        .groupBy("contract_id", "sent")
        .agg(
            F.expr("count(*) AS answers"),
            F.expr("min(fetched_at) AS first"),
            F.expr("max(fetched_at) AS last"),
        )
        .join(declared_df, "contract_id", "left")
        .selectExpr("*", findings_expr)
        .selectExpr("*", "explode(names) AS column_name")
        .groupBy("contract_id", "column_name", "finding")
        .agg(
            F.expr("sum(answers) AS responses"),
            F.expr("min(first) AS first_seen"),
            F.expr("max(last) AS last_seen"),
        )
    )


def fx_allowlist_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each contract's currency allowlist with the currencies in its responses.

    The status is ``kept``, ``dropped`` or ``never_delivered``; the last usually means a misspelled currency code.
    """
    contracts_df = read_table(spark, data_dir, "feed_contracts")
    observed_df = (
        fx.flatten(fx.parse(read_responses(spark, data_dir, "fx")))
        .groupBy("response_id", "contract_id", "currency")
        .count()
        .join(contracts_df, "contract_id", "left_semi")
    )
    allowlist_df = contracts_df.selectExpr(
        "contract_id", f"explode({LISTED_CURRENCIES}) AS currency", "true AS listed"
    )
    status_expr = "CASE WHEN count(listed) = 0 THEN 'dropped' WHEN count(count) = 0 THEN 'never_delivered' ELSE 'kept' END"
    return (
        union_by_name(observed_df, allowlist_df)
        .groupBy("contract_id", "currency")
        .agg(
            F.expr(f"{status_expr} AS status"),
            F.expr("coalesce(sum(count), 0) AS observations"),
            F.expr("count(response_id) AS responses"),
        )
    )


def weather_answer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the valid weather responses whose dates do not exactly match the requested range.

    These responses load without errors but can leave gaps or overwrite dates outside that range.
    """
    in_range_expr = "d BETWEEN start_date AND end_date"
    return (
        get_valid_responses(
            weather.parse(read_responses(spark, data_dir, "weather", keep_copies=True))
        )
        .selectExpr(
            "response_id",
            *weather.REQUEST_COLUMNS,
            f"transform(daily['time'], t -> {as_date('t')}) AS days",
        )
        .selectExpr("*", f"filter(days, d -> {in_range_expr}) AS inside")
        .selectExpr(
            "response_id",
            *weather.REQUEST_COLUMNS,
            "greatest(datediff(end_date, start_date) + 1, 0) - array_size(array_distinct(inside)) AS missing_days",
            "array_size(inside) - array_size(array_distinct(inside)) AS repeated_days",
            f"array_size(filter(days, d -> NOT {in_range_expr})) AS unasked_days",
            "array_size(filter(days, d -> d IS NULL)) AS unreadable_days",
        )
        .filter("missing_days + repeated_days + unasked_days + unreadable_days > 0")
        .distinct()
    )


def fx_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each allowlisted currency's daily rate, with its validity period.

    Amounts converted before a revision used the rate in effect at the time, which the final table no longer contains.
    """
    contracts_df = read_table(spark, data_dir, "feed_contracts").select(
        "contract_id", "base_currency", "currencies"
    )
    rates_df = fx.filter_allowed_currencies(
        fx.flatten(
            fx.parse(
                read_responses(spark, data_dir, "fx").join(contracts_df, "contract_id")
            )
        )
    )
    order_cols = ["fetched_at", "response_id", "obs_index"]
    # Versioning reads its input more than once, so checkpoint to avoid reparsing the response bodies.
    return build_version_history(
        checkpoint(get_valid_typed_rows(rates_df, FX.core, order_cols)),
        FX.keys,
        order_cols,
        FX.values,
    )
