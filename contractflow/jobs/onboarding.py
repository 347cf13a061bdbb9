"""Metadata-driven loading of all registered feeds, using the columns and business keys each one declares.

A typed table per contract (``jobs.load``) takes a few Spark jobs each, which scales to tens of feeds but not tens of
thousands. Here all feeds share one staging and one final table, with each row's typed values stored in a map column.
Onboarding a feed therefore only requires registry entries, and ``read_feed`` exposes its staging and final rows as
regular tables under their declared names.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.contract import (
    CORE_ROLES,
    FX,
    MAX_TEXT_LENGTH,
    SPARK_TYPES,
    Contract,
    ContractError,
)
from contractflow.functions.casts import casts_by_type
from contractflow.functions.dates import month_number
from contractflow.functions.lineage import SOURCE_LABEL
from contractflow.functions.text import first_matching_case, literal, literals, quoted
from contractflow.jobs.fx import fx_rows
from contractflow.jobs.load import (
    ARRIVAL_COLUMNS,
    ARRIVAL_ORDER,
    DELIVERY,
    as_deliveries,
)
from contractflow.jobs.staging import RELOADED_EXPR, SharedStaging
from contractflow.operators.conform import union_by_name
from contractflow.operators.lookup import as_lookup
from contractflow.operators.merge import merge_into, register_sources, get_source_ids
from contractflow.runtime import RUN_TIME, checkpoint, run_concurrently
from contractflow.sinks.table import Partitioning, Table
from contractflow.sinks.warehouse import FINAL_LINEAGE_SCHEMA, Warehouse
from contractflow.sources import fx, weather
from contractflow.sources.answers import (
    get_invalid_responses,
    get_valid_responses,
    drop_parsed_bodies,
)
from contractflow.sources.registry import Registry, get_declared_columns
from contractflow.sources.tables import SCHEMAS, read_responses

_FIELDS_TYPE = (
    "array<struct<name: string, base_type: string, is_key: boolean, required: boolean>>"
)
_CELL_TYPE = "struct<int_value: int, float_value: double, time_value: timestamp_ntz, text_value: string>"
_RECORD_SCHEMA = f"key_month int NOT NULL, business_key string NOT NULL, cells map<string, {_CELL_TYPE}>"
_RECORD_KEY = ["contract_id", "key_month", "business_key"]
_VALUE_FIELD_BY_TYPE = {
    "int": "int_value",
    "float": "float_value",
    "date": "time_value",
    "datetime": "time_value",
    "string": "text_value",
}
_SHARED_CONTRACT = Contract(
    name="all feeds", source_system="registry", table="all_feeds", fields=()
)
_LINEAGE_COLUMNS = ("source", "source_system", "reloaded")


@dataclass(frozen=True)
class FeedTables:
    definitions: Table
    staging: SharedStaging
    final: Table
    sources: Table

    @classmethod
    def open(cls, warehouse: Warehouse) -> FeedTables:
        definition_schema = f"contract_id bigint, staging_table string, final_table string, fields {_FIELDS_TYPE}"
        final_schema = f"id bigint NOT NULL, contract_id bigint NOT NULL, {_RECORD_SCHEMA}, {FINAL_LINEAGE_SCHEMA}"
        return cls(
            warehouse.table("feeds/definitions", definition_schema),
            SharedStaging(
                warehouse,
                _SHARED_CONTRACT,
                f"source_system string NOT NULL, {_RECORD_SCHEMA}, {ARRIVAL_COLUMNS}",
            ),
            warehouse.table(
                "feeds/final",
                final_schema,
                Partitioning("key_month", rebalance=True, sorted_by="contract_id"),
            ),
            warehouse.table("feeds/source_systems", SCHEMAS["source_systems"]),
        )


def define_feeds(definitions: Table, registry: Registry) -> DataFrame:
    """Register table definitions for new feeds, and return all feeds with their ``fields`` and ``status``.

    Definitions are immutable: a feed whose columns or table names have since changed is skipped as ``drifted``.
    """
    field_expr = (
        f"struct(array_position(array({literals(CORE_ROLES)}), column_role), ordinal, "
        "struct(column_name AS name, base_type, column_role = 'business_key' AS is_key, "
        "column_role = 'business_key' OR NOT is_nullable AS required) AS field)"
    )
    fields_df = (
        get_declared_columns(registry.columns)
        .groupBy("contract_id")
        .agg(F.expr(f"sort_array(collect_list({field_expr})).field AS fields"))
    )
    status_expr = first_matching_case(
        {
            "unknown_kind": "feed_kind NOT IN ('weather', 'fx')",
            "no_table_name": "table_name IS NULL",
            "no_business_key": "fields IS NULL OR NOT array_contains(fields.is_key, true)",
            "drifted": "defined != struct(staging_table, final_table, fields)",
        },
        "loaded",
    )
    settings = registry.contracts.selectExpr(
        *(
            "contract_id",
            "feed_kind",
            "table_name",
            "base_currency",
            "currencies",
            "source_system",
            RELOADED_EXPR,
        ),
        f"{SOURCE_LABEL} AS source",
        *(
            f"concat_ws('.', lower({layer}_schema), table_name) AS {layer}_table"
            for layer in ("staging", "final")
        ),
    )
    existing_df = definitions.read().selectExpr(
        "contract_id", "struct(staging_table, final_table, fields) AS defined"
    )
    feeds = settings.join(fields_df, "contract_id", "left").join(
        existing_df, "contract_id", "left"
    )
    feeds = checkpoint(feeds.selectExpr("*", f"{status_expr} AS status"))
    definitions.append(feeds.filter("status = 'loaded' AND defined IS NULL"))
    return feeds.drop("defined")


def _extract_weather_values(parsed_df: DataFrame) -> DataFrame:
    """Explode weather responses into one row per day, looking up each field's series only once per response."""
    request_field_cases = " ".join(
        f"WHEN '{name}' THEN array_repeat(CAST({name} AS string), {weather.DAY_COUNT})"
        for name in ("city", "latitude", "longitude")
    )
    json_key_expr = "if(f.name = 'date', 'time', f.name)"
    response_values_expr = f"if(f.base_type = 'string', {weather.verbatim_cells(json_key_expr)}, daily[{json_key_expr}])"
    series_expr = f"CASE f.name {request_field_cases} ELSE {response_values_expr} END"
    values_by_day_expr = (
        "transform(daily['time'], (day, i) -> transform(series, cells -> cells[i]))"
    )
    daily_df = (
        get_valid_responses(parsed_df)
        .selectExpr("*", f"transform(fields, f -> {series_expr}) AS series")
        .selectExpr("*", f"posexplode({values_by_day_expr}) AS (day_index, texts)")
    )
    return as_deliveries(daily_df, "day_index")


def _extract_fx_values(parsed_df: DataFrame) -> DataFrame:
    field_cases = " ".join(f"WHEN '{name}' THEN {name}" for name in FX.schema.names)
    return fx_rows(parsed_df).selectExpr(
        "*", f"transform(fields, f -> CASE f.name {field_cases} END) AS texts"
    )


def _cast_and_validate(raw_df: DataFrame) -> DataFrame:
    """Cast and validate ``texts`` against the feed's ``fields``. Invalid rows get a ``reason`` and keep their raw text.

    Unused columns are pruned first, so the full response is not copied onto every daily row.
    """
    casts_sql = ", ".join(
        f"{cast_expr} AS {value_field}"
        for value_field, cast_expr in casts_by_type("text", "f.base_type").items()
    )
    all_null_expr = " AND ".join(
        f"cell.{value_field} IS NULL"
        for value_field in dict.fromkeys(_VALUE_FIELD_BY_TYPE.values())
    )
    reason_expr = (
        f"CASE WHEN f.required AND {all_null_expr} THEN concat('no value for ', f.name) "
        f"WHEN length(cell.text_value) > {MAX_TEXT_LENGTH} THEN concat('too long for ', f.name) END"
    )
    return (
        raw_df.select(
            "contract_id", "fields", "texts", *_LINEAGE_COLUMNS, *ARRIVAL_ORDER
        )
        .selectExpr(
            "*", f"zip_with(fields, texts, (f, text) -> struct({casts_sql})) AS typed"
        )
        .selectExpr(
            "*",
            "filter(typed, (cell, i) -> fields[i].is_key) AS key",
            f"get(array_compact(zip_with(fields, typed, (f, cell) -> {reason_expr})), 0) AS reason",
        )
        .selectExpr(
            "contract_id",
            f"coalesce({month_number('array_min(key.time_value)')}, 0) AS key_month",
            "to_json(key) AS business_key",
            "map_from_arrays(fields.name, typed) AS cells",
            *_LINEAGE_COLUMNS,
            *ARRIVAL_ORDER,
            "reason",
            "CASE WHEN reason IS NOT NULL THEN map_from_arrays(fields.name, texts) END AS delivered",
        )
    )


def _parse_and_checkpoint(
    feeds: DataFrame, responses: DataFrame, kind: str
) -> DataFrame:
    runnable_feeds = feeds.filter(f"status = 'loaded' AND feed_kind = '{kind}'")
    settings = runnable_feeds.select(
        "contract_id", "fields", "base_currency", "currencies", *_LINEAGE_COLUMNS
    )
    feed_responses = responses.join(settings, "contract_id")
    has_string_field_expr = "exists(fields, f -> f.base_type = 'string' AND f.name NOT IN ('city', 'currency', 'base_currency'))"
    if kind == "fx":
        return checkpoint(
            drop_parsed_bodies(
                fx.with_raw_numbers(fx.parse(feed_responses), has_string_field_expr)
            )
        )
    return checkpoint(
        drop_parsed_bodies(
            weather.with_verbatim_daily(
                weather.parse(feed_responses), has_string_field_expr
            )
        )
    )


def load_feeds(
    warehouse: Warehouse,
    registry: Registry,
    responses: Mapping[str, DataFrame],
    run_time: datetime,
) -> DataFrame:
    """Define, cast, validate, stage and merge all feeds, and return one summary row per contract."""
    spark = warehouse.spark
    tables = FeedTables.open(warehouse)
    with warehouse.run_log("all feeds", run_time) as log:
        feeds = define_feeds(tables.definitions, registry)
        parsers = [
            partial(_parse_and_checkpoint, feeds, responses[kind], kind)
            for kind in ("weather", "fx")
        ]
        weather_df, fx_df = run_concurrently(spark, *parsers)
        invalid_responses = get_invalid_responses(
            union_by_name(weather_df, fx_df)
        ).select("contract_id", "response_id", "http_status", "body", "reason")
        records = checkpoint(
            union_by_name(
                _cast_and_validate(_extract_weather_values(weather_df)),
                _cast_and_validate(_extract_fx_values(fx_df)),
            )
        )
        invalid_records = records.filter("reason IS NOT NULL").select(
            "contract_id", *ARRIVAL_ORDER, "delivered", "reason"
        )
        runnable_feeds = feeds.filter("status = 'loaded'")
        staged_count, new_source_count, invalid_record_count, invalid_response_count = (
            run_concurrently(
                spark,
                lambda: tables.staging.load(
                    records.filter("reason IS NULL"),
                    runnable_feeds.filter("reloaded"),
                    log.label,
                    DELIVERY,
                ),
                lambda: register_sources(tables.sources, runnable_feeds, run_time),
                lambda: warehouse.quarantine("feed_rows", invalid_records, log.label),
                lambda: warehouse.quarantine(
                    "feed_responses", invalid_responses, log.label
                ),
            )
        )
        log.set_aside("RESPONSES QUARANTINED", invalid_response_count)
        log.set_aside("ROWS REJECTED", invalid_record_count)
        log.step("STAGING LOADED", staged_count)
        log.step("SOURCES REGISTERED", new_source_count)
        staged_df = (
            tables.staging.table.read()
            .join(runnable_feeds, "contract_id", "left_semi")
            .join(as_lookup(get_source_ids(tables.sources.read())), "source_system")
            .selectExpr("*", f"{literal(run_time)} AS load_dts")
        )
        log.step(
            "MERGE DONE",
            merge_into(tables.final, staged_df, _RECORD_KEY, ARRIVAL_ORDER).merged,
        )
    return _build_report(
        feeds,
        responses_failed=warehouse.read("quarantine/feed_responses", log.label),
        rows_rejected=warehouse.read("quarantine/feed_rows", log.label),
        rows_staged=tables.staging.table.read(),
        final_rows=tables.final.read(),
    )


def _build_report(feeds: DataFrame, **output_dfs: DataFrame) -> DataFrame:
    """Return each feed's status and definition, with its row count in each of ``output_dfs``."""
    counts = (
        union_by_name(
            *(
                df.selectExpr("contract_id", f"true AS {name}")
                for name, df in output_dfs.items()
            )
        )
        .groupBy("contract_id")
        .agg(*(F.expr(f"count({name}) AS {name}") for name in output_dfs))
    )
    return (
        feeds.join(counts, "contract_id", "left")
        .fillna(0, list(output_dfs))
        .selectExpr(
            "contract_id",
            "table_name",
            "status",
            "coalesce(array_join(filter(fields, f -> f.is_key).name, ','), '') AS business_keys",
            "coalesce(array_size(fields), 0) AS column_count",
            *output_dfs,
        )
    )


def read_feed(warehouse: Warehouse, feed: str | int) -> DataFrame:
    """Read a feed's table by declared name, such as ``dbo.ports`` or ``stg.ports``, or its final table by contract id.

    A final table has ``id``, the declared columns cast to their types, ``load_dts`` and ``source_id``. A staging table
    has the declared columns and ``source``.
    """
    tables = FeedTables.open(warehouse)
    definition_filter = (
        f"{literal(feed)} IN (final_table, staging_table)"
        if isinstance(feed, str)
        else f"contract_id = {feed:d}"
    )
    matches = tables.definitions.read().filter(definition_filter).take(2)
    if len(matches) != 1:
        raise ContractError(
            f"{feed!r} names {'several loaded feeds' if matches else 'no loaded feed'}"
        )
    (definition,) = matches
    column_exprs = [
        f"CAST(cells[{literal(name)}].{_VALUE_FIELD_BY_TYPE[base_type]} AS {SPARK_TYPES[base_type].simpleString()}) AS {quoted(name)}"
        for name, base_type, *_ in definition.fields
    ]
    declared_names = {field.name.lower() for field in definition.fields}
    contract_filter = f"contract_id = {definition.contract_id}"

    def alias_lineage_columns(*names: str) -> list[str]:
        """Prefix a lineage column with ``row_`` if its name collides with a declared column."""
        return [
            f"{name} AS row_{name}" if name in declared_names else name
            for name in names
        ]

    if feed == definition.staging_table != definition.final_table:
        return (
            tables.staging.table.read()
            .filter(contract_filter)
            .selectExpr(*column_exprs, *alias_lineage_columns("source"))
        )
    return (
        tables.final.read()
        .filter(contract_filter)
        .selectExpr(
            *alias_lineage_columns("id"),
            *column_exprs,
            *alias_lineage_columns("load_dts", "source_id"),
        )
    )


def generic_contract_load(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    root: str | None = None,
) -> DataFrame:
    """Load all feeds using only their registry declarations, and return one summary row per contract.

    Each row has the feed's status and business keys, and counts of failed responses, rejected rows, staged rows and
    rows now in its final table. Each contract specifies whether staging is overwritten or appended to, and a response
    is never staged twice.
    """
    responses = {
        kind: read_responses(spark, data_dir, kind) for kind in ("weather", "fx")
    }
    return load_feeds(
        Warehouse(spark, root), Registry.read(spark, data_dir), responses, run_time
    )
