"""Input tables, stored as Parquet files or directories named ``<table>.parquet`` in one data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from contractflow.contract import SPARK_TYPES, WEATHER
from contractflow.operators.dedupe import deduplicate_by_key

_TYPED_WEATHER_DDL = ", ".join(
    f"{field.name} {SPARK_TYPES[field.base_type].simpleString()}"
    for field in WEATHER.core
)
_UNTYPED_VARIABLES_DDL = ", ".join(f"{name} string" for name in WEATHER.values)
_RESPONSE_DDL = "start_date date, end_date date, fetched_at timestamp_ntz, http_status int, body string"

SCHEMAS = {
    "feed_contracts": (
        "contract_id bigint, contract_name string, feed_kind string, source_system string, description string, "
        "contract_url string, medium string, staging_schema string, final_schema string, table_name string, "
        "truncate_before_load boolean, data_csv_file string, date_start date, date_end date, base_currency string, "
        "currencies array<string>, frequency string"
    ),
    "feed_locations": (
        "location_id bigint, contract_id bigint, city string, latitude double, longitude double, timezone string"
    ),
    "contract_columns": (
        "contract_id bigint, ordinal int, column_name string, column_role string, data_type string, "
        "is_nullable boolean"
    ),
    "catalog_columns": (
        "table_schema string, table_name string, column_name string, ordinal int, data_type string, max_length int, "
        "is_nullable string"
    ),
    "weather_responses": (
        f"response_id bigint, contract_id bigint, city string, latitude double, longitude double, {_RESPONSE_DDL}"
    ),
    "weather_raw": (
        "row_id bigint, batch_id bigint, contract_id bigint, received_at timestamp_ntz, source string, city string, "
        f"latitude double, longitude double, date string, {_UNTYPED_VARIABLES_DDL}"
    ),
    "weather_facts": f"id bigint, {_TYPED_WEATHER_DDL}, load_dts timestamp_ntz, source_id bigint",
    "fx_responses": f"response_id bigint, contract_id bigint, {_RESPONSE_DDL}",
    "fx_facts": (
        "id bigint, date date, currency string, base_currency string, exchange_rate double, load_dts timestamp_ntz, "
        "source_id bigint"
    ),
    "run_logs": (
        "log_id bigint, execution_date timestamp_ntz, level string, contract_name string, source_system string, "
        "step string, row_count bigint"
    ),
    "service_answers": "answer_id bigint, url string, delay_ms int, http_status int, body string",
    "source_systems": "source_id bigint, source_system string, description string, created_date timestamp_ntz",
    "calendar_days": (
        "date_id date, day int, day_suffix string, day_name string, day_of_week int, day_of_year int, week int, "
        "iso_week int, month int, month_name string, quarter int, year int, first_of_month date, last_of_month date, "
        "first_of_next_month date, last_of_next_month date, first_of_year date, last_of_year date, "
        "is_leap_year boolean, has_53_weeks boolean, has_53_iso_weeks boolean, mmyyyy string, style101 string, "
        "style103 string, style112 string, style120 string, is_weekend boolean, first_of_week date, "
        "last_of_week date, atr_month string, atr_week string, atr_week_iso string"
    ),
}


class OverlayFolder(str):
    """A data directory path that overrides some tables with newer versions. Any job accepts it as its data directory.

    ``newer`` takes a table name and returns its override, or None.
    """

    newer: Callable[[str], DataFrame | None]

    def __new__(
        cls, path: str, get_override: Callable[[str], DataFrame | None]
    ) -> OverlayFolder:
        folder = super().__new__(cls, path)
        folder.newer = get_override
        return folder


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. For business tables without one, infer the schema from the files."""
    if (
        isinstance(data_dir, OverlayFolder)
        and (override_df := data_dir.newer(name)) is not None
    ):
        return override_df
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_responses(
    spark: SparkSession, data_dir: str, feed_kind: str, keep_copies: bool = False
) -> DataFrame:
    """Read landed weather or FX responses, deduplicated unless ``keep_copies`` is set.

    Callers that need only a small part of each response should keep duplicates and deduplicate after parsing, which
    takes a single scan.
    """
    responses = read_table(spark, data_dir, f"{feed_kind}_responses")
    return responses if keep_copies else deduplicate_by_key(responses, "response_id")
