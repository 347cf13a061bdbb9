"""Typed views and load previews for flat weather deliveries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.contract import WEATHER
from contractflow.functions.text import literal, quoted
from contractflow.operators.conform import (
    align_final,
    align_staging,
    backfill_source,
    conform,
    nullify_failed_columns,
    find_failed_casts,
    union_by_name,
    build_cast_exprs,
)
from contractflow.operators.dedupe import get_latest_records
from contractflow.operators.lookup import checkpoint_lookup
from contractflow.operators.sequences import build_version_history
from contractflow.operators.validate import get_valid_typed_rows
from contractflow.runtime import RUN_TIME
from contractflow.sinks.warehouse import Warehouse
from contractflow.sources import weather
from contractflow.sources.registry import source_labels, with_source_label
from contractflow.sources.tables import read_responses, read_table

DELIVERY_ORDER = ("received_at", "row_id")


def weather_align_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform raw rows to the staging schema and add their contract's source label.

    No rows are dropped, so invalid and duplicate rows can be inspected. Rows with an unknown contract have no label.
    """
    contracts_df = read_table(spark, data_dir, "feed_contracts")
    labelled_df = with_source_label(
        read_table(spark, data_dir, "weather_raw"), contracts_df
    )
    return align_staging(labelled_df, WEATHER, lead=["row_id"])


def weather_align_final(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    root: str | None = None,
) -> DataFrame:
    """Conform raw rows to the final schema, with strict casting for integer columns.

    If a batch contains a fractional weather code, all of its codes are set to null, its rows are flagged and a
    warning is logged.
    """
    raw_df = read_table(spark, data_dir, "weather_raw")
    failures_df, _ = checkpoint_lookup(
        find_failed_casts(raw_df, WEATHER.core, "batch_id")
    )
    log_df = failures_df.selectExpr(
        "batch_id", "explode(failed_columns) AS name"
    ).selectExpr(
        f"{literal(run_time)} AS execution_date",
        "'WARN' AS level",
        f"{literal(WEATHER.name)} AS contract_name",
        "concat('CAST FAILED ', name) AS step",
        "batch_id",
    )
    Warehouse(spark, root).logs.append("steps", log_df)
    typed_df = align_final(raw_df, WEATHER, run_time, lead=["row_id", "batch_id"])
    return nullify_failed_columns(
        typed_df, failures_df, WEATHER.core, "batch_id"
    ).selectExpr(
        "* EXCEPT (failed_columns)", "failed_columns IS NOT NULL AS code_cast_failed"
    )


def source_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's source after backfilling batches that have no source values.

    Staging requires a source, but some providers never populate it.
    """
    raw_df = read_table(spark, data_dir, "weather_raw")
    labels_df = source_labels(read_table(spark, data_dir, "feed_contracts"))
    return backfill_source(raw_df, labels_df, "batch_id").select(
        "row_id", "batch_id", "source", "backfilled"
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the daily rows from landed API responses and flat deliveries into one typed DataFrame.

    Columns are matched by name, and missing columns are filled with nulls. Rows are not deduplicated; ``origin`` and
    ``origin_id`` identify the input record.
    """
    parsed_df = weather.parse(
        read_responses(spark, data_dir, "weather", keep_copies=True)
    )
    flattened_df = weather.flatten(parsed_df, [*WEATHER.values, "station_note"])
    combined_df = union_by_name(
        read_table(spark, data_dir, "weather_raw").selectExpr(
            "'raw' AS origin", "row_id AS origin_id", "*"
        ),
        flattened_df.selectExpr(
            "'response' AS origin", "response_id AS origin_id", "*"
        ),
    )
    leading_columns = ["origin", "origin_id", "city", "latitude", "longitude"]
    fields = [field for field in WEATHER.core if field.name not in leading_columns]
    return conform(
        combined_df, fields, leading_columns, trail=["source", "station_note"]
    )


def cast_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null inputs, successful casts and failed casts per contract and column.

    Lenient casts can mask a format change, so the most frequent failing value is also reported. Rows are aggregated
    by their pattern of nulls and cast failures first. Most share the same pattern, leaving few rows to unpivot.
    """
    raw_df = read_table(spark, data_dir, "weather_raw")
    casts = build_cast_exprs(
        raw_df, [field for field in WEATHER.core if field.base_type != "string"]
    )
    cast_results_df = raw_df.selectExpr(
        "row_id",
        "contract_id",
        *(f"{name} IS NULL AS no_{name}" for name in casts),
        *(
            f"CASE WHEN {cast} IS NULL THEN {name} END AS lost_{name}"
            for name, cast in casts.items()
        ),
    )
    patterns_df = cast_results_df.distinct().drop("row_id")
    stack_args = ", ".join(f"{literal(name)}, no_{name}, lost_{name}" for name in casts)
    return (
        patterns_df.groupBy(*patterns_df.columns)
        .count()
        .selectExpr(
            "contract_id",
            "count",
            f"stack({len(casts)}, {stack_args}) AS (column_name, is_null, lost_text)",
        )
        .groupBy("contract_id", "column_name", "is_null", "lost_text")
        .agg(F.expr("sum(count) AS cells"))
        .groupBy("contract_id", "column_name")
        .agg(
            F.expr("sum(if(is_null, cells, 0)) AS null_cells"),
            F.expr(
                "sum(if(NOT is_null AND lost_text IS NULL, cells, 0)) AS typed_cells"
            ),
            F.expr("sum(if(lost_text IS NOT NULL, cells, 0)) AS lost_cells"),
            F.expr(
                "min(if(lost_text IS NULL, NULL, struct(-cells, lost_text))).lost_text AS top_lost_text"
            ),
        )
    )


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per batch and city, per batch, and in total.

    Duplicate and invalid rows are included so the counts can be reconciled with the provider's.
    """
    city_counts_df = (
        read_table(spark, data_dir, "weather_raw")
        .groupBy("batch_id", "city")
        .agg(
            F.expr("count(*) AS rows"),
            F.expr("min(received_at) AS first"),
            F.expr("max(received_at) AS last"),
        )
    )
    # A rollup over empty input has no grand total, so add a zero-count row to guarantee one.
    zero_count_df = spark.range(0, 1, numPartitions=1).selectExpr("0L AS rows")
    return (
        union_by_name(city_counts_df, zero_count_df)
        .rollup("batch_id", "city")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'batch' ELSE 'total' END AS grain"
            ),
            F.expr("sum(rows) AS row_count"),
            F.expr("min(first) AS first_received"),
            F.expr("max(last) AS last_received"),
        )
        .filter("row_count > 0 OR grain = 'total'")
        .selectExpr("grain", "* EXCEPT (grain)")
    )


def weather_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the upsert of raw deliveries into the final table.

    For each city and date, return the IDs of the latest valid source row and the matching target row, the merge
    action and the changed columns.
    """
    valid_df = get_valid_typed_rows(
        read_table(spark, data_dir, "weather_raw"), WEATHER.core, DELIVERY_ORDER
    )
    target_df = get_latest_records(
        read_table(spark, data_dir, "weather_facts"), WEATHER.keys, ["id"]
    )
    diff_exprs = ", ".join(
        f"if(staged.{quoted(name)} <=> stored.{quoted(name)}, NULL, {literal(name)})"
        for name in WEATHER.values
    )
    return (
        get_latest_records(valid_df, WEATHER.keys, DELIVERY_ORDER)
        .alias("staged")
        .join(target_df.alias("stored"), WEATHER.keys, "left")
        .selectExpr(
            *WEATHER.keys,
            "row_id",
            "id",
            f"if(id IS NULL, '', concat_ws(',', {diff_exprs})) AS changed",
        )
        .selectExpr(
            *WEATHER.keys,
            "row_id",
            "id AS fact_id",
            "CASE WHEN id IS NULL THEN 'insert' WHEN changed = '' THEN 'unchanged' ELSE 'update' END AS action",
            "changed AS changed_columns",
        )
    )


def weather_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each city and date, with validity intervals (SCD Type 2).

    The final table keeps only the latest version, so use this to explain differences from older reports. A delivery
    with no changed values extends the current version.
    """
    valid_df = get_valid_typed_rows(
        read_table(spark, data_dir, "weather_raw"), WEATHER.core, DELIVERY_ORDER
    )
    return build_version_history(valid_df, WEATHER.keys, DELIVERY_ORDER, WEATHER.values)
