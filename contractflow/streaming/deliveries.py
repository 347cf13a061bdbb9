"""Streaming ingestion of flat delivery records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from contractflow.contract import WEATHER, Contract
from contractflow.functions.text import first_matching_case, quoted
from contractflow.operators.conform import conform, union_by_name
from contractflow.operators.dedupe import get_current_records
from contractflow.operators.merge import merge_into
from contractflow.operators.validate import build_validation_rules, split_valid_invalid
from contractflow.runtime import run_concurrently
from contractflow.sinks.table import Table
from contractflow.sinks.warehouse import Warehouse
from contractflow.sources.registry import source_labels
from contractflow.sources.tables import SCHEMAS, read_table, table_path
from contractflow.streaming.runner import REPLAY_INCREMENTS, replay_table, start

LIVE_WEATHER = replace(WEATHER, table="weather_live")

_STAGED_IS_NEWER = "stored.row_id IS NULL OR struct(staged.load_dts, staged.row_id) > struct(stored.load_dts, stored.row_id)"


def get_streaming_final_table(warehouse: Warehouse, contract: Contract) -> Table:
    """Return the final table, with lineage columns for each row's source delivery and the time it was received."""
    return warehouse.final(
        contract, "load_dts timestamp_ntz NOT NULL, source_id bigint, row_id bigint"
    )


def upsert_deliveries(
    warehouse: Warehouse,
    contract: Contract,
    deliveries: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into the final table. Only older rows are overwritten, so arrival order is irrelevant."""
    final_table = get_streaming_final_table(warehouse, contract).create()
    lineage_columns = [
        "received_at AS load_dts",
        "CAST(NULL AS bigint) AS source_id",
        "row_id",
    ]

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        valid_df, invalid_df = split_valid_invalid(batch_df, contract.core)
        conformed_df = conform(valid_df, contract.core, trail=lineage_columns)
        run_concurrently(
            warehouse.spark,
            lambda: merge_into(
                final_table,
                conformed_df,
                contract.keys,
                ["load_dts", "row_id"],
                update_if=_STAGED_IS_NEWER,
            ),
            lambda: warehouse.quarantine(
                f"{contract.table}_rows", invalid_df, batch_label
            ),
        )

    return start(warehouse, f"{contract.table}_upsert", deliveries, upsert_batch, every)


def get_routing_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Return the staging and quarantine tables that ``route_deliveries`` appends to."""
    return {
        "staging": warehouse.staging(
            LIVE_WEATHER,
            "contract_id bigint, batch_id bigint, row_id bigint, lost_cells int",
        ),
        "quarantine": warehouse.table(
            "quarantine/weather_stream",
            f"{SCHEMAS['weather_raw']}, reason string, lost_cells int",
        ),
    }


def route_deliveries(
    warehouse: Warehouse,
    deliveries: DataFrame,
    contracts: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid weather deliveries to staging as typed rows, and invalid ones to quarantine as raw rows."""
    tables = get_routing_tables(warehouse)
    labels = source_labels(contracts).withColumnRenamed("source", "label")
    failed_cast_count = " + ".join(
        f"int(delivered.{name} IS NOT NULL AND {name} IS NULL)"
        for name in map(quoted, WEATHER.values)
    )

    def route_batch(batch_df: DataFrame, batch_label: str) -> None:
        reason_expr = first_matching_case(
            {
                "unknown_contract": "label IS NULL",
                **build_validation_rules(batch_df, WEATHER.core),
            }
        )
        labelled_df = batch_df.selectExpr("*", "struct(*) AS delivered").join(
            labels, "contract_id", "left"
        )
        extra_columns = [
            "label AS source",
            "contract_id",
            "batch_id",
            "row_id",
            "delivered",
            f"{reason_expr} AS reason",
        ]
        validated_df = conform(
            labelled_df, WEATHER.core, trail=extra_columns
        ).selectExpr("*", f"{failed_cast_count} AS lost_cells")
        invalid_df = validated_df.filter("reason IS NOT NULL").selectExpr(
            "delivered.*", "reason", "lost_cells"
        )
        run_concurrently(
            warehouse.spark,
            lambda: tables["staging"].append_increment(
                validated_df.filter("reason IS NULL"), batch_label
            ),
            lambda: tables["quarantine"].append_increment(
                invalid_df.hint("rebalance"), batch_label
            ),
        )

    return start(warehouse, "weather_conform", deliveries, route_batch, every)


def stream_weather_upsert(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    increments: int = REPLAY_INCREMENTS,
) -> DataFrame:
    """Replay the deliveries as a stream into the final table, and return its current rows.

    Each row records its source delivery, so the most recently received one is kept even if it is streamed first.
    """
    warehouse = Warehouse(spark, root)
    get_streaming_final_table(warehouse, LIVE_WEATHER).create(
        adopt=table_path(data_dir, "weather_facts"), adding=["row_id"]
    )
    deliveries = replay_table(
        warehouse, data_dir, "weather_raw", "weather_upsert", increments
    )
    upsert_deliveries(warehouse, LIVE_WEATHER, deliveries).awaitTermination()
    final_table = get_streaming_final_table(warehouse, LIVE_WEATHER)
    return get_current_records(final_table.read(), WEATHER.keys).drop(
        "source_id", *final_table.further_columns
    )


def stream_conform_quarantine(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    increments: int = REPLAY_INCREMENTS,
) -> DataFrame:
    """Replay the deliveries as a stream into staging and quarantine, and return each row's destination.

    ``lost_cells`` counts the values that became null when cast. These alone don't cause a row to be rejected.
    """
    warehouse = Warehouse(spark, root)
    deliveries = replay_table(
        warehouse, data_dir, "weather_raw", "weather_conform", increments
    )
    route_deliveries(
        warehouse, deliveries, read_table(spark, data_dir, "feed_contracts")
    ).awaitTermination()
    routed_dfs = [
        table.read()
        .drop(*WEATHER.schema.names)
        .selectExpr("*", f"'{name}' AS destination")
        for name, table in get_routing_tables(warehouse).items()
    ]
    return union_by_name(*routed_dfs).select(
        "row_id", "batch_id", "destination", "reason", "lost_cells"
    )
