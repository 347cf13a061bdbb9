"""Load flat deliveries, writing a log entry per contract as each step completes."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.contract import WEATHER, Contract
from contractflow.functions.text import literal
from contractflow.operators.conform import conform
from contractflow.operators.dedupe import get_latest_records, deduplicate_by_key
from contractflow.operators.merge import merge_into
from contractflow.operators.validate import split_valid_invalid
from contractflow.runtime import RUN_TIME, checkpoint, run_concurrently
from contractflow.sinks.audit import FeedStepLog, make_run_label
from contractflow.sinks.warehouse import Warehouse
from contractflow.sources.registry import with_source_label
from contractflow.sources.tables import read_table, table_path

LOGGED_WEATHER = replace(WEATHER, name="weather_logged", table="weather_logged")

_ORDER_COLUMNS = ["received_at", "row_id"]


class LoggedLoad:
    """A single attempt to load the deliveries of registered contracts. It may be interrupted at any point."""

    def __init__(
        self,
        warehouse: Warehouse,
        layout: Contract,
        deliveries: DataFrame,
        contracts: DataFrame,
        run_time: datetime,
    ) -> None:
        self.warehouse = warehouse
        self.layout = layout
        self.run_time = run_time
        self.rows = with_source_label(deliveries, contracts, "inner")
        self.feeds = checkpoint(
            contracts.join(deliveries.groupBy("contract_id").count(), "contract_id")
        )
        self.feeds = self.feeds.withColumnRenamed("count", "received")
        self.steps = FeedStepLog(warehouse.logs, make_run_label(layout.name, run_time))
        self.staging = warehouse.staging(
            layout, "contract_id bigint, received_at timestamp_ntz, row_id bigint"
        )
        self.final = warehouse.final(
            layout, "load_dts timestamp_ntz NOT NULL, source_id bigint"
        )

    def stage(self) -> None:
        """Overwrite staging with the valid rows, cast to the contract's types, and quarantine the invalid rows."""
        self.steps.step("JOB START", self.feeds)
        self.steps.step("BATCH RECEIVED", self.feeds, "received")
        valid_df, invalid_df = split_valid_invalid(self.rows, self.layout.core)
        typed_df = conform(
            valid_df, self.layout.core, trail=["source", "contract_id", *_ORDER_COLUMNS]
        )
        run_concurrently(
            self.warehouse.spark,
            lambda: self.staging.overwrite(typed_df),
            lambda: self.warehouse.quarantine(
                f"{self.layout.table}_rows", invalid_df, self.steps.run
            ),
        )
        self.steps.counted("STAGING LOADED", self.feeds, self.staging.read())

    def merge(self) -> None:
        """Upsert staged rows into the final table. Each key counts toward the contract with its latest record."""
        staged_df = self.staging.read()
        updates_df = staged_df.selectExpr(
            "*",
            f"{literal(self.run_time)} AS load_dts",
            "CAST(NULL AS bigint) AS source_id",
        )
        merge_into(self.final, updates_df, self.layout.keys, _ORDER_COLUMNS)
        latest_df = get_latest_records(
            staged_df.select(*self.layout.keys, *_ORDER_COLUMNS, "contract_id"),
            self.layout.keys,
            _ORDER_COLUMNS,
        )
        self.steps.counted("MERGE DONE", self.feeds, latest_df)
        self.steps.step("JOB END", self.feeds)


def summarize_attempts(log_df: DataFrame) -> DataFrame:
    """Aggregate the step log to one row per contract and attempt. A contract has at most five entries per attempt."""

    def row_count_expr(step: str) -> str:
        return f"max(if(step = '{step}', row_count, NULL))"

    attempt_expr = "int(count_if(step = 'JOB START') OVER (PARTITION BY contract_id ORDER BY log_id)) AS attempt"
    return (
        log_df.selectExpr("*", attempt_expr)
        .groupBy("contract_id", "attempt")
        .agg(
            F.expr("min(log_id) AS start_log_id"),
            F.expr(f"{row_count_expr('BATCH RECEIVED')} AS rows_received"),
            F.expr(f"{row_count_expr('STAGING LOADED')} AS rows_staged"),
            F.expr(f"{row_count_expr('MERGE DONE')} AS rows_merged"),
            F.expr("max_by(step, log_id) AS last_step"),
            F.expr(
                "if(bool_or(step = 'JOB END'), 'finished', 'unfinished') AS outcome"
            ),
        )
    )


def logged_load_history(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    root: str | None = None,
) -> DataFrame:
    """Simulate a load interrupted after staging, retry it to completion, and summarize both attempts from the log.

    Returns the received, staged and merged row counts, last step and outcome for each contract and attempt.
    """
    warehouse = Warehouse(spark, root)
    contracts = read_table(spark, data_dir, "feed_contracts")
    deliveries = deduplicate_by_key(
        read_table(spark, data_dir, "weather_raw"), "row_id"
    )
    interrupted_load = LoggedLoad(
        warehouse, LOGGED_WEATHER, deliveries, contracts, run_time
    )
    interrupted_load.final.create(adopt=table_path(data_dir, "weather_facts"))
    interrupted_load.stage()

    retried_load = LoggedLoad(
        warehouse, LOGGED_WEATHER, deliveries, contracts, run_time
    )
    retried_load.stage()
    retried_load.merge()
    return summarize_attempts(
        warehouse.logs.read("steps").filter(F.col("run") == retried_load.steps.run)
    )
