"""Streaming monitors for the run log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contractflow.functions.dates import time_bucket
from contractflow.functions.text import literal
from contractflow.reports.runs import LOG_LINE_METRICS, LOG_LINE_AGGREGATES
from contractflow.sinks.table import Partitioning, Table
from contractflow.sinks.warehouse import Warehouse
from contractflow.streaming.runner import (
    REPLAY_INCREMENTS,
    REPLAY_DAYS_PER_PARTITION,
    replay_table,
    start,
)

WINDOW_LENGTH = "1 hour"
WINDOW_STEP = "30 minutes"
RUN_TIMEOUT_SECONDS = 3600


def _get_log_windows_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "monitor/log_windows",
        "window_start timestamp_ntz, source_system string, line_count bigint, warnings bigint, errors bigint, "
        "rows_staged bigint",
    )


def append_window_counts(
    warehouse: Warehouse, logs: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append partial sliding-window aggregates per micro-batch. The query is stateless and reads no earlier data."""
    windows_table = _get_log_windows_table(warehouse)

    def append_batch(batch_df: DataFrame, batch_label: str) -> None:
        windows = batch_df.groupBy(
            F.window("execution_date", WINDOW_LENGTH, WINDOW_STEP), "source_system"
        )
        totals = windows.agg(*map(F.expr, LOG_LINE_AGGREGATES)).selectExpr(
            "window.start AS window_start", "* EXCEPT (window)"
        )
        windows_table.append_increment(totals.fillna(0, ["rows_staged"]), batch_label)

    return start(
        warehouse,
        "log_windows",
        logs.selectExpr("execution_date", "source_system", *LOG_LINE_METRICS),
        append_batch,
        every,
    )


def get_window_totals(warehouse: Warehouse) -> DataFrame:
    """Return the current totals for each window. Filters on ``window_start`` are pushed down to the file scan."""
    partial_counts = _get_log_windows_table(warehouse).read()
    group_keys = ["window_start", "source_system"]
    return partial_counts.groupBy(*group_keys).agg(
        *(
            F.sum(name).alias(name)
            for name in partial_counts.columns
            if name not in group_keys
        )
    )


def _get_open_runs_table(warehouse: Warehouse, days_per_partition: int = 1) -> Table:
    return warehouse.table(
        "monitor/open_runs",
        "log_id bigint, contract_name string, started_at timestamp_ntz, deadline timestamp_ntz",
        Partitioning.by_days("started_at", days_per_partition),
    )


def _find_partitions_within_timeout(
    table: Table, partition_col: str, logs: DataFrame
) -> list[int]:
    """Return the table's partitions whose ``partition_col`` range is within the run timeout of any log timestamp."""
    timeout = f"INTERVAL {RUN_TIMEOUT_SECONDS} SECONDS"
    bounds_expr = f"explode(array(execution_date - {timeout}, execution_date + {timeout})) AS {partition_col}"
    return table.partitions_of(logs.selectExpr(bounds_expr))


def track_open_runs(
    warehouse: Warehouse,
    logs: DataFrame,
    every: str | None = None,
    days_per_partition: int = 1,
) -> StreamingQuery:
    """Track start events with no matching end within the timeout. A late-arriving end removes the starts it matches.

    Events are grouped into time buckets the size of the timeout. A start is matched if and only if the last end in
    its own bucket is at or after it, or the first end in the next bucket is at or before its deadline. Only two ends
    per bucket need to be stored, which avoids joining a busy contract's starts to all of its ends. Each micro-batch
    reads and rewrites only the date partitions near its own events, regardless of their age.
    """
    open_runs_table = _get_open_runs_table(warehouse, days_per_partition)
    run_ends_table = warehouse.table(
        "monitor/run_ends",
        "ended string, slot bigint, first_end timestamp_ntz, last_end timestamp_ntz",
        Partitioning.by_days("first_end", days_per_partition),
    )
    end_bucket, start_bucket = (
        time_bucket(time_col, RUN_TIMEOUT_SECONDS)
        for time_col in ("execution_date", "started_at")
    )
    join_conditions = (
        f"slot = {start_bucket} AND last_end >= started_at",
        f"slot = {start_bucket} + 1 AND first_end <= deadline",
    )

    def update_open_runs(batch_df: DataFrame, batch_label: str) -> None:
        if open_runs_table.properties.get("increment") == batch_label:
            return
        ends_by_bucket = (
            batch_df.filter("step = 'JOB END'")
            .groupBy(F.expr("contract_name AS ended"), F.expr(f"{end_bucket} AS slot"))
            .agg(
                F.expr("min(execution_date) AS first_end"),
                F.expr("max(execution_date) AS last_end"),
            )
        )
        run_ends_table.append_increment(ends_by_bucket, batch_label)
        new_starts = batch_df.filter("step = 'JOB START'").selectExpr(
            "log_id",
            "contract_name",
            "execution_date AS started_at",
            f"execution_date + INTERVAL {RUN_TIMEOUT_SECONDS} SECONDS AS deadline",
        )
        affected_partitions = _find_partitions_within_timeout(
            open_runs_table, "started_at", batch_df
        )
        unmatched_starts = open_runs_table.read(affected_partitions).unionByName(
            new_starts
        )
        known_ends = run_ends_table.read(
            _find_partitions_within_timeout(run_ends_table, "first_end", batch_df)
        )
        for condition in join_conditions:
            unmatched_starts = unmatched_starts.join(
                known_ends,
                F.expr(f"ended = contract_name AND {condition}"),
                "left_anti",
            )
        open_runs_table.overwrite(
            unmatched_starts, affected_partitions, increment=batch_label
        )

    run_events = logs.select(
        "log_id", "contract_name", "execution_date", "step"
    ).filter("contract_name IS NOT NULL AND step IN ('JOB START', 'JOB END')")
    return start(warehouse, "run_timeouts", run_events, update_open_runs, every)


def find_overdue_runs(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Return open runs whose deadline is before ``now``. Once the log has ended, omit ``now`` to return them all."""
    open_runs = _get_open_runs_table(warehouse).read()
    return open_runs.filter(f"deadline < {literal(now)}") if now else open_runs


def stream_log_windows(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    increments: int = REPLAY_INCREMENTS,
) -> DataFrame:
    """Replay the run log as a stream, and return totals per source system and one-hour window.

    Windows slide every 30 minutes, so a burst of errors that crosses an hour boundary isn't split in two.
    """
    warehouse = Warehouse(spark, root)
    logs = replay_table(warehouse, data_dir, "run_logs", "log_windows", increments)
    append_window_counts(warehouse, logs).awaitTermination()
    return get_window_totals(warehouse)


def stream_run_timeouts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    increments: int = REPLAY_INCREMENTS,
) -> DataFrame:
    """Replay the run log as a stream, and return start events with no end for the same contract within an hour.

    A hung run logs no error, so it can only be detected by its missing end event.
    """
    warehouse = Warehouse(spark, root)
    logs = replay_table(warehouse, data_dir, "run_logs", "run_timeouts", increments)
    track_open_runs(
        warehouse, logs, days_per_partition=REPLAY_DAYS_PER_PARTITION
    ).awaitTermination()
    return find_overdue_runs(warehouse)
