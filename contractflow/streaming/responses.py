"""Streaming ingestion and monitoring of landed service responses.

Responses are deduplicated against the output tables, however late a duplicate arrives. Streaming state without a
watermark would retain every ID indefinitely, and would shuffle all duplicates of a response to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contractflow.contract import FX
from contractflow.functions.dates import time_bucket
from contractflow.operators.conform import conform
from contractflow.operators.dedupe import deduplicate_by_key
from contractflow.operators.merge import filter_new_rows
from contractflow.runtime import checkpoint_with_metrics, run_concurrently
from contractflow.sinks.table import Partitioning, Table
from contractflow.sinks.warehouse import Warehouse
from contractflow.sources import fx
from contractflow.sources.answers import (
    HTTP_OK,
    get_invalid_responses,
    drop_parsed_bodies,
)
from contractflow.sources.tables import SCHEMAS, read_table
from contractflow.streaming.runner import (
    REPLAY_INCREMENTS,
    REPLAY_DAYS_PER_PARTITION,
    replay_table,
    start,
)

# Failures at most this far apart belong to one outage.
OUTAGE_GAP_SECONDS = 600
HTTP_TOO_MANY_REQUESTS = 429

_ID_BOUNDS = ("min(response_id)", "max(response_id)")


def get_observations_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "stg/fx_observations",
        "response_id bigint, obs_index int, date date, currency string, base_currency string, exchange_rate double, "
        "fetched_at timestamp_ntz",
    )


def ingest_rates(
    warehouse: Warehouse,
    responses: DataFrame,
    contracts: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append observations for allowed currencies from each new FX response, and quarantine invalid responses."""
    observations_table = get_observations_table(warehouse)
    quarantine_table = warehouse.table(
        "quarantine/fx_stream", f"{SCHEMAS['fx_responses']}, reason string"
    )
    contract_currencies = contracts.select("contract_id", "base_currency", "currencies")

    def append_batch(batch_df: DataFrame, batch_label: str) -> None:
        matched_df = deduplicate_by_key(batch_df, "response_id").join(
            contract_currencies, "contract_id"
        )
        parsed_df, id_bounds = checkpoint_with_metrics(
            drop_parsed_bodies(fx.parse(matched_df)), *_ID_BOUNDS
        )
        rates = fx.filter_allowed_currencies(
            fx.flatten(
                filter_new_rows(
                    observations_table, parsed_df, "response_id", *id_bounds
                )
            )
        )
        conformed_df = conform(
            rates, FX.core, ["response_id", "obs_index"], ["fetched_at"]
        )
        run_concurrently(
            warehouse.spark,
            lambda: observations_table.append_increment(conformed_df),
            lambda: quarantine_table.append_increment(
                filter_new_rows(
                    quarantine_table,
                    get_invalid_responses(parsed_df),
                    "response_id",
                    *id_bounds,
                )
            ),
        )

    return start(warehouse, "fx_ingest", responses, append_batch, every)


def _get_daily_outages_table(
    warehouse: Warehouse, days_per_partition: int = 1
) -> Table:
    """Return the table of outage intervals, split at day boundaries."""
    return warehouse.table(
        "monitor/outages",
        "source_system string, first_failure timestamp_ntz, last_failure timestamp_ntz, failures bigint, "
        "throttled bigint, timeouts bigint",
        Partitioning.by_days("first_failure", days_per_partition),
    )


def outages(warehouse: Warehouse) -> DataFrame:
    """Return the outages of each source system. Only intervals near a day boundary need to be merged."""
    daily_outages = _get_daily_outages_table(warehouse).read()
    gap = f"INTERVAL {OUTAGE_GAP_SECONDS} SECONDS"
    is_near_midnight = F.expr(
        f"CAST(first_failure - {gap} AS date) != CAST(last_failure + {gap} AS date)"
    )
    return daily_outages.filter(~is_near_midnight).unionByName(
        _merge_intervals(daily_outages.filter(is_near_midnight), "source_system")
    )


def track_outages(
    warehouse: Warehouse,
    responses: DataFrame,
    contracts: DataFrame,
    every: str | None = None,
    days_per_partition: int = 1,
) -> StreamingQuery:
    """Incrementally update each source system's outages. A late-arriving failure can extend an outage or merge two.

    Each micro-batch reads and rewrites only the date partitions of its own failures, regardless of their age.
    """
    outages_table = _get_daily_outages_table(warehouse, days_per_partition)
    failures_table = warehouse.table(
        "monitor/failed_calls",
        "response_id bigint, source_system string, fetched_at timestamp_ntz, http_status int",
        Partitioning.by_days("fetched_at", days_per_partition),
    )
    failed_responses = responses.filter(
        f"http_status IS DISTINCT FROM {HTTP_OK}"
    ).select("response_id", "contract_id", "fetched_at", "http_status")

    def update_outages(batch_df: DataFrame, batch_label: str) -> None:
        if not failures_table.has(batch_label):
            matched_df = batch_df.distinct().join(
                contracts.select("contract_id", "source_system"), "contract_id"
            )
            new_failures = matched_df.join(
                failures_table.read(failures_table.partitions_of(batch_df)),
                "response_id",
                "left_anti",
            )
            failures_table.append_increment(new_failures, batch_label)
        if not outages_table.has(batch_label):
            failures_by_bucket = _aggregate_failures_by_bucket(
                failures_table.read(label=batch_label)
            )
            affected_partitions = outages_table.partitions_of(failures_by_bucket)
            intervals = (
                outages_table.read(affected_partitions)
                .unionByName(failures_by_bucket)
                .withColumn("day", F.col("first_failure").cast("date"))
            )
            outages_table.overwrite(
                _merge_intervals(intervals, "source_system", "day"),
                affected_partitions,
                batch_label,
            )

    return start(warehouse, "fetch_outages", failed_responses, update_outages, every)


def _aggregate_failures_by_bucket(failures: DataFrame) -> DataFrame:
    """Aggregate failures into time buckets the size of the outage gap, so each bucket belongs to a single outage.

    This bounds the row count per source system by elapsed time, regardless of how many calls fail.
    """
    return (
        failures.groupBy(
            "source_system",
            F.expr(f"{time_bucket('fetched_at', OUTAGE_GAP_SECONDS)} AS slot"),
        )
        .agg(
            F.expr("min(fetched_at) AS first_failure"),
            F.expr("max(fetched_at) AS last_failure"),
            F.expr("count(*) AS failures"),
            F.expr(f"count_if(http_status = {HTTP_TOO_MANY_REQUESTS}) AS throttled"),
            F.expr("count_if(http_status IS NULL) AS timeouts"),
        )
        .drop("slot")
    )


def _merge_intervals(intervals: DataFrame, *group_keys: str) -> DataFrame:
    """Merge the failure intervals in each group that overlap or are at most ``OUTAGE_GAP_SECONDS`` apart."""
    window_spec = (
        f"PARTITION BY {', '.join(group_keys)} ORDER BY first_failure, last_failure"
    )
    previous_max_end = f"max(last_failure) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        intervals.selectExpr(
            "*",
            f"first_failure > {previous_max_end} + INTERVAL {OUTAGE_GAP_SECONDS} SECONDS AS opens",
        )
        .selectExpr("*", f"count_if(opens) OVER ({window_spec}) AS outage")
        .groupBy(*group_keys, "outage")
        .agg(
            F.expr("min(first_failure) AS first_failure"),
            F.expr("max(last_failure) AS last_failure"),
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ("failures", "throttled", "timeouts")
            ),
        )
        .drop("outage")
    )


def stream_fx_ingest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    increments: int = REPLAY_INCREMENTS,
) -> DataFrame:
    """Replay the FX responses as a stream, and return the ingested observations for allowed currencies.

    Duplicate responses are ingested once. Revised observations from different responses are all retained.
    """
    warehouse = Warehouse(spark, root)
    responses = replay_table(
        warehouse, data_dir, "fx_responses", "fx_ingest", increments
    )
    ingest_rates(
        warehouse, responses, read_table(spark, data_dir, "feed_contracts")
    ).awaitTermination()
    return get_observations_table(warehouse).read()


def stream_fetch_outages(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    increments: int = REPLAY_INCREMENTS,
) -> DataFrame:
    """Replay the weather responses as a stream, and return each source system's outages.

    Failed calls belong to the same outage if they are at most ten minutes apart, regardless of any successful calls
    in between.
    """
    warehouse = Warehouse(spark, root)
    responses = replay_table(
        warehouse, data_dir, "weather_responses", "fetch_outages", increments
    )
    contracts = read_table(spark, data_dir, "feed_contracts")
    track_outages(
        warehouse, responses, contracts, days_per_partition=REPLAY_DAYS_PER_PARTITION
    ).awaitTermination()
    return outages(warehouse)
