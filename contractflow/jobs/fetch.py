"""Fetch API responses into the landing zone, so that downstream steps need no network access."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from contractflow.operators.conform import union_by_name
from contractflow.operators.dedupe import get_latest_records
from contractflow.operators.numbering import number_where
from contractflow.plans.requests import (
    RATE_SERVICE_URL,
    build_fx_requests,
    build_weather_requests,
    with_query_string,
)
from contractflow.runtime import RUN_TIME, to_struct_type, new_scratch_path
from contractflow.sinks.warehouse import Warehouse
from contractflow.sources.answers import HTTP_OK
from contractflow.sources.fetch import (
    RESPONSE_SCHEMA,
    fetch,
    replay,
    group_recorded_responses,
)
from contractflow.sources.registry import Registry
from contractflow.sources.tables import SCHEMAS, read_responses, read_table
from contractflow.sources.transport import (
    TIMEOUT_SECONDS,
    FetchPolicy,
    HttpTransport,
    RecordedTransport,
    Transport,
)
from contractflow.sources.weather import REQUEST_COLUMNS

_OUTCOME_COLUMNS = (
    "http_status",
    f"if(http_status = {HTTP_OK}, 'ok', 'failed') AS outcome",
    "CAST(octet_length(body) AS bigint) AS body_bytes",
)

# Recorded responses need no backoff and allow a higher rate limit than a live service.
RECORDED_POLICY = FetchPolicy(backoff_seconds=0, calls_per_second=2000)


@dataclass(frozen=True)
class ServiceConfig:
    """API connection settings and the interval at which fetched responses are persisted."""

    transport: Transport = HttpTransport()
    policy: FetchPolicy = FetchPolicy()
    rate_url: str = RATE_SERVICE_URL
    seconds_per_landing: float = 900
    recording: DataFrame | None = None

    @classmethod
    def recorded(
        cls,
        responses_df: DataFrame,
        policy: FetchPolicy = RECORDED_POLICY,
        timeout_seconds: float = TIMEOUT_SECONDS,
    ) -> ServiceConfig:
        """Build a config that replays ``service_answers`` rows by URL, offline. Unrecorded URLs get no response."""
        return cls(RecordedTransport(timeout_seconds), policy, recording=responses_df)


def plan_requests(
    registry: Registry, run_time: datetime, rate_url: str = RATE_SERVICE_URL
) -> DataFrame:
    """Build a run's weather and FX requests, each with its full ``url`` and an ID unique within its feed kind."""
    weather_df = with_query_string(build_weather_requests(registry, run_time)[0])
    fx_df = build_fx_requests(registry.contracts, rate_url)
    return union_by_name(
        weather_df.selectExpr(
            "'weather' AS feed_kind",
            "location_id AS request_id",
            "* EXCEPT (location_id)",
        ),
        fx_df.selectExpr(
            "'fx' AS feed_kind",
            "contract_id AS request_id",
            "contract_id",
            "start_period AS start_date",
            "end_period AS end_date",
            "url",
        ),
    )


def land_responses(
    warehouse: Warehouse,
    registry: Registry,
    run_time: datetime,
    service: ServiceConfig,
    name: str = "all_feeds",
) -> DataFrame:
    """Send a run's requests, write the responses to ``landing/<name>`` and return each request with its response.

    URLs are deduplicated across contracts. Responses are persisted in batches, and a rerun skips URLs that already
    succeeded, so a failure wastes at most one batch of calls to a rate-limited API.
    """
    requests_df = plan_requests(registry, run_time, service.rate_url)
    landing_table = warehouse.table(
        f"landing/{name}/{run_time:%Y%m%dT%H%M%S}",
        f"url string, {RESPONSE_SCHEMA}, attempt int",
    )
    succeeded_df = landing_table.read().filter(f"http_status = {HTTP_OK}")
    pending_df = (
        requests_df.select("url").distinct().join(succeeded_df, "url", "left_anti")
    )
    for batch_df in _iter_url_batches(pending_df, service):
        responses_df = fetch(batch_df, service.transport, service.policy, drop=["tape"])
        landing_table.append(
            responses_df.selectExpr("*", f"{landing_table.version} AS attempt")
        )
    return requests_df.join(
        get_latest_records(landing_table.read(), ["url"], ["attempt"]).drop("attempt"),
        "url",
    )


def _iter_url_batches(
    urls_df: DataFrame, service: ServiceConfig
) -> Iterator[DataFrame]:
    """Yield one batch of URLs per landing write. Each has its own partition directory to avoid scanning the others."""
    spark = urls_df.sparkSession
    batch_size = math.ceil(
        service.policy.calls_per_second * service.seconds_per_landing
    )
    pending_df, url_count = number_where(urls_df, "place", 0, "true")
    if service.recording is not None:
        recorded_df = group_recorded_responses(
            service.recording, ["url"], ["answer_id"], service.policy.max_calls
        )
        pending_df = pending_df.join(recorded_df, "url", "left")
    scratch_dir = new_scratch_path(spark, "waves")
    pending_df.selectExpr(
        "* EXCEPT (place)", f"place DIV {batch_size} AS wave"
    ).write.partitionBy("wave").parquet(scratch_dir)
    for batch_id in range(math.ceil(url_count / batch_size)):
        yield spark.read.schema(pending_df.drop("place").schema).parquet(
            f"{scratch_dir}/wave={batch_id}"
        )


def select_responses(landed_df: DataFrame, feed_kind: str) -> DataFrame:
    """Select the landed responses of one feed kind, in the schema that the weather or FX job expects."""
    responses_df = landed_df.filter(landed_df.feed_kind == feed_kind).withColumnRenamed(
        "request_id", "response_id"
    )
    return responses_df.select(*to_struct_type(SCHEMAS[f"{feed_kind}_responses"]).names)


def api_fetch_live(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    root: str | None = None,
    service: ServiceConfig | None = None,
) -> DataFrame:
    """Fetch every registered feed into the landing zone and return the outcome of each request.

    ``service`` configures the transport, timeout, retries and rate limit. If omitted, responses are replayed from
    ``service_answers`` in ``data_dir``: a response that took over 30 seconds counts as a timeout, and an unrecorded
    URL has no calls and a null status. Run ``nightly_fetch_and_load`` with the same warehouse and run time to load
    the landed responses.
    """
    service = service or ServiceConfig.recorded(
        read_table(spark, data_dir, "service_answers")
    )
    landed_df = land_responses(
        Warehouse(spark, root), Registry.read(spark, data_dir), run_time, service
    )
    return landed_df.selectExpr(
        "feed_kind",
        "request_id",
        "contract_id",
        "city",
        "url",
        "calls",
        *_OUTCOME_COLUMNS,
    )


def api_fetch_replay(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Replay recorded weather responses through the retry policy, without network access.

    Returns one row per request with the call count and the last response. Timeouts, throttling and server errors
    are retried; HTTP 200 counts as a success regardless of the body.
    """
    responses_df = replay(read_responses(spark, data_dir, "weather"), REQUEST_COLUMNS)
    landed_df = Warehouse(spark, root).record(
        "landing/weather_replay", responses_df, "replay"
    )
    return landed_df.selectExpr(
        *REQUEST_COLUMNS, "calls", "response_id", *_OUTCOME_COLUMNS
    )
