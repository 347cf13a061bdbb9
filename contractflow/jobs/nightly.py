"""The nightly run of all registered feeds.

Feeds are processed as registry rows rather than in a driver loop, so the number of Spark jobs does not depend on the
number of contracts. An invalid contract or response is flagged in a column and cannot fail the other feeds.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.contract import FX, WEATHER, Contract
from contractflow.functions.lineage import SOURCE_LABEL
from contractflow.functions.text import literal
from contractflow.jobs import calendar
from contractflow.jobs.fetch import ServiceConfig, select_responses, land_responses
from contractflow.jobs.fx import fx_rows
from contractflow.jobs.load import (
    ARRIVAL_COLUMNS,
    ARRIVAL_ORDER,
    DELIVERY,
    current_rows,
    merge_staged,
)
from contractflow.jobs.staging import RELOADED_EXPR, SharedStaging
from contractflow.jobs.weather import weather_rows
from contractflow.operators.calendar import wanted_years
from contractflow.operators.conform import align_export, conform, union_by_name
from contractflow.operators.lookup import checkpoint_lookup
from contractflow.operators.merge import register_sources
from contractflow.operators.validate import split_valid_invalid
from contractflow.plans.parameters import DELIVERY_OUTCOME
from contractflow.runtime import RUN_TIME, checkpoint, create_local_df, run_concurrently
from contractflow.sinks.audit import FeedStepLog, RunLog, make_run_label
from contractflow.sinks.export import FeedExports
from contractflow.sinks.warehouse import Warehouse
from contractflow.sources import fx, weather
from contractflow.sources.answers import get_invalid_responses, drop_parsed_bodies
from contractflow.sources.registry import MEDIUM, Registry
from contractflow.sources.tables import read_responses, read_table, table_path

_COUNT_COLUMNS = ["responses_used", "responses_failed", "rows_fetched"]
_OUTCOME_SCHEMA = (
    "contract_id bigint, contract_name string, source_system string, medium string, outcome string, "
    "responses_used bigint, responses_failed bigint, rows_fetched bigint"
)
_SETTING_COLUMNS = (
    "medium",
    "source",
    "source_system",
    "reloaded",
    "base_currency",
    "currencies",
)

# All responses in a run share one timestamp. For duplicate business keys, keep the last row ordered by these columns.
_PRECEDENCE_COLUMNS = ("contract_id", "delivery_id", "delivery_position")


@dataclass(frozen=True)
class FeedKind:
    """Defines how responses for one kind of feed are parsed into rows, and where those rows are written."""

    layout: Contract
    parser: Callable[[DataFrame], DataFrame]
    rows: Callable[[DataFrame], DataFrame]
    rows_in_answer: str

    @property
    def name(self) -> str:
        return f"{self.layout.kind}_feeds"

    def staging(self, warehouse: Warehouse) -> SharedStaging:
        lineage_schema = f"source_system string, {ARRIVAL_COLUMNS}"
        return SharedStaging(
            warehouse, replace(self.layout, table=self.name), lineage_schema
        )

    def exports(self, warehouse: Warehouse) -> FeedExports:
        empty_df = create_local_df(warehouse.spark, [], "contract_id bigint")
        export_schema = align_export(
            empty_df, self.layout, RUN_TIME, lead=["contract_id"]
        ).schema
        return warehouse.feed_exports(f"exports/{self.name}", export_schema)

    def feeds(self, routes: DataFrame) -> DataFrame:
        return routes.filter(
            f"outcome = 'loaded' AND feed_kind = {literal(self.layout.kind)}"
        )

    def parse(
        self,
        warehouse: Warehouse,
        routes: DataFrame,
        responses: DataFrame,
        run_label: str,
    ) -> DataFrame:
        """Join this kind's responses to their feed settings, parse them once, and quarantine the invalid ones."""
        feed_responses = responses.join(
            self.feeds(routes).select("contract_id", *_SETTING_COLUMNS), "contract_id"
        )
        parsed_df = checkpoint(drop_parsed_bodies(self.parser(feed_responses)))
        warehouse.quarantine(
            f"{self.name}_responses",
            get_invalid_responses(parsed_df).select(*responses.columns, "reason"),
            run_label,
        )
        return parsed_df

    def counts(self, parsed_df: DataFrame) -> DataFrame:
        return parsed_df.groupBy("contract_id").agg(
            F.expr("count_if(reason IS NULL) AS responses_used"),
            F.expr("count(reason) AS responses_failed"),
            F.expr(
                f"sum(if(reason IS NULL, {self.rows_in_answer}, 0)) AS rows_fetched"
            ),
        )

    def deliver(
        self,
        warehouse: Warehouse,
        routes: DataFrame,
        parsed_df: DataFrame,
        run_time: datetime,
        run_label: str,
    ) -> None:
        """Stage or export parsed response rows, depending on each feed's medium. Other feeds' rows are unchanged."""
        feeds = self.feeds(routes)
        valid_df, invalid_df = split_valid_invalid(
            self.rows(parsed_df.filter("medium = 'DB'")), self.layout.core
        )
        lineage_columns = [
            "source",
            "source_system",
            "contract_id",
            "reloaded",
            *ARRIVAL_ORDER,
        ]
        typed_df = conform(valid_df, self.layout.core, trail=lineage_columns)
        export_df = align_export(
            self.rows(parsed_df.filter("medium = 'CSV'")),
            self.layout,
            run_time,
            lead=["contract_id"],
        )
        run_concurrently(
            warehouse.spark,
            lambda: self.staging(warehouse).load(
                typed_df,
                feeds.filter("medium = 'DB' AND reloaded"),
                run_label,
                DELIVERY,
            ),
            lambda: self.exports(warehouse).replace(
                feeds.filter("medium = 'CSV'"), export_df
            ),
            lambda: warehouse.quarantine(f"{self.name}_rows", invalid_df, run_label),
        )


FEED_KINDS = {
    "weather": FeedKind(
        WEATHER,
        weather.parse,
        partial(weather_rows, contract=WEATHER),
        weather.DAY_COUNT,
    ),
    "fx": FeedKind(FX, fx.parse, fx_rows, fx.ALLOWED_OBSERVATION_COUNT),
}


def run_all(
    warehouse: Warehouse,
    contracts: DataFrame,
    responses: Mapping[str, DataFrame],
    run_time: datetime,
) -> DataFrame:
    """Write the landed ``responses`` of each feed kind to staging or CSV, and return each contract's outcome.

    Every write is tagged with the run label, so a restart duplicates neither data nor log entries. A restart also
    reuses the contract snapshot from the first attempt. In later runs, a contract in append mode stages only its new
    responses, and a contract that has become invalid keeps its existing data.
    """
    run_label = make_run_label("landed answers", run_time)
    outcomes_table = warehouse.table("runs/outcomes", _OUTCOME_SCHEMA)
    if not outcomes_table.has(run_label):
        routes = _snapshot_routes(warehouse, contracts, run_label)
        step_log = FeedStepLog(warehouse.logs, run_label, resumable=True)
        step_log.step("JOB START", routes)

        def process_responses(kind: FeedKind) -> DataFrame:
            parsed_df = kind.parse(
                warehouse, routes, responses[kind.layout.kind], run_label
            )
            kind.deliver(warehouse, routes, parsed_df, run_time, run_label)
            return kind.counts(parsed_df)

        report = _build_report(routes, _for_each_kind(warehouse, process_responses))
        _log_fetched(step_log, report)
        step_log.step("JOB END", report)
        outcomes_table.append(report, run_label)
    return outcomes_table.read(label=run_label).select(
        "contract_id", "medium", "outcome", *_COUNT_COLUMNS
    )


def fetch_and_load(
    warehouse: Warehouse, registry: Registry, service: ServiceConfig, run_time: datetime
) -> DataFrame:
    """Fetch responses for all feeds, then merge or export their rows. Returns the feeds that succeeded.

    A feed with any invalid response is skipped entirely, so an outage cannot overwrite an export with partial data.
    Rerunning with the same ``run_time`` retries only the failed requests and preserves existing ids.
    """
    with warehouse.run_log("night", run_time) as log:
        routes = _snapshot_routes(warehouse, registry.contracts, log.label)
        step_log = FeedStepLog(warehouse.logs, log.label)
        step_log.step("JOB START", routes)
        _prepare_tables(warehouse, log)
        runnable_contracts = registry.contracts.join(
            routes.filter("outcome = 'loaded'"), "contract_id", "left_semi"
        )
        landed_df = land_responses(
            warehouse,
            replace(registry, contracts=runnable_contracts),
            run_time,
            service,
        )
        landed_df = landed_df.withColumn("fetched_at", F.expr(literal(run_time)))

        def parse_responses(kind: FeedKind) -> DataFrame:
            return kind.parse(
                warehouse,
                routes,
                select_responses(landed_df, kind.layout.kind),
                log.label,
            )

        parsed_by_kind = dict(
            zip(FEED_KINDS, _for_each_kind(warehouse, parse_responses), strict=True)
        )
        report = _build_report(
            routes,
            [kind.counts(parsed_by_kind[name]) for name, kind in FEED_KINDS.items()],
        )
        _log_fetched(step_log, report)
        step_log.step(
            "FETCH FAILED",
            report.filter("responses_failed > 0"),
            "responses_failed",
            "'ERROR'",
        )
        successful_feeds, _ = checkpoint_lookup(
            report.filter("outcome = 'loaded' AND responses_failed = 0")
        )

        def stage_or_export(kind: FeedKind) -> DataFrame:
            responses = parsed_by_kind[kind.layout.kind].join(
                successful_feeds, "contract_id", "left_semi"
            )
            kind.deliver(warehouse, successful_feeds, responses, run_time, log.label)
            current_run_df = (
                kind.staging(warehouse)
                .table.read()
                .filter(f"received_at = {literal(run_time)}")
            )
            return current_run_df.join(successful_feeds, "contract_id", "left_semi")

        staged_by_kind = dict(
            zip(FEED_KINDS, _for_each_kind(warehouse, stage_or_export), strict=True)
        )
        _merge_all(
            warehouse,
            staged_by_kind,
            successful_feeds.filter("medium = 'DB'"),
            step_log,
            log,
        )
        step_log.step(
            "CSV WRITTEN", successful_feeds.filter("medium = 'CSV'"), "rows_fetched"
        )
        step_log.step("JOB END", successful_feeds)
    return successful_feeds


def _for_each_kind(
    warehouse: Warehouse, action: Callable[[FeedKind], Any]
) -> list[Any]:
    return run_concurrently(
        warehouse.spark, *(partial(action, kind) for kind in FEED_KINDS.values())
    )


def _snapshot_routes(
    warehouse: Warehouse, contracts: DataFrame, run_label: str
) -> DataFrame:
    routes = contracts.selectExpr(
        *(
            "contract_id",
            "contract_name",
            "source_system",
            "feed_kind",
            "base_currency",
            "currencies",
            "data_csv_file",
        ),
        f"{SOURCE_LABEL} AS source",
        RELOADED_EXPR,
        f"{DELIVERY_OUTCOME} AS outcome",
        f"{MEDIUM} AS medium",
    )
    table = warehouse.table("runs/routes", routes.schema.toNullable())
    if not table.has(run_label):
        table.append(routes, run_label)
    return table.read(label=run_label)


def _build_report(routes: DataFrame, counts: list[DataFrame]) -> DataFrame:
    return checkpoint(
        routes.join(union_by_name(*counts), "contract_id", "left").fillna(
            0, _COUNT_COLUMNS
        )
    )


def _log_fetched(step_log: FeedStepLog, report: DataFrame) -> None:
    level_expr = "if(responses_failed > 0, 'WARN', 'INFO')"
    step_log.step(
        "ROWS FETCHED", report.filter("outcome = 'loaded'"), "rows_fetched", level_expr
    )
    step_log.step(
        "NOT RUN", report.filter("outcome != 'loaded'"), level="'ERROR'", why="outcome"
    )


def _prepare_tables(warehouse: Warehouse, log: RunLog) -> None:
    """Create missing tables and refresh the calendar. Existing tables are validated when they are opened."""
    for kind in FEED_KINDS.values():
        warehouse.final(kind.layout).create()
        kind.staging(warehouse).table.create()
    warehouse.sources().create()
    log.step("TABLES CHECKED")
    calendar.refresh(warehouse.calendar(), wanted_years(log.run_time), log)


def _merge_all(
    warehouse: Warehouse,
    staged_by_kind: Mapping[str, DataFrame],
    feeds: DataFrame,
    step_log: FeedStepLog,
    log: RunLog,
) -> None:
    """Register the new source systems, and merge each kind's staged rows into its final table."""
    sources_table = warehouse.sources()
    final_tables = {
        name: warehouse.final(kind.layout) for name, kind in FEED_KINDS.items()
    }
    staged_sources_df = union_by_name(
        *(df.select("contract_id", "source_system") for df in staged_by_kind.values())
    )
    step_log.counted("STAGING LOADED", feeds, staged_sources_df)
    referenced_ids_df = union_by_name(
        *(table.read().select("source_id") for table in final_tables.values())
    )
    log.step(
        "SOURCES REGISTERED",
        register_sources(
            sources_table, staged_sources_df, log.run_time, referenced_ids_df
        ),
    )

    def merge_kind(kind: FeedKind) -> None:
        name, layout = kind.layout.kind, kind.layout
        result = merge_staged(
            final_tables[name],
            sources_table,
            layout,
            staged_by_kind[name],
            _PRECEDENCE_COLUMNS,
            log.run_time,
        )
        log.step("MERGE DONE", result.merged)
        log.processed(warehouse.root, layout.final_schema, layout.table, result.merged)

    _for_each_kind(warehouse, merge_kind)


def nightly_contract_run(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    root: str | None = None,
) -> DataFrame:
    """Process the landed responses of all registered feeds, and return one summary row per contract.

    A contract's medium determines whether its rows go to staging or CSV. A contract without a valid kind, medium or
    target is reported and skipped.
    """
    responses = {kind: read_responses(spark, data_dir, kind) for kind in FEED_KINDS}
    return run_all(
        Warehouse(spark, root),
        read_table(spark, data_dir, "feed_contracts"),
        responses,
        run_time,
    )


def nightly_fetch_and_load(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    root: str | None = None,
    service: ServiceConfig | None = None,
) -> DataFrame:
    """Run the full nightly pipeline: fetch each feed, then stage and merge or export its rows, based on its medium.

    Returns the current rows of both final tables, plus this run's exports read back from storage. When feeds deliver
    the same key, the highest contract id takes precedence, then the highest location id. If ``service`` is omitted,
    responses are replayed from the ``service_answers`` table in ``data_dir``.
    """
    warehouse = Warehouse(spark, root)
    for kind in FEED_KINDS.values():
        warehouse.final(kind.layout).create(
            adopt=table_path(data_dir, kind.layout.table)
        )
    warehouse.sources().create(adopt=table_path(data_dir, "source_systems"))
    warehouse.calendar().create(adopt=table_path(data_dir, "calendar_days"))
    service = service or ServiceConfig.recorded(
        read_table(spark, data_dir, "service_answers")
    )
    successful_feeds = fetch_and_load(
        warehouse, Registry.read(spark, data_dir), service, run_time
    )

    result_dfs = []
    for name, kind in FEED_KINDS.items():
        csv_feeds = (
            kind.feeds(successful_feeds)
            .filter("medium = 'CSV'")
            .select("contract_id", "medium", "source_system")
        )
        export_df = (
            kind.exports(warehouse)
            .read()
            .withColumnRenamed("dts", "load_dts")
            .join(csv_feeds, "contract_id")
        )
        current_df = current_rows(warehouse, kind.layout).withColumn(
            "medium", F.lit("DB")
        )
        result_dfs.append(
            union_by_name(current_df, export_df).withColumn("feed_kind", F.lit(name))
        )
    identifier_columns = (
        "feed_kind",
        "medium",
        "contract_id",
        "id",
        "city",
        "currency",
        "date",
    )
    return union_by_name(*result_dfs).select(
        *identifier_columns, *WEATHER.values, *FX.values, "load_dts", "source_system"
    )
