"""End-to-end pipeline for a single contract: validate, fetch and load."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from contractflow.contract import Contract, ContractError
from contractflow.jobs.database import load_database, merge_calendar
from contractflow.jobs.fetch import ServiceConfig, select_responses, land_responses
from contractflow.jobs.fx import run_fx
from contractflow.jobs.load import load_table
from contractflow.jobs.weather import run_weather
from contractflow.plans.parameters import find_parameter_problems
from contractflow.plans.requests import build_weather_requests
from contractflow.sinks.database import Database
from contractflow.sinks.warehouse import Warehouse
from contractflow.sources.answers import HTTP_OK
from contractflow.sources.registry import Registry


class FetchError(RuntimeError):
    """Raised when one or more requests in a run get no successful response."""


def run_contract(
    warehouse: Warehouse,
    contract: Contract,
    run_time: datetime,
    service: ServiceConfig | None = None,
    offline: bool = False,
    database: Database | None = None,
) -> DataFrame:
    """Run a weather or FX contract and return its final table or export. FX contracts can run ``offline``.

    If ``database`` is given, the staging and final tables are written there instead of to the warehouse directory.

    If any request fails, nothing is loaded, so an outage cannot overwrite an export with partial data. Rerun with
    the same ``run_time`` to retry only the failed requests.
    """
    if contract.kind not in (("fx",) if offline else ("weather", "fx")):
        raise ContractError(
            f"contract {contract.name!r} of kind {contract.kind!r} cannot be run this way"
        )
    registry = Registry.of(warehouse.spark, contract)
    _raise_on_problems(contract, registry, run_time)
    load = partial(load_database, database=database) if database else load_table
    if offline:
        return run_fx(
            warehouse,
            contract,
            registry.contracts,
            None,
            run_time,
            offline=True,
            load=load,
        )

    with warehouse.run_log(f"{contract.name} fetch", run_time) as log:
        landed_df = land_responses(
            warehouse, registry, run_time, service or ServiceConfig(), contract.name
        )
        request_count, failed_count = landed_df.selectExpr(
            "count(*)", f"count_if(http_status IS DISTINCT FROM {HTTP_OK})"
        ).first()
        log.step("REQUESTS ANSWERED", request_count - failed_count)
        if failed_count:
            raise FetchError(
                f"{failed_count} of {request_count} requests of contract {contract.name!r} failed"
            )
    responses_df = select_responses(landed_df, contract.kind)
    if contract.kind == "fx":
        return run_fx(
            warehouse, contract, registry.contracts, responses_df, run_time, load=load
        )
    result_df = run_weather(warehouse, contract, responses_df, run_time, load=load)
    if database and not contract.exports_csv:
        merge_calendar(database, warehouse.calendar().read())
    return result_df


def _raise_on_problems(
    contract: Contract, registry: Registry, run_time: datetime
) -> None:
    problems = sorted(
        row.problem for row in find_parameter_problems(registry).collect()
    )
    if problems:
        rejected_locations = build_weather_requests(registry, run_time)[1].collect()
        location_errors = "".join(
            f"; {row.city}: {row.reason}" for row in sorted(rejected_locations)
        )
        raise ContractError(
            f"contract {contract.name!r} cannot run: {', '.join(problems)}{location_errors}"
        )
