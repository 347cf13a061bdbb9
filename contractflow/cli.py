"""Command-line interface to list jobs, run a job on a directory of tables, or run a contract end to end."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame

from contractflow.catalog import get_entry_points
from contractflow.contract import Contract, ContractError
from contractflow.jobs.feed import FetchError, run_contract
from contractflow.jobs.fetch import ServiceConfig
from contractflow.plans.requests import RATE_SERVICE_URL
from contractflow.runtime import build_session
from contractflow.sinks.database import JDBC_URL_KEY, Database
from contractflow.sinks.warehouse import Warehouse
from contractflow.sources.transport import TIMEOUT_SECONDS, FetchPolicy, HttpTransport


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="contractflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and report with its purpose")

    job = subparsers.add_parser(
        "run", help="run a job or report on a folder of input tables"
    )
    job.add_argument("name", choices=sorted(get_entry_points()), metavar="name")
    job.add_argument("--data", required=True, help="folder of the input tables")
    job.add_argument(
        "--warehouse",
        help="folder to write to; default: a new one under spark.checkpoint.dir",
    )
    job.add_argument(
        "--loaded",
        action="store_true",
        help="read final tables and the run log from the warehouse",
    )
    job.add_argument(
        "--live",
        action="store_true",
        help="call the services instead of their recorded answers",
    )
    job.add_argument(
        "--rate-url",
        default=RATE_SERVICE_URL,
        help="address of the rate service, with --live",
    )

    feed = subparsers.add_parser(
        "feed", help="fetch and deliver one contract, declared in a JSON file"
    )
    feed.add_argument("contract", type=Path)
    feed.add_argument("--warehouse", required=True, help="folder to write to")
    feed.add_argument(
        "--offline",
        action="store_true",
        help="use placeholder rates instead of the service",
    )

    for subparser in (job, feed):
        now = datetime.now().replace(microsecond=0)
        subparser.add_argument(
            "--run-time", type=datetime.fromisoformat, default=now, help="default: now"
        )
        subparser.add_argument(
            "--calls-per-second", type=float, default=FetchPolicy.calls_per_second
        )
        subparser.add_argument(
            "--timeout",
            type=float,
            default=TIMEOUT_SECONDS,
            help="seconds to wait for an answer",
        )
        subparser.add_argument(
            "--output",
            help="new folder to save the result in; default: show its first rows",
        )
    return parser


def _build_live_service(args: argparse.Namespace, rate_url: str) -> ServiceConfig:
    return ServiceConfig(
        HttpTransport(args.timeout),
        FetchPolicy(calls_per_second=args.calls_per_second),
        rate_url,
    )


def _run_job(args: argparse.Namespace) -> DataFrame:
    if args.loaded and not args.warehouse:
        raise ContractError("--loaded needs --warehouse")
    entry_point = get_entry_points()[args.name]
    spark = build_session()
    service = _build_live_service(args, args.rate_url) if args.live else None
    options = {"run_time": args.run_time, "root": args.warehouse, "service": service}
    kwargs = {
        name: value
        for name, value in options.items()
        if name in inspect.signature(entry_point).parameters
    }
    data_dir = (
        Warehouse(spark, args.warehouse).over(args.data) if args.loaded else args.data
    )
    return entry_point(spark, data_dir, **kwargs)


def _run_feed(args: argparse.Namespace) -> DataFrame:
    contract = Contract.from_dict(json.loads(args.contract.read_text(encoding="utf-8")))
    spark = build_session()
    return run_contract(
        Warehouse(spark, args.warehouse),
        contract,
        args.run_time,
        _build_live_service(args, contract.url or RATE_SERVICE_URL),
        args.offline,
        Database.configured(spark) if spark.conf.get(JDBC_URL_KEY, None) else None,
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        summaries = {
            name: inspect.getdoc(function).splitlines()[0]
            for name, function in get_entry_points().items()
        }
        print(
            "\n".join(
                f"{name}: {summary}" for name, summary in sorted(summaries.items())
            )
        )
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("contractflow").setLevel(logging.INFO)
    try:
        result_df = _run_job(args) if args.command == "run" else _run_feed(args)
    except (ContractError, FetchError) as error:
        raise SystemExit(f"contractflow: {error}") from error
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(10)
