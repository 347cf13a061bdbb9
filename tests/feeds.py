"""Synthetic contracts and a fake weather service for tests."""

from __future__ import annotations

import json
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

from contractflow import Contract, Field
from contractflow.jobs.fetch import ServiceConfig
from contractflow.runtime import RUN_TIME
from contractflow.sources.transport import FetchResponse, FetchPolicy

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"
EARLIER = RUN_TIME - timedelta(days=1)
LATER = RUN_TIME + timedelta(days=1)
FAST_FETCH_POLICY = FetchPolicy(
    backoff_seconds=0, connections=2, calls_per_second=10_000
)
SALES_CONTRACT = Contract(
    name="sales",
    source_system="Till",
    table="sales",
    fields=(
        Field("shop", role="business_key"),
        Field("day", "date", "business_key"),
        Field("net amount", "float"),
    ),
)


def example(name: str) -> Contract:
    return Contract.from_dict(json.loads((EXAMPLES_DIR / f"{name}.json").read_text()))


def make_fake_weather_service(call_log, down_for=()):
    """Build a fake service that returns data for the requested start and end dates and logs each call to a file."""

    def handle_request(request, calls_made):
        with open(call_log, "a") as log:
            log.write(request["url"] + "\n")
        params = dict(parse_qsl(urlsplit(request["url"]).query))
        if params.get("timezone") in down_for:
            return FetchResponse(503, "resting")
        days = [params.get("start_date"), params.get("end_date")]
        return FetchResponse(
            200,
            json.dumps(
                {
                    "daily": {
                        "time": days,
                        "temperature_2m_mean": [params.get("latitude"), "n/a"],
                    }
                }
            ),
        )

    return ServiceConfig(handle_request, FAST_FETCH_POLICY)


def make_registry_row(number: int, **overrides) -> dict:
    """Build a registry row for a valid weather contract."""
    names = {
        "contract_name": f"feed {number}",
        "source_system": f"system {number}",
        "table_name": f"t{number}",
    }
    date_range = {"date_start": date(2025, 1, 1), "date_end": date(2025, 1, 3)}
    target = {
        "staging_schema": "stg",
        "final_schema": "dbo",
        "contract_url": f"https://feed{number}.example/",
    }
    return {
        "contract_id": number,
        "feed_kind": "weather",
        **names,
        **date_range,
        **target,
        **overrides,
    }


def make_daily_body(**rain_by_day: object) -> str:
    """Build a response body with daily rainfall for January 2025, passed as e.g. ``d1=0.5``."""
    days = [f"2025-01-{int(day[1:]):02}" for day in rain_by_day]
    return json.dumps({"daily": {"time": days, "rain_sum": list(rain_by_day.values())}})


def landed(number: int, contract: int, body: str | None, **overrides) -> dict:
    """Build a row for the response landing table."""
    request = {
        "city": "A",
        "start_date": date(2025, 1, 1),
        "end_date": date(2025, 1, 3),
    }
    response = {
        "fetched_at": RUN_TIME + timedelta(seconds=number),
        "http_status": 200,
        "body": body,
    }
    return {
        "response_id": number,
        "contract_id": contract,
        **request,
        **response,
        **overrides,
    }


def make_fact_row(number: int, day: int, **overrides) -> dict:
    """Build a weather or FX fact row for a day in January 2025."""
    series_keys = {"city": "A", "currency": "USD", "base_currency": "EUR"}
    return {
        "id": number,
        "date": date(2025, 1, day),
        "load_dts": EARLIER,
        "source_id": 1,
        **series_keys,
        **overrides,
    }


def make_rates_body(*quotes: tuple[str, str, object]) -> str:
    rows = [
        {"seriesKey": {"CURRENCY": code}, "obsDimension": day, "obsValue": rate}
        for code, day, rate in quotes
    ]
    return json.dumps({"data": {"observations": rows}})
