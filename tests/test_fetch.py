"""Tests for API fetching, using fake services. No network connections are opened."""

from __future__ import annotations

import io
import json
import time
import urllib.error
import urllib.request
import urllib.response
from dataclasses import replace
from datetime import date, datetime

import pytest

from contractflow import ContractError, Location
from contractflow.jobs.feed import FetchError, run_contract
from contractflow.jobs.fetch import (
    ServiceConfig,
    api_fetch_live,
    land_responses,
    plan_requests,
)
from contractflow.runtime import RUN_TIME
from contractflow.sources.registry import Registry
from contractflow.sources.transport import (
    FetchResponse,
    RetryingClient,
    FetchPolicy,
    HttpTransport,
)
from tests.feeds import FAST_FETCH_POLICY, example, make_fake_weather_service
from tests.tables import collect_sorted_rows


@pytest.mark.parametrize(
    ("statuses", "calls"),
    [
        ([200, 500], 1),
        ([404, 200], 1),
        ([None, 429, 200], 3),
        ([500, 599, 503, 200], 3),
        ([500], 1),
    ],
)
def test_retries_only_transient_errors_up_to_max_attempts(statuses, calls):
    client = RetryingClient(
        lambda _, attempt: (
            FetchResponse(statuses[attempt]) if attempt < len(statuses) else None
        ),
        FAST_FETCH_POLICY,
    )
    assert client.final_answer({}) == (calls, FetchResponse(statuses[calls - 1]))


def test_requests_are_rate_limited_and_retries_back_off(monkeypatch):
    sleep_durations, call_times = [0.0], []
    monkeypatch.setattr(time, "monotonic", lambda: sum(sleep_durations))
    monkeypatch.setattr(time, "sleep", sleep_durations.append)

    def fake_transport(request, attempt):
        call_times.append(sum(sleep_durations))
        return FetchResponse(request["status"])

    client = RetryingClient(
        fake_transport,
        FetchPolicy(connections=4, calls_per_second=8, backoff_seconds=2),
    )
    for status in (200, 200, 500):
        client.final_answer({"status": status})
    assert call_times == [0, 0.5, 1, 3, 7]


def test_http_transport_returns_error_bodies_and_handles_timeouts(monkeypatch):
    def fake_urlopen(request, timeout):
        assert timeout == 3
        if "slow" in request.full_url:
            raise TimeoutError
        if "busy" in request.full_url:
            raise urllib.error.HTTPError(
                request.full_url, 429, "busy", {}, io.BytesIO(b"later")
            )
        return urllib.response.addinfourl(
            io.BytesIO("{é}".encode()), {}, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport(timeout_seconds=3)
    assert transport({"url": "https://fine.example"}, 0) == FetchResponse(200, "{é}")
    assert transport({"url": "https://busy.example"}, 0) == FetchResponse(429, "later")
    assert transport({"url": "https://slow.example"}, 0) == FetchResponse(None)
    assert transport({"url": "file:///etc/hostname"}, 0) is None


def test_plan_requests_encodes_url_and_caps_end_date(spark):
    requests_df = plan_requests(
        Registry.of(spark, example("weather_ports")), datetime(2025, 4, 2)
    )
    assert requests_df.filter("city = 'Lisbon'").first().url == (
        "https://weather.example/archive?latitude=38.72&longitude=-9.14&start_date=2025-02-01&end_date=2025-03-28"
        "&timezone=Europe%2FLisbon&daily=weather_code%2Ctemperature_2m_mean%2Cwind_gusts_10m_max%2Csunrise"
    )


def test_each_url_is_fetched_once_across_contracts_and_reruns(
    spark, warehouse, tmp_path
):
    contract = example("weather_ports")
    call_log = tmp_path / "calls"
    registry = Registry.of(spark, contract, replace(contract, contract_id=1))
    for _ in range(2):
        responses_df = land_responses(
            warehouse, registry, RUN_TIME, make_fake_weather_service(call_log)
        )
        assert collect_sorted_rows(responses_df, "request_id", "http_status") == [
            (n, 200) for n in range(1, 5)
        ]
    assert len(call_log.read_text().splitlines()) == 2


def test_interrupted_fetch_keeps_completed_batches(spark, warehouse, tmp_path):
    registry = Registry.of(spark, example("weather_ports"))
    call_log = tmp_path / "calls"
    healthy_service = replace(
        make_fake_weather_service(call_log), seconds_per_landing=1e-9
    )

    def fail_after_first_call(request, attempt):
        if call_log.exists():
            raise MemoryError("stopped by the test")
        return healthy_service.transport(request, attempt)

    with pytest.raises(Exception, match="stopped by the test"):
        land_responses(
            warehouse,
            registry,
            RUN_TIME,
            replace(healthy_service, transport=fail_after_first_call),
        )
    assert collect_sorted_rows(
        land_responses(warehouse, registry, RUN_TIME, healthy_service), "http_status"
    ) == [(200,), (200,)]
    assert len(call_log.read_text().splitlines()) == 2


def test_all_registered_feeds_are_fetched(spark, small_dir, tmp_path):
    report_df = api_fetch_live(
        spark, small_dir, service=make_fake_weather_service(tmp_path / "calls")
    )
    planned_df = plan_requests(Registry.read(spark, small_dir), RUN_TIME)
    assert collect_sorted_rows(
        report_df.filter("outcome = 'ok'"), "feed_kind", "url"
    ) == collect_sorted_rows(planned_df, "feed_kind", "url")


def test_contract_runs_end_to_end_and_rerun_retries_only_failed_requests(
    warehouse, tmp_path
):
    contract = example("weather_ports")
    with pytest.raises(FetchError, match="1 of 2"):
        run_contract(
            warehouse,
            contract,
            RUN_TIME,
            make_fake_weather_service(tmp_path / "first", down_for=["Europe/Lisbon"]),
        )
    assert not warehouse.final(contract).exists

    final_df = run_contract(
        warehouse, contract, RUN_TIME, make_fake_weather_service(tmp_path / "second")
    )
    assert collect_sorted_rows(
        final_df, "city", "date", "temperature_2m_mean", "sunrise"
    ) == [
        ("Lisbon", date(2025, 2, 1), 38.72, None),
        ("Lisbon", date(2025, 3, 31), None, None),
        ("Rotterdam", date(2025, 2, 1), 51.92, None),
        ("Rotterdam", date(2025, 3, 31), None, None),
    ]
    assert [
        len((tmp_path / run).read_text().splitlines()) for run in ("first", "second")
    ] == [4, 1]


def test_invalid_contract_is_rejected_before_any_request(warehouse, tmp_path):
    contract = replace(
        example("weather_ports"), locations=(Location("Nowhere", 1.0, 2.0),)
    )
    with pytest.raises(ContractError, match="Nowhere: no_timezone"):
        run_contract(
            warehouse, contract, RUN_TIME, make_fake_weather_service(tmp_path / "calls")
        )
    assert not (tmp_path / "calls").exists()


def test_fx_contract_runs_live_and_offline(warehouse):
    def fake_transport(request, attempt):
        quote = {"obsDimension": "2025-Q1", "obsValue": 1.5}
        observations = [
            {"seriesKey": {"CURRENCY": currency}, **quote}
            for currency in ("USD", "JPY")
        ]
        return FetchResponse(200, json.dumps({"data": {"observations": observations}}))

    contract = example("fx_daily")
    live_df = run_contract(
        warehouse, contract, RUN_TIME, ServiceConfig(fake_transport, FAST_FETCH_POLICY)
    )
    assert collect_sorted_rows(live_df.drop("source_id")) == [
        ("2025-Q1", "USD", "EUR", 1.5, "Example Rates", RUN_TIME)
    ]
    offline_rows = collect_sorted_rows(
        run_contract(warehouse, contract, RUN_TIME, offline=True),
        "date",
        "currency",
        "exchange_rate",
    )
    assert len(offline_rows) == 62
    assert (offline_rows[0], offline_rows[-1]) == (
        (date(2025, 1, 1), "GBP", 0.8),
        (date(2025, 1, 31), "USD", 0.83),
    )
