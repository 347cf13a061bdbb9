"""Tests for consecutive nightly runs of all feeds. Contracts and recorded responses are synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import pairwise
from pathlib import Path

from contractflow import WEATHER
from contractflow.functions.text import url_encode, format_decimal
from contractflow.jobs import freshness, logged, nightly, onboarding
from contractflow.jobs.fetch import ServiceConfig, api_fetch_live
from contractflow.reports import runs
from contractflow.runtime import RUN_TIME, create_local_df
from contractflow.sources.tables import read_table
from contractflow.sources.transport import FetchPolicy
from contractflow.streaming.logs import stream_run_timeouts
from tests.feeds import (
    EARLIER,
    LATER,
    make_daily_body,
    make_fact_row,
    landed,
    make_rates_body,
    make_registry_row,
)
from tests.tables import collect_sorted_rows, write_tables

RATES_URL = "https://rates.example/data/D..EUR.SP00.A?startPeriod=2025-01-01&endPeriod=2025-01-03&format=jsondata"


def make_recorded_feeds(**calls_by_location):
    """Build locations and responses from (delay, status, body) calls. Key ``A1_2`` is city A, contract 1, location 2."""
    locations, responses = [], []
    for location_key, calls in calls_by_location.items():
        contract_id, location_id = map(int, location_key[1:].split("_"))
        location = {
            "city": location_key[0],
            "latitude": float(location_id),
            "longitude": -0.0005,
            "timezone": "Etc/UTC",
        }
        locations.append(
            {"location_id": location_id, "contract_id": contract_id, **location}
        )
        url = (
            f"https://feed{contract_id}.example/?latitude={location_id}.0&longitude=-0.0005"
            "&start_date=2025-01-01&end_date=2025-01-03&timezone=Etc%2FUTC&daily="
        )
        responses += [
            {"url": url, "delay_ms": delay, "http_status": status, "body": body}
            for delay, status, body in calls
        ]
    responses.append(
        {
            "url": RATES_URL,
            "http_status": 200,
            "body": make_rates_body(("USD", "2025-01-02", 2), ("JPY", "", 1)),
        }
    )
    response_rows = [
        {"answer_id": response_id, **response}
        for response_id, response in enumerate(responses)
    ]
    return {"feed_locations": locations, "service_answers": response_rows[::-1]}


def make_ok_response(**rain_by_day):
    return None, 200, make_daily_body(**rain_by_day)


def test_urls_use_plain_decimal_notation_and_form_encoding(spark):
    expected = [
        "51.0731",
        "999.0",
        "-0.0005",
        "-0.0",
        "0.000012345",
        "10000000.0",
        "-12345678.9",
        "1230000000000.0",
    ]
    numbers_df = create_local_df(
        spark, [(float(text),) for text in expected], "number double"
    )
    assert [
        text for (text,) in numbers_df.selectExpr(format_decimal("number")).collect()
    ] == expected
    assert (
        spark.sql(f"""SELECT {url_encode("'a b/~*_.-é'")}""").first()[0]
        == "a+b%2F~%2A_.-%C3%A9"
    )


def test_fetch_enforces_rate_limit_and_timeout_and_retries_only_failures(
    spark, warehouse, tmp_path
):
    recorded_tables = make_recorded_feeds(
        A1_1=[(30_001, 200, "late"), (30_000, 200, "in time")],
        A1_2=[
            (5, 500, ""),
            (5, 429, ""),
            (None, None, None),
            (5, 200, "never reached"),
        ],
        A1_3=[(5, 404, "gone"), (5, 200, "never reached")],
        A1_4=[],
    )
    data_dir = write_tables(
        tmp_path / "data", feed_contracts=[make_registry_row(1)], **recorded_tables
    )
    result_columns = "request_id", "calls", "http_status", "body_bytes"
    expected = [(1, 2, 200, 7), (2, 3, None, None), (3, 1, 404, 4), (4, 0, None, None)]
    assert (
        collect_sorted_rows(
            api_fetch_live(spark, data_dir, root=warehouse.root), *result_columns
        )
        == expected
    )

    throttled_policy = FetchPolicy(backoff_seconds=0, connections=1, calls_per_second=5)
    service = ServiceConfig.recorded(
        read_table(spark, data_dir, "service_answers"), throttled_policy
    )
    assert (
        collect_sorted_rows(
            api_fetch_live(spark, data_dir, root=warehouse.root, service=service),
            *result_columns,
        )
        == expected
    )
    retry_times = collect_sorted_rows(
        warehouse.read("landing/all_feeds/20260115T120000").filter("attempt = 1"),
        "fetched_at",
    )
    assert len(retry_times) == 3
    assert all(
        later - earlier > timedelta(seconds=0.15)
        for (earlier,), (later,) in pairwise(retry_times)
    )


def test_most_planned_urls_have_recorded_responses(spark, medium_dir):
    report_df = api_fetch_live(spark, medium_dir).groupBy("feed_kind").avg("calls")
    assert all(avg_calls > 1 for _, avg_calls in report_df.collect())


def test_two_nightly_runs_fetch_load_and_export_end_to_end(spark, warehouse, tmp_path):
    contracts = [
        make_registry_row(1),
        make_registry_row(2, truncate_before_load=False),
        make_registry_row(3, medium="csv", data_csv_file="out/three.csv"),
        make_registry_row(4),
        make_registry_row(5, feed_kind="fx", base_currency="EUR", currencies=["USD"]),
        make_registry_row(6, medium="tape"),
    ]

    def run_nightly(run_time, **calls_by_location):
        data_dir = write_tables(
            tmp_path / str(run_time.day),
            feed_contracts=contracts,
            weather_facts=[
                make_fact_row(7, 1, rain_sum=0.0),
                make_fact_row(8, 9, rain_sum=0.0),
            ],
            source_systems=[{"source_id": 1, "source_system": "old"}],
            **make_recorded_feeds(**calls_by_location),
        )
        result_df = nightly.nightly_fetch_and_load(
            spark, data_dir, run_time, warehouse.root
        )
        select_exprs = (
            "medium",
            "contract_id",
            "id",
            "coalesce(city, currency)",
            "coalesce(rain_sum, exchange_rate)",
        )
        return collect_sorted_rows(
            result_df.selectExpr(*select_exprs, "source_system", "load_dts")
        )

    first_run_calls = dict(
        A1_9=[make_ok_response(d1=1)],
        A2_1=[make_ok_response(d1=2)],
        A2_2=[make_ok_response(d1=3, d32=0)],
        C3_3=[make_ok_response(d1=4, d32=5)],
    )
    first_run_calls |= dict(
        D4_4=[make_ok_response(d1=6)],
        E4_5=[(1, 200, "{}")],
        F6_6=[make_ok_response(d1=7)],
    )
    for _ in range(2):
        assert run_nightly(RUN_TIME, **first_run_calls) == [
            ("CSV", 3, None, "C", 4.0, "system 3", RUN_TIME),
            ("CSV", 3, None, "C", 5.0, "system 3", RUN_TIME),
            ("DB", None, 1, "USD", 2.0, "system 5", RUN_TIME),
            ("DB", None, 7, "A", 3.0, "system 2", RUN_TIME),
            ("DB", None, 8, "A", 0.0, "old", EARLIER),
        ]
    assert warehouse.read("landing/all_feeds/20260115T120000").count() == 7
    assert collect_sorted_rows(
        warehouse.read("quarantine/weather_feeds_responses"), "city", "reason"
    ) == [("E", "no_daily")]
    assert collect_sorted_rows(
        warehouse.read("quarantine/weather_feeds_rows"), "contract_id", "reason"
    ) == [(2, "bad_date")]
    assert warehouse.calendar().read().count() == 5479
    log_rows = collect_sorted_rows(
        warehouse.logs.read("steps"), "contract_id", "log_id", "step", "row_count"
    )
    assert [row[2:] for row in log_rows if row[0] == 2] == 2 * [
        ("JOB START", None),
        ("ROWS FETCHED", 3),
        ("STAGING LOADED", 2),
        ("JOB END", None),
    ]
    last_steps = {contract_id: step for contract_id, _, step, _ in log_rows}
    assert (last_steps[4], last_steps[6]) == ("FETCH FAILED", "NOT RUN: unknown_medium")

    assert run_nightly(
        LATER,
        A1_9=[make_ok_response(d1=8)],
        A2_1=[make_ok_response(d2=9)],
        C3_3=[(1, 503, "")],
    )[1:] == [
        ("DB", None, 7, "A", 8.0, "system 1", LATER),
        ("DB", None, 8, "A", 0.0, "old", EARLIER),
        ("DB", None, 9, "A", 9.0, "system 2", LATER),
    ]
    assert collect_sorted_rows(
        warehouse.read("stg/weather_feeds"), "contract_id", "rain_sum"
    ) == [(1, 8), (2, 2), (2, 3), (2, 9)]
    assert collect_sorted_rows(
        nightly.FEED_KINDS["weather"].exports(warehouse).read(), "rain_sum"
    ) == [(4.0,), (5.0,)]
    assert list(
        Path(warehouse.root).glob("exports/weather_feeds/*/file=out%2Fthree.csv/*.csv")
    )


def test_landed_responses_are_staged_once_and_invalid_contract_retains_export(
    spark, warehouse, tmp_path
):
    def run_nightly(run_time, contract_3_file, days):
        contracts = [
            make_registry_row(1),
            make_registry_row(2, truncate_before_load=False),
        ]
        contracts += [
            make_registry_row(n, medium="CSV", data_csv_file=file)
            for n, file in ((3, contract_3_file), (4, "b.csv"))
        ]
        responses = [
            landed(10 * day + n, n, make_daily_body(**{f"d{day}": day}))
            for n in range(1, 5)
            for day in days
        ]
        data_dir = write_tables(
            tmp_path / str(run_time.day),
            feed_contracts=contracts,
            weather_responses=responses,
        )
        nightly.nightly_contract_run(spark, data_dir, run_time, warehouse.root)

    run_nightly(RUN_TIME, "a.csv", [1, 2])
    run_nightly(LATER, None, [2, 3])
    staged_rows = collect_sorted_rows(
        warehouse.read("stg/weather_feeds"), "source", "rain_sum"
    )
    assert staged_rows == [
        (f"system {n} | feed {n}", day)
        for n, day in ((1, 2), (1, 3), (2, 1), (2, 2), (2, 3))
    ]
    exported_rows = collect_sorted_rows(
        nightly.FEED_KINDS["weather"].exports(warehouse).read(),
        "contract_id",
        "rain_sum",
    )
    assert exported_rows == [(3, 1), (3, 2), (4, 2), (4, 3)]


def test_onboarded_feeds_respect_truncate_setting_and_preserve_raw_text(
    spark, warehouse, tmp_path
):
    column_specs = ("date", "business_key", "date"), ("rain_sum", "measure", "string")
    columns = [
        dict(
            contract_id=contract_id,
            ordinal=i,
            column_name=name,
            column_role=role,
            data_type=data_type,
            is_nullable=True,
        )
        for contract_id in (1, 2)
        for i, (name, role, data_type) in enumerate(column_specs)
    ]
    contracts = [
        make_registry_row(1),
        make_registry_row(2, truncate_before_load=False, final_schema="Mart"),
    ]
    body_template = '{"daily": {"time": ["2025-01-0%d"], "rain_sum": [%d.50]}}'
    for run_time, days in ((RUN_TIME, [1, 2]), (LATER, [2, 3])):
        responses = [
            landed(10 * day + contract_id, contract_id, body_template % (day, day))
            for contract_id in (1, 2)
            for day in days
        ]
        tables = {
            "feed_contracts": contracts,
            "contract_columns": columns,
            "weather_responses": responses,
        }
        data_dir = write_tables(tmp_path / str(days[0]), **tables)
        onboarding.generic_contract_load(spark, data_dir, run_time, warehouse.root)

    def collect_feed_rows(table_name, lineage_column):
        return collect_sorted_rows(
            onboarding.read_feed(warehouse, table_name), "rain_sum", lineage_column
        )

    assert collect_feed_rows("stg.t1", "source") == [
        (f"{day}.50", "system 1 | feed 1") for day in (2, 3)
    ]
    assert collect_feed_rows("stg.t2", "source") == [
        (f"{day}.50", "system 2 | feed 2") for day in (1, 2, 3)
    ]
    assert collect_feed_rows("dbo.t1", "source_id") == [
        (f"{day}.50", 1) for day in (1, 2, 3)
    ]
    assert collect_feed_rows("mart.t2", "source_id") == [
        (f"{day}.50", 2) for day in (1, 2, 3)
    ]


def test_freshness_reports_reflect_loaded_data(spark, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        feed_contracts=[
            make_registry_row(1),
            make_registry_row(
                2, feed_kind="fx", base_currency="EUR", currencies=["USD", "GBP"]
            ),
        ],
        feed_locations=[{"location_id": 1, "contract_id": 1, "city": "A"}],
        weather_facts=[make_fact_row(1, 1), make_fact_row(2, 1)],
        weather_responses=[landed(1, 1, make_daily_body(d2=1))],
        fx_responses=[
            landed(
                1,
                2,
                make_rates_body(("USD", "2025-01-03", None), ("USD", "2025-01-07", 1)),
            )
        ],
    )
    first_date, second_date, due_date = (date(2025, 1, day) for day in (1, 2, 3))
    assert collect_sorted_rows(
        freshness.post_load_freshness(spark, data_dir, root=warehouse.root)
    ) == [
        (1, "A", due_date, 1, 2, first_date, second_date, 1),
        (2, "GBP", due_date, 0, 0, None, None, None),
        (2, "USD", due_date, 0, 1, None, date(2025, 1, 7), 0),
    ]
    for tables, expected_lag in ((data_dir, 2), (warehouse.over(data_dir), 1)):
        assert (
            runs.feed_freshness(spark, tables).filter("series = 'A'").first().lag_days
            == expected_lag
        )


def test_killed_run_appears_in_history_and_triggers_timeout_alert(
    spark, warehouse, empty_dir
):
    with warehouse.run_log("sound", RUN_TIME):
        pass
    warehouse.run_log(WEATHER, RUN_TIME).__enter__().step("STAGING LOADED", 3)
    history_df = runs.run_history(spark, warehouse.over(empty_dir))
    columns = "contract_name", "line_count", "rows_staged", "outcome"
    assert collect_sorted_rows(history_df, *columns) == [
        ("sound", 2, None, "finished"),
        ("weather", 2, 3, "unfinished"),
    ]
    assert history_df.filter("last_seen_at > started_at").count() == 2
    assert collect_sorted_rows(
        stream_run_timeouts(spark, warehouse.over(empty_dir)), "contract_name"
    ) == [("weather",)]


def test_load_logs_each_step_with_increasing_id_and_timestamp(
    spark, warehouse, tmp_path
):
    row_specs = {
        1: (1, "2025-01-01"),
        2: (2, "2025-01-01"),
        3: (1, "soon"),
        4: (9, "2025-01-02"),
    }
    rows = [
        dict(
            row_id=row_id,
            contract_id=contract_id,
            received_at=EARLIER,
            city="A",
            date=raw_date,
        )
        for row_id, (contract_id, raw_date) in row_specs.items()
    ]
    data_dir = write_tables(
        tmp_path / "data",
        feed_contracts=[make_registry_row(n) for n in (1, 2, 3)],
        weather_raw=rows * 2,
    )
    assert collect_sorted_rows(
        logged.logged_load_history(spark, data_dir, root=warehouse.root).drop(
            "start_log_id"
        )
    ) == [
        (1, 1, 2, 1, None, "STAGING LOADED", "unfinished"),
        (1, 2, 2, 1, 0, "JOB END", "finished"),
        (2, 1, 1, 1, None, "STAGING LOADED", "unfinished"),
        (2, 2, 1, 1, 1, "JOB END", "finished"),
    ]
    log_rows = collect_sorted_rows(
        warehouse.logs.read("steps").filter("contract_id = 1"),
        "log_id",
        "execution_date",
    )
    assert len(log_rows) == 8 and all(
        a[0] < b[0] and a[1] < b[1] for a, b in pairwise(log_rows)
    )
    assert warehouse.read("dbo/weather_logged").count() == 1
    outcomes = collect_sorted_rows(
        runs.run_history(spark, warehouse.over(data_dir)), "outcome"
    )
    assert outcomes == [("finished",)] * 2 + [("unfinished",)] * 2
