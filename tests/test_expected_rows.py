"""Test jobs and reports on small synthetic inputs against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from contractflow.catalog import get_entry_points
from contractflow.runtime import RUN_TIME
from tests.feeds import (
    EARLIER,
    make_daily_body,
    make_fact_row,
    landed,
    make_rates_body,
    make_registry_row,
)
from tests.tables import collect_sorted_rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Run a job by name on the given tables."""

    def run_job(name, root=None, **tables):
        job_kwargs = {"root": root} if root else {}
        return get_entry_points()[name](
            spark, write_tables(tmp_path / "data", **tables), **job_kwargs
        )

    return run_job


def january(day):
    return date(2025, 1, day)


def after(seconds):
    return RUN_TIME + timedelta(seconds=seconds)


def delivered(row_id, **overrides):
    return {
        "row_id": row_id,
        "contract_id": 1,
        "received_at": RUN_TIME,
        "city": "A",
        "date": "2025-01-01",
        **overrides,
    }


def test_csv_append_combines_two_loads_into_one_export(run, warehouse):
    early_ts = datetime(2025, 11, 30, 23, 59)
    first_load_ts = datetime(2025, 12, 1)
    rows = [
        delivered(9, received_at=early_ts, city=' "a",\nb'),
        delivered(4, received_at=early_ts, city="", rain_sum="1e1"),
    ]
    result = run(
        "weather_csv_append",
        warehouse.root,
        weather_raw=[*rows, *rows, delivered(1, date="2025-02-30")],
    )
    assert collect_sorted_rows(
        result, "dts", "row_index", "city", "date", "rain_sum"
    ) == [
        (first_load_ts, 0, None, january(1), 10.0),
        (first_load_ts, 1, ' "a",\nb', january(1), None),
        (RUN_TIME, 0, "A", None, None),
    ]
    assert collect_sorted_rows(
        warehouse.logs.read("runs"), "run_dts", "rows_fetched"
    ) == [(first_load_ts, 2), (RUN_TIME, 1)]
    for version, expected_count in (("v1", 2), ("v2", 0)):
        csv_texts = [
            file.read_text()
            for file in Path(warehouse.root).glob(f"exports/*/{version}-*/*.csv")
        ]
        assert csv_texts and all(
            text.startswith("row_index,date,city,dts,") for text in csv_texts
        )
        assert "".join(csv_texts).count(str(first_load_ts)) == expected_count


def test_fetch_replay_lands_final_response_per_request(run, warehouse):
    statuses_by_city = {
        "A": [None, 429, 500, 200],
        "B": [503, 200, 500],
        None: [404, 200],
        "D": [500],
    }
    responses = [
        landed(
            10 * request_index + attempt,
            1,
            "é" * attempt,
            city=city,
            http_status=status,
        )
        for request_index, (city, statuses) in enumerate(statuses_by_city.items())
        for attempt, status in enumerate(statuses)
    ]
    result = run(
        "api_fetch_replay",
        warehouse.root,
        weather_responses=responses[::-1] + responses,
    )
    assert collect_sorted_rows(
        result, "city", "calls", "response_id", "http_status", "outcome", "body_bytes"
    ) == [
        (None, 1, 20, 404, "failed", 0),
        ("A", 3, 2, 500, "failed", 4),
        ("B", 2, 11, 200, "ok", 2),
        ("D", 1, 30, 500, "failed", 0),
    ]
    assert collect_sorted_rows(warehouse.read("landing/weather_replay"), "body") == [
        ("",),
        ("",),
        ("é",),
        ("éé",),
    ]
    assert all("landing/weather_replay" in file for file in result.inputFiles())


def test_merge_preview(run):
    existing = [
        make_fact_row(1, 1, rain_sum=9.0),
        make_fact_row(2, 1, rain_sum=1.5),
        make_fact_row(3, 2, weather_code=1, rain_sum=0.0),
        make_fact_row(4, 9),
    ]
    incoming = [
        delivered(8, received_at=EARLIER, rain_sum="7"),
        delivered(1, rain_sum=" 1.50"),
        delivered(2, date="2025-01-02", weather_code="2.0"),
        delivered(3, city="a"),
        delivered(4, city=None),
    ]
    assert collect_sorted_rows(
        run("weather_merge_changes", weather_facts=existing, weather_raw=incoming)
    ) == [
        ("A", january(1), 1, 2, "unchanged", ""),
        ("A", january(2), 2, 3, "update", "weather_code,rain_sum"),
        ("a", january(1), 3, None, "insert", ""),
    ]


def test_provision_plan_lists_columns_of_missing_tables(run):
    column_specs = [
        ("rain", "measure", "FLOAT(53)", True),
        ("ok", "business_key", "bit", False),
    ]
    column_specs.append(("unused", "dbo_only", "int", True))
    columns = [
        dict(
            contract_id=contract_id,
            ordinal=n,
            column_name=name,
            column_role=role,
            data_type=dtype,
            is_nullable=nullable,
        )
        for contract_id in (1, 2)
        for n, (name, role, dtype, nullable) in enumerate(column_specs)
    ]
    contracts = [
        make_registry_row(1, final_schema="DBO"),
        make_registry_row(2, final_schema="mart"),
        make_registry_row(3, table_name=None),
    ]
    existing = [{"table_schema": "stg", "table_name": "t1"}]
    plan_df = run(
        "table_provision_plan",
        feed_contracts=contracts,
        contract_columns=columns,
        catalog_columns=existing,
    )
    assert collect_sorted_rows(
        plan_df,
        "table_name",
        "table_schema",
        "ordinal",
        "column_name",
        "sql_type",
        "is_nullable",
    ) == [
        ("t1", "dbo", 1, "ID", "INT", False),
        ("t1", "dbo", 2, "ok", "NVARCHAR(255)", False),
        ("t1", "dbo", 3, "rain", "FLOAT", True),
        ("t1", "dbo", 4, "load_dts", "DATETIME2(7)", False),
        ("t1", "dbo", 5, "SourceID", "INT", False),
        ("t2", "mart", 1, "ok", "NVARCHAR(255)", False),
        ("t2", "mart", 2, "rain", "FLOAT", True),
        ("t2", "stg", 1, "ok", "NVARCHAR(255)", False),
        ("t2", "stg", 2, "rain", "FLOAT", True),
        ("t2", "stg", 3, "source", "NVARCHAR(255)", False),
    ]


def test_cast_loss_profile(run):
    rows = [
        delivered(n, weather_code=text)
        for n, text in enumerate([None, " 3.0", "2.5", "x", "x", "", "", "1e10"])
    ]
    profile = {
        row[1]: row[2:]
        for row in collect_sorted_rows(
            run("cast_loss_profile", weather_raw=rows + rows[2:3] * 3)
        )
    }
    assert len(profile) == 13
    assert [profile[name] for name in ("weather_code", "date", "sunset")] == [
        (1, 1, 6, ""),
        (0, 8, 0, None),
        (8, 0, 0, None),
    ]


def test_run_history_is_rebuilt_from_log_entries(run):
    entries = [
        (9, 0, "INFO", "JOB END", None),
        (2, 5, "INFO", "JOB START", None),
        (3, 5, "warn", "STAGING LOADED", 4),
        (1, 9, "ERROR", "JOB END", 100),
        (4, 20, "INFO", "JOB START", None),
        (5, 21, "error", "boom", None),
        (6, 21, "INFO", "JOB START", None),
    ]
    log_rows = [
        dict(
            log_id=log_id,
            execution_date=after(seconds),
            level=level,
            contract_name="a",
            step=step,
            row_count=count,
        )
        for log_id, seconds, level, step, count in entries
    ]
    assert collect_sorted_rows(run("run_history", run_logs=log_rows)) == [
        (2, "a", after(5), after(9), 4, 3, 1, 1, 4, "finished"),
        (4, "a", after(20), after(21), 1, 2, 0, 1, None, "failed"),
        (6, "a", after(21), after(21), 0, 1, 0, 0, None, "unfinished"),
    ]


def test_fx_conversion_uses_latest_valid_rate_within_past_week(run):
    rates = [
        make_fact_row(1, 1, exchange_rate=2.0),
        make_fact_row(2, 3, exchange_rate=5.0),
        make_fact_row(3, 3, exchange_rate=0.0),
    ]
    rates += [
        make_fact_row(4, 10, exchange_rate=7.0),
        make_fact_row(5, 8, currency="GBP", base_currency="USD", exchange_rate=3.0),
    ]
    events = [
        {"event_id": day, "ts": datetime(2025, 1, day, 23, 59), "value": 1.5}
        for day in (8, 9)
    ]
    assert collect_sorted_rows(
        run("fx_convert_events", fx_facts=rates, events=events)
    ) == [
        (8, january(8), "GBP", None, None, None),
        (8, january(8), "USD", january(1), 2.0, 3.0),
        (9, january(9), "GBP", None, None, None),
        (9, january(9), "USD", None, None, None),
    ]


def test_gaps_are_linearly_interpolated(run):
    means = {1: None, 2: 1.0, 4: float("nan"), 6: 9.0}
    facts = [
        make_fact_row(day, day, temperature_2m_mean=mean) for day, mean in means.items()
    ]
    result = run(
        "weather_gap_interpolation",
        weather_facts=[make_fact_row(0, 2, temperature_2m_mean=50.0), *facts],
    )
    assert [row[2:] for row in collect_sorted_rows(result)] == [
        (None, "unfilled", None),
        (1.0, "observed", None),
        *((value, "interpolated", 3) for value in (3.0, 5.0, 7.0)),
        (9.0, "observed", None),
    ]


def test_contract_projection_preserves_column_order_and_value_types(run):
    roles = {
        "longitude": "measure",
        "rain": "measure",
        "date": "business_key",
        "city": "attribute",
        "snow": "dbo_only",
    }
    columns = [
        dict(contract_id=1, ordinal=n, column_name=name, column_role=role)
        for n, (name, role) in enumerate(
            [*roles.items(), ("rain", "attribute"), ("absent", "measure")]
        )
    ]
    body = '{"daily": {"rain": [1.50, "1.50", [1.50, 2], null], "city": [1, 2, 3, 4], "snow": [1, 2, 3, 4], '
    body += '"time": ["2025-02-30", true, 7, "#7"]}}'
    responses = [landed(1, 1, body, latitude=1.0, longitude=2.5)] * 2 + [
        landed(2, 1, "{}"),
        landed(3, 2, body),
    ]
    rain = [(1.5, None), (None, "1.50"), (None, "[1.50, 2]"), (None, None)]
    dates = [(None, "2025-02-30"), (None, "true"), (7.0, None), (None, "#7")]
    expected = {
        "rain": rain,
        "city": [(None, "A")] * 4,
        "date": dates,
        "longitude": [(2.5, None)] * 4,
    }
    assert collect_sorted_rows(
        run("contract_project", contract_columns=columns, weather_responses=responses)
    ) == [
        (1, day, ordinal, name, *expected[name][day])
        for day in range(4)
        for ordinal, name in enumerate(expected, 1)
    ]


def test_invalid_fx_responses_are_quarantined_with_bodies(run, warehouse):
    bodies = [make_rates_body(), '{"data": {"observations": {}}}', '{"data": ', "[]"]
    responses = [
        landed(response_id, 1, body) for response_id, body in enumerate(bodies)
    ]
    responses += [
        landed(4, 1, "busy", http_status=429),
        landed(5, 1, None, http_status=None),
    ]
    result = run("fx_response_quarantine", warehouse.root, fx_responses=responses * 2)
    reasons = ["no_observations", "bad_json", "bad_json", "http_error", "no_answer"]
    assert collect_sorted_rows(result, "response_id", "reason") == list(
        enumerate(reasons, 1)
    )
    quarantined = collect_sorted_rows(
        warehouse.read("quarantine/fx_responses"), "response_id", "body"
    )
    assert quarantined == list(enumerate([*bodies[1:], "busy", None], 1))


def test_rejected_locations_are_reported_with_reasons(run):
    recent_window = {"date_start": date(2026, 1, 11), "date_end": date(2026, 2, 1)}
    contracts = [
        make_registry_row(1),
        make_registry_row(2, contract_url=""),
        make_registry_row(3, date_end=None),
        make_registry_row(4, **recent_window),
    ]
    cases = [
        (1, {}),
        (1, {"latitude": None}),
        (1, {"timezone": ""}),
        (2, {}),
        (3, {}),
        (4, {}),
        (5, {}),
    ]
    valid_location = {"city": "A", "latitude": 1.0, "longitude": 2.0, "timezone": "UTC"}
    locations = [
        {"location_id": n, "contract_id": contract_id, **valid_location, **overrides}
        for n, (contract_id, overrides) in enumerate(cases)
    ]
    result = run(
        "weather_request_refusals", feed_contracts=contracts, feed_locations=locations
    )
    reasons = ["no_coordinates", "no_timezone", "no_url", "no_dates", "empty_window"]
    assert collect_sorted_rows(result, "location_id", "reason") == list(
        enumerate(reasons, 1)
    )


def test_stale_calendar_attributes(run):
    day_names = {1: "Wednesday", 2: "?", 3: None}
    calendar_rows = [
        {"date_id": january(day), "day_name": name, "year": 2025}
        for day, name in day_names.items()
    ]
    facts = {
        "weather_facts": [make_fact_row(1, 1), make_fact_row(2, 2)],
        "fx_facts": [make_fact_row(1, 3)],
    }
    result = run("calendar_staleness", calendar_days=calendar_rows, **facts)
    staleness = {row[0]: row[1:] for row in collect_sorted_rows(result)}
    assert [staleness[name] for name in ("day_name", "year", "week")] == [
        (1, 1, january(2), 2),
        (0, 0, None, 0),
        (3, 0, january(1), 3),
    ]


def test_fx_backfill_plan_covers_missing_business_days(run):
    # The 4th, 5th, 11th and 12th are weekend days.
    contracts = [
        make_registry_row(
            1, feed_kind="fx", currencies=["USD", "USD"], date_end=january(14)
        )
    ]
    result = run(
        "fx_backfill_plan",
        feed_contracts=contracts,
        fx_facts=[make_fact_row(day, day) for day in (1, 2, 8, 10, 13)],
    )
    assert [row[2:] for row in collect_sorted_rows(result)] == [
        (january(3), january(7), 3),
        (january(9), january(9), 1),
        (january(14), january(14), 1),
    ]


def test_coverage_reports_responses_not_matching_requested_window(run):
    responses = [
        landed(1, 1, make_daily_body(d1=0, d2=0, d3=0)),
        landed(2, 1, make_daily_body(d1=0, d01=0, d7=0, d32=0, d33=0)),
    ]
    (row,) = collect_sorted_rows(
        run("weather_answer_coverage", weather_responses=responses * 2)
    )
    assert (row[0], *row[-4:]) == (2, 2, 1, 1, 2)


def test_fx_revision_history_tracks_rate_changes(run):
    contracts = [make_registry_row(1, base_currency="EUR", currencies=["USD"])]
    quotes = {1: 1.5, 2: "1.50", 3: 2, 4: 1.5}
    responses = [
        landed(
            n,
            1,
            make_rates_body(("USD", "2025-01-02", rate), ("JPY", "2025-01-02", rate)),
        )
        for n, rate in quotes.items()
    ]
    result = run(
        "fx_revision_history", feed_contracts=contracts, fx_responses=responses
    )
    assert collect_sorted_rows(
        result, "version", "exchange_rate", "deliveries", "valid_from", "valid_to"
    ) == [
        (1, 1.5, 2, after(1), after(3)),
        (2, 2.0, 1, after(3), after(4)),
        (3, 1.5, 1, after(4), None),
    ]
