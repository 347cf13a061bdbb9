"""Tests for API response parsing. The response bodies are synthetic, and many are intentionally malformed."""

from __future__ import annotations

from contractflow.runtime import create_local_df
from contractflow.sources import fx, weather
from tests.tables import collect_sorted_rows


def make_responses_df(spark, *bodies, status=200):
    return create_local_df(
        spark, [(status, body) for body in bodies], "http_status int, body string"
    )


def test_invalid_weather_responses_report_rejection_reason(spark):
    expected_reasons = {
        None: "bad_json",
        '{"daily": {"time": ["2025': "bad_json",
        '{"daily": {"time": []}} trailing': "bad_json",
        '{"daily": {"time": []}}, {}': "bad_json",
        '{"daily":{"time":["2025-01-01"]}}],"x":[1': "bad_json",
        '{"daily": {"time": []}}, {}], "x": [1': "bad_json",
        '{"daily": {"time": []}}]}': "bad_json",
        '{"daily": {"time": [NaN]}}': "bad_json",
        '[{"daily": {"time": []}}]': "bad_json",
        '{"daily": "{}"}': "no_daily",
        '{"DAILY": {"time": []}}': "no_daily",
        '{"daily": {"time": {"time": []}}}': "no_time",
        '{"daily": {"rain_sum": 3}}': "no_time",
        '{"daily": {"unit": "mm", "time": []}}': "unequal_lengths",
        '{"daily": {"time": [], "rain_sum": null}}': "unequal_lengths",
        '{"daily": {"time": ["a"], "unknown": [1, 2]}}': "unequal_lengths",
        ' {"daily": {"time": []}}\n': None,
    }
    assert (
        dict(
            collect_sorted_rows(
                weather.parse(make_responses_df(spark, *expected_reasons)),
                "body",
                "reason",
            )
        )
        == expected_reasons
    )
    for status, reason in ((None, "no_answer"), (204, "http_error")):
        assert (
            weather.parse(
                make_responses_df(spark, '{"daily": {"time": []}}', status=status)
            )
            .first()
            .reason
            == reason
        )


def test_flatten_fills_missing_variables_and_drops_undeclared_ones(spark):
    body = '{"daily": {"other": [1, 2], "rain_sum": ["x", 2.5], "time": ["2025-03-29", null]}}'
    daily_df = weather.flatten(
        weather.parse(make_responses_df(spark, body)), ["date", "rain_sum", "sunrise"]
    )
    assert daily_df.columns == [
        "http_status",
        "day_index",
        "date",
        "rain_sum",
        "sunrise",
    ]
    assert collect_sorted_rows(daily_df) == [
        (200, 0, "2025-03-29", "x", None),
        (200, 1, None, "2.5", None),
    ]


def test_verbatim_cells_preserve_original_formatting(spark):
    raw_values = [
        "1.50",
        "-1E2",
        "true",
        "[1.50, 2]",
        '{"a": 1e1}',
        '[ {"]": [[ ], "\\"\\u00e9 \\\\"]},\r\n\t-0 ]',
    ]
    cells = ", ".join([*raw_values, r'"say \"7\" [8"', '"#1"', "null"])
    body = (
        '{"v2": [[[[-1]]]], "daily": {"time": [1, 2, 3, 4, 5, 6, 7, 8, 9], "t2m": ['
        + cells
        + "]}} "
    )
    parsed_df = weather.with_verbatim_daily(
        weather.parse(make_responses_df(spark, body))
    )
    assert parsed_df.selectExpr(weather.verbatim_cells("'t2m'")).first()[0] == [
        *raw_values,
        'say "7" [8',
        "#1",
        None,
    ]


def test_malformed_observations_do_not_affect_valid_ones(spark):
    body = (
        '{"data": {"observations": [7, {"seriesKey": ["USD"], "obsValue": 1},'
        '{"seriesKey": {"CURRENCY": "USD"}, "obsDimension": "2025-01-02", "obsValue": "1.03"},'
        '{"seriesKey": {"CURRENCY": "usd"}}]}}'
    )
    observations = fx.flatten(
        fx.parse(
            make_responses_df(spark, body).selectExpr(
                "*", "array('USD', NULL, 'USD') currencies"
            )
        )
    )
    assert observations.count() == 4
    assert collect_sorted_rows(fx.filter_allowed_currencies(observations)) == [
        (200, 2, "2025-01-02", "USD", "1.03")
    ]


def test_with_raw_numbers_preserves_rate_formatting(spark):
    parsed_df = fx.parse(
        make_responses_df(
            spark, '{"data": {"observations": [{"obsValue": 1.50}, 7]}}', '{"data": 01}'
        )
    )
    assert collect_sorted_rows(
        fx.flatten(fx.with_raw_numbers(parsed_df, "true")), "exchange_rate"
    ) == [(None,), ("1.50",)]
