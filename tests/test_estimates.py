"""Validate sketches against exact counts and models against held-out data."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from contractflow.reports import models, sketches
from contractflow.statements import load_statement
from tests.compare import run_sql
from tests.tables import collect_sorted_rows, session_settings, write_tables

parametrize_data_dirs = pytest.mark.parametrize(
    "folder", ["medium_dir", "awkward_dir", "empty_dir"]
)


def read_weather_facts(data_dir):
    return pq.read_table(f"{data_dir}/weather_facts.parquet").to_pylist()


def daily_weather(data_dir):
    return run_sql(data_dir, load_statement("daily_weather")).to_pylist()


def write_weather_facts(data_dir, rows):
    return write_tables(
        data_dir,
        weather_facts=[{"id": row_id, **row} for row_id, row in enumerate(rows)],
    )


@parametrize_data_dirs
def test_approx_quantiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    values = {}
    for row in read_weather_facts(data_dir):
        for measure in sketches.PROFILED_MEASURES:
            if row[measure] is not None and math.isfinite(row[measure]):
                values.setdefault((row["source_id"], measure), []).append(row[measure])
    actual = collect_sorted_rows(sketches.approx_measure_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*key, pct) for key in sorted(values) for pct in (1, 25, 50, 75, 99)
    ]
    for source, measure, pct, count, estimate in actual:
        ranks = np.flatnonzero(np.sort(values[source, measure]) == estimate) + 1
        assert count == len(values[source, measure])
        assert np.abs(ranks - count * pct / 100).min() <= count / 1000 + 1


@parametrize_data_dirs
def test_distinct_estimates_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    keys_by_period = {}
    for row in run_sql(data_dir, load_statement("typed_deliveries")).to_pylist():
        if row["city"] is not None and row["date"] is not None:
            for period in (f"{row['received_at']:%Y-%m}", "all"):
                keys_by_period.setdefault(period, []).append((row["city"], row["date"]))
    assert collect_sorted_rows(sketches.approx_distinct_keys(spark, data_dir)) == [
        (
            period,
            len(keys),
            *(
                pytest.approx(len(distinct), rel=0.05, abs=2)
                for distinct in (dict(keys), set(keys))
            ),
        )
        for period, keys in sorted(keys_by_period.items())
    ]


@parametrize_data_dirs
def test_approx_hot_cities_finds_all_heavy_hitters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = Counter(
        pq.read_table(f"{data_dir}/weather_raw.parquet")["city"].drop_null().to_pylist()
    )
    expected = [
        (city, count, counts.total())
        for city, count in counts.items()
        if 100 * count >= counts.total()
    ]
    assert collect_sorted_rows(sketches.approx_hot_cities(spark, data_dir)) == sorted(
        expected
    )


@parametrize_data_dirs
def test_seasonal_fit_matches_least_squares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    temps_by_city = {}
    for row in daily_weather(data_dir):
        if row["temperature_2m_mean"] is not None:
            temps_by_city.setdefault(row["city"], {})[row["date"]] = row[
                "temperature_2m_mean"
            ]
    expected = {}
    for city, daily_temps in temps_by_city.items():
        if len({day.month for day in daily_temps}) == 12:
            angle = (
                np.array([(day - date(1970, 1, 1)).days for day in daily_temps])
                * 2
                * np.pi
                / 365.25
            )
            features = np.column_stack(
                [np.ones(len(daily_temps)), np.sin(angle), np.cos(angle)]
            )
            weights, (sse,), *_ = np.linalg.lstsq(features, list(daily_temps.values()))
            expected[city] = pytest.approx(
                [len(daily_temps), *weights, math.sqrt(sse / len(daily_temps))],
                abs=1e-8,
            )
    assert {
        city: fit
        for city, *fit in models.temperature_seasonal_fit(spark, data_dir).collect()
    } == expected


def test_imputation_beats_majority_baseline_without_test_set_leakage(
    spark, medium_dir, tmp_path
):
    predictions = collect_sorted_rows(models.weather_code_imputation(spark, medium_dir))
    rows = daily_weather(medium_dir)
    train_counts = Counter(
        row["weather_code"]
        for row in rows
        if row["weather_code"] is not None and row["date"].day % 5
    )
    assert len(predictions) == len(rows) - train_counts.total() and {
        row[4] for row in predictions
    } <= set(train_counts)
    holdout = np.array([row[3:] for row in predictions if row[2] == "test"])
    assert len(holdout) >= 1000
    assert (
        np.mean(holdout[:, 0] == holdout[:, 1])
        >= np.mean(holdout[:, 0] == train_counts.most_common(1)[0][0]) + 0.2
    )

    facts = read_weather_facts(medium_dir)
    corrupted = [
        {**row, "weather_code": 99} if row["date"].day % 5 == 0 else row
        for row in reversed(facts)
    ]
    extra_holdout = [
        {**facts[0], "id": -1 - n, "city": f"added {n}", "date": date(2025, 1, 5)}
        for n in range(20_000)
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_df = models.weather_code_imputation(
            spark, write_weather_facts(tmp_path, corrupted + extra_holdout)
        )
    rerun_rows = collect_sorted_rows(
        rerun_df.filter("city NOT LIKE 'added %'"), "city", "date", "predicted_code"
    )
    assert rerun_rows == [(*row[:2], row[4]) for row in predictions]


@pytest.mark.parametrize("code", [None, -7])
def test_imputation_with_one_or_no_training_row(spark, tmp_path, code):
    rows = [
        {"city": "A", "date": date(2025, 1, 1), "weather_code": code},
        {"city": "A", "date": date(2025, 1, 5)},
    ]
    predictions_df = models.weather_code_imputation(
        spark, write_weather_facts(tmp_path, rows)
    )
    assert collect_sorted_rows(predictions_df)[-1][2:] == ("missing", None, code)


def test_forecast_beats_previous_day_baseline_without_lookahead(
    spark, medium_dir, tmp_path
):
    forecasts = collect_sorted_rows(
        models.temperature_next_day_forecast(spark, medium_dir)
    )
    observed = {
        (row["city"], row["date"]): row["temperature_2m_mean"]
        for row in daily_weather(medium_dir)
    }
    pairs = [
        (city, day, value, observed.get((city, day - timedelta(1))))
        for (city, day), value in observed.items()
    ]
    assert [row[:4] for row in forecasts] == sorted(
        p for p in pairs if None not in p and p[1] >= date(2025, 12, 1)
    )
    actual, previous, forecast = np.array([row[2:] for row in forecasts]).T
    assert (
        len(forecasts) >= 1000
        and np.abs(forecast - actual).mean() < np.abs(previous - actual).mean()
    )

    cutoff = date(2025, 12, 8)
    outliers = {"temperature_2m_mean": 1e308, "temperature_2m_max": -1e308}
    corrupted = [
        {**row, **outliers} if row["date"] >= cutoff else row
        for row in read_weather_facts(medium_dir)
    ]
    rerun_df = models.temperature_next_day_forecast(
        spark, write_weather_facts(tmp_path, corrupted)
    )
    rerun_forecasts = {row[:2]: row[4] for row in collect_sorted_rows(rerun_df)}
    assert all(
        rerun_forecasts[row[:2]] == pytest.approx(row[4], abs=1e-9)
        for row in forecasts
        if row[1] <= cutoff
    )
    assert all(map(math.isfinite, rerun_forecasts.values()))


def test_forecast_without_history_falls_back_to_previous_day(spark, tmp_path):
    rows = [
        {"city": "A", "date": date(2025, 12, day), "temperature_2m_mean": day**2 / 3}
        for day in range(1, 6)
    ]
    forecasts_df = models.temperature_next_day_forecast(
        spark, write_weather_facts(tmp_path, rows)
    )
    assert collect_sorted_rows(forecasts_df, "forecast") == [
        (day**2 / 3,) for day in range(1, 5)
    ]


def test_climate_clusters_are_compact_and_converged(spark, medium_dir):
    cities = collect_sorted_rows(models.city_climate_clusters(spark, medium_dir))
    expected = run_sql(
        medium_dir,
        "SELECT city, [avg(temperature_2m_mean), avg(precipitation_sum), avg(wind_speed_10m_max)] AS means "
        f"FROM ({load_statement('daily_weather')}) WHERE temperature_2m_mean + precipitation_sum + wind_speed_10m_max "
        "IS NOT NULL GROUP BY city HAVING count(*) >= 14",
    ).to_pylist()
    assert {row[0]: list(row[1:4]) for row in cities} == {
        row["city"]: pytest.approx(row["means"]) for row in expected
    }

    points, labels = np.array([row[1:4] for row in cities]), np.array(
        [row[4] for row in cities]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    distances = np.stack(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(5)
        ]
    )
    assert np.mean(distances.argmin(axis=0) == labels) >= 0.95
    assert distances[labels, np.arange(len(labels))].sum() <= (points**2).sum() / 2


@pytest.mark.parametrize(
    "temperatures",
    [[], [3.0] * 4, [1.0, 1.0, 2.0], [0.0] * 200 + [1e-3, 2e-3, 3e-3, 900.0]],
)
def test_climate_clusters_assign_one_label_per_distinct_point_up_to_k(
    spark, tmp_path, temperatures
):
    constant_features = {"precipitation_sum": 0.1, "wind_speed_10m_max": 2.0}
    rows = [
        {
            "city": str(city),
            "date": date(2025, 1, day),
            "temperature_2m_mean": temperature,
            **constant_features,
        }
        for city, temperature in enumerate(temperatures)
        for day in range(1, 15 + city % 9)
    ]
    cities = models.city_climate_clusters(
        spark, write_weather_facts(tmp_path, rows)
    ).collect()
    assignments = {(temperatures[int(row.city)], row.cluster) for row in cities}
    assert len(cities) == len(temperatures)
    assert sorted(label for _, label in assignments) == list(
        range(len(set(temperatures)))
    )
